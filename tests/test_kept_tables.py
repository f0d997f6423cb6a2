"""Tables that jobs keep: later runs replace what they write and leave the rest."""

from __future__ import annotations

import datetime as dt
import tempfile

from types import SimpleNamespace

from pyspark.sql import functions as F

from matchflow.operators import splits
from matchflow.plans import jobs
from matchflow.schemas import MATCH_KEY, PREDICTION_WRITES
from matchflow.sources.stored import latest_snapshot

ODDS = ("rank int, team_name string, championship_probability double, points int, form string, league string, "
        "season string, remaining_matches int, max_possible_points int, prediction_model string")


def _odds(spark, league, team, chance):
    return spark.createDataFrame([(1, team, chance, 9, "WWW", league, "2020-2021", 0, 9, "xgboost")], ODDS)


def test_odds_of_one_league_leave_the_others(spark):
    root = tempfile.mkdtemp(prefix="odds-")
    jobs.store_championship_odds(spark, _odds(spark, "a", "A", 0.5).union(_odds(spark, "b", "B", 0.25)), root)
    before = {r["league"]: r for r in spark.read.parquet(latest_snapshot(spark, root)).collect()}
    after = {r["league"]: r for r in jobs.store_championship_odds(spark, _odds(spark, "a", "C", 1.0), root).collect()}
    assert after["b"] == before["b"]
    assert (after["a"]["team_name"], after["a"]["championship_probability"]) == ("C", 1.0)
    assert len(after) == 2


def _writes(spark, folder, *rows):
    names = PREDICTION_WRITES.fieldNames()
    made = [{"match_date": dt.date(2020, 1, 1), "home_team": home, "away_team": "Z", "home_win_prob": p, "season": "2019-2020",
             "prediction_model": "xgboost", "prediction_timestamp": dt.datetime(2020, 1, day)} for home, p, day in rows]
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in made], PREDICTION_WRITES).write.parquet(
        f"{folder}/prediction_writes.parquet")


def test_later_writes_merge_into_kept_predictions(spark):
    store, first, second = (tempfile.mkdtemp(prefix="writes-") for _ in range(3))
    _writes(spark, first, ("A", 0.1, 5), ("B", 0.2, 5))
    _writes(spark, second, ("A", 0.3, 4), ("B", 0.4, 6), ("C", 0.5, 1))
    jobs.upsert_predictions(spark, first, store)
    got = {r["home_team"]: r["home_win_prob"] for r in jobs.upsert_predictions(spark, second, store).collect()}
    assert got == {"A": 0.1, "B": 0.4, "C": 0.5}


def test_writes_between_two_scoring_runs_are_kept(spark):
    """One table holds what was delivered and what models here scored; the last write of a match wins."""
    base = tempfile.mkdtemp(prefix="scored-")
    day, match = dt.date(2020, 1, 1), "match_date date, home_team string, away_team string, season string"
    data = SimpleNamespace(matches=spark.createDataFrame([(day, "A", "Z", "2019-2020", 3, "x")], match + ", round int, venue string"))
    scored = lambda p: spark.createDataFrame([(day, "A", "Z", "2019-2020", "l", "xgboost", p, 0.0, 1 - p)],
                                             match + ", league string, prediction_model string, home_win_prob double, draw_prob double, away_win_prob double")
    now = lambda: {r["home_team"]: r["home_win_prob"] for r in jobs.scored_predictions(spark, base).collect()}
    _writes(spark, base, ("A", 0.1, 5), ("B", 0.2, 5))
    assert now() == {"A": 0.1, "B": 0.2}
    jobs._store_scored(spark, base, data, scored(0.7))
    assert now() == {"A": 0.7, "B": 0.2}
    more = tempfile.mkdtemp(prefix="more-")
    _writes(spark, more, ("B", 0.4, 6), ("C", 0.5, 1), ("A", 0.9, 6))
    spark.read.parquet(f"{more}/prediction_writes.parquet").write.mode("append").parquet(f"{base}/prediction_writes.parquet")
    assert now() == {"A": 0.7, "B": 0.4, "C": 0.5}
    jobs._store_scored(spark, base, data, scored(0.8))
    assert now() == {"A": 0.8, "B": 0.4, "C": 0.5}
    assert jobs.list_predictions(spark, base, scored=True).count() >= jobs.list_predictions(spark, base).count() > 0


def test_windows_of_a_team_by_hand(spark):
    """Six matches of A and one of B; every step feature of a match is its number, so windows can be read off."""
    rows = [(dt.date(2020, 1, i), "A", f"Z{i}", "2019-2020", "l", (i + 1) % 3 if i < 7 else None, float(i)) for i in range(1, 8)]
    rows.append((dt.date(2020, 1, 9), "B", "A", "2019-2020", "k", 2, 50.0))
    featured = spark.createDataFrame(rows, "match_date date, home_team string, away_team string, season string, league string, match_result int, v double")
    featured = featured.select(*MATCH_KEY, "league", "match_result", *[F.col("v").alias(c) for c in splits.STEP_FEATURES])
    train = featured.where("match_date < '2020-01-04'").select(*MATCH_KEY, F.lit("train").alias("split"))
    scalers = splits.step_scalers(featured, train)
    assert [(r.league, r.m_home_points, round(r.s_home_points ** 2, 9)) for r in scalers.collect()] == [("l", 2.0, round(2 / 3, 9))]
    found = {(r.team, r.match_date.day): r for r in splits.team_sequences(featured, train, scalers=scalers).collect()}
    # The first window of five played matches stands before the sixth; the match without a score takes no slot.
    assert sorted(k for k in found if k[0] == "A") == [("A", 6), ("A", 7)]
    steps = [[round(step[0] * (2 / 3) ** 0.5 + 2) for step in found["A", day].sequence] for day in (6, 7)]
    assert steps == [[1, 2, 3, 4, 5], [2, 3, 4, 5, 6]]
    assert (found["A", 6].target, found["A", 7].target, found["A", 6].sequence[0][-1]) == (1, None, 1.0)
