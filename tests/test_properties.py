"""Hand-worked cases and laws of the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchflow.functions import columns as C
from matchflow.functions.names import clean_name_series
from matchflow.operators import cleaning, splits, standings
from matchflow.operators.head_to_head import head_to_head
from matchflow.operators.history import match_history
from matchflow.plans import features, inputs
from matchflow.schemas import MATCH_RECORDS, PREDICTION_WRITES, STAT_COLUMNS

D0 = dt.date(2020, 8, 1)
TS = dt.datetime(2020, 1, 1)


def match_rows(spark, rows):
    """Match-table rows from (day, home, away, home_score, away_score, round, possession)."""
    out = []
    for day, home, away, hs, as_, rnd, *rest in rows:
        rec = {f: None for f in MATCH_RECORDS.fieldNames()}
        rec.update(match_date=D0 + dt.timedelta(days=day), home_team=home, away_team=away,
                   home_score=hs, away_score=as_, league="testleague", season="2020-2021",
                   source="statsarchive", round=rnd, crawled_at=TS)
        if rest:
            rec["home_possession"] = rest[0]
        out.append(tuple(rec[f] for f in MATCH_RECORDS.fieldNames()))
    return spark.createDataFrame(out, MATCH_RECORDS)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_market_values(spark):
    got = one_col(spark, ["€1.5m", "€500K", "Unknown", "-", "€1.2bn", "€750k", "€300"],
                  C.market_value_eur)
    assert got == [1_500_000.0, 500_000.0, None, None, None, 750_000.0, 300.0]


def test_boolean_text(spark):
    assert one_col(spark, [" TRUE ", "", "yes", "false ", None], C.boolean_text) == \
        [True, False, None, False, None]


def test_clean_names():
    import pandas as pd
    got = clean_name_series(pd.Series(["Zoë O'Néil-Day", "Øster", None, "  Ana  María "])).tolist()
    assert got == ["zoe oneilday", "ster", "", "ana  maria"]
    assert clean_name_series(pd.Series(got)).tolist() == got


def test_lineup_names(spark):
    got = one_col(spark, ["4-3-3: A, B,, C", "A, B"], C.lineup_names)
    assert got == [["A", "B", "C"], ["A", "B"]]


def test_ratio_and_scores(spark):
    df = spark.createDataFrame([("5 of 14 — 36%", "2–1"), ("80% — 4 of 5", "-:-")], "r string, s string")
    made, att = C.split_ratio("r")
    h, a = C.split_score("s")
    assert [tuple(r) for r in df.select(made, att, h, a).collect()] == [(5, 14, 2, 1), (4, 5, None, None)]


def test_phases_and_formatting(spark):
    df = spark.createDataFrame([(9,), (10,), (27,), (28,), (None,)], "round int")
    got = [tuple(r) for r in df.select(*C.season_phase_flags()).collect()]
    assert got == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]
    p = spark.createDataFrame([(0.4, 0.2, 0.4), (0.0, 0.0, 0.0), (0.25, 0.35, None)],
                              "away_win_prob double, draw_prob double, home_win_prob double")
    got = p.select(C.predicted_label(), C.percent_text("away_win_prob"),
                   C.percent_text("draw_prob"), C.percent_text("home_win_prob")).collect()
    assert [tuple(r) for r in got] == [(0, "40.0%", "20.0%", "40.0%"), (0, "0.0%", "0.0%", "0.0%"),
                                       (1, "25.0%", "35.0%", "0.0%")]


def test_round_interpolation_example(spark):
    m = match_rows(spark, [(0, "A", "B", 1, 0, 2), (2, "C", "D", 1, 0, 3),
                           (1, "A", "C", 1, 1, None), (9, "B", "D", 0, 0, None)])
    got = {r["match_date"]: r["round"] for r in cleaning.interpolate_rounds(m).collect()}
    assert got[D0 + dt.timedelta(days=1)] == 2 and got[D0 + dt.timedelta(days=9)] == 3


def test_clip_example(spark):
    rows = [(i, "A", "B", 1, 0, 1) for i in range(5)]
    m = match_rows(spark, rows)
    vals = [1, 2, 3, 4, 100]
    m = m.withColumn("home_fouls", F.element_at(F.array(*[F.lit(v) for v in vals]),
                                                F.datediff("match_date", F.lit(D0)) + 1))
    got = sorted(r["home_fouls"] for r in cleaning.clip_outliers(m).collect())
    assert got == [1, 2, 3, 4, 7]


def test_hand_worked_features(spark):
    """A v B 2-0; C v A 1-3; A v C unplayed; B v A 1-1 (one match per date)."""
    m = match_rows(spark, [(0, "A", "B", 2, 0, 1, 60), (1, "C", "A", 1, 3, 2),
                           (2, "A", "C", None, None, 3, None), (3, "B", "A", 1, 1, 4)])
    st = {r["home_team"] + r["away_team"]: r for r in standings.prematch_standings(m).collect()}
    assert (st["AB"]["home_standing"], st["AB"]["away_standing"]) == (None, None)
    assert (st["CA"]["home_standing"], st["CA"]["away_standing"]) == (None, 1)
    assert (st["AC"]["home_standing"], st["AC"]["away_standing"]) == (1, 2)
    assert (st["BA"]["home_standing"], st["BA"]["away_standing"]) == (3, 1)
    assert (st["BA"]["home_points"], st["BA"]["away_points"]) == (0, 6)
    h = {r["home_team"] + r["away_team"]: r for r in match_history(m).collect()}
    assert h["AC"]["home_goals_scored_last_5"] == 2.5 and h["AC"]["away_goals_scored_last_5"] == 1
    assert h["BA"]["away_win_streak"] == 2  # the unplayed match does not break the run
    assert h["CA"]["away_possession_avg"] == 60.0
    hh = {r["home_team"] + r["away_team"]: r for r in head_to_head(m).collect()}
    assert (hh["AC"]["h2h_home_wins"], hh["AC"]["h2h_draws"], hh["AC"]["h2h_away_wins"]) == (1, 0, 0)
    assert (hh["BA"]["h2h_home_wins"], hh["BA"]["h2h_away_wins"]) == (0, 1)


def test_style_average_counts_null_as_game(spark):
    m = match_rows(spark, [(0, "A", "B", 1, 0, 1, 60), (1, "A", "C", 1, 0, 2, None),
                           (2, "A", "D", 1, 0, 3, 50)])
    h = {r["away_team"]: r for r in match_history(m).collect()}
    assert h["D"]["home_possession_avg"] == 30.0


def test_features_ignore_later_results(spark, base):
    """Changing a match's score changes no value of that match or of any earlier one."""
    m = inputs.matches(spark, base).where(F.col("league") == "lunuiapremierdivision")
    target = (m.where(F.col("home_score").isNotNull()).orderBy("match_date", "home_team")
              .limit(40).collect()[-1])
    changed = m.withColumn("home_score", F.when(
        (F.col("match_date") == target["match_date"]) & (F.col("home_team") == target["home_team"])
        & (F.col("season") == target["season"]), F.col("home_score") + 3).otherwise(F.col("home_score")))
    cols = [c for c in features.FEATURES if "squad_value" not in c]

    def earlier(df):
        f = features.match_features(df).where(F.col("match_date") <= target["match_date"])
        return sorted(tuple(r) for r in f.select("match_date", "home_team", "away_team", *cols).collect())
    assert earlier(m) == earlier(changed)


def test_goal_differences_sum_to_zero(spark, base):
    t = standings.league_table(inputs.matches(spark, base))
    bad = (t.groupBy("league", "season").agg(F.sum("goal_diff").alias("gd"),
                                             F.sum("won").alias("w"), F.sum("lost").alias("l"))
           .where((F.col("gd") != 0) | (F.col("w") != F.col("l"))).count())
    assert bad == 0


def test_results_do_not_depend_on_partitioning(spark, base):
    m = inputs.matches(spark, base)
    a = sorted(tuple(r) for r in standings.prematch_standings(m.repartition(3)).collect())
    b = sorted(tuple(r) for r in standings.prematch_standings(m.repartition(11, "home_team")).collect())
    assert a == b


def test_stratified_split_sizes(spark, base):
    s = splits.stratified_split(inputs.matches(spark, base), seed=7)
    counts = {(r["label"], r["split"]): r["count"] for r in s.groupBy("label", "split").count().collect()}
    for label in (0, 1, 2):
        n = sum(v for (lab, _), v in counts.items() if lab == label)
        assert abs(counts[(label, "test")] - 0.2 * n) <= 1
        assert abs(counts[(label, "validation")] - 0.1 * n) <= 1
    again = splits.stratified_split(inputs.matches(spark, base).repartition(5), seed=7)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_history_holdout_halves(spark, base):
    h = splits.history_holdout(inputs.matches(spark, base), "2023-2024", seed=3)
    per = h.where(F.col("season") == "2023-2024").groupBy("league", "label").agg(
        F.count_if(F.col("split") == "test").alias("t"), F.count(F.lit(1)).alias("n")).collect()
    assert per and all(abs(r["t"] - r["n"] / 2) <= 1 for r in per)
    assert h.where((F.col("season") > "2023-2024")).count() == 0


def prediction_rows(spark, rows):
    """(home, away, day, p_home, p_draw, p_away) rows of one slice."""
    out = [(D0 + dt.timedelta(days=d), 1, h, a, ph, pd, pa, "testleague", "2020-2021", "x",
            "xgboost", TS) for h, a, d, ph, pd, pa in rows]
    return spark.createDataFrame(out, PREDICTION_WRITES)


@pytest.mark.parametrize("stat", STAT_COLUMNS[:2])
def test_standard_scale_has_zero_mean(spark, base, stat):
    s = cleaning.standard_scale(inputs.matches(spark, base))
    assert abs(s.agg(F.avg(stat)).first()[0]) < 1e-9


def test_csv_headers_are_normalised(spark):
    from matchflow.sources.match_csv import conform_schema, normalize_columns
    df = spark.createDataFrame([("2020-08-01", "A", "B", "3.0", "x", " 4 ", "2020-2021")],
                               [" Date ", "Home Team", "away_team", "home_score", "Sway Shots",
                                "AWAY_FOULS", "season"])
    out = conform_schema(normalize_columns(df)).first()
    assert out["match_date"] == D0 and out["home_team"] == "A" and out["home_score"] == 3
    assert out["away_shots"] is None and out["away_fouls"] == 4 and out["round"] is None
