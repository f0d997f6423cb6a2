"""Paging, numbering and nesting of the result queries, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchflow.operators import results
from matchflow.schemas import PREDICTION_WRITES

D0 = dt.date(2021, 1, 1)
TS = dt.datetime(2021, 1, 1)


def preds(spark, rows):
    """(day, round, home, away, league, model) rows as current predictions."""
    out = [(D0 + dt.timedelta(days=d), r, h, a, 0.5, 0.3, 0.2, lg, "2020-2021", "v", m, TS)
           for d, r, h, a, lg, m in rows]
    return spark.createDataFrame(out, PREDICTION_WRITES)


def test_numbering_has_no_gaps_across_partitions(spark):
    rows = [(i % 40, i % 7 if i % 5 else None, f"H{i:03d}", f"A{i:03d}", "lg", "xgboost")
            for i in range(300)]
    p = preds(spark, rows).repartition(9)
    got = results.search_matches(p, "lg").collect()
    assert sorted(r["position"] for r in got) == list(range(1, 301))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [((r["round"] is None, r["round"] or 0), r["match_date"], r["home_team"]) for r in ordered]
    assert keys == sorted(keys)


def test_search_is_case_insensitive_on_either_side(spark):
    p = preds(spark, [(0, 1, "Zürich Town", "Alpha", "lg", "lstm"),
                      (1, 1, "Beta", "zurich city", "lg", "lstm"),
                      (2, 2, "Gamma", "ZÜRICH Rovers", "lg", "lstm")])
    got = {r["home_team"] for r in results.search_matches(p, "lg", term="züri").collect()}
    assert got == {"Zürich Town", "Gamma"}  # 'zurich' without the accent is not a match


def test_rounds_keep_the_page_order(spark):
    p = preds(spark, [(0, 2, "A", "B", "x", "m"), (5, 1, "C", "D", "x", "m"), (3, 1, "E", "F", "x", "m"),
                      (1, None, "G", "H", "x", "m"), (2, 1, "I", "J", "y", "m")])
    out = {r["league"]: r for r in results.predictions_by_round(p, limit=10).collect()}
    x = out["x"]
    assert x["match_count"] == 4
    assert [rd["round"] for rd in x["rounds"]] == [1, 2, None]
    assert [m["home_team"] for m in x["rounds"][0]["matches"]] == ["C", "E"]  # newest first
    page = results.predictions_by_round(p, limit=2).collect()
    assert [(r["league"], r["match_count"]) for r in page] == [("x", 2)]


def test_list_page_and_total(spark):
    p = preds(spark, [(d, 1, f"H{d}", f"A{d}", "lg", "m") for d in range(25)])
    page = results.list_predictions(p, limit=10, offset=20).collect()
    assert [r["home_team"] for r in page] == ["H4", "H3", "H2", "H1", "H0"]
    assert {r["total"] for r in page} == {25}
    assert results.list_predictions(p, offset=30).count() == 0


def test_title_search_tiers(spark):
    odds = spark.createDataFrame(
        [(1, "Alpha", 0.305, 50, "", "lg", "2020-2021", 3, 59, "m"),
         (2, "Beta", 0.05, 40, "", "lg", "2020-2021", 3, 49, "m"),
         (3, "Gamma", 0.0501, 40, "", "lg", "2020-2021", 3, 49, "m")],
        "rank int, team_name string, championship_probability double, points int, form string, "
        "league string, season string, remaining_matches int, max_possible_points int, "
        "prediction_model string")
    got = {r["team_name"]: (r["probability_pct"], r["tier"])
           for r in results.search_title_board(odds).collect()}
    assert got == {"Alpha": ("30.5000%", "high"), "Beta": ("5.0000%", "low"),
                   "Gamma": ("5.0100%", "medium")}
    board = results.title_board(odds, limit=2).collect()
    assert [t["team_name"] for t in board[0]["teams"]] == ["Alpha", "Beta"]
    assert odds.where(F.col("rank") > 0).count() == 3
