"""Streamed tables: folding keeps every newest row, whenever it stops, and files and folders read alike."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from matchflow.schemas import MATCH_RECORDS
from matchflow.sources.matches import load_matches
from matchflow.streaming import snapshots


def _crawl(spark, *matches):
    """Crawled rows (home team, league, goals, day of the crawl), made up for the test."""
    names = MATCH_RECORDS.fieldNames()
    rows = [{"match_date": dt.date(2020, 1, 1), "home_team": home, "away_team": "Z", "home_score": goals, "away_score": 0, "league": league,
             "season": "2019-2020", "crawled_at": dt.datetime(2020, 1, day)} for home, league, goals, day in matches]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], MATCH_RECORDS)


def _state(table, spark):
    return {r["home_team"]: (r["league"], r["home_score"]) for r in table.read(spark).collect()}


def test_folding_keeps_the_newest_rows_only(spark):
    table = snapshots.matches_table(tempfile.mkdtemp(prefix="fold-"))
    for day, home in enumerate("ABCABCABD", 1):
        table.add(_crawl(spark, (home, "x" if day < 5 else "y", day, day)))
        table.compact(spark, together=3)
    names = table.segments.names(spark)
    assert [n.split("-")[0] for n in names] == ["segment=2"]
    assert _state(table, spark) == {"A": ("y", 7), "B": ("y", 8), "C": ("y", 6), "D": ("y", 9)}
    assert table.segments.read(spark).count() == 4
    assert table.compact(spark, together=3) == []


@pytest.mark.parametrize("stop", ["before the rows", "within the rows"])
def test_a_stop_while_folding_loses_nothing(spark, monkeypatch, stop):
    table = snapshots.matches_table(tempfile.mkdtemp(prefix="stop-"))
    for day, home in enumerate("ABA", 1):
        table.add(_crawl(spark, (home, "x", day, day)))
    before, names = _state(table, spark), table.segments.names(spark)

    def broken(self, rows, path):
        if stop == "within the rows":  # files without the mark of a finished write
            rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("league", "season").parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(snapshots.LatestTable, "_write", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            table.compact(spark, together=2)
    assert table.segments.names(spark) == names and _state(table, spark) == before
    assert len(table.compact(spark, together=2)) == 1 and _state(table, spark) == before


def test_rows_that_arrive_while_folding_stay(spark):
    table = snapshots.matches_table(tempfile.mkdtemp(prefix="late-"))
    for day, home in enumerate("AB", 1):
        table.add(_crawl(spark, (home, "x", day, day)))

    def write(rows, path):
        table.add(_crawl(spark, ("A", "x", 9, 9), ("C", "x", 3, 3)))
        table._write(rows, path)

    table.segments.fold(spark, write, 2)
    assert _state(table, spark) == {"A": ("x", 9), "B": ("x", 2), "C": ("x", 3)}


def test_moved_match_does_not_come_back(spark):
    """A match moves to another league; a later batch that touches only the old league leaves it there."""
    scratch = tempfile.mkdtemp(prefix="moved-")
    run = lambda: {(r["league"], r["team"]): r["played"] for r in snapshots.live_league_tables(
        spark, f"{scratch}/in", f"{scratch}/m", f"{scratch}/t", f"{scratch}/c").collect()}
    for rows in ([("A", "old", 1, 1), ("B", "old", 1, 1)], [("A", "new", 1, 2)], [("B", "old", 2, 3)]):
        _crawl(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = run()
    assert found == {("old", "B"): 1, ("old", "Z"): 1, ("new", "A"): 1, ("new", "Z"): 1}
