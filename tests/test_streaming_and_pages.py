"""Incremental ingestion survives restarts; extracted pages agree with the crawled rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import rows_of_spark
from matchflow.schemas import MATCH_RECORDS, PREDICTION_WRITES
from matchflow.sources.matches import load_matches
from matchflow.sources.predictions import current_predictions
from matchflow.sources.tables import read_table
from matchflow.streaming import snapshots


def _rows(df):
    return rows_of_spark(df)


def _write_parts(df, folder: str, parts: int, seed: int) -> list[str]:
    """Split rows at random into ``parts`` Parquet files, in shuffled arrival order."""
    pieces = df.randomSplit([1.0] * parts, seed)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{i}")
        piece.write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], inbox: str, tag: str) -> None:
    """Drop the Parquet files of the written parts into the (flat) folder a stream reads."""
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(inbox, f"{tag}{i}-{name}"))


def test_match_refresh_restart(spark, base):
    """Files arrive over two runs of the job; the result equals the batch loader's."""
    raw = read_table(spark, base, "match_records")
    scratch = tempfile.mkdtemp(prefix="refresh-")
    staged = _write_parts(raw, os.path.join(scratch, "staged"), 3, seed=5)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    args = dict(table_path=os.path.join(scratch, "table"), checkpoint=os.path.join(scratch, "ck"),
                max_files_per_trigger=1)
    # The newest crawls arrive first: older crawls arriving later must not win.
    for i, path in enumerate(reversed(staged)):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(inbox, f"{i}-{name}"))
        if i == 1:
            snapshots.refresh_matches(spark, inbox, **args, pattern="*.parquet")
    got = snapshots.refresh_matches(spark, inbox, **args, pattern="*.parquet")
    assert _rows(got) == _rows(load_matches(raw))


def test_prediction_stream_equals_batch(spark, base):
    writes = read_table(spark, base, "prediction_writes")
    scratch = tempfile.mkdtemp(prefix="predstream-")
    inbox = os.path.join(scratch, "inbox")
    _arrive(_write_parts(writes, os.path.join(scratch, "staged"), 2, seed=9), inbox, "p")
    got = snapshots.upsert_predictions_stream(
        spark, inbox, os.path.join(scratch, "table"), os.path.join(scratch, "ck"),
        max_files_per_trigger=1, pattern="*.parquet")
    want = current_predictions(writes).select(*PREDICTION_WRITES.fieldNames())
    assert _rows(got) == _rows(want)


def test_live_tables_count_each_match_once(spark, base):
    from matchflow.operators.standings import league_table
    raw = read_table(spark, base, "match_records")
    scratch = tempfile.mkdtemp(prefix="live-")
    inbox = os.path.join(scratch, "inbox")
    _arrive(_write_parts(raw, os.path.join(scratch, "staged"), 2, seed=3), inbox, "m")
    got = snapshots.live_league_tables(
        spark, inbox, os.path.join(scratch, "m"), os.path.join(scratch, "t"),
        os.path.join(scratch, "ck"), max_files_per_trigger=1,
        pattern="*.parquet")
    assert _rows(got) == _rows(league_table(load_matches(raw)).select(*got.columns))


def _match(league: str, season: str, goals: int, day: int):
    return {"match_date": dt.date(2020, 1, 1), "home_team": "A", "away_team": "B", "home_score": goals,
            "away_score": 0, "league": league, "season": season, "crawled_at": dt.datetime(2020, 1, day)}


def _crawl(spark, inbox, *rows):
    names = MATCH_RECORDS.fieldNames()
    data = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], MATCH_RECORDS)
    data.coalesce(1).write.mode("append").parquet(inbox)


def test_corrected_league_leaves_one_row_and_no_old_table(spark):
    scratch = tempfile.mkdtemp(prefix="moved-")
    inbox = os.path.join(scratch, "inbox")
    run = lambda: snapshots.live_league_tables(
        spark, inbox, os.path.join(scratch, "m"), os.path.join(scratch, "t"), os.path.join(scratch, "ck"))
    _crawl(spark, inbox, _match("wrong", "2019-2020", 1, 1))
    assert {r["league"] for r in run().collect()} == {"wrong"}
    _crawl(spark, inbox, _match("right", "2019-2020", 2, 2))
    assert {(r["league"], r["team"], r["points"]) for r in run().collect()} == {("right", "A", 3), ("right", "B", 0)}
    stored = snapshots.matches_table(os.path.join(scratch, "m")).read(spark).collect()
    assert [(r["league"], r["home_score"]) for r in stored] == [("right", 2)]


def test_stop_after_the_write_loses_and_repeats_nothing(spark, monkeypatch):
    """The first run stores its batch but stops before the stream notes it as done."""
    scratch = tempfile.mkdtemp(prefix="stopped-")
    inbox = os.path.join(scratch, "inbox")
    run = lambda: snapshots.refresh_matches(
        spark, inbox, os.path.join(scratch, "m"), os.path.join(scratch, "ck"))
    _crawl(spark, inbox, _match("x", "2018-2019", 1, 1))
    run()
    _crawl(spark, inbox, _match("x", "2019-2020", 2, 2))
    add = snapshots.LatestTable.add

    def stop_after(self, batch):
        add(self, batch)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(snapshots.LatestTable, "add", stop_after)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert sorted((r["season"], r["home_score"]) for r in run().collect()) == [("2018-2019", 1), ("2019-2020", 2)]
