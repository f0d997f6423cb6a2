"""Incremental ingestion with Structured Streaming.

Crawled rows arrive as files.  Each micro-batch (``foreachBatch``) keeps the newest row per key and
adds those rows as a new segment, partitioned like the table.  Nothing stored is ever replaced or
removed, and readers take the newest row of every key over all segments.  So a stop at any point
loses nothing, a batch that is replayed changes nothing, rows may arrive in any order, and a match
whose league or season is corrected leaves no second row behind.  After every run, segments that have
piled up are folded into one without the rows that newer ones outdate.  The stream's checkpoint makes
a restart go on with the files that are not done yet.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.operators.standings import league_table
from matchflow.schemas import MATCH_KEY, MATCH_RECORDS, PREDICTION_KEY, PREDICTION_WRITES
from matchflow.sources.dedup import latest_per_key
from matchflow.sources.matches import MATCHES_SQL, has_match_key, store_partitioned
from matchflow.sources.predictions import PREDICTIONS_SQL
from matchflow.sources.segments import Segments

# Segments of one level that are folded into one of the next.
FOLDED_TOGETHER = 8


class LatestTable:
    """A partitioned Parquet table of which readers see, per key, the row with the greatest order value."""

    def __init__(self, path: str, schema: T.StructType, key: list[str], order: list[str],
                 partition_cols: list[str]):
        self.segments = Segments(path, schema)
        self.columns, self.key, self.order = schema.fieldNames(), key, order
        self.partition_cols = partition_cols

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """The newest row of every key; ``where`` restricts the rows read and may use key columns only."""
        return latest_per_key(self.segments.read(spark, where=where), self.key, self.order)

    def _write(self, rows: DataFrame, path: str) -> None:
        fresh = latest_per_key(rows.select(*self.columns), self.key, self.order)
        store_partitioned(fresh, path, self.partition_cols, 4, self.key, mode="append")

    def add(self, batch: DataFrame) -> None:
        """Store the newest row per key of one batch."""
        self._write(batch, self.segments.new())

    def compact(self, spark: SparkSession, together: int = FOLDED_TOGETHER) -> list[str]:
        """Fold segments that have piled up; rows that newer ones in them outdate are left out."""
        return self.segments.fold(spark, self._write, together)

    def touched(self, batch: DataFrame, where: Column | None = None) -> DataFrame:
        """Partitions that hold a row, newest or not, of any key in ``batch`` (after it was added)."""
        keys = batch.select(*self.key).distinct()
        same = reduce(Column.__and__, [F.col(f"w.{k}").eqNullSafe(F.col(f"k.{k}")) for k in self.key])
        return (self.segments.read(batch.sparkSession, where=where).alias("w").join(keys.alias("k"), same, "left_semi")
                .select(*self.partition_cols).distinct())


def matches_table(path: str) -> LatestTable:
    return LatestTable(path, MATCH_RECORDS, MATCH_KEY, ["crawled_at"], ["league", "season"])


def predictions_table(path: str) -> LatestTable:
    return LatestTable(path, PREDICTION_WRITES, PREDICTION_KEY, ["prediction_timestamp"],
                       ["season", "prediction_model"])


def stream_path(base: str, name: str) -> str:
    """An input table for a stream, whether it is one Parquet file or a folder of them.

    Streams accept a single file only if a pattern finds it, so the last letter is one.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def run_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
               on_batch: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
               pattern: str | None = None) -> None:
    """Process every file that has arrived in ``source`` (a folder or a pattern), then stop.

    ``pattern`` restricts the file names read (a glob).  ``trigger(availableNow
    =True)`` turns the stream into a restartable incremental batch job: the
    checkpoint records which files are done.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def refresh_matches(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Ingest match crawls: each match keeps its newest crawl; untouched league-seasons stay."""
    table = matches_table(table_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.where(has_match_key(batch)))

    run_stream(spark, source, MATCH_RECORDS, checkpoint, on_batch, max_files_per_trigger, pattern)
    table.compact(spark)
    return table.read(spark)


def upsert_predictions_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              pattern: str | None = None) -> DataFrame:
    """Apply prediction writes as they arrive; the latest write per match and model wins."""
    table = predictions_table(table_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.where(has_match_key(batch)))

    run_stream(spark, source, PREDICTION_WRITES, checkpoint, on_batch, max_files_per_trigger,
               pattern)
    table.compact(spark)
    return table.read(spark)


LEAGUE_TABLE_SCHEMA = T.StructType([
    T.StructField("league", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("team", T.StringType())] + [
    T.StructField(c, T.IntegerType()) for c in
    ("position", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points")])


def live_league_tables(spark: SparkSession, source: str, matches_path: str, tables_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Keep league tables current as crawls arrive.

    Each batch first updates the latest-crawl match table (so a re-crawl
    replaces a result instead of adding to it), then computes the tables
    of exactly the league-seasons it touched from the stored matches of those seasons.  They are added
    with the time of the update; readers take the newest one of each league-season.  A league-season
    that lost its last match to a correction gets an update with no team, which hides its old table.
    """
    matches = matches_table(matches_path)
    season = ["league", "season"]
    schema = T.StructType([*LEAGUE_TABLE_SCHEMA.fields, T.StructField("updated", T.LongType())])
    tables = Segments(tables_path, schema)

    def newest(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy(*season).agg(F.max("updated").alias("updated")), [*season, "updated"])

    def store(rows: DataFrame, path: str) -> None:
        store_partitioned(newest(rows), path, season, 1, ["league"], mode="append")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(has_match_key(batch))
        matches.add(valid)
        # The season is part of a match's key, so matches of other seasons can't change these tables. A few names.
        seasons = [r["season"] for r in valid.select("season").distinct().collect()]
        same = F.col("season").isin([s for s in seasons if s is not None])
        same = same | F.col("season").isNull() if None in seasons else same
        touched = matches.touched(valid, same).checkpoint()
        fresh = league_table(matches.read(spark, same).join(touched, season, "left_semi"))
        store(touched.join(fresh, season, "left").select(
            *LEAGUE_TABLE_SCHEMA.fieldNames(), F.lit(time.time_ns()).alias("updated")), tables.new())

    run_stream(spark, source, MATCH_RECORDS, checkpoint, on_batch, max_files_per_trigger, pattern)
    matches.compact(spark)
    tables.fold(spark, store, FOLDED_TOGETHER)
    return newest(tables.read(spark)).where(F.col("team").isNotNull()).select(*LEAGUE_TABLE_SCHEMA.fieldNames())


# --- DuckDB references: the final tables equal the batch loaders' output ----

REFRESH_MATCH_SNAPSHOTS_SQL = f"""
SELECT match_date, home_team, away_team, season, league, home_score, away_score, round, crawled_at
FROM ({MATCHES_SQL})
"""

STREAM_PREDICTION_UPSERT_SQL = f"""
SELECT match_date, home_team, away_team, prediction_model, home_win_prob, draw_prob, away_win_prob,
       season, prediction_timestamp
FROM ({PREDICTIONS_SQL})
"""
