"""Typed match table: valid rows of the crawl, newest crawl of each match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.schemas import MATCH_COLUMNS, MATCH_KEY
from matchflow.sources.dedup import latest_per_key

# DuckDB reference for the match table, used as the first step of many
# reference queries: drop rows without date or teams, keep the newest crawl.
MATCHES_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team, season
                               ORDER BY crawled_at DESC) AS rn_
  FROM match_records
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL)
WHERE rn_ = 1
"""


def has_match_key(df: DataFrame) -> F.Column:
    return (F.col("match_date").isNotNull() & F.col("home_team").isNotNull()
            & F.col("away_team").isNotNull())


def load_matches(match_records: DataFrame) -> DataFrame:
    """Crawled rows -> one row per (match_date, home_team, away_team, season).

    Rows without a date or a team are dropped (see :func:`rejected_matches`);
    for each match the row with the greatest ``crawled_at`` wins.  Nothing
    else is cleaned: NULL scores, spikes and negative stats pass through.
    ``match_records`` may carry a subset of the columns (key and
    ``crawled_at`` required): rows tied on key and crawl time are identical,
    so pruning columns first does not change which values win.
    """
    valid = match_records.where(has_match_key(match_records))
    cols = [c for c in MATCH_COLUMNS if c in valid.columns]
    return latest_per_key(valid, MATCH_KEY, ["crawled_at"]).select(*cols)


def rejected_matches(match_records: DataFrame) -> DataFrame:
    """The quarantined rows: those lacking a date or a team."""
    return match_records.where(~has_match_key(match_records))


def played(df: DataFrame | None = None) -> F.Column:
    """A match is played when both scores are known."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def store_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      files_per_partition: int = 4, bucket_cols: list[str] | None = None,
                      mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    Rows are spread over ``files_per_partition`` hash buckets inside each
    partition, so one oversized league-season is written by several tasks
    while a small one yields a bounded number of files.  Dynamic overwrite
    replaces only the partitions present in ``df``; rerunning on the same
    input writes the same table.  Mode ``append`` adds files and replaces none; into a
    new folder it also leaves the mark of a complete write, which dynamic overwrite doesn't.
    """
    bucket_cols = bucket_cols or [c for c in df.columns if c not in partition_cols][:4]
    bucket = F.pmod(F.xxhash64(*bucket_cols), F.lit(files_per_partition))
    (df.repartition(*[F.col(c) for c in partition_cols], bucket)
       .sortWithinPartitions(*partition_cols)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def store_matches(matches: DataFrame, path: str, files_per_partition: int = 4) -> None:
    """Persist the match table partitioned by league and season."""
    store_partitioned(matches, path, ["league", "season"], files_per_partition, MATCH_KEY)
