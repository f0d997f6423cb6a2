"""Crawler CSV files -> the typed match table.

Headers are trimmed, lower-cased and spaces turned into underscores, known
header misspellings are renamed, every expected column is parsed into its
type (unparseable text becomes NULL), missing columns are added as NULL,
extra columns dropped, and the first row of each match (in file order) is
kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.schemas import MATCH_KEY, MATCH_RECORDS
from matchflow.sources.dedup import latest_per_key

# Header renames after normalisation: the crawler's date column and known
# misspellings of away-side columns in crawled files.
HEADER_RENAMES = {
    "date": "match_date",
    "sway_shots": "away_shots",
    "sway_shots_on_target": "away_shots_on_target",
    "sway_rea_cards": "away_red_cards",
    "sway_yellow_cards": "away_yellow_cards",
    "sway_fouls": "away_fouls",
    "away_line_up": "away_lineup",
    "away_missin": "away_missing",
}

CSV_FIELDS = [f for f in MATCH_RECORDS.fields if f.name != "crawled_at"]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case, spaces to underscores, then apply the header renames."""
    names = []
    for c in df.columns:
        n = re.sub(" ", "_", c.strip().lower())
        names.append(HEADER_RENAMES.get(n, n))
    return df.toDF(*names)


def _parse(col: F.Column, typ: T.DataType) -> F.Column:
    t = F.trim(col)
    if isinstance(typ, T.IntegerType):
        # Whole numbers, also written as '3.0'; anything else, too large numbers
        # included, is NULL.
        ok = t.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$")
        return F.when(ok, F.floor(t.try_cast("double"))).try_cast("int")
    if isinstance(typ, T.DateType):
        return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"),
                          F.try_to_date(t, "yyyy-MM-dd HH:mm:ss"))
    if isinstance(typ, T.TimestampType):
        return F.try_to_timestamp(t)
    return col.cast(typ)


def conform_schema(df: DataFrame, fields: list[T.StructField] = CSV_FIELDS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns in a fixed order; absent ones NULL, extras dropped (except ``keep``)."""
    present = set(df.columns)
    cols = [(_parse(F.col(f.name), f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]
    return df.select(*cols, *keep)


def first_per_match(df: DataFrame, order: str = "_row") -> DataFrame:
    """Keep the first row (smallest ``order``) of each match key; rows without a key are dropped."""
    valid = df.where(F.col("match_date").isNotNull() & F.col("home_team").isNotNull()
                     & F.col("away_team").isNotNull())
    return latest_per_key(valid.withColumn("_neg", -F.col(order)), MATCH_KEY, ["_neg"]) \
        .drop("_neg", order)


def read_match_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """All columns of header CSV files as text, with a file-order row number."""
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.withColumn("_row", F.monotonically_increasing_id())


def load_match_csv(spark: SparkSession, path: str) -> DataFrame:
    """Crawler CSV files -> typed matches, first row of each match kept."""
    rows = conform_schema(normalize_columns(read_match_csv_files(spark, path)), keep=("_row",))
    return first_per_match(rows)
