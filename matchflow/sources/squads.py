"""Squads table: one row per player, team and season with typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.columns import boolean_text, market_value_eur
from matchflow.sources.dedup import latest_per_key
from matchflow.sources.match_csv import normalize_columns

SQUAD_COLUMNS = ["team", "league", "season", "jersey_number", "player_name", "position",
                 "dob_age", "age", "nationality", "market_value_text", "market_value_eur",
                 "on_loan", "loan_from", "is_captain"]

# White space of any kind at either end, no-break spaces included.
EDGE_SPACE = r"^[\s\x0b\x1c-\x1f\p{Z}]+|[\s\x0b\x1c-\x1f\p{Z}]+$"

# DuckDB reference of the squads table.
SQUADS_SQL = r"""
SELECT team, league, season, jersey_number, player_name, position, dob_age, age, nationality,
       market_value AS market_value_text,
       CASE WHEN regexp_matches(replace(market_value, '€', ''), '^\s*([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*[mM]\s*$')
              THEN regexp_extract(replace(market_value, '€', ''), '([0-9]*\.?[0-9]+)', 1)::DOUBLE * 1000000
            WHEN regexp_matches(replace(market_value, '€', ''), '^\s*([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*[kK]\s*$')
              THEN regexp_extract(replace(market_value, '€', ''), '([0-9]*\.?[0-9]+)', 1)::DOUBLE * 1000
            WHEN regexp_matches(replace(market_value, '€', ''), '^\s*([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
              THEN regexp_extract(replace(market_value, '€', ''), '([0-9]*\.?[0-9]+)', 1)::DOUBLE
       END AS market_value_eur,
       CASE WHEN lower(trim(on_loan_text)) = 'true' THEN true
            WHEN lower(trim(on_loan_text)) IN ('false', '') THEN false END AS on_loan,
       loan_from,
       CASE WHEN lower(trim(is_captain_text)) = 'true' THEN true
            WHEN lower(trim(is_captain_text)) IN ('false', '') THEN false END AS is_captain,
       crawled_at
FROM (
  SELECT * EXCLUDE (player_name, rn_), regexp_replace(player_name, '^[\s\v\x1c-\x1f\p{Z}]+|[\s\v\x1c-\x1f\p{Z}]+$', '', 'g') AS player_name FROM (
    SELECT *, row_number() OVER (PARTITION BY team, season, regexp_replace(player_name, '^[\s\v\x1c-\x1f\p{Z}]+|[\s\v\x1c-\x1f\p{Z}]+$', '', 'g')
                                 ORDER BY crawled_at DESC) AS rn_
    FROM squad_players WHERE regexp_replace(player_name, '^[\s\v\x1c-\x1f\p{Z}]+|[\s\v\x1c-\x1f\p{Z}]+$', '', 'g') <> '')
  WHERE rn_ = 1)
"""


def load_squads(squad_players: DataFrame, keep_crawled_at: bool = False) -> DataFrame:
    """Crawled squad rows -> typed squads keyed by (team, season, player_name).

    Names are trimmed (rows left empty are dropped), the newest crawl of each
    player wins, the euro text is parsed and the flag texts become booleans.
    """
    trimmed = (squad_players.withColumn("player_name", F.regexp_replace("player_name", EDGE_SPACE, ""))
               .where(F.col("player_name") != ""))
    latest = latest_per_key(trimmed, ["team", "season", "player_name"], ["crawled_at"])
    return typed_squads(latest, ["crawled_at"] if keep_crawled_at else [])


def typed_squads(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Euro texts as numbers and flag texts as booleans."""
    return rows.select(
        "team", "league", "season", "jersey_number", "player_name", "position", "dob_age",
        "age", "nationality", F.col("market_value").alias("market_value_text"),
        market_value_eur("market_value").alias("market_value_eur"),
        boolean_text("on_loan_text").alias("on_loan"), "loan_from",
        boolean_text("is_captain_text").alias("is_captain"), *keep)


def read_squad_csv(spark: SparkSession, path: str) -> DataFrame:
    """The crawler's squad CSV files as crawled squad rows, with ``place``, the order of the rows through all files.

    Headers may be written in capitals and with spaces. Fields may hold commas, doubled quotes and line breaks, so a file is read by one task,
    from start to end; many files are read side by side. An empty field is empty text.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    # Within a file the numbers of the rows grow from start to end, whichever task reads it.
    raw = raw.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    *names, file, row = normalize_columns(raw).columns
    text = raw.toDF(*names, file, row)
    whole = lambda name: F.when(F.trim(name).rlike(r"^[+-]?[0-9]+$"), F.trim(name)).try_cast("int").alias(name)
    return text.select(*[whole(n) if n in ("season", "age") else F.coalesce(n, F.lit("")).alias(n) for n in names], F.struct(file, row).alias("place"))


def load_squad_csv(spark: SparkSession, path: str) -> DataFrame:
    """Squad CSV files -> typed squads; of rows for one player, team and season the first in the files is kept."""
    rows = read_squad_csv(spark, path).withColumn("player_name", F.regexp_replace("player_name", EDGE_SPACE, "")).where("player_name <> ''")
    fields = [c for c in rows.columns if c != "place"]
    first = rows.groupBy("team", "season", "player_name").agg(F.min_by(F.struct(*fields), "place").alias("row")).select("row.*")
    return typed_squads(first)


# The stored squads table as returned by :func:`load_squads`.
LOAD_SQUADS_SQL = f"SELECT * EXCLUDE (crawled_at) FROM ({SQUADS_SQL})"
