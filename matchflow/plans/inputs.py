"""Shared inputs of the jobs: the typed tables derived from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.schemas import MATCH_KEY, STAT_COLUMNS
from matchflow.sources.matches import load_matches
from matchflow.sources.predictions import current_predictions
from matchflow.sources.squads import load_squads
from matchflow.sources.tables import read_table


# Column sets of the match table that jobs need; reading fewer columns keeps
# the lineup texts out of scans and shuffles that do not use them.
RESULTS = ["league", "round", "home_score", "away_score"]
TEAM_STATS = ["home_possession", "away_possession", "home_shots_on_target",
              "away_shots_on_target", "home_corners", "away_corners"]
HISTORY = RESULTS + TEAM_STATS
STATS = RESULTS + STAT_COLUMNS
LINEUPS = ["home_lineup", "away_lineup", "home_missing", "away_missing"]


def matches(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The match table: newest valid crawl of every match (optionally only ``columns``)."""
    raw = read_table(spark, base, "match_records")
    if columns is not None:
        raw = raw.select(*dict.fromkeys([*MATCH_KEY, *columns, "crawled_at"]))
    return load_matches(raw)


def squads(spark: SparkSession, base: str) -> DataFrame:
    return load_squads(read_table(spark, base, "squad_players"))


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """The current predictions: last write per match and model."""
    return current_predictions(read_table(spark, base, "prediction_writes"))


def web_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_pages")


def league_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "league_catalog")
