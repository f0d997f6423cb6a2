"""Explicit schemas and column lists of the stored and crawled tables."""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_KEY = ["match_date", "home_team", "away_team", "season"]
PREDICTION_KEY = ["match_date", "home_team", "away_team", "prediction_model"]

# The nine per-side match statistics, in the crawler's column order.
STAT_NAMES = ["possession", "shots", "shots_on_target", "pass_completion", "saves",
              "red_cards", "yellow_cards", "fouls", "corners"]
STAT_COLUMNS = [f"{side}_{name}" for name in STAT_NAMES for side in ("home", "away")]
# Counts that cannot be negative; possession, pass completion and fouls keep their sign.
COUNT_STATS = ["shots", "shots_on_target", "saves", "corners", "red_cards", "yellow_cards"]
# Columns profiled as numeric match columns: both scores and the 18 stats.
NUMERIC_MATCH_COLUMNS = ["home_score", "away_score"] + STAT_COLUMNS


def _fields(spec: str) -> list[T.StructField]:
    names = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
             "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
             "boolean": T.BooleanType()}
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(T.StructField(name, names[typ], True))
    return out


MATCH_RECORDS = T.StructType(_fields(
    "match_date date, home_team string, away_team string, home_score int, away_score int, "
    "league string, season string, source string, match_report_url string, round int, "
    "venue string, home_lineup string, away_lineup string, home_missing string, "
    "away_missing string, " + ", ".join(f"{c} int" for c in STAT_COLUMNS) +
    ", crawled_at timestamp"))
MATCH_COLUMNS = MATCH_RECORDS.fieldNames()

SQUAD_PLAYERS = T.StructType(_fields(
    "team string, league string, season int, jersey_number string, player_name string, "
    "position string, dob_age string, age int, nationality string, market_value string, "
    "status string, on_loan_text string, loan_from string, is_captain_text string, "
    "crawled_at timestamp"))

PREDICTION_WRITES = T.StructType(_fields(
    "match_date date, round int, home_team string, away_team string, home_win_prob double, "
    "draw_prob double, away_win_prob double, league string, season string, venue string, "
    "prediction_model string, prediction_timestamp timestamp"))

WEB_PAGES = T.StructType(_fields(
    "page_id bigint, url string, fetched_at timestamp, status_code int, league string, "
    "season string, html string"))

LEAGUE_CATALOG = T.StructType(_fields(
    "league string, display_name string, country string, tier int, site_id int, "
    "slug string, first_season int, active boolean"))

TABLES = {
    "match_records": MATCH_RECORDS,
    "squad_players": SQUAD_PLAYERS,
    "prediction_writes": PREDICTION_WRITES,
    "web_pages": WEB_PAGES,
    "league_catalog": LEAGUE_CATALOG,
}
