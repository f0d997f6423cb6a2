"""Lineups, player names and squad market values attached to matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.columns import comma_names, league_key, lineup_names, season_start_year
from matchflow.functions.names import clean_name
from matchflow.operators.standings import LEAGUE_TABLE_SQL
from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import MATCHES_SQL
from matchflow.sources.squads import SQUADS_SQL


def lineup_players(matches: DataFrame) -> DataFrame:
    """One row per starter: side 'home'/'away', slot 1.. in lineup order, name as written."""
    sides = F.array(
        F.struct(F.lit("home").alias("side"), lineup_names("home_lineup").alias("names")),
        F.struct(F.lit("away").alias("side"), lineup_names("away_lineup").alias("names")))
    per_side = matches.select(*MATCH_KEY, F.inline(sides))
    return per_side.select(*MATCH_KEY, "side", F.posexplode("names").alias("pos", "player_name")
                           ).select(*MATCH_KEY, "side", (F.col("pos") + 1).cast("int").alias("slot"),
                                    "player_name")


def clean_player_names(squad_players: DataFrame, matches: DataFrame) -> DataFrame:
    """Every distinct player name of squads, lineups and benches with its cleaned form.

    Names are made distinct before the (Python) cleaning step, so each
    name is cleaned once however often it appears.
    """
    from_squads = squad_players.select("player_name").where(F.col("player_name").isNotNull())
    from_lineups = lineup_players(matches).select("player_name")
    from_benches = matches.select(F.explode(F.concat(
        F.coalesce(comma_names("home_missing"), F.array()),
        F.coalesce(comma_names("away_missing"), F.array()))).alias("player_name"))
    names = from_squads.unionByName(from_lineups).unionByName(from_benches).distinct()
    return names.select("player_name", clean_name("player_name").alias("clean_name"))


def player_value_lookup(squads_with_crawl: DataFrame) -> DataFrame:
    """One market value per (cleaned name, season start year), for lineup lookups.

    Namesakes share a row (the team is not part of the key): the value of
    the most recently crawled row wins, then the greater value (NULL
    lowest), then the smaller team name.  The choice is a ``min`` over a
    struct ordered that way, so rows of a very common name are combined
    map-side instead of being sorted in one task.
    """
    named = (squads_with_crawl.select("team", "season", "market_value_eur", "crawled_at",
                                      clean_name("player_name").alias("clean_name"))
             .where(F.col("clean_name") != ""))
    newest_first = -F.unix_micros("crawled_at")
    larger_first = F.coalesce(-F.col("market_value_eur"), F.lit(float("inf")))
    pick = F.min(F.struct(newest_first.alias("t"), larger_first.alias("v"), F.col("team"),
                          F.col("market_value_eur")))
    return (named.groupBy("clean_name", "season").agg(pick.alias("w"))
            .select("clean_name", F.col("season").cast("int"), F.col("w.market_value_eur")))


def squad_value_features(matches: DataFrame, lookup: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Sum of the starters' looked-up market values per match and side (0 if unknown).

    With ``links`` (season, team, player, market_value_eur) a starter whom ``lookup`` doesn't know has the value
    of the player of the same team's squad that the name is linked to.
    """
    starters = lineup_players(matches).select(
        *MATCH_KEY, "side", clean_name("player_name").alias("clean_name"),
        season_start_year("season").alias("year"))
    valued = starters.join(lookup.withColumnRenamed("season", "year").withColumn("known", F.lit(True)),
                           ["clean_name", "year"], "left")
    if links is not None:
        spelled = links.where("market_value_eur IS NOT NULL").select(
            "season", "team", F.col("player").alias("clean_name"), F.col("market_value_eur").alias("linked"))
        team = F.when(F.col("side") == "home", F.col("home_team")).otherwise(F.col("away_team"))
        valued = (valued.withColumn("team", team).join(spelled, ["season", "team", "clean_name"], "left")
                  .withColumn("market_value_eur", F.when(F.col("known"), F.col("market_value_eur")).otherwise(F.col("linked"))))
    v = F.coalesce(F.col("market_value_eur"), F.lit(0.0))
    sums = valued.groupBy(*MATCH_KEY).agg(
        F.sum(F.when(F.col("side") == "home", v).otherwise(0.0)).alias("hv"),
        F.sum(F.when(F.col("side") == "away", v).otherwise(0.0)).alias("av"))
    return (matches.select(*MATCH_KEY).join(sums, MATCH_KEY, "left")
            .select(*MATCH_KEY, F.coalesce("hv", F.lit(0.0)).alias("home_squad_value"),
                    F.coalesce("av", F.lit(0.0)).alias("away_squad_value")))


def squad_value_returns(table: DataFrame, squads: DataFrame) -> DataFrame:
    """Each club's place by squad value next to its place in the league ``table``.

    ``places_gained`` is positive for clubs that finish better than their squad's value suggests.
    """
    values = squads.groupBy("team", league_key("league").alias("league"), F.col("season").cast("string").alias("year")).agg(
        F.sum("market_value_eur").alias("squad_value_eur"))
    valued = table.withColumn("year", F.substring("season", 1, 4)).join(values, ["team", "league", "year"], "left")
    order = Window.partitionBy("league", "season").orderBy(F.desc_nulls_last("squad_value_eur"), "team")
    return (valued.withColumn("value_rank", F.row_number().over(order))
            .select("league", "season", "team", "squad_value_eur", "value_rank", "position", "points",
                    (F.col("value_rank") - F.col("position")).alias("places_gained")))


# --- DuckDB references -----------------------------------------------------

CLEAN_SQL = "lower(trim(regexp_replace(strip_accents({x}), '[^A-Za-z\\s]', '', 'g')))"

STARTERS_SQL = f"""
m AS ({MATCHES_SQL}),
sl AS (
  SELECT match_date, home_team, away_team, season, 'home' AS side,
         list_filter(list_transform(string_split(regexp_replace(home_lineup, '^[^:]*:', ''), ','),
                                    lambda x: trim(x)), lambda x: x <> '') AS l
  FROM m WHERE home_lineup IS NOT NULL
  UNION ALL
  SELECT match_date, home_team, away_team, season, 'away',
         list_filter(list_transform(string_split(regexp_replace(away_lineup, '^[^:]*:', ''), ','),
                                    lambda x: trim(x)), lambda x: x <> '')
  FROM m WHERE away_lineup IS NOT NULL),
lp AS (
  SELECT match_date, home_team, away_team, season, side,
         generate_subscripts(l, 1)::INT AS slot, unnest(l) AS player_name FROM sl)
"""

LINEUP_PLAYERS_SQL = f"WITH {STARTERS_SQL} SELECT * FROM lp"

CLEAN_PLAYER_NAMES_SQL = f"""
WITH {STARTERS_SQL},
bench AS (
  SELECT unnest(list_filter(list_transform(string_split(home_missing, ','), lambda x: trim(x)), lambda x: x <> '')) AS player_name
  FROM m WHERE home_missing IS NOT NULL
  UNION ALL
  SELECT unnest(list_filter(list_transform(string_split(away_missing, ','), lambda x: trim(x)), lambda x: x <> ''))
  FROM m WHERE away_missing IS NOT NULL),
n AS (
  SELECT player_name FROM squad_players WHERE player_name IS NOT NULL
  UNION SELECT player_name FROM lp UNION SELECT player_name FROM bench)
SELECT player_name, {CLEAN_SQL.format(x='player_name')} AS clean_name FROM n
"""

PLAYER_VALUE_LOOKUP_SQL = f"""
WITH sq AS ({SQUADS_SQL}),
c AS (SELECT *, {CLEAN_SQL.format(x='player_name')} AS clean_name FROM sq),
r AS (SELECT *, row_number() OVER (PARTITION BY clean_name, season
                                   ORDER BY crawled_at DESC, market_value_eur DESC NULLS LAST, team) AS k
      FROM c WHERE clean_name <> '')
SELECT clean_name, season::INT AS season, market_value_eur FROM r WHERE k = 1
"""

SQUAD_VALUE_FEATURES_SQL = f"""
WITH {STARTERS_SQL},
sq AS ({SQUADS_SQL}),
c AS (SELECT *, {CLEAN_SQL.format(x='player_name')} AS clean_name FROM sq),
r AS (SELECT *, row_number() OVER (PARTITION BY clean_name, season
                                   ORDER BY crawled_at DESC, market_value_eur DESC NULLS LAST, team) AS k
      FROM c WHERE clean_name <> ''),
lk AS (SELECT clean_name, season, market_value_eur FROM r WHERE k = 1),
v AS (
  SELECT lp.match_date, lp.home_team, lp.away_team, lp.season, lp.side,
         coalesce(lk.market_value_eur, 0) AS val
  FROM lp LEFT JOIN lk ON lk.clean_name = {CLEAN_SQL.format(x='lp.player_name')}
                      AND lk.season = substr(lp.season, 1, 4)::INT)
SELECT m.match_date, m.home_team, m.away_team, m.season,
       coalesce((SELECT sum(val) FROM v WHERE v.match_date = m.match_date AND v.home_team = m.home_team
                   AND v.away_team = m.away_team AND v.season = m.season AND side = 'home'), 0)::DOUBLE
         AS home_squad_value,
       coalesce((SELECT sum(val) FROM v WHERE v.match_date = m.match_date AND v.home_team = m.home_team
                   AND v.away_team = m.away_team AND v.season = m.season AND side = 'away'), 0)::DOUBLE
         AS away_squad_value
FROM m
"""

SQUAD_VALUE_RETURNS_SQL = f"""
WITH t AS ({LEAGUE_TABLE_SQL}),
v AS (SELECT team, replace(lower(league), ' ', '') AS league, season::VARCHAR AS year, sum(market_value_eur) AS squad_value_eur
      FROM ({SQUADS_SQL}) GROUP BY ALL),
r AS (SELECT t.*, squad_value_eur, row_number() OVER (PARTITION BY t.league, t.season ORDER BY squad_value_eur DESC NULLS LAST, t.team)::INT AS value_rank
      FROM t LEFT JOIN v ON v.team = t.team AND v.league = t.league AND v.year = substr(t.season, 1, 4))
SELECT league, season, team, squad_value_eur, value_rank, position, points, value_rank - position AS places_gained FROM r
"""
