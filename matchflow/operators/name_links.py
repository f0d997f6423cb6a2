"""Link the players of lineups to squad lists that spell them differently.

Only names that share some letters are compared: a contained name shares its first three, and of names at most two edits apart one has an
unchanged third in the other. So no squad is compared with all names of its team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.columns import season_start_year
from matchflow.functions.names import clean_name
from matchflow.operators.squads import CLEAN_SQL, STARTERS_SQL, lineup_players
from matchflow.sources.squads import SQUADS_SQL

EDITS = 2
_METHODS = ["exact", "contained", "close", "close"]


def starters(matches: DataFrame) -> DataFrame:
    """How often each team starts each player, by cleaned name, in a season."""
    team = F.when(F.col("side") == "home", F.col("home_team")).otherwise(F.col("away_team"))
    return (lineup_players(matches).select("season", team.alias("team"), clean_name("player_name").alias("player")).where("player <> ''")
            .groupBy("season", "team", "player").agg(F.count(F.lit(1)).alias("appearances")))


def _parts(name: Column, first: Column, last: Column) -> Column:
    """All parts of the name that are from ``first`` to ``last`` letters long."""
    size = F.length(name)
    starts = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1))), lambda i: F.substring(name, i, n))
    return F.array_distinct(F.flatten(F.transform(F.sequence(first, F.greatest(first, last)), starts)))


def _thirds(name: Column) -> Column:
    """The name cut in ``EDITS`` + 1 pieces whose lengths differ by one at most; one of them survives ``EDITS`` edits."""
    size, pieces = F.length(name), EDITS + 1
    cut = lambda i: F.floor(size * i / pieces).cast("int")
    return F.array_distinct(F.array(*[F.substring(name, cut(i) + 1, cut(i + 1) - cut(i)) for i in range(pieces)]))


def link_players(matches: DataFrame, squads: DataFrame) -> DataFrame:
    """Per season, team and starter: the player of the team's squad that is meant, how that was found, and the market value.

    Of the methods 'exact', 'contained' (the squad's name contains the starter's) and 'close' (at most two letters added, left
    out or changed; only the fewest count) the first that finds anyone decides. If it finds several the link is 'ambiguous'.
    """
    wanted = starters(matches).withColumn("year", season_start_year("season")).checkpoint()
    known = (squads.select("team", F.col("season").cast("int").alias("year"), clean_name("player_name").alias("squad_name"), "market_value_eur").where("squad_name <> ''")
             .groupBy("team", "year", "squad_name").agg(F.max("market_value_eur").alias("market_value_eur")).checkpoint())
    asked, held = wanted.select("season", "team", "year", "player"), known.select("team", "year", "squad_name")
    place = ["team", "year", "letters"]
    # A squad list has many times its size once its names are cut in parts, which Spark doesn't foresee: without the hints it would
    # send all parts of all squads through the driver to every task.
    player, squad_name = F.col("player"), F.col("squad_name")

    def found(rank: Column, of_player: Column, of_squad: Column) -> DataFrame:
        pairs = asked.withColumn("letters", F.explode(of_player)).join(held.withColumn("letters", F.explode(of_squad)).hint("merge"), place)
        return pairs.select("season", "team", "player", "squad_name", rank.alias("rank")).where("rank >= 0")

    edits = F.levenshtein(player, squad_name, EDITS)
    third = lambda more: F.floor((F.length(player) + more) / (EDITS + 1)).cast("int")
    exact = found(F.lit(0), F.array(player), F.array(squad_name))
    contained = found(F.when(squad_name.contains(player), 1).otherwise(-1), F.array(F.substring(player, 1, 3)), _parts(squad_name, F.lit(1), F.lit(3)))
    close = found(F.when(edits > 0, edits + 1).otherwise(-1), _parts(player, F.greatest(third(-EDITS), F.lit(0)), third(EDITS) + 1), _thirds(squad_name))
    best = (exact.union(contained).union(close).distinct().groupBy("season", "team", "player", "rank")
            .agg(F.count(F.lit(1)).alias("many"), F.min("squad_name").alias("squad_name"))
            .groupBy("season", "team", "player").agg(F.min(F.struct("rank", "many", "squad_name")).alias("best")))
    method = F.when(F.col("best").isNull(), "none").when(F.col("best.many") > 1, "ambiguous").otherwise(F.array(*map(F.lit, _METHODS))[F.col("best.rank")])
    linked = wanted.join(best, ["season", "team", "player"], "left").select(
        "season", "team", "year", "player", "appearances", method.alias("method"), F.when(F.col("best.many") == 1, F.col("best.squad_name")).alias("squad_name"))
    return linked.join(known.hint("merge"), ["team", "year", "squad_name"], "left").select(
        "season", "team", "player", "appearances", "method", "squad_name", "market_value_eur")


# DuckDB reference: every starter is compared with the whole squad.
LINEUP_PLAYER_LINKS_SQL = f"""
WITH {STARTERS_SQL},
a AS (SELECT season, team, player, count(*) AS appearances FROM (
        SELECT season, CASE side WHEN 'home' THEN home_team ELSE away_team END AS team, {CLEAN_SQL.format(x='player_name')} AS player FROM lp)
      WHERE player <> '' GROUP BY season, team, player),
k AS (SELECT team, year, squad_name, max(market_value_eur) AS market_value_eur FROM (
        SELECT team, season::INT AS year, {CLEAN_SQL.format(x='player_name')} AS squad_name, market_value_eur FROM ({SQUADS_SQL}))
      WHERE squad_name <> '' GROUP BY team, year, squad_name),
p AS (SELECT a.*, k.squad_name, k.market_value_eur,
             CASE WHEN player = squad_name THEN 0 WHEN contains(squad_name, player) THEN 1
                  WHEN levenshtein(player, squad_name) <= 2 THEN 1 + levenshtein(player, squad_name) END AS rank
      FROM a LEFT JOIN k ON k.team = a.team AND k.year = substr(a.season, 1, 4)::INT),
b AS (SELECT *, min(rank) OVER (PARTITION BY season, team, player) AS best FROM p),
c AS (SELECT season, team, player, appearances, best, count(*) FILTER (rank = best) AS n, min(squad_name) FILTER (rank = best) AS squad_name,
             max(market_value_eur) FILTER (rank = best) AS v FROM b GROUP BY ALL)
SELECT season, team, player, appearances,
       CASE WHEN best IS NULL THEN 'none' WHEN n > 1 THEN 'ambiguous' WHEN best = 0 THEN 'exact' WHEN best = 1 THEN 'contained' ELSE 'close' END AS method,
       CASE WHEN n = 1 THEN squad_name END AS squad_name, CASE WHEN n = 1 THEN v END AS market_value_eur
FROM c
"""
