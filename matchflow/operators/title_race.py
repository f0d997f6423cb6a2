"""When each team dropped out of reach of the title, and when the champion was certain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.team_rows import team_match_rows
from matchflow.sources.matches import MATCHES_SQL

_SEASON = ["league", "season"]


def title_race(matches: DataFrame) -> DataFrame:
    """Per league, season and team ``out_on`` and ``champion_on``, the first dates after which that is sure, or NULL.

    A team is out once it can't reach another team's points by winning all its other matches; equal points never put a team out.
    Every team is looked at on every match date of its season, so the table in between is bounded by the schedule.
    """
    per_day = team_match_rows(matches, stats=[]).groupBy(*_SEASON, "team", "match_date").agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("won"), F.count("points").alias("played"), F.count(F.lit(1)).alias("listed"))
    teams = per_day.groupBy(*_SEASON, "team").agg(F.sum("listed").alias("matches"), F.map_from_entries(
        F.collect_list(F.struct("match_date", F.struct("won", "played").alias("day")))).alias("days"))
    dates = per_day.groupBy(*[F.col(c).alias(f"_{c}") for c in _SEASON]).agg(F.collect_set("match_date").alias("dates"))
    same = F.col("league").eqNullSafe(F.col("_league")) & F.col("season").eqNullSafe(F.col("_season"))
    daily = teams.join(dates, same).select(*_SEASON, "team", "matches", "days", F.explode("dates").alias("date")).select(
        *_SEASON, "team", "matches", "date", F.col("days")[F.col("date")].alias("day"))
    so_far = Window.partitionBy(*_SEASON, "team").orderBy("date")
    total = lambda c: F.coalesce(F.sum(f"day.{c}").over(so_far), F.lit(0))
    standing = daily.select(*_SEASON, "team", "date", total("won").alias("points"), (total("won") + 3 * (F.col("matches") - total("played"))).alias("reach"))
    that_day = Window.partitionBy(*_SEASON, "date")
    judged = standing.withColumn("out", F.col("reach") < F.max("points").over(that_day))
    judged = judged.withColumn("left", F.count_if(~F.col("out")).over(that_day))
    return judged.groupBy(*_SEASON, "team").agg(
        F.min(F.when(F.col("out"), F.col("date"))).alias("out_on"),
        F.min(F.when(~F.col("out") & (F.col("left") == 1), F.col("date"))).alias("champion_on"))


TITLE_RACE_SQL = f"""
WITH m AS ({MATCHES_SQL}),
t AS (
  SELECT league, season, match_date, home_team AS team, home_score AS f, away_score AS a FROM m
  UNION ALL SELECT league, season, match_date, away_team, away_score, home_score FROM m),
d AS (SELECT DISTINCT league, season, match_date AS date FROM m),
s AS (
  SELECT t.league, t.season, t.team, d.date,
         sum(CASE WHEN f IS NULL OR a IS NULL OR match_date > date THEN 0 WHEN f > a THEN 3 WHEN f = a THEN 1 ELSE 0 END) AS points,
         count(*) FILTER (f IS NULL OR a IS NULL OR match_date > date) AS other
  FROM t JOIN d ON d.league IS NOT DISTINCT FROM t.league AND d.season IS NOT DISTINCT FROM t.season GROUP BY ALL),
o AS (
  SELECT s.*, EXISTS (SELECT 1 FROM s x WHERE x.league IS NOT DISTINCT FROM s.league AND x.season IS NOT DISTINCT FROM s.season
                        AND x.date = s.date AND x.team <> s.team AND x.points > s.points + 3 * s.other) AS gone
  FROM s)
SELECT league, season, team, min(date) FILTER (gone) AS out_on,
       min(date) FILTER (NOT EXISTS (SELECT 1 FROM o x WHERE x.league IS NOT DISTINCT FROM o.league AND x.season IS NOT DISTINCT FROM o.season
                                       AND x.date = o.date AND x.team <> o.team AND NOT x.gone)) AS champion_on
FROM o GROUP BY league, season, team
"""
