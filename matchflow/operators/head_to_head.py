"""Head-to-head record over a pair's last meetings, across seasons and leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.standings import NULL_ROUND, round_key
from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import MATCHES_SQL


def head_to_head(matches: DataFrame, meetings: int = 5) -> DataFrame:
    """For every match, the record of the pair's last ``meetings`` earlier meetings.

    Meetings are partitioned by the unordered pair (least, greatest team),
    so each pair is one small window partition whatever the league or
    season.  The frame ``rowsBetween(-n, -1)`` is evaluated on the first
    meeting of each date and shared by the pair's other meetings that day,
    which makes "earlier" mean "strictly earlier date".  Counts are kept
    from the lesser team's view and re-oriented to the current home side.
    Unplayed meetings take a slot but count nothing.
    """
    lo = F.least("home_team", "away_team")
    hi = F.greatest("home_team", "away_team")
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    lo_home = F.col("home_team") == F.col("lo")
    lo_goals = F.when(lo_home, F.col("home_score")).otherwise(F.col("away_score"))
    hi_goals = F.when(lo_home, F.col("away_score")).otherwise(F.col("home_score"))
    base = matches.select(*MATCH_KEY, "home_score", "away_score", round_key().alias("rk"),
                          lo.alias("lo"), hi.alias("hi"))
    base = base.select(
        *MATCH_KEY, "lo", "hi", "rk",
        F.when(played, 1).otherwise(0).alias("pl"),
        F.when(played & (lo_goals > hi_goals), 1).otherwise(0).alias("lo_win"),
        F.when(played & (lo_goals < hi_goals), 1).otherwise(0).alias("hi_win"),
        F.when(played & (lo_goals == hi_goals), 1).otherwise(0).alias("drawn"),
        F.when(played, lo_goals).otherwise(0).alias("lo_goals"),
        F.when(played, hi_goals).otherwise(0).alias("hi_goals"))
    pair = Window.partitionBy("lo", "hi").orderBy("match_date", "rk", "home_team", "away_team",
                                                  "season")
    frame = pair.rowsBetween(-meetings, -1)
    prior = base.select(
        "*", *[F.coalesce(F.sum(c).over(frame), F.lit(0)).alias(f"p_{c}")
               for c in ("pl", "lo_win", "hi_win", "drawn", "lo_goals", "hi_goals")])
    same_day = Window.partitionBy("lo", "hi", "match_date").orderBy(
        "rk", "home_team", "away_team", "season")
    firsts = prior.select(
        *MATCH_KEY, "lo",
        *[F.first(f"p_{c}").over(same_day).alias(c)
          for c in ("pl", "lo_win", "hi_win", "drawn", "lo_goals", "hi_goals")])
    home_is_lo = F.col("home_team") == F.col("lo")

    def avg_goals(col: str) -> F.Column:
        return F.when(F.col("pl") > 0, F.col(col) / F.col("pl")).otherwise(F.lit(0.0))

    return firsts.select(
        *MATCH_KEY,
        F.when(home_is_lo, F.col("lo_win")).otherwise(F.col("hi_win")).cast("int").alias("h2h_home_wins"),
        F.when(home_is_lo, F.col("hi_win")).otherwise(F.col("lo_win")).cast("int").alias("h2h_away_wins"),
        F.col("drawn").cast("int").alias("h2h_draws"),
        F.when(home_is_lo, avg_goals("lo_goals")).otherwise(avg_goals("hi_goals")).alias("h2h_home_goals_avg"),
        F.when(home_is_lo, avg_goals("hi_goals")).otherwise(avg_goals("lo_goals")).alias("h2h_away_goals_avg"))


# DuckDB reference: a correlated top-5 per match, written the naive way.
HEAD_TO_HEAD_SQL = f"""
WITH m AS ({MATCHES_SQL}),
pairs AS (
  SELECT m.match_date, m.home_team, m.away_team, m.season, e.home_team AS eh,
         e.home_score AS ehs, e.away_score AS eas,
         row_number() OVER (PARTITION BY m.match_date, m.home_team, m.away_team, m.season
                            ORDER BY e.match_date DESC, coalesce(e.round, {NULL_ROUND}) DESC,
                                     e.home_team DESC, e.away_team DESC, e.season DESC) AS k
  FROM m JOIN m e
    ON least(e.home_team, e.away_team) = least(m.home_team, m.away_team)
   AND greatest(e.home_team, e.away_team) = greatest(m.home_team, m.away_team)
   AND e.match_date < m.match_date),
v AS (
  SELECT *, ehs IS NOT NULL AND eas IS NOT NULL AS pl,
         CASE WHEN eh = home_team THEN ehs ELSE eas END AS hg,
         CASE WHEN eh = home_team THEN eas ELSE ehs END AS ag
  FROM pairs WHERE k <= 5),
agg AS (
  SELECT match_date, home_team, away_team, season,
         sum(CASE WHEN pl AND hg > ag THEN 1 ELSE 0 END) AS hw,
         sum(CASE WHEN pl AND hg < ag THEN 1 ELSE 0 END) AS aw,
         sum(CASE WHEN pl AND hg = ag THEN 1 ELSE 0 END) AS dr,
         avg(CASE WHEN pl THEN hg END) AS hga, avg(CASE WHEN pl THEN ag END) AS aga
  FROM v GROUP BY ALL)
SELECT m.match_date, m.home_team, m.away_team, m.season,
       coalesce(hw, 0)::INT AS h2h_home_wins, coalesce(aw, 0)::INT AS h2h_away_wins,
       coalesce(dr, 0)::INT AS h2h_draws,
       coalesce(hga, 0)::DOUBLE AS h2h_home_goals_avg, coalesce(aga, 0)::DOUBLE AS h2h_away_goals_avg
FROM m LEFT JOIN agg USING (match_date, home_team, away_team, season)
"""
