"""Point-in-time team history: form, streaks, venue records, style, draws.

Every value is what was known before the match: windows over the team's
league-season sequence stop one row short of the current match, and only
played matches update history.  All windows share the partitioning
(league, season, team), so the whole set costs one shuffle, plus one to
fold the two team rows back into their match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.standings import _TEAM_ROWS_SQL, round_key
from matchflow.operators.team_rows import team_match_rows
from matchflow.schemas import MATCH_KEY

TEAM_PARTITION = ["league", "season", "team"]
HISTORY_ORDER = ["match_date", "rk", "home_team", "away_team"]

# Per-team history columns produced by :func:`team_history`, per side.
HISTORY_COLUMNS = ["points_last_5", "goals_scored_last_5", "goals_conceded_last_5",
                   "venue_win_rate", "win_streak", "loss_streak", "possession_avg",
                   "shots_on_target_avg", "corners_avg", "draw_rate"]


def team_history(matches: DataFrame, recent: int = 5) -> DataFrame:
    """One row per match and side with the team's pre-match history."""
    rows = (team_match_rows(matches)
            .withColumn("rk", round_key())
            .withColumn("played", F.col("points").isNotNull())
            .repartition(*TEAM_PARTITION))
    seq = Window.partitionBy(*TEAM_PARTITION).orderBy(*HISTORY_ORDER)
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    # The same ordering restricted to played rows: unplayed matches use no slot.
    played_seq = Window.partitionBy(*TEAM_PARTITION, "played").orderBy(*HISTORY_ORDER)
    last_n = played_seq.rowsBetween(-(recent - 1), 0)
    upto = played_seq.rowsBetween(Window.unboundedPreceding, 0)

    pl = F.col("played")
    win, draw, loss = (F.col("points") == 3), (F.col("points") == 1), (F.col("points") == 0)
    # Post-match state, defined on played rows only.
    rn = F.row_number().over(played_seq)
    after = rows.select(
        "*",
        F.when(pl, F.sum("points").over(last_n)).alias("a_pts"),
        F.when(pl, F.avg("goals_for").over(last_n)).alias("a_gf"),
        F.when(pl, F.avg("goals_against").over(last_n)).alias("a_ga"),
        F.when(pl, rn - F.coalesce(F.max(F.when(~win, rn)).over(upto), F.lit(0))).alias("a_ws"),
        F.when(pl, rn - F.coalesce(F.max(F.when(~loss, rn)).over(upto), F.lit(0))).alias("a_ls"))

    def carried(c: str) -> F.Column:
        return F.last(c, ignorenulls=True).over(before)

    def before_sum(cond: F.Column, value: F.Column | None = None) -> F.Column:
        v = F.lit(1) if value is None else value
        return F.coalesce(F.sum(F.when(cond, v).otherwise(0)).over(before), F.lit(0))

    home, away = F.col("is_home"), ~F.col("is_home")
    n_before = before_sum(pl)
    state = after.select(
        *MATCH_KEY, "league", "team", "is_home",
        F.coalesce(carried("a_pts"), F.lit(0)).cast("double").alias("points_last_5"),
        F.coalesce(carried("a_gf"), F.lit(0.0)).alias("goals_scored_last_5"),
        F.coalesce(carried("a_ga"), F.lit(0.0)).alias("goals_conceded_last_5"),
        F.coalesce(carried("a_ws"), F.lit(0)).cast("int").alias("win_streak"),
        F.coalesce(carried("a_ls"), F.lit(0)).cast("int").alias("loss_streak"),
        n_before.alias("n_before"),
        before_sum(pl & home).alias("home_n"), before_sum(pl & home & win).alias("home_w"),
        before_sum(pl & away).alias("away_n"), before_sum(pl & away & win).alias("away_w"),
        before_sum(pl & draw).alias("draws"),
        *[before_sum(pl, F.coalesce(F.col(s), F.lit(0))).alias(f"sum_{s}")
          for s in ("possession", "shots_on_target", "corners")])

    def share(num: str, den: str) -> F.Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    def mean_or_null(num: str) -> F.Column:
        return F.when(F.col("n_before") > 0, F.col(num) / F.col("n_before"))

    return state.select(
        *MATCH_KEY, "league", "team", "is_home",
        "points_last_5", "goals_scored_last_5", "goals_conceded_last_5",
        F.when(F.col("is_home"), share("home_w", "home_n"))
        .otherwise(share("away_w", "away_n")).alias("venue_win_rate"),
        "win_streak", "loss_streak",
        mean_or_null("sum_possession").alias("possession_avg"),
        mean_or_null("sum_shots_on_target").alias("shots_on_target_avg"),
        mean_or_null("sum_corners").alias("corners_avg"),
        share("draws", "n_before").alias("draw_rate"))


def fold_sides(team_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Two team rows per match -> one match row with home_ and away_ columns."""
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("is_home"), F.col(c))).alias(f"home_{c}"))
        aggs.append(F.max(F.when(~F.col("is_home"), F.col(c))).alias(f"away_{c}"))
    return team_rows.groupBy(*MATCH_KEY).agg(*aggs)


def match_history(matches: DataFrame, recent: int = 5) -> DataFrame:
    """All per-side history columns folded onto the match key."""
    return fold_sides(team_history(matches, recent), HISTORY_COLUMNS)


def recent_form(matches: DataFrame) -> DataFrame:
    h = match_history(matches)
    return h.select(*MATCH_KEY, "home_points_last_5", "away_points_last_5",
                    "home_goals_scored_last_5", "away_goals_scored_last_5",
                    "home_goals_conceded_last_5", "away_goals_conceded_last_5")


def venue_win_rates(matches: DataFrame) -> DataFrame:
    h = match_history(matches)
    return h.select(*MATCH_KEY, F.col("home_venue_win_rate").alias("home_home_win_rate"),
                    F.col("away_venue_win_rate").alias("away_away_win_rate"))


def win_loss_streaks(matches: DataFrame) -> DataFrame:
    h = match_history(matches)
    return h.select(*MATCH_KEY, "home_win_streak", "away_win_streak",
                    "home_loss_streak", "away_loss_streak")


def style_averages(matches: DataFrame) -> DataFrame:
    h = match_history(matches)
    return h.select(*MATCH_KEY, "home_possession_avg", "away_possession_avg",
                    "home_shots_on_target_avg", "away_shots_on_target_avg",
                    "home_corners_avg", "away_corners_avg")


def draw_rates(matches: DataFrame) -> DataFrame:
    h = match_history(matches)
    return h.select(*MATCH_KEY, "home_draw_rate", "away_draw_rate")


# --- DuckDB references (naive correlated forms) -----------------------------

_SEQ_SQL = f"""
WITH {_TEAM_ROWS_SQL},
seq AS (
  SELECT tp.*, m.home_possession, m.away_possession, m.home_shots_on_target,
         m.away_shots_on_target, m.home_corners, m.away_corners,
         team = tp.home_team AS is_home,
         row_number() OVER (PARTITION BY tp.league, tp.season, team
                            ORDER BY tp.match_date, tp.rk, tp.home_team, tp.away_team) AS pos
  FROM tp JOIN m ON m.match_date = tp.match_date AND m.home_team = tp.home_team
                AND m.away_team = tp.away_team AND m.season = tp.season)
"""

RECENT_FORM_SQL = _SEQ_SQL + """,
f AS (
  SELECT s.league, s.season, s.team, s.match_date, s.home_team, s.away_team,
         coalesce((SELECT sum(pts) FROM (SELECT e.pts FROM seq e
                   WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
                     AND e.pos < s.pos AND e.pl ORDER BY e.pos DESC LIMIT 5)), 0)::DOUBLE AS p5,
         coalesce((SELECT avg(gf) FROM (SELECT e.gf FROM seq e
                   WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
                     AND e.pos < s.pos AND e.pl ORDER BY e.pos DESC LIMIT 5)), 0)::DOUBLE AS g5,
         coalesce((SELECT avg(ga) FROM (SELECT e.ga FROM seq e
                   WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
                     AND e.pos < s.pos AND e.pl ORDER BY e.pos DESC LIMIT 5)), 0)::DOUBLE AS c5
  FROM seq s)
SELECT h.match_date, h.home_team, h.away_team, h.season,
       h.p5 AS home_points_last_5, a.p5 AS away_points_last_5,
       h.g5 AS home_goals_scored_last_5, a.g5 AS away_goals_scored_last_5,
       h.c5 AS home_goals_conceded_last_5, a.c5 AS away_goals_conceded_last_5
FROM f h JOIN f a ON h.match_date = a.match_date AND h.home_team = a.home_team
 AND h.away_team = a.away_team AND h.season = a.season
WHERE h.team = h.home_team AND a.team = a.away_team
"""

VENUE_WIN_RATES_SQL = _SEQ_SQL + """,
f AS (
  SELECT s.*,
         (SELECT coalesce(avg(CASE WHEN e.pts = 3 THEN 1.0 ELSE 0.0 END), 0) FROM seq e
          WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
            AND e.pos < s.pos AND e.pl AND e.is_home = s.is_home)::DOUBLE AS rate
  FROM seq s)
SELECT h.match_date, h.home_team, h.away_team, h.season,
       h.rate AS home_home_win_rate, a.rate AS away_away_win_rate
FROM f h JOIN f a ON h.match_date = a.match_date AND h.home_team = a.home_team
 AND h.away_team = a.away_team AND h.season = a.season
WHERE h.is_home AND NOT a.is_home
"""

WIN_LOSS_STREAKS_SQL = _SEQ_SQL + """,
f AS (
  SELECT s.*,
         (SELECT count(*) FROM seq e
          WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
            AND e.pl AND e.pos < s.pos
            AND e.pos > coalesce((SELECT max(x.pos) FROM seq x
                                  WHERE x.league = s.league AND x.season = s.season
                                    AND x.team = s.team AND x.pl AND x.pos < s.pos
                                    AND x.pts <> 3), 0))::INT AS ws,
         (SELECT count(*) FROM seq e
          WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
            AND e.pl AND e.pos < s.pos
            AND e.pos > coalesce((SELECT max(x.pos) FROM seq x
                                  WHERE x.league = s.league AND x.season = s.season
                                    AND x.team = s.team AND x.pl AND x.pos < s.pos
                                    AND x.pts <> 0), 0))::INT AS ls
  FROM seq s)
SELECT h.match_date, h.home_team, h.away_team, h.season,
       h.ws AS home_win_streak, a.ws AS away_win_streak,
       h.ls AS home_loss_streak, a.ls AS away_loss_streak
FROM f h JOIN f a ON h.match_date = a.match_date AND h.home_team = a.home_team
 AND h.away_team = a.away_team AND h.season = a.season
WHERE h.is_home AND NOT a.is_home
"""

STYLE_AVERAGES_SQL = _SEQ_SQL + """,
own AS (
  SELECT *, CASE WHEN is_home THEN home_possession ELSE away_possession END AS poss,
         CASE WHEN is_home THEN home_shots_on_target ELSE away_shots_on_target END AS sot,
         CASE WHEN is_home THEN home_corners ELSE away_corners END AS cor
  FROM seq),
f AS (
  SELECT s.*,
         (SELECT avg(coalesce(e.poss, 0)) FROM own e WHERE e.league = s.league
            AND e.season = s.season AND e.team = s.team AND e.pl AND e.pos < s.pos)::DOUBLE AS pa,
         (SELECT avg(coalesce(e.sot, 0)) FROM own e WHERE e.league = s.league
            AND e.season = s.season AND e.team = s.team AND e.pl AND e.pos < s.pos)::DOUBLE AS sa,
         (SELECT avg(coalesce(e.cor, 0)) FROM own e WHERE e.league = s.league
            AND e.season = s.season AND e.team = s.team AND e.pl AND e.pos < s.pos)::DOUBLE AS ca
  FROM own s)
SELECT h.match_date, h.home_team, h.away_team, h.season,
       h.pa AS home_possession_avg, a.pa AS away_possession_avg,
       h.sa AS home_shots_on_target_avg, a.sa AS away_shots_on_target_avg,
       h.ca AS home_corners_avg, a.ca AS away_corners_avg
FROM f h JOIN f a ON h.match_date = a.match_date AND h.home_team = a.home_team
 AND h.away_team = a.away_team AND h.season = a.season
WHERE h.is_home AND NOT a.is_home
"""

DRAW_RATES_SQL = _SEQ_SQL + """,
f AS (
  SELECT s.*,
         coalesce((SELECT avg(CASE WHEN e.pts = 1 THEN 1.0 ELSE 0.0 END) FROM seq e
                   WHERE e.league = s.league AND e.season = s.season AND e.team = s.team
                     AND e.pl AND e.pos < s.pos), 0)::DOUBLE AS dr
  FROM seq s)
SELECT h.match_date, h.home_team, h.away_team, h.season,
       h.dr AS home_draw_rate, a.dr AS away_draw_rate
FROM f h JOIN f a ON h.match_date = a.match_date AND h.home_team = a.home_team
 AND h.away_team = a.away_team AND h.season = a.season
WHERE h.is_home AND NOT a.is_home
"""
