"""League tables: final, as they stood before each match, and recent form text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.team_rows import league_teams, team_match_rows
from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import MATCHES_SQL

# A NULL round sorts below every real round; rounds are compared through
# this key so that equal NULL rounds on one date tie, as equal rounds do.
NULL_ROUND = -2147483648

TABLE_MEASURES = ["played", "won", "drawn", "lost", "goals_for", "goals_against",
                  "goal_diff", "points"]


def round_key(col: str = "round") -> F.Column:
    return F.coalesce(F.col(col), F.lit(NULL_ROUND))


def _played_measures(rows: DataFrame) -> DataFrame:
    """Per team row: 0/1 counters and goals that only a played match contributes."""
    played = F.col("points").isNotNull()
    return rows.select(
        "*",
        played.cast("int").alias("played_n"),
        F.when(F.col("points") == 3, 1).otherwise(0).alias("won_n"),
        F.when(F.col("points") == 1, 1).otherwise(0).alias("drawn_n"),
        F.when(F.col("points") == 0, 1).otherwise(0).alias("lost_n"),
        F.when(played, F.col("goals_for")).otherwise(0).alias("gf_n"),
        F.when(played, F.col("goals_against")).otherwise(0).alias("ga_n"),
        F.coalesce(F.col("points"), F.lit(0)).alias("pts_n"))


def _rank_spec(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(),
        F.col("team").asc())


def league_table(matches: DataFrame, scope: tuple[str, ...] = ("league", "season")) -> DataFrame:
    """Final table of every league-season: P W D L GF GA GD Pts and position.

    Unplayed matches add nothing but their teams are listed with zeros.
    Position orders by points, goal difference, goals for (all descending),
    then team name.  ``scope=("season",)`` pools all leagues of a season.
    """
    rows = _played_measures(team_match_rows(matches, stats=[]))
    keys = [*scope, "team"]
    totals = rows.groupBy(*keys).agg(
        F.sum("played_n").cast("int").alias("played"),
        F.sum("won_n").cast("int").alias("won"),
        F.sum("drawn_n").cast("int").alias("drawn"),
        F.sum("lost_n").cast("int").alias("lost"),
        F.sum("gf_n").cast("int").alias("goals_for"),
        F.sum("ga_n").cast("int").alias("goals_against"),
        F.sum("pts_n").cast("int").alias("points"))
    totals = totals.withColumn("goal_diff", (F.col("goals_for") - F.col("goals_against")).cast("int"))
    ranked = totals.withColumn("position", F.row_number().over(_rank_spec(list(scope))).cast("int"))
    return ranked.select(*scope, "team", "position", *TABLE_MEASURES)


def prematch_table(matches: DataFrame) -> DataFrame:
    """Each team's table row at every matchday of its league-season, before it.

    A matchday is a distinct (match_date, round) of the league-season; a
    match is earlier when its date is earlier, or equal with a lower round.
    The grid of matchdays x teams carries cumulative sums over strictly
    earlier matchdays; teams that have not appeared yet are dropped and the
    rest ranked.  The grid is about twice the size of the match table when
    every team plays each matchday.
    """
    rows = _played_measures(team_match_rows(matches, stats=[])).withColumn("rk", round_key())
    cells = rows.select("league", "season", "team", "match_date", "rk",
                        F.lit(1).alias("n"), "pts_n", "gf_n", "ga_n")
    matchdays = matches.select("league", "season", "match_date", round_key().alias("rk")).distinct()
    teams = rows.select("league", "season", "team").distinct()
    grid = (matchdays.join(teams, ["league", "season"])
            .select("league", "season", "team", "match_date", "rk",
                    F.lit(0).alias("n"), F.lit(0).alias("pts_n"), F.lit(0).alias("gf_n"),
                    F.lit(0).alias("ga_n")))
    per_day = (grid.unionByName(cells)
               .repartition("league", "season", "team")
               .groupBy("league", "season", "team", "match_date", "rk")
               .agg(F.sum("n").alias("n"), F.sum("pts_n").alias("pts_n"),
                    F.sum("gf_n").alias("gf_n"), F.sum("ga_n").alias("ga_n")))
    before = (Window.partitionBy("league", "season", "team").orderBy("match_date", "rk")
              .rowsBetween(Window.unboundedPreceding, -1))
    state = per_day.select(
        "league", "season", "team", "match_date", "rk",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("seen"),
        F.coalesce(F.sum("pts_n").over(before), F.lit(0)).cast("int").alias("points"),
        F.coalesce(F.sum("gf_n").over(before), F.lit(0)).cast("int").alias("goals_for"),
        F.coalesce(F.sum("ga_n").over(before), F.lit(0)).cast("int").alias("goals_against"))
    state = (state.where(F.col("seen") > 0)
             .withColumn("goal_diff", (F.col("goals_for") - F.col("goals_against")).cast("int")))
    return state.withColumn(
        "standing",
        F.row_number().over(_rank_spec(["league", "season", "match_date", "rk"])).cast("int"))


def prematch_standings(matches: DataFrame) -> DataFrame:
    """Each side's position, points and goal difference before every match."""
    table = prematch_table(matches).select("league", "season", "match_date", "rk", "team",
                                           "standing", "points", "goal_diff")
    base = matches.select(*MATCH_KEY, "league", round_key().alias("rk"))
    on = ["league", "season", "match_date", "rk"]

    def side(prefix: str) -> DataFrame:
        return table.select(*on, F.col("team").alias(f"{prefix}_team"),
                            F.col("standing").alias(f"{prefix}_standing"),
                            F.col("points").alias(f"{prefix}_points"),
                            F.col("goal_diff").alias(f"{prefix}_goal_diff"))

    out = (base.join(side("home"), [*on, "home_team"], "left")
           .join(side("away"), [*on, "away_team"], "left"))
    zero = F.lit(0)
    return out.select(
        *MATCH_KEY, "home_standing", "away_standing",
        F.coalesce("home_points", zero).alias("home_points"),
        F.coalesce("away_points", zero).alias("away_points"),
        F.coalesce("home_goal_diff", zero).alias("home_goal_diff"),
        F.coalesce("away_goal_diff", zero).alias("away_goal_diff"),
        (F.col("away_standing") - F.col("home_standing")).cast("int").alias("standing_diff"),
        (F.coalesce("home_points", zero) - F.coalesce("away_points", zero)).cast("int")
        .alias("points_diff"))


def form_strings(matches: DataFrame, n: int = 5) -> DataFrame:
    """Last ``n`` results of each team's league-season as 'WDL..', newest first."""
    rows = team_match_rows(matches, stats=[]).where(F.col("points").isNotNull())
    newest = Window.partitionBy("league", "season", "team").orderBy(
        F.col("match_date").desc(), round_key().desc(), F.col("home_team").desc(),
        F.col("away_team").desc())
    letter = F.when(F.col("points") == 3, "W").when(F.col("points") == 1, "D").otherwise("L")
    recent = (rows.select("league", "season", "team", letter.alias("r"),
                          F.row_number().over(newest).alias("k"))
              .where(F.col("k") <= n))
    forms = recent.groupBy("league", "season", "team").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "r"))),
                                 lambda s: s["r"]), "").alias("form"))
    return (league_teams(matches).join(forms, ["league", "season", "team"], "left")
            .select("league", "season", "team", F.coalesce("form", F.lit("")).alias("form")))


# --- DuckDB references -----------------------------------------------------

_TEAM_ROWS_SQL = f"""
m AS ({MATCHES_SQL}),
tr AS (
  SELECT league, season, match_date, coalesce(round, {NULL_ROUND}) AS rk, home_team AS team,
         home_team, away_team, home_score AS gf, away_score AS ga FROM m
  UNION ALL
  SELECT league, season, match_date, coalesce(round, {NULL_ROUND}), away_team,
         home_team, away_team, away_score, home_score FROM m),
tp AS (
  SELECT *, gf IS NOT NULL AND ga IS NOT NULL AS pl,
         CASE WHEN gf IS NULL OR ga IS NULL THEN NULL WHEN gf > ga THEN 3
              WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM tr)
"""

LEAGUE_TABLE_SQL = f"""
WITH {_TEAM_ROWS_SQL},
agg AS (
  SELECT league, season, team,
         count(pts)::INT AS played,
         sum(CASE WHEN pts = 3 THEN 1 ELSE 0 END)::INT AS won,
         sum(CASE WHEN pts = 1 THEN 1 ELSE 0 END)::INT AS drawn,
         sum(CASE WHEN pts = 0 THEN 1 ELSE 0 END)::INT AS lost,
         sum(CASE WHEN pl THEN gf ELSE 0 END)::INT AS goals_for,
         sum(CASE WHEN pl THEN ga ELSE 0 END)::INT AS goals_against,
         sum(coalesce(pts, 0))::INT AS points
  FROM tp GROUP BY league, season, team)
SELECT league, season, team,
       row_number() OVER (PARTITION BY league, season
                          ORDER BY points DESC, goals_for - goals_against DESC,
                                   goals_for DESC, team)::INT AS position,
       played, won, drawn, lost, goals_for, goals_against,
       (goals_for - goals_against)::INT AS goal_diff, points
FROM agg
"""

PREMATCH_STANDINGS_SQL = f"""
WITH {_TEAM_ROWS_SQL},
days AS (SELECT DISTINCT league, season, match_date, rk FROM tr),
st AS (
  SELECT d.league, d.season, d.match_date, d.rk, t.team,
         sum(coalesce(t.pts, 0)) AS points,
         sum(CASE WHEN t.pl THEN t.gf - t.ga ELSE 0 END) AS goal_diff,
         sum(CASE WHEN t.pl THEN t.gf ELSE 0 END) AS gfs
  FROM days d JOIN tp t ON t.league = d.league AND t.season = d.season
   AND (t.match_date < d.match_date OR (t.match_date = d.match_date AND t.rk < d.rk))
  GROUP BY ALL),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, match_date, rk
                               ORDER BY points DESC, goal_diff DESC, gfs DESC, team) AS pos
  FROM st)
SELECT m.match_date, m.home_team, m.away_team, m.season,
       h.pos::INT AS home_standing, a.pos::INT AS away_standing,
       coalesce(h.points, 0)::INT AS home_points, coalesce(a.points, 0)::INT AS away_points,
       coalesce(h.goal_diff, 0)::INT AS home_goal_diff, coalesce(a.goal_diff, 0)::INT AS away_goal_diff,
       (a.pos - h.pos)::INT AS standing_diff,
       (coalesce(h.points, 0) - coalesce(a.points, 0))::INT AS points_diff
FROM m
LEFT JOIN rk h ON h.league = m.league AND h.season = m.season AND h.match_date = m.match_date
  AND h.rk = coalesce(m.round, {NULL_ROUND}) AND h.team = m.home_team
LEFT JOIN rk a ON a.league = m.league AND a.season = m.season AND a.match_date = m.match_date
  AND a.rk = coalesce(m.round, {NULL_ROUND}) AND a.team = m.away_team
"""

FORM_STRINGS_SQL = f"""
WITH {_TEAM_ROWS_SQL},
teams AS (SELECT DISTINCT league, season, team FROM tr),
r AS (
  SELECT league, season, team,
         CASE pts WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS ch,
         row_number() OVER (PARTITION BY league, season, team
                            ORDER BY match_date DESC, rk DESC, home_team DESC, away_team DESC) AS k
  FROM tp WHERE pl)
SELECT t.league, t.season, t.team,
       coalesce((SELECT string_agg(ch, '' ORDER BY k) FROM r
                 WHERE r.league = t.league AND r.season = t.season AND r.team = t.team
                   AND k <= 5), '') AS form
FROM teams t
"""

LEAGUE_TEAMS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT DISTINCT league, season, home_team AS team FROM m
UNION
SELECT DISTINCT league, season, away_team FROM m
"""
