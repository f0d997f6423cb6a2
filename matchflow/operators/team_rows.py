"""Team-perspective rows and per-match outcome columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.columns import (match_label, outcome_text, season_phase_flags,
                                         side_points)
from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import MATCHES_SQL

TEAM_STATS = ["possession", "shots_on_target", "corners"]


def _side(is_home: bool, stats: list[str]) -> F.Column:
    me, other = ("home", "away") if is_home else ("away", "home")
    gf, ga = F.col(f"{me}_score"), F.col(f"{other}_score")
    fields = [F.col(f"{me}_team").alias("team"),
              F.col(f"{other}_team").alias("opponent"),
              F.lit(is_home).alias("is_home"),
              gf.alias("goals_for"), ga.alias("goals_against"),
              side_points(gf, ga).alias("points")]
    fields += [F.col(f"{me}_{s}").alias(s) for s in stats]
    return F.struct(*fields)


def team_match_rows(matches: DataFrame, stats: list[str] = TEAM_STATS) -> DataFrame:
    """Each match as two rows, one per side, from that team's point of view.

    Both rows come out of one scan via ``inline(array(home, away))`` -- no
    union, no second pass over the match table.
    """
    return matches.select(*MATCH_KEY, "league", "round",
                          F.inline(F.array(_side(True, stats), _side(False, stats))))


def league_teams(matches: DataFrame) -> DataFrame:
    """Distinct (league, season, team) over both sides of every match."""
    return (matches.select("league", "season",
                           F.explode(F.array("home_team", "away_team")).alias("team"))
            .distinct())


def match_outcomes(matches: DataFrame) -> DataFrame:
    """Points per side, 0/1/2 label and outcome text; NULL when unplayed."""
    label = match_label()
    return matches.select(
        *MATCH_KEY,
        side_points("home_score", "away_score").alias("home_points"),
        side_points("away_score", "home_score").alias("away_points"),
        label.alias("match_result"),
        outcome_text(label).alias("outcome"))


def season_phases(matches: DataFrame, early_before: int = 10, late_from: int = 28) -> DataFrame:
    """Early / mid / late season flags from the stored round."""
    return matches.select(*MATCH_KEY, "round", *season_phase_flags("round", early_before, late_from))


# --- DuckDB references -----------------------------------------------------

TEAM_MATCH_ROWS_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT match_date, home_team, away_team, season, league, round, home_team AS team,
       away_team AS opponent, true AS is_home, home_score AS goals_for, away_score AS goals_against,
       (CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN home_score > away_score THEN 3
             WHEN home_score = away_score THEN 1 ELSE 0 END)::INT AS points,
       home_possession AS possession, home_shots_on_target AS shots_on_target, home_corners AS corners
FROM m
UNION ALL
SELECT match_date, home_team, away_team, season, league, round, away_team, home_team, false,
       away_score, home_score,
       (CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN away_score > home_score THEN 3
             WHEN home_score = away_score THEN 1 ELSE 0 END)::INT,
       away_possession, away_shots_on_target, away_corners
FROM m
"""

MATCH_OUTCOMES_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT match_date, home_team, away_team, season,
       (CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN home_score > away_score THEN 3
             WHEN home_score = away_score THEN 1 ELSE 0 END)::INT AS home_points,
       (CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN away_score > home_score THEN 3
             WHEN home_score = away_score THEN 1 ELSE 0 END)::INT AS away_points,
       (CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN home_score > away_score THEN 2
             WHEN home_score = away_score THEN 1 ELSE 0 END)::INT AS match_result,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
            WHEN home_score > away_score THEN 'Home Win'
            WHEN home_score = away_score THEN 'Draw' ELSE 'Away Win' END AS outcome
FROM m
"""

SEASON_PHASES_SQL = f"""
WITH m AS ({MATCHES_SQL})
SELECT match_date, home_team, away_team, season, round,
       (CASE WHEN round < 10 THEN 1 ELSE 0 END)::INT AS is_early_season,
       (CASE WHEN round >= 10 AND round <= 27 THEN 1 ELSE 0 END)::INT AS is_mid_season,
       (CASE WHEN round >= 28 THEN 1 ELSE 0 END)::INT AS is_late_season
FROM m
"""
