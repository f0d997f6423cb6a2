"""The pre-match feature table and the model training rows built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.columns import match_label, season_phase_flags
from matchflow.operators.head_to_head import head_to_head
from matchflow.operators.history import match_history
from matchflow.operators.squads import squad_value_features
from matchflow.operators.standings import prematch_standings
from matchflow.schemas import MATCH_COLUMNS, MATCH_KEY

# The model features, by the operator that computes them and in its order.
PHASES = ["is_early_season", "is_mid_season", "is_late_season"]
STANDINGS = ["home_standing", "away_standing", "home_points", "away_points", "home_goal_diff",
             "away_goal_diff", "standing_diff", "points_diff"]
HISTORY = [f"{side}_{name}" for name in ("points_last_5", "goals_scored_last_5", "goals_conceded_last_5")
           for side in ("home", "away")] + ["home_home_win_rate", "away_away_win_rate"] + [
    f"{side}_{name}" for name in ("win_streak", "loss_streak", "possession_avg", "shots_on_target_avg", "corners_avg")
    for side in ("home", "away")]
HEAD_TO_HEAD = ["h2h_home_wins", "h2h_away_wins", "h2h_draws", "h2h_home_goals_avg", "h2h_away_goals_avg"]
SQUADS = ["home_squad_value", "away_squad_value"]
FEATURES = PHASES + STANDINGS + HISTORY + HEAD_TO_HEAD + SQUADS


def match_features(matches: DataFrame, recent: int = 5) -> DataFrame:
    """Every match with its label and all pre-match features (squad values excluded).

    One plan: standings on the matchday grid, team history over one
    (league, season, team) partitioning, head-to-head over pair
    partitions, each joined back on the match key.  Draw rates are kept as
    extra columns beside the model features.
    """
    # Four branches read the match table; storing it first (in the shared
    # checkpoint folder) saves re-reading and re-deduplicating the crawl.
    matches = matches.checkpoint()
    present = [c for c in MATCH_COLUMNS if c in matches.columns]
    base = matches.select(*present, match_label().alias("match_result"), *season_phase_flags())
    st = prematch_standings(matches)
    st = st.select(*MATCH_KEY, *[F.col(c).cast("double").alias(c) for c in STANDINGS])
    hist = match_history(matches, recent).withColumnsRenamed(
        {"home_venue_win_rate": "home_home_win_rate", "away_venue_win_rate": "away_away_win_rate"})
    hist = hist.drop("away_venue_win_rate", "home_venue_win_rate")
    return (base.join(st, MATCH_KEY).join(hist, MATCH_KEY).join(head_to_head(matches), MATCH_KEY))


def featured_with_values(features: DataFrame, values: DataFrame) -> DataFrame:
    """Attach squad values to the feature table, 0 where a match has none."""
    return (features.join(values, MATCH_KEY, "left")
            .withColumn("home_squad_value", F.coalesce("home_squad_value", F.lit(0.0)))
            .withColumn("away_squad_value", F.coalesce("away_squad_value", F.lit(0.0))))


def training_rows(featured: DataFrame) -> DataFrame:
    """Match key, league, the 36 features as doubles and the label; rows with any NULL dropped."""
    cols = [F.col(c).cast("double").alias(c) for c in FEATURES]
    rows = featured.select(*MATCH_KEY, "league", *cols, F.col("match_result").alias("label"))
    return rows.dropna(subset=[*FEATURES, "label"])


def build_training_rows(matches: DataFrame, lookup: DataFrame) -> DataFrame:
    featured = featured_with_values(match_features(matches), squad_value_features(matches, lookup))
    return training_rows(featured)
