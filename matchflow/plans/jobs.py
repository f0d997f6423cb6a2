"""Runnable jobs: each reads the crawled tables under ``base`` and returns its result.

Every job has the signature ``job(spark, base) -> DataFrame``.  Jobs that
store a table write it under the session's shared checkpoint folder and
return what was stored, read back.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators import (cleaning, evaluation, head_to_head as h2h, history, odds,
                                 profiling, results, standings, team_rows)
from matchflow.operators import backtest, calibration, coverage, models, name_links, second_source, tuning
from matchflow.operators import splits
from matchflow.operators import squads as squad_ops
from matchflow.operators import title_race as races
from matchflow.plans import features, inputs, preprocess, training
from matchflow.schemas import MATCH_KEY, MATCH_RECORDS
from matchflow.session import kept_path, scratch_path
from matchflow.sources import match_csv
from matchflow.sources import matches as match_source
from matchflow.sources import predictions as prediction_source
from matchflow.sources.pages import extract as pages
from matchflow.sources.segments import Segments
from matchflow.sources.squads import load_squads as load_squads_op
from matchflow.sources.stored import latest_snapshot, new_snapshot
from matchflow.sources.tables import read_table
from matchflow.streaming import snapshots

# --- loading and storing ------------------------------------------------------


def load_match_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed match table, stored partitioned by league and season; rejects quarantined."""
    raw = read_table(spark, base, "match_records")
    out = scratch_path(spark, "matches")
    match_source.rejected_matches(raw).write.mode("overwrite").parquet(f"{out}/_rejected")
    match_source.store_matches(match_source.load_matches(raw), f"{out}/table")
    stored = spark.read.schema(MATCH_RECORDS).parquet(f"{out}/table")
    return stored.select(*MATCH_RECORDS.fieldNames())


def load_squads(spark: SparkSession, base: str) -> DataFrame:
    squads = inputs.squads(spark, base)
    out = scratch_path(spark, "squads")
    match_source.store_partitioned(squads, out, ["season"], 2, ["team", "player_name"])
    return spark.read.parquet(out).select(*squads.columns)


def upsert_predictions(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Merge all prediction writes into the newest snapshot under ``store`` (default: a new table)."""
    root = store or scratch_path(spark, "predictions")
    previous = latest_snapshot(spark, root)
    current = spark.read.parquet(previous) if previous else None
    merged = prediction_source.upsert(current, read_table(spark, base, "prediction_writes"))
    path = prediction_source.write_snapshot(merged, root)
    return spark.read.parquet(path).select(*prediction_source.PREDICTION_COLUMNS)


# --- match table operators -------------------------------------------------


def _on_matches(fn, columns: list[str] | None = None):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(inputs.matches(spark, base, columns))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


team_match_rows = _on_matches(team_rows.team_match_rows, inputs.HISTORY)
league_teams = _on_matches(team_rows.league_teams, ["league"])
match_outcomes = _on_matches(team_rows.match_outcomes, inputs.RESULTS)
season_phases = _on_matches(team_rows.season_phases, inputs.RESULTS)
league_table = _on_matches(standings.league_table, inputs.RESULTS)
prematch_standings = _on_matches(standings.prematch_standings, inputs.RESULTS)
form_strings = _on_matches(standings.form_strings, inputs.RESULTS)
recent_form = _on_matches(history.recent_form, inputs.HISTORY)
venue_win_rates = _on_matches(history.venue_win_rates, inputs.HISTORY)
win_loss_streaks = _on_matches(history.win_loss_streaks, inputs.HISTORY)
style_averages = _on_matches(history.style_averages, inputs.HISTORY)
draw_rates = _on_matches(history.draw_rates, inputs.HISTORY)
head_to_head = _on_matches(h2h.head_to_head, inputs.RESULTS)
interpolate_rounds = _on_matches(cleaning.interpolate_rounds, inputs.RESULTS)
impute_team_stats = _on_matches(cleaning.impute_team_stats, inputs.STATS)
clip_outliers = _on_matches(cleaning.clip_outliers, inputs.STATS)
integerize_stats = _on_matches(cleaning.integerize_stats, inputs.STATS)
robust_scale = _on_matches(cleaning.robust_scale, inputs.STATS)
standard_scale = _on_matches(cleaning.standard_scale, inputs.STATS)
label_distribution = _on_matches(profiling.label_distribution, inputs.RESULTS)
results_by_season = _on_matches(profiling.results_by_season, inputs.RESULTS)
stat_histograms = _on_matches(profiling.stat_histograms, inputs.STATS)
stat_density = _on_matches(profiling.stat_density, inputs.STATS)
stat_correlations = _on_matches(profiling.stat_correlations, inputs.STATS)
approx_stat_quartiles = _on_matches(profiling.approx_stat_quartiles, inputs.STATS)
title_race = _on_matches(races.title_race, inputs.RESULTS)
home_advantage = _on_matches(profiling.home_advantage, inputs.RESULTS)


def missing_ratios(spark: SparkSession, base: str) -> DataFrame:
    return profiling.missing_ratios(read_table(spark, base, "match_records"))


def squad_value_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profiling.squad_value_histogram(inputs.squads(spark, base))


# --- predictions -------------------------------------------------------------


def format_predictions(spark: SparkSession, base: str) -> DataFrame:
    return results.format_predictions(inputs.predictions(spark, base))


def _on_scored(fn):
    def job(spark: SparkSession, base: str) -> DataFrame:
        scored = evaluation.scored_rows(inputs.predictions(spark, base),
                                        inputs.matches(spark, base, inputs.RESULTS))
        return fn(scored)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


confusion_matrix = _on_scored(evaluation.confusion_matrix)
class_report = _on_scored(evaluation.class_report)
summary_metrics = _on_scored(evaluation.summary_metrics)
roc_curve = _on_scored(evaluation.roc_curve)
roc_auc = _on_scored(evaluation.roc_auc)
log_loss = _on_scored(evaluation.log_loss)
compare_models = _on_scored(evaluation.compare_models)
favourite_upsets = _on_scored(evaluation.favourite_upsets)


def calibrate_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Probabilities of unplayed matches, corrected by how each model's past predictions held."""
    return calibration.calibrate_predictions(inputs.predictions(spark, base), inputs.matches(spark, base, inputs.RESULTS))


def _predictions(spark: SparkSession, base: str, scored: bool) -> DataFrame:
    """Current predictions as delivered, or with the matches that models here have scored."""
    return scored_predictions(spark, base) if scored else inputs.predictions(spark, base)


def _slices(spark: SparkSession, base: str, scored: bool = False) -> DataFrame:
    return odds.slice_matches(_predictions(spark, base, scored),
                              inputs.matches(spark, base, inputs.RESULTS))


def season_progress(spark: SparkSession, base: str) -> DataFrame:
    return odds.season_progress(_slices(spark, base))


def expected_final_points(spark: SparkSession, base: str) -> DataFrame:
    return odds.expected_final_points(_slices(spark, base))


def season_scenarios(spark: SparkSession, base: str, n_trials: int = 1000) -> DataFrame:
    """Final points per trial of every team (1,000 trials listed)."""
    return odds.season_scenarios(_slices(spark, base), n_trials)


BOARD = ["rank", "team_name", "championship_probability", "points", "form", "league", "season",
         "remaining_matches", "max_possible_points", "prediction_model"]


def store_championship_odds(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    """Replace the (league, season, model) slices of ``table`` in the odds stored under ``root``.

    All other stored slices are kept with their own run times. Returns the stored table.
    """
    slices = ["league", "season", "prediction_model"]
    fresh = table.withColumn("simulation_timestamp", F.lit(dt.datetime.now(dt.timezone.utc))).checkpoint()
    previous = latest_snapshot(spark, root)
    if previous:
        kept = spark.read.parquet(previous).join(fresh.select(*slices).distinct(), slices, "left_anti")
        fresh = fresh.unionByName(kept)
    path = new_snapshot(root)
    # Not partitioned: the table has few rows, and a folder for each slice would take longer than the simulation.
    fresh.write.parquet(path)
    return spark.read.parquet(path)


def championship_odds(spark: SparkSession, base: str, n_trials: int = odds.DEFAULT_TRIALS,
                      scored: bool = False) -> DataFrame:
    """Title odds of every slice from 100,000 simulated finishes, stored and read back.

    ``scored`` also counts the predictions of the models that are fitted here.
    """
    table = odds.championship_table(_slices(spark, base, scored), n_trials)
    return store_championship_odds(spark, table, _odds_path(spark, base, scored)).select(*BOARD)


def _odds_path(spark: SparkSession, base: str, scored: bool) -> str:
    return kept_path(spark, base, "scored_championship_odds" if scored else "championship_odds")


def _stored_odds(spark: SparkSession, base: str, scored: bool) -> DataFrame:
    """The stored title odds; simulated first if there are none yet."""
    path = latest_snapshot(spark, _odds_path(spark, base, scored))
    return spark.read.parquet(path).select(*BOARD) if path else championship_odds(spark, base, scored=scored)


def list_predictions(spark: SparkSession, base: str, scored: bool = False) -> DataFrame:
    return results.list_predictions(_predictions(spark, base, scored))


def predictions_by_round(spark: SparkSession, base: str, scored: bool = False) -> DataFrame:
    return results.predictions_by_round(_predictions(spark, base, scored))


def title_board(spark: SparkSession, base: str, scored: bool = False) -> DataFrame:
    return results.title_board(_stored_odds(spark, base, scored))


def search_title_board(spark: SparkSession, base: str, scored: bool = False) -> DataFrame:
    return results.search_title_board(_stored_odds(spark, base, scored))


def _first_league(preds: DataFrame) -> str | None:
    row = preds.agg(F.min("league").alias("l")).first()
    return row["l"] if row else None


def search_matches(spark: SparkSession, base: str) -> DataFrame:
    """All current predictions of the first league (by key), numbered in round order."""
    preds = inputs.predictions(spark, base)
    return results.search_matches(preds, _first_league(preds))


def upcoming_matches(spark: SparkSession, base: str) -> DataFrame:
    """The week of predictions starting at the first match that is not played yet."""
    preds = inputs.predictions(spark, base)
    sm = odds.slice_matches(preds, inputs.matches(spark, base, inputs.RESULTS))
    first = sm.where(~F.col("is_played")).agg(F.min("match_date").alias("d")).first()["d"]
    as_of = first - dt.timedelta(days=1) if first else dt.date.today()
    return results.upcoming_matches(preds, as_of, 7)


# --- squads and features ----------------------------------------------------


def lineup_players(spark: SparkSession, base: str) -> DataFrame:
    return squad_ops.lineup_players(inputs.matches(spark, base, inputs.LINEUPS))


def clean_player_names(spark: SparkSession, base: str) -> DataFrame:
    return squad_ops.clean_player_names(read_table(spark, base, "squad_players"),
                                        inputs.matches(spark, base, inputs.LINEUPS))


def _lookup(spark: SparkSession, base: str) -> DataFrame:
    squads = load_squads_op(read_table(spark, base, "squad_players"), keep_crawled_at=True)
    return squad_ops.player_value_lookup(squads)


def player_value_lookup(spark: SparkSession, base: str) -> DataFrame:
    return _lookup(spark, base)


def lineup_player_links(spark: SparkSession, base: str) -> DataFrame:
    """Which player of the squad list each lineup name means, spelled alike or not."""
    return name_links.link_players(inputs.matches(spark, base, inputs.LINEUPS), inputs.squads(spark, base))


def squad_value_returns(spark: SparkSession, base: str) -> DataFrame:
    """Which clubs finish above or below what their squads are worth."""
    return squad_ops.squad_value_returns(league_table(spark, base), inputs.squads(spark, base))


def squad_value_features(spark: SparkSession, base: str, other_spellings: bool = False) -> DataFrame:
    """Lineup values per match; also updates the stored feature table with both columns.

    ``other_spellings`` also values starters whose names the team's squad list spells differently.
    """
    matches = inputs.matches(spark, base)
    links = lineup_player_links(spark, base) if other_spellings else None
    values = squad_ops.squad_value_features(matches, _lookup(spark, base), links)
    out = scratch_path(spark, "squad_values")
    values.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    featured = features.featured_with_values(features.match_features(matches), stored)
    match_source.store_matches(featured, scratch_path(spark, "matches_featured"))
    return stored


def match_features(spark: SparkSession, base: str) -> DataFrame:
    """The pre-match feature table of every match."""
    return features.match_features(inputs.matches(spark, base))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """The 36 features and the label of every match where all are present."""
    matches = inputs.matches(spark, base, inputs.HISTORY + inputs.LINEUPS)
    return features.build_training_rows(matches, _lookup(spark, base))


# --- fetched pages -----------------------------------------------------------


def _on_pages(fn):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(inputs.web_pages(spark, base))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


extract_match_list = _on_pages(pages.extract_match_list)
extract_match_stats = _on_pages(pages.extract_match_stats)
extract_lineups = _on_pages(pages.extract_lineups)
extract_results = _on_pages(pages.extract_results)
extract_fixtures = _on_pages(pages.extract_fixtures)
extract_standings = _on_pages(pages.extract_standings)
extract_players = _on_pages(pages.extract_players)
extract_team_values = _on_pages(pages.extract_team_values)
extract_team_links = _on_pages(pages.extract_team_links)
crawl_matches_from_pages = _on_pages(pages.crawl_matches_from_pages)


def team_means(spark: SparkSession, base: str) -> DataFrame:
    return coverage.team_means(pages.extract_standings(inputs.web_pages(spark, base)))


def consolidated_results(spark: SparkSession, base: str) -> DataFrame:
    """One result for every match, from both crawled sites."""
    return second_source.consolidated_results(inputs.matches(spark, base, inputs.RESULTS),
                                              pages.extract_results(inputs.web_pages(spark, base)))


def crawl_queue(spark: SparkSession, base: str) -> DataFrame:
    """The pages that a crawler should fetch next."""
    fetched = inputs.web_pages(spark, base)
    return second_source.crawl_queue(fetched, pages.extract_match_list(fetched), pages.extract_team_links(fetched))


def standings_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    published = pages.extract_standings(inputs.web_pages(spark, base), with_fetch=True)
    return coverage.standings_reconciliation(published, inputs.matches(spark, base, inputs.RESULTS))


def season_coverage_gaps(spark: SparkSession, base: str, last_season: int = 2024) -> DataFrame:
    return coverage.season_coverage_gaps(
        inputs.league_catalog(spark, base), read_table(spark, base, "match_records"),
        read_table(spark, base, "squad_players"), inputs.web_pages(spark, base), last_season)


# --- training sets ------------------------------------------------------------


def season_split(spark: SparkSession, base: str) -> DataFrame:
    return splits.season_split(inputs.matches(spark, base, inputs.RESULTS))


def split_info(spark: SparkSession, base: str) -> DataFrame:
    return splits.split_info(splits.season_split(inputs.matches(spark, base, inputs.RESULTS)))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    return splits.class_weights(splits.season_split(inputs.matches(spark, base, inputs.RESULTS)))


def stratified_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return splits.stratified_split(inputs.matches(spark, base, inputs.RESULTS), seed)


def _latest_played_season(matches: DataFrame) -> str | None:
    row = (matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
           .agg(F.max("season").alias("s")).first())
    return row["s"] if row else None


def history_holdout(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Hold out the latest season with played matches against all earlier ones."""
    matches = inputs.matches(spark, base, inputs.RESULTS)
    return splits.history_holdout(matches, _latest_played_season(matches), seed)


def team_sequences(spark: SparkSession, base: str) -> DataFrame:
    matches = inputs.matches(spark, base, inputs.HISTORY)
    return splits.team_sequences(features.match_features(matches), splits.season_split(matches))


def league_summary(spark: SparkSession, base: str) -> DataFrame:
    """Split sizes and each stored model's test-season accuracy and F1 per league."""
    matches = inputs.matches(spark, base, inputs.RESULTS)
    split = splits.season_split(matches)
    scored = evaluation.scored_rows(inputs.predictions(spark, base), matches)
    return evaluation.league_summary(scored, split, splits.split_info(split))


# --- streaming ----------------------------------------------------------------


def refresh_match_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Stream the match crawls into the latest-crawl match table (restartable)."""
    root = kept_path(spark, base, "match_stream")
    table = snapshots.refresh_matches(spark, snapshots.stream_path(base, "match_records"),
                                      f"{root}/table", f"{root}/checkpoint")
    return table.select("match_date", "home_team", "away_team", "season", "league", "home_score",
                        "away_score", "round", "crawled_at")


def stream_prediction_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the prediction writes into the current predictions table (restartable)."""
    root = kept_path(spark, base, "prediction_write_stream")
    table = snapshots.upsert_predictions_stream(
        spark, snapshots.stream_path(base, "prediction_writes"), f"{root}/table", f"{root}/checkpoint")
    return table.select("match_date", "home_team", "away_team", "prediction_model",
                        "home_win_prob", "draw_prob", "away_win_prob", "season",
                        "prediction_timestamp")


def stream_league_table(spark: SparkSession, base: str) -> DataFrame:
    """Live league tables maintained from the streamed match crawls."""
    root = kept_path(spark, base, "league_table_stream")
    return snapshots.live_league_tables(spark, snapshots.stream_path(base, "match_records"),
                                        f"{root}/matches", f"{root}/tables", f"{root}/checkpoint")


# --- cleaning pipeline and export ----------------------------------------------


def preprocess_matches(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned match table, stored as Parquet with a CSV copy, read back."""
    cleaned = preprocess.preprocess_matches(inputs.matches(spark, base))
    root = scratch_path(spark, "matches_preprocessed")
    match_source.store_matches(cleaned, f"{root}/table")
    stored = spark.read.parquet(f"{root}/table").select(*cleaned.columns)
    preprocess.write_match_csv(preprocess.export_rows(stored), f"{root}/csv")
    return stored


def export_match_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the match table as crawler-layout CSV folders and return what was written."""
    path = scratch_path(spark, "match_csv")
    preprocess.write_match_csv(preprocess.export_rows(inputs.matches(spark, base)), path)
    return preprocess.read_match_csv(spark, path)


# --- models -------------------------------------------------------------------


def _model_inputs(spark: SparkSession, base: str) -> training.ModelInputs:
    columns = inputs.HISTORY + inputs.LINEUPS + ["venue"]
    return training.ModelInputs(inputs.matches(spark, base, columns), _lookup(spark, base))


def _fit_boosted(spark: SparkSession, base: str, data: training.ModelInputs, tuned: bool = False,
                 leagues: list[str] | None = None, saved: models.ModelSet | None = None) -> dict:
    """Fit the boosted models of ``leagues`` (default: all) and save them together with those in ``saved``.

    ``tuned`` takes the settings that a grid search has found.
    """
    path = latest_snapshot(spark, kept_path(spark, base, "best_params")) if tuned else None
    params = models.load_params(spark, path) if path else {}
    fitted = training.fit_boosted(data, params, leagues)
    test = training.boosted_probabilities(data, fitted)
    metrics = training.scores_by_league(test, F.array("away_win_prob", "draw_prob", "home_win_prob"), F.col("label"))
    settings = {league: asdict(params.get(league, models.BoostParams())) for league in fitted}
    if saved:
        fitted, settings, metrics = saved.models | fitted, saved.params | settings, saved.metrics | metrics
    models.save_models(spark, fitted, kept_path(spark, base, "boosted"), settings, metrics)
    return fitted


def _fit_sequence(spark: SparkSession, base: str, data: training.ModelInputs) -> models.ModelSet:
    fitted = training.fit_sequence(data)
    models.save_models(spark, fitted.models, kept_path(spark, base, "sequence"), fitted.params, fitted.metrics, fitted.scalers)
    return fitted


def _saved_boosted(spark: SparkSession, base: str, data: training.ModelInputs) -> dict:
    """The newest saved boosted models; leagues that have none are fitted first."""
    saved = models.load_set(spark, kept_path(spark, base, "boosted"), models.ThreeClassBoosted.load)
    missing = [league for league in data.leagues() if saved is None or league not in saved.models]
    return saved.models if saved and not missing else _fit_boosted(spark, base, data, leagues=missing, saved=saved)


def _saved_sequence(spark: SparkSession, base: str, data: training.ModelInputs) -> models.ModelSet:
    saved = models.load_set(spark, kept_path(spark, base, "sequence"), models.load_sequence)
    return _fit_sequence(spark, base, data) if saved is None else saved


def train_boosted(spark: SparkSession, base: str) -> DataFrame:
    """Per-league boosted trees; test-season probabilities; models saved for reuse."""
    data = _model_inputs(spark, base)
    return training.boosted_probabilities(data, _fit_boosted(spark, base, data))


def learning_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per-round training and validation loss of each league's saved boosted model."""
    data = _model_inputs(spark, base)
    return models.learning_curves(_saved_boosted(spark, base, data), data.rows)


def train_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Per-league sequence classifier; team-view probabilities of the test-season windows."""
    data = _model_inputs(spark, base)
    return training.sequence_probabilities(data, _fit_sequence(spark, base, data))


def scored_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The one table of current predictions: all prediction writes so far and all matches that models here have scored."""
    path = latest_snapshot(spark, kept_path(spark, base, "predictions"))
    writes = read_table(spark, base, "prediction_writes")
    return prediction_source.upsert(spark.read.parquet(path) if path else None, writes)


def _store_scored(spark: SparkSession, base: str, data: training.ModelInputs, scored: DataFrame) -> DataFrame:
    """Merge scored matches into the current predictions, last write wins; returns the stored table."""
    writes = training.as_prediction_writes(scored, data.matches, training.session_now(spark))
    path = prediction_source.write_snapshot(prediction_source.upsert(scored_predictions(spark, base), writes),
                                            kept_path(spark, base, "predictions"))
    return spark.read.parquet(path).select(*prediction_source.PREDICTION_COLUMNS)


def score_matches(spark: SparkSession, base: str) -> DataFrame:
    """The saved models' predictions for test-season and upcoming matches, merged into the current ones."""
    data = _model_inputs(spark, base)
    scored = training.score_matches(data, _saved_boosted(spark, base, data),
                                    _saved_sequence(spark, base, data)).checkpoint()
    _store_scored(spark, base, data, scored)
    return scored


def season_forecast(spark: SparkSession, base: str, n_trials: int = odds.DEFAULT_TRIALS) -> DataFrame:
    """Expected points and title odds of every team in its league's latest season, from the league's own model.

    The chances of the unplayed matches join the predictions, and the odds replace those of the same seasons
    in the title odds that count scored matches.
    """
    data = _model_inputs(spark, base)
    season = training.latest_season(data, _saved_boosted(spark, base, data)).checkpoint()
    chances = season.where(~F.col("is_played")).select(
        *MATCH_KEY, "league", "prediction_model", F.col("p_home").alias("home_win_prob"), F.col("p_draw").alias("draw_prob"),
        F.col("p_away").alias("away_win_prob"))
    _store_scored(spark, base, data, chances)
    board = store_championship_odds(spark, odds.championship_table(season, n_trials), _odds_path(spark, base, scored=True))
    chance = board.select(*odds.SLICE, F.col("team_name").alias("team"), "championship_probability")
    points = odds.season_progress(season).select(*odds.SLICE, "team", "remaining").join(odds.expected_final_points(season), [*odds.SLICE, "team"])
    return points.join(chance, [*odds.SLICE, "team"]).select(
        "league", "season", "team", "points", "remaining", "expected_points", F.col("championship_probability").alias("title_probability"))


def grid_search(spark: SparkSession, base: str, grid: dict[str, list] = tuning.GRID, rounds: int = tuning.ROUNDS,
                force: bool = False) -> DataFrame:
    """Cross-validated accuracy of all candidates per league; league models use the best settings later.

    A search that was stopped goes on where it was, and a finished one is returned as it is; ``force``
    starts a new one.
    """
    root = kept_path(spark, base, "tuning")
    path = None if force else latest_snapshot(spark, root, "segments")
    store = Segments(path or new_snapshot(root), tuning.SCORES)
    known = store.names(spark)
    train = _model_inputs(spark, base).rows.where(F.col("split") == "train")
    scores = tuning.search(train, features.FEATURES, store, grid, rounds)
    if store.names(spark) != known:
        models.save_params(spark, {league: models.BoostParams(**best) for league, best in tuning.best_settings(scores).items()},
                           new_snapshot(kept_path(spark, base, "best_params")))
    return scores


def param_effects(spark: SparkSession, base: str) -> DataFrame:
    """What each value of each setting does to the accuracy."""
    return tuning.param_effects(grid_search(spark, base))


def depth_rate_table(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy by tree depth and learning rate."""
    return tuning.depth_rate_table(grid_search(spark, base))


def backtest_seasons(spark: SparkSession, base: str) -> DataFrame:
    """How well each past season would have been predicted from the ones before it."""
    return backtest.backtest_seasons(_model_inputs(spark, base).rows, features.FEATURES)


def model_store(spark: SparkSession, base: str) -> DataFrame:
    """All saved league models with their version, settings and test scores, checked by using them.

    ``reload_equal`` says whether the loaded model, with its loaded scaler, has the accuracy and log loss again that were
    saved with it.
    """
    data = _model_inputs(spark, base)
    _saved_boosted(spark, base, data)
    _saved_sequence(spark, base, data)
    boosted = models.load_set(spark, kept_path(spark, base, "boosted"), models.ThreeClassBoosted.load)
    sequence = models.load_set(spark, kept_path(spark, base, "sequence"), models.load_sequence)
    again = {"xgboost": training.scores_by_league(training.boosted_probabilities(data, boosted.models),
                                             F.array("away_win_prob", "draw_prob", "home_win_prob"), F.col("label")),
             "lstm": training.scores_by_league(training.sequence_probabilities(data, sequence), F.array("p_loss", "p_draw", "p_win"), F.col("target"))}
    same = lambda a, b: a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    rows = [(league, kind, saved.version, json.dumps(saved.params[league]), bool(saved.scalers[league]), saved.metrics[league].get("rows", 0),
             saved.metrics[league].get("accuracy"), saved.metrics[league].get("log_loss"), same(saved.metrics[league], again[kind].get(league, {})))
            for kind, saved in (("xgboost", boosted), ("lstm", sequence)) for league in saved.models]
    return spark.createDataFrame(rows, "league string, model_type string, version string, params string, has_scaler boolean, rows_scored long, "
                                       "accuracy double, log_loss double, reload_equal boolean")


def train_league_models(spark: SparkSession, base: str) -> DataFrame:
    """Split, fit both models, score, store predictions and metrics; return the league summary."""
    data = _model_inputs(spark, base)
    scored = training.score_matches(data, _fit_boosted(spark, base, data, tuned=True), _fit_sequence(spark, base, data))
    stored = _store_scored(spark, base, data, scored)
    graded = evaluation.scored_rows(stored, data.matches)
    evaluation.summary_metrics(graded).write.parquet(new_snapshot(kept_path(spark, base, "league_metrics")))
    return evaluation.league_summary(graded, data.split, splits.split_info(data.split))


def load_match_csv(spark: SparkSession, base: str) -> DataFrame:
    """Round trip through the crawler's CSV layout: export the match table, load it back typed."""
    path = scratch_path(spark, "match_csv_in")
    rows = preprocess.export_rows(inputs.matches(spark, base))
    preprocess.write_match_csv(rows.withColumnRenamed("away_shots", "sway_shots"), path)
    return match_csv.load_match_csv(spark, path)
