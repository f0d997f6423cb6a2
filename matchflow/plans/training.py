"""Model training, scoring and storage per league, end to end on Spark."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.columns import match_label, predicted_label
from matchflow.operators import models, splits
from matchflow.operators.squads import squad_value_features
from matchflow.plans.features import FEATURES, featured_with_values, match_features
from matchflow.schemas import MATCH_KEY
from matchflow.session import scratch_path
from matchflow.sources.matches import store_partitioned


class ModelInputs:
    """Feature table, season split and assembled vectors shared by the model jobs."""

    def __init__(self, matches: DataFrame, lookup: DataFrame):
        self.matches = matches
        self._windows: dict[str, DataFrame] = {}
        self.featured = featured_with_values(match_features(matches),
                                             squad_value_features(matches, lookup))
        self.split = splits.season_split(matches)
        complete = self.featured.dropna(subset=FEATURES).select(
            *MATCH_KEY, "league", *[F.col(c).cast("double").alias(c) for c in FEATURES],
            F.col("match_result").alias("label"))
        with_split = complete.join(self.split.select(*MATCH_KEY, "split"), MATCH_KEY, "left")
        # Materialised once: every fit, scoring pass and metric reads these rows.
        self.rows = models.assemble(with_split, FEATURES).checkpoint(eager=True)

    def leagues(self) -> list[str]:
        """Leagues with a full season split (a handful of names)."""
        return sorted(r["league"] for r in self.split.select("league").distinct().collect())

    def test_seasons(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").select("league", "season").distinct()

    def scalers(self) -> dict[str, dict]:
        """Mean and deviation of the step features by league: a few numbers for each."""
        return {r["league"]: {c: r[c] for c in r.asDict() if c != "league"} for r in splits.step_scalers(self.featured, self.split).collect()}

    def sequences(self, scalers: dict[str, dict] | None = None) -> DataFrame:
        """Windows of the leagues that have a scaler, standardised by it; by default by new ones."""
        scalers = self.scalers() if scalers is None else scalers
        names = [f"{kind}_{c}" for kind in "ms" for c in splits.STEP_FEATURES]
        table = self.rows.sparkSession.createDataFrame([(league, *[s[n] for n in names]) for league, s in scalers.items()],
                                                       "league string, " + ", ".join(f"{n} double" for n in names))
        seqs = splits.team_sequences(self.featured, self.split, scalers=table)
        seqs = seqs.join(self.split.select(*MATCH_KEY, "split"), MATCH_KEY, "left")
        return models.sequence_vectors(seqs)

    def windows(self, scalers: dict[str, dict]) -> DataFrame:
        """The vectors of :meth:`sequences`, stored once by league, so that a league's model reads no other league's rows."""
        key = json.dumps(scalers, sort_keys=True)
        if key not in self._windows:
            path, seqs = scratch_path(self.rows.sparkSession, "windows"), self.sequences(scalers).drop("sequence")
            store_partitioned(seqs, path, ["league"], 1, [*MATCH_KEY, "team"])
            self._windows[key] = self.rows.sparkSession.read.schema(seqs.schema).parquet(path)
        return self._windows[key]


def _all_of(parts: list[DataFrame], columns: DataFrame) -> DataFrame:
    """The rows of all leagues; no rows, with the columns of ``columns``, if no league has a model."""
    return reduce(DataFrame.unionByName, parts or [columns.where(F.lit(False))])


def fit_boosted(inputs: ModelInputs, params: dict[str, models.BoostParams] | None = None,
                leagues: list[str] | None = None) -> dict[str, models.ThreeClassBoosted]:
    """One boosted model per league, with the league's tuned parameters where it has some."""
    return models.fit_boosted_by_league(inputs.rows, inputs.leagues() if leagues is None else leagues, {} if params is None else params)


def boosted_probabilities(inputs: ModelInputs, fitted: dict[str, models.ThreeClassBoosted]) -> DataFrame:
    """Each league's model on its test season."""
    test = inputs.rows.where(F.col("split") == "test")
    return models.score_leagues(fitted, test).select(
        *MATCH_KEY, "league", "label", "away_win_prob", "draw_prob", "home_win_prob", "predicted_result")


def fit_sequence(inputs: ModelInputs, params: models.SequenceParams = models.SequenceParams()) -> models.ModelSet:
    """One sequence classifier per league that has training windows, with the scaler its windows need."""
    scalers = inputs.scalers()
    seqs = inputs.windows(scalers)
    ready = sorted(r["league"] for r in seqs.where(F.col("split") == "train").select("league").distinct().collect())
    fitted = models.ModelSet(models.fit_sequence_by_league(seqs, ready, params), {league: asdict(params) for league in ready}, {},
                             {league: scalers[league] for league in ready})
    found = sequence_probabilities(inputs, fitted)
    fitted.metrics = scores_by_league(found, F.array("p_loss", "p_draw", "p_win"), F.col("target"))
    return fitted


def scores_by_league(found: DataFrame, chances: F.Column, label: F.Column) -> dict[str, dict]:
    """Rows, accuracy and log loss by league, from the chances of labels 0, 1 and 2."""
    right = (F.array_position(chances, F.array_max(chances)) - 1 == label).cast("double")
    loss = -F.log(F.greatest(chances[label.cast("int")], F.lit(1e-15)))
    rows = found.where(label.isNotNull()).groupBy("league").agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"), F.avg(loss).alias("log_loss"))
    return {r["league"]: {"rows": r["rows"], "accuracy": r["accuracy"], "log_loss": r["log_loss"]} for r in rows.collect()}


def sequence_probabilities(inputs: ModelInputs, fitted: models.ModelSet) -> DataFrame:
    """Team-view probabilities of each league's test-season windows."""
    test = inputs.windows(fitted.scalers).where(F.col("split") == "test")
    zeros = [F.lit(0.0).alias(c) for c in ("p_loss", "p_draw", "p_win")]
    return _all_of([models.sequence_probabilities(m, test.where(F.col("league") == league))
                    for league, m in fitted.models.items()], test.select("*", *zeros)).select(
        *MATCH_KEY, "league", "team", "is_home", "target", "p_loss", "p_draw", "p_win")


def _scoring_rows(inputs: ModelInputs) -> DataFrame:
    """Matches of each league's test season plus unplayed matches of later seasons."""
    tests = inputs.test_seasons().withColumnRenamed("season", "test_season")
    m = inputs.matches.join(tests, "league")
    unplayed = F.col("home_score").isNull() | F.col("away_score").isNull()
    keep = (F.col("season") == F.col("test_season")) | ((F.col("season") > F.col("test_season")) & unplayed)
    return m.where(keep).select(*MATCH_KEY, "league", match_label().alias("actual_result"))


def score_matches(inputs: ModelInputs, boosted: dict[str, models.ThreeClassBoosted],
                  sequence: models.ModelSet) -> DataFrame:
    """Predictions of both models for the scoring rows, in the stored prediction layout."""
    targets = _scoring_rows(inputs)
    keys = targets.select(*MATCH_KEY)
    scored = models.score_leagues(boosted, inputs.rows.join(keys, MATCH_KEY))
    out = [scored.select(*MATCH_KEY, "home_win_prob", "draw_prob", "away_win_prob").withColumn("prediction_model", F.lit("xgboost"))]
    seqs = inputs.windows(sequence.scalers)
    team_views = [models.sequence_probabilities(model, seqs.where(F.col("league") == league)) for league, model in sequence.models.items()]
    if team_views:
        per_match = models.match_view(reduce(DataFrame.unionByName, team_views).join(keys, MATCH_KEY))
        out.append(per_match.select(*MATCH_KEY, "home_win_prob", "draw_prob", "away_win_prob").withColumn("prediction_model", F.lit("lstm")))
    preds = reduce(DataFrame.unionByName, out)
    total = F.col("home_win_prob") + F.col("draw_prob") + F.col("away_win_prob")
    preds = preds.select(*MATCH_KEY, "prediction_model",
                         (F.col("home_win_prob") / total).alias("home_win_prob"),
                         (F.col("draw_prob") / total).alias("draw_prob"),
                         (F.col("away_win_prob") / total).alias("away_win_prob"))
    return (preds.join(targets, MATCH_KEY)
            .select(*MATCH_KEY, "league", "prediction_model", "home_win_prob", "draw_prob",
                    "away_win_prob", predicted_label().alias("predicted_result"), "actual_result"))


# Chances of a match for which a feature is missing.
UNKNOWN = {"home_win_prob": 0.33, "draw_prob": 0.33, "away_win_prob": 0.34}


def latest_season(inputs: ModelInputs, fitted: dict[str, models.ThreeClassBoosted]) -> DataFrame:
    """All matches of the latest season of every league that has a model, as a slice of predicted matches."""
    last = inputs.matches.groupBy("league").agg(F.max("season").alias("season"))
    season = inputs.matches.join(last, ["league", "season"]).where(F.col("league").isin(list(fitted)))
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    open_rows = inputs.rows.join(season.where(~played).select(*MATCH_KEY), MATCH_KEY)
    known = models.score_leagues(fitted, open_rows).select(*MATCH_KEY, *UNKNOWN)
    home, draw, away = (F.coalesce(F.col(c), F.lit(p)) for c, p in UNKNOWN.items())
    return season.join(known, MATCH_KEY, "left").select(
        "league", "season", F.lit("xgboost").alias("prediction_model"), *MATCH_KEY[:3],
        *[F.when(played, F.col(c)).alias(c) for c in ("home_score", "away_score")], played.alias("is_played"),
        home.alias("p_home"), draw.alias("p_draw"), away.alias("p_away"))


def as_prediction_writes(scored: DataFrame, matches: DataFrame, when: dt.datetime) -> DataFrame:
    """Scored rows in the prediction-writes layout, stamped with the run time."""
    info = matches.select(*MATCH_KEY, "round", "venue")
    return (scored.join(info, MATCH_KEY, "left")
            .select("match_date", "round", "home_team", "away_team", "home_win_prob", "draw_prob",
                    "away_win_prob", "league", "season", "venue", "prediction_model",
                    F.lit(when).cast("timestamp").alias("prediction_timestamp")))


def session_now(spark: SparkSession) -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
