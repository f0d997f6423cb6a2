"""Walk forward through past seasons: each is predicted by a model that has seen earlier ones only."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators.boosting import TreeParams, fit_trees
from matchflow.operators.tuning import bounded_rows, spread_groups
from matchflow.schemas import MATCH_KEY

# About so many earlier matches of a league are fitted; most leagues have fewer. All matches of a tested season are predicted, by
# as many tasks as it takes at this size.
FIT_ROWS = 50_000
TEST_ROWS = 50_000
PARAMS = TreeParams(patience=50)


def _baselines(rows: DataFrame) -> DataFrame:
    """Per league and season: its matches, those of earlier seasons, how many those are, and their most frequent label."""
    counts = rows.groupBy("league", "season").agg(F.count(F.lit(1)).alias("test_matches"), *[F.count_if(F.col("label") == c).alias(f"_{c}") for c in range(3)])
    earlier = Window.partitionBy("league").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    seen = [F.sum(f"_{c}").over(earlier).alias(f"_{c}") for c in range(3)]
    known = counts.select("league", "season", "test_matches", F.count(F.lit(1)).over(earlier).alias("seasons"), F.max("season").over(earlier).alias("last"), *seen)
    usual = F.array_max(F.array(*[F.struct(F.col(f"_{c}").alias("n"), F.lit(-c).alias("label")) for c in range(3)]))
    return known.where("seasons >= 2").select("league", "season", "last", "test_matches", (F.col("_0") + F.col("_1") + F.col("_2")).alias("train_matches"),
                                              (-usual["label"]).alias("usual"))


def backtest_seasons(rows: DataFrame, features: list[str], params: TreeParams = PARAMS) -> DataFrame:
    """Accuracy and log loss of every league and season with at least two earlier ones, next to always guessing the usual result.

    ``rows`` has the match key, ``league``, ``label`` (null if not played: left out) and the ``features``. The last earlier season tells the fit when to stop, so no
    match of the tested season or a later one has a part in it.
    """
    rows = rows.where("label IS NOT NULL").select(*MATCH_KEY, "league", F.col("label").cast("int").alias("label"), F.array(*[F.col(c).cast("double") for c in features]).alias("x")).checkpoint()
    tested = _baselines(rows).checkpoint()
    seasons = tested.select("league", F.col("season").alias("tested"), "last")
    earlier = rows.join(seasons, "league").where("season < tested").withColumn("validation", F.col("season") == F.col("last"))

    def fit(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(MATCH_KEY)  # samples follow the order of the rows
        model = fit_trees(np.stack(held["x"].to_numpy()), held["label"].to_numpy(), params, held["validation"].to_numpy())
        return pd.DataFrame({"league": held["league"].iloc[:1], "season": held["tested"].iloc[:1], "model": [pickle.dumps(model)]})

    fitted = spread_groups(bounded_rows(earlier, ["league", "tested"], FIT_ROWS, params.seed), ["league", "tested"], tested.count())
    models = fitted.groupBy("league", "tested").applyInPandas(fit, "league string, season string, model binary").checkpoint()
    parts = F.ceil(F.col("test_matches") / TEST_ROWS).cast("int")
    keys = ["league", "season", "part"]
    every = tested.select("league", "season", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    asked = (rows.join(tested, ["league", "season"])
             .select("league", "season", F.pmod(F.xxhash64(*MATCH_KEY), parts).cast("int").alias("part"), "x", "label", "usual"))

    def judge(model: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if model.empty or held.empty:
            return pd.DataFrame({"league": [], "season": [], "right": [], "loss": []})
        chances, labels = pickle.loads(model["model"].iloc[0]).probabilities(np.stack(held["x"].to_numpy())), held["label"].to_numpy()
        true = chances[np.arange(len(labels)), labels]
        return pd.DataFrame({"league": held["league"], "season": held["season"], "right": chances.argmax(1) == labels, "loss": -np.log(np.maximum(true, 1e-15))})

    judged = models.join(every, ["league", "season"]).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        judge, "league string, season string, right boolean, loss double")
    usual = asked.groupBy("league", "season").agg(F.avg((F.col("label") == F.col("usual")).cast("double")).alias("baseline_accuracy"))
    scores = judged.groupBy("league", "season").agg(F.avg(F.col("right").cast("double")).alias("accuracy"), F.avg("loss").alias("log_loss"))
    return (tested.join(usual, ["league", "season"]).join(scores, ["league", "season"])
            .select("league", "season", "train_matches", "test_matches", "baseline_accuracy", "accuracy", "log_loss"))
