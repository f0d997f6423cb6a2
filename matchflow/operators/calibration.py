"""Correct models that are too sure of themselves, or not sure enough, by how their past predictions held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.columns import normalized_probabilities
from matchflow.operators.evaluation import scored_rows
from matchflow.schemas import MATCH_KEY
from matchflow.sources.matches import played

GROUP = ["prediction_model", "league"]
HIGHEST = 10.0
# Exponents tried in each pass; every pass looks closer around the best one, so six passes find it to a millionth.
TRIED, PASSES = 25, 6

_RESULTS = ["p_away", "p_draw", "p_home"]


def _logs() -> list[Column]:
    return [F.log(F.greatest(F.col(p), F.lit(1e-15))) for p in _RESULTS]


def fit_exponents(scored: DataFrame) -> DataFrame:
    """Per model and league the ``exponent`` that gives the adjusted probabilities the least log loss; 1 if all are equally good.

    The loss has one valley in the exponent. Each pass measures all groups at once over the scored rows and keeps, for each group, the
    stretch around the best exponent.
    """
    logs = _logs()
    true = F.array(*logs)[F.col("actual")]
    rows = scored.select(*GROUP, F.array(*[log - true for log in logs]).alias("gaps")).checkpoint()
    span = rows.select(*GROUP).distinct().select(*GROUP, F.lit(0.0).alias("low"), F.lit(HIGHEST).alias("high"), F.lit(False).alias("flat"))
    for turn in range(PASSES):
        exponents = [F.col("low") + (F.col("high") - F.col("low")) * i / (TRIED - 1) for i in range(TRIED)]
        loss = lambda b: F.log(sum(F.exp(F.col("gaps")[c] * b) for c in range(3)))
        measured = rows.join(span, GROUP).groupBy(*GROUP, "low", "high", "flat").agg(F.array(*[F.avg(loss(b)) for b in exponents]).alias("losses"))
        best = (F.array_position("losses", F.array_min("losses")) - 1).cast("int")
        step = (F.col("high") - F.col("low")) / (TRIED - 1)
        flat = F.col("flat") if turn else F.array_max("losses") - F.array_min("losses") < 1e-12
        span = measured.select(*GROUP, F.greatest(F.col("low") + step * (best - 1), F.lit(0.0)).alias("low"),
                               F.least(F.col("low") + step * (best + 1), F.lit(HIGHEST)).alias("high"), flat.alias("flat")).checkpoint()
    return span.select(*GROUP, F.when(F.col("flat"), 1.0).otherwise((F.col("low") + F.col("high")) / 2).alias("exponent"))


def calibrate_predictions(predictions: DataFrame, matches: DataFrame) -> DataFrame:
    """Adjusted probabilities of every prediction whose match isn't played.

    Each probability is raised to the exponent of its model and league, and the three are made to sum to 1 again: below 1
    the exponent makes a model more careful, above 1 bolder. Models and leagues without scored predictions keep theirs.
    """
    exponents = fit_exponents(scored_rows(predictions, matches))
    unplayed = (predictions.join(matches.where(played()).select(*MATCH_KEY), MATCH_KEY, "left_anti")
                .select(*MATCH_KEY, *GROUP, *normalized_probabilities()).join(exponents, GROUP, "left")
                .withColumn("exponent", F.coalesce("exponent", F.lit(1.0))))
    grown = [F.exp(log * F.col("exponent")) for log in _logs()]
    away, draw, home = (g / sum(grown) for g in grown)
    return unplayed.select(*MATCH_KEY[:3], "prediction_model", "league", "season", "exponent", home.alias("home_win_prob"),
                           draw.alias("draw_prob"), away.alias("away_win_prob"))
