"""Jobs without a reference query, on hand-made rows with worked results or against the operators they are made of."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows_of_spark
from matchflow.functions.columns import percentage_fraction
from matchflow.operators import profiling
from matchflow.plans import features, jobs
from matchflow.schemas import MATCH_KEY


def test_percentages(spark):
    rows = spark.createDataFrame([("55%",), (" 7.5 % ",), ("-3",), ("n/a",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(percentage_fraction("t")).collect()] == [0.55, 0.075, -0.03, None, None, None]


def test_histogram_of_squad_values(spark):
    values = spark.createDataFrame([(v,) for v in (0.0, 500_000.0, 1_000_000.0, 1_999_999.0, 2_000_000.0, None)], "market_value_eur double")
    found = [tuple(r) for r in profiling.squad_value_histogram(values, 2).orderBy("bin").collect()]
    assert found == [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 3)]


def test_training_rows_are_complete(spark, base):
    found = jobs.training_rows(spark, base).cache()
    featured = jobs.match_features(spark, base)
    known = [c for c in features.FEATURES if c not in features.SQUADS]
    want = featured.dropna(subset=[*known, "match_result"])
    assert len(features.FEATURES) == 36 and found.columns == [*MATCH_KEY, "league", *features.FEATURES, "label"]
    same = [*MATCH_KEY, *[F.col(c).cast("double").alias(c) for c in known]]
    assert rows_of_spark(found.select(*same, "label")) == rows_of_spark(want.select(*same, "match_result"))
