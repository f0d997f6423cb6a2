"""Laws of the fitted models: valid probabilities, reproducible fits, better than guessing."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from matchflow.plans import inputs, training
from matchflow.sources.squads import load_squads
from matchflow.operators.squads import player_value_lookup
from matchflow.sources.tables import read_table


class _Same(defaultdict):
    """One setting for every league."""

    def get(self, key, default=None):
        return self[key]


@pytest.fixture(scope="module")
def model_inputs(spark, base):
    lookup = player_value_lookup(load_squads(read_table(spark, base, "squad_players"),
                                             keep_crawled_at=True))
    columns = inputs.HISTORY + inputs.LINEUPS + ["venue"]
    return training.ModelInputs(inputs.matches(spark, base, columns), lookup)


def test_sequence_windows(spark, model_inputs):
    seqs = model_inputs.sequences()
    sizes = seqs.select(F.size("sequence").alias("n"), F.size(F.col("sequence")[0]).alias("k")).distinct().collect()
    assert [(r["n"], r["k"]) for r in sizes] == [(5, 23)]
