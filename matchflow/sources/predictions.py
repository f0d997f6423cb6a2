"""Current predictions: last write per (match, model) wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.schemas import PREDICTION_KEY, PREDICTION_WRITES
from matchflow.sources.dedup import latest_per_key
from matchflow.sources.matches import store_partitioned
from matchflow.sources.stored import new_snapshot

PREDICTION_COLUMNS = PREDICTION_WRITES.fieldNames()

# DuckDB reference for the current predictions.
PREDICTIONS_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team, prediction_model
                               ORDER BY prediction_timestamp DESC) AS rn_
  FROM prediction_writes
  WHERE match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL)
WHERE rn_ = 1
"""


def current_predictions(writes: DataFrame) -> DataFrame:
    """Drop writes without date or teams; keep the latest write of every key.

    Rows are kept unchanged, unusable probabilities included.  The result
    does not depend on the order or batching of the writes.
    """
    valid = writes.where(F.col("match_date").isNotNull() & F.col("home_team").isNotNull()
                         & F.col("away_team").isNotNull())
    return latest_per_key(valid, PREDICTION_KEY, ["prediction_timestamp"]).select(*PREDICTION_COLUMNS)


def upsert(current: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Merge new writes into the current table; the later write of a key wins."""
    merged = writes.select(*PREDICTION_COLUMNS)
    if current is not None:
        merged = current.select(*PREDICTION_COLUMNS).unionByName(merged)
    return current_predictions(merged)


def write_snapshot(predictions: DataFrame, root: str, files_per_partition: int = 4) -> str:
    """Write ``predictions`` as a new snapshot under ``root``, partitioned by season and model."""
    path = new_snapshot(root)
    store_partitioned(predictions, path, ["season", "prediction_model"], files_per_partition,
                      PREDICTION_KEY[:3], mode="append")
    return path
