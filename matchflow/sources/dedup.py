"""Keep-the-latest deduplication shared by the match, squad and prediction loaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest.

    Expressed as ``max(struct(order..., rest...))`` grouped by the key, so
    Spark combines repeated crawls map-side before the shuffle: a key that
    is crawled many times (or one hot league) never lands whole in one
    task.  The remaining columns follow the order columns in the struct,
    which makes the choice deterministic even for rows tied on ``order``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    return (df.groupBy(*key).agg(F.max(packed).alias("_latest"))
            .select(*key, *[F.col(f"_latest.{c}").alias(c) for c in rest])
            .select(*df.columns))
