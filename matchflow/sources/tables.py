"""Readers for the crawled input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema.

    The schema is fixed rather than inferred so a malformed file fails fast
    and column pruning / filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))
