"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchflow.session import checkpoint_root, scratch_path

# Rows that one task may have to number at a time; larger groups are split into hash ranges.
RANKED_TOGETHER = 20_000
BATCH_ROWS = 2_000


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, pages, embeddings) of the folder ``base``.

    Texts can be long, so Python workers get fewer rows at a time than Spark's default of 10,000.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder; later steps read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def number_rows(df: DataFrame) -> DataFrame:
    """``df`` stored once as ``document``, with a number ``row`` that names each row, also where ids repeat or are null."""
    path = scratch_path(df.sparkSession, "rows")
    df.select(F.monotonically_increasing_id().alias("row"), F.struct(*df.columns).alias("document")).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_of(doc_id: Column, parts: int) -> Column:
    """A stable number from 0 to ``parts`` - 1 for a document id, from the CRC-32 of its text."""
    return F.crc32(doc_id.cast("string")) % parts


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``df``, the same ones in every run: those with the smallest key hash.

    Of a large table only about twice as many rows are sorted at all.
    """
    mixed, rows = F.xxhash64(F.lit(7), F.col(key)), df.count()
    if rows > 2 * limit:
        df = df.filter(mixed < int((2 * limit / rows - 0.5) * 2 ** 64) + 1)
    return df.orderBy(mixed, key).limit(limit)


def number_in_groups(df: DataFrame, keys: list[str], order: list[str], seed: int = 0) -> DataFrame:
    """Add ``rank``: 1, 2, ... within each group of ``keys``, in a seeded random order.

    Rows equal in ``order`` are interchangeable. A group of any size is numbered by many tasks: its
    rows are spread over hash ranges of about ``RANKED_TOGETHER`` rows, each range is numbered on its own, and
    the sizes of the ranges before it are added. ``df`` is read twice, so it should be a stored table.
    """
    spread = F.xxhash64(F.lit(seed), *order)
    share = (F.shiftrightunsigned(spread, 11).cast("double") / F.lit(float(1 << 53)))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.filter(F.col("_n") > RANKED_TOGETHER).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.col("_n") / RANKED_TOGETHER).alias("_ranges"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    condition = same[0]
    for more in same[1:]:
        condition = condition & more
    # Only groups above the bound are listed, so there are at most rows / RANKED_TOGETHER of them.
    placed = (df.join(large, condition, "left").drop(*[f"_{k}" for k in keys])
              .withColumn("_spread", spread)
              .withColumn("_range", F.floor(share * F.coalesce("_ranges", F.lit(1)))))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.filter(F.col("_ranges").isNotNull()).groupBy(*keys, "_range")
              .agg(F.count(F.lit(1)).alias("_in"))
              .withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_at"), "_before"))
    within = Window.partitionBy(*keys, "_range").orderBy("_spread", *order)
    return (placed.withColumn("rank", F.row_number().over(within).cast("long"))
            .join(starts, condition & (F.col("_range") == F.col("_at")), "left")
            .withColumn("rank", F.col("rank") + F.coalesce("_before", F.lit(0)))
            .drop("_spread", "_ranges", "_range", "_at", "_before", *[f"_{k}" for k in keys]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut the batches of a partition that is sorted by ``keys`` anew, so that no group spans two of them.

    Holds the last group and one batch at a time.
    """
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if kept is None else pa.concat_batches([kept, batch])
        last = None
        for key in keys:
            column = batch.column(key)
            same = pc.equal(column, column[-1])
            last = same if last is None else pc.and_(last, same)
        cut = pc.index(last, True).as_py()
        if cut:
            yield batch.slice(0, cut)
        kept = batch.slice(cut)
    if kept is not None:
        yield kept
