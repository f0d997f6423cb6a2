"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, base) and works on all that the stage before it kept; ``base`` is the folder with the
corpus tables. All stages but the last return documents with all their columns. Null and empty texts leave with the first stage, of repeated
rows one passes the second, and no documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.llm import mixing, packing, quality, repeats, simhash
from matchflow.llm.common import read_corpus
from matchflow.session import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that break the quality rules go."""
    return quality.keep_good(docs, read_corpus(spark, base, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near copies one document stays."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Passages that occur elsewhere are cut out of the texts."""
    return repeats.remove_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sources give words by weight; their documents are left out or repeated."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' places in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; every stage's result is stored before the next one starts."""
    docs = read_corpus(spark, base, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
