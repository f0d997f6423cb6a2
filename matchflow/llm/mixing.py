"""Mix sources to target weights: each source gives a fixed number of words, repeating its documents if it must."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import cut_lineage, number_in_groups, number_rows, read_corpus

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEED = 17
# What is left of a budget after whole shares of every length is filled exactly up to this many words.
EXACT_WORDS = 1 << 16


def fill_exactly(budget: int, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as they can from below.

    A bounded knapsack over length counts: for every sum of words it notes the length that reached it first.
    Lengths may be used up to their counts.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached = np.full(budget + 1, -1, np.int64)
    reached[0] = len(lengths)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if reached[budget] >= 0:
            break
        if not 0 < length <= budget:
            continue
        new = np.flatnonzero(reached >= 0)
        for _ in range(int(counts[i])):
            new = new[new <= budget - length] + length
            new = new[reached[new] < 0]
            if not new.size:
                break
            reached[new] = i
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        taken[reached[at]] += 1
        at -= int(lengths[reached[at]])
    return taken


def _fill(left: int, lengths: np.ndarray, counts: np.ndarray, free: int) -> np.ndarray:
    """How many documents of each length to take for ``left`` words, of which the knapsack gets at least ``free``.

    Every length first gives its share, rounded down; then the largest lengths that fit are added until not much more than
    ``free`` and ``EXACT_WORDS`` is missing, or no document fits beside that. So the knapsack's table is bounded by
    ``free`` and the longest text.
    """
    share = max(left - free, 0) / int((lengths * counts).sum())
    more = np.floor(counts * share).astype(np.int64).clip(0, counts)
    left -= int((more * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= EXACT_WORDS + free:
            break
        extra = min(int(counts[i] - more[i]), (left - EXACT_WORDS // 2 - free) // max(int(lengths[i]), 1))
        more[i] += max(extra, 0)
        left -= max(extra, 0) * int(lengths[i])
    return more + fill_exactly(left, lengths, counts - more) if left > 0 else more


def plan_lengths(target: float, lengths: np.ndarray, counts: np.ndarray) -> tuple[int, np.ndarray]:
    """Whole passes over a source, and how many documents of each length to take once more.

    Where documents are few and long, shares can leave a gap that nothing fits. Then the knapsack gets more words to
    choose from, and the fullest plan counts.
    """
    total = int((lengths * counts).sum())
    passes = min(int(target // total), MAX_REPEATS) if total else 0
    left = round(target) - passes * total
    best = np.zeros(len(lengths), np.int64)
    if passes == MAX_REPEATS or left <= 0 or not total:
        return passes, best
    for longest in range(3):
        more = _fill(left, lengths, counts, longest * int(lengths.max()))
        if more @ lengths > best @ lengths:
            best = more
        if best @ lengths == left:
            break
    return passes, best


def count_words(docs: DataFrame) -> DataFrame:
    """``size`` of each text: its runs of characters other than ASCII white space; 0 if null."""
    @F.pandas_udf("long")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([len((t or "").encode().split()) for t in texts], dtype="int64")

    return docs.withColumn("size", words("text"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size`` of all documents.

    Sources in code point order, null last, take the weights in turn and share the words of the whole corpus by
    weight. No target is above ``MAX_REPEATS`` times its source; what is cut goes to the others by weight.
    """
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size")))
    # Sources are numbered by how many sort before them, in parts: the number of parts is fixed.
    parts = cut_lineage(totals.repartitionByRange(64, F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
                        .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = dict(parts.groupBy(part).count().collect())
    before, seen = [], 0
    for i in range(64):
        before.append(F.lit(seen))
        seen += counts.get(i, 0)
    place = F.element_at(F.array(*before), (part + 1).cast("int")) + F.col("place").bitwiseAND((1 << 33) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = parts.select("source", "source_size", weight.alias("weight"))

    most = F.col("source_size") * float(MAX_REPEATS)
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    # Raise the words per unit of weight until the sources that are not full share what the full ones leave.
    unit = 0.0
    while True:
        full = most <= F.col("weight") * unit
        held, open_weight = weighted.agg(F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        higher = (everything - held) / open_weight if open_weight else unit
        if higher <= unit * (1 + 1e-12):
            break
        unit = higher
    return weighted.select("source", "source_size", F.least(most, F.col("weight") * unit).alias("target"))


def _mix(docs: DataFrame, weights: tuple[float, ...], seed: int) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``taken`` in place of their texts; see `mix_sources`."""
    sized = cut_lineage(count_words(docs).withColumn("content", F.xxhash64("text")).drop("text"))
    targets = cut_lineage(source_targets(sized, weights))
    lengths = sized.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        passes, more = plan_lengths(float(rows["target"][0]), rows["size"].to_numpy(), rows["n"].to_numpy())
        return rows[["source", "size"]].assign(passes=passes, more=more)

    # One row for each length of a source: their number is bounded by the longest text, not by the documents.
    plans = (lengths.join(targets, same(lengths, targets)).select(lengths["source"], "size", "n", "target")
             .groupBy("source").applyInPandas(plan, "source string, size long, passes long, more long"))
    plans = cut_lineage(plans).select(F.col("source").alias("_source"), F.col("size").alias("_size"), "passes", "more")
    ranked = number_in_groups(sized, ["source", "size"], ["doc_id", "content"], seed)
    chosen = (ranked.join(plans, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
              .withColumn("taken", F.coalesce(F.col("size") * (F.col("passes") + (F.col("rank") <= F.col("more")).cast("long")), F.lit(0))))
    return chosen.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of each document.

    ``taken`` is a whole multiple of ``size``, at most ``MAX_REPEATS`` times it. Which documents are repeated depends only on the
    seed, the ids and the texts, so reruns agree; equal rows may stand for each other. A null source is a source. Texts without
    words count 0 and give nothing. An empty table gives no rows.
    """
    return _mix(docs.select("doc_id", "source", "text"), weights, seed).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The documents of the mix with all their columns, each row as many times as it is taken.

    Null and empty texts have no words to give and go. A null source is one of the sources; rows are taken one by one, whatever
    their id. An empty table gives no rows.
    """
    rows = number_rows(docs)
    copies = (_mix(rows.select("row", "document.doc_id", "document.source", "document.text"), weights, seed).filter("taken > 0")
              .select("row", F.expr("taken DIV size").cast("int").alias("copies")))
    return (rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read_corpus(spark, base, "documents"))
