"""Hard negatives: vectors of another label that score almost as high with an anchor as its positives do.

Every vector is cut into segments, and each segment's mean and deviation are stored. The product of two segments' means, plus or minus
the product of their deviations, bounds the segments' share of the score. Few long segments are compared first; candidates that the
bounds can't rule out are compared by more and shorter segments, and only what is left by all components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchflow.llm.common import cut_lineage
from matchflow.llm.top_k import quantise, scores

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
# Segments of each level, from coarse to fine.
LEVELS = (4, 16)
SHARD_ROWS = 8_192
BLOCK_ANCHORS = 4_096
# Anchors that are bounded against a whole shard at a time.
TOGETHER = 64


@dataclass
class Segments:
    """Mean and deviation of every segment of every vector, scaled so that plain products of rows bound their scores."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, many: int) -> Segments:
        starts = np.unique(np.linspace(0, vectors.shape[1], many, endpoint=False).astype(int))
        lengths = np.diff(np.append(starts, vectors.shape[1]))
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        away = vectors - np.repeat(means, lengths, axis=1)
        return cls(means * np.sqrt(lengths), np.sqrt(np.add.reduceat(away ** 2, starts, axis=1)))

    def bounds(self, own: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Least and highest possible score of each row with each row of ``own``."""
        middle, reach = own.means @ self.means.T, own.deviations @ self.deviations.T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding never rules out a candidate
        return middle - reach, middle + reach

    def __getitem__(self, rows) -> Segments:
        return Segments(self.means[rows], self.deviations[rows])


def possible(least: np.ndarray, most: np.ndarray, wanted: list[tuple[int, int]], k: int) -> np.ndarray:
    """Which candidates can be among the ``k`` highest scores within any of the ``wanted`` ranges, given bounds of their scores."""
    keep = np.zeros(len(least), bool)
    for low, high in wanted:
        found = (most >= low) & (least <= high)
        sure = least[(least >= low) & (most <= high)]
        if len(sure) >= k:
            found &= most >= np.partition(sure, -k)[-k]
        keep |= found
    return keep


class Shard:
    """Candidates with their segments on every level."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.levels = [Segments.of(vectors.astype(float), many) for many in LEVELS]

    def search(self, anchors: Shard, wanted: list[list[tuple[int, int]]], k: int, same_label: bool) -> list[tuple[int, int, int, int]]:
        """Anchor, number of the range, candidate and score of the ``k`` highest scores in each anchor's ranges; ties go to smaller ids."""
        out = []
        for at in range(0, len(anchors.ids), TOGETHER):
            least, most = self.levels[0].bounds(anchors.levels[0][at:at + TOGETHER])
            for i, (low, high) in enumerate(zip(least, most), at):
                rows = np.flatnonzero((self.labels == anchors.labels[i]) == same_label)
                rows = rows[self.ids[rows] != anchors.ids[i]]
                rows = rows[possible(low[rows], high[rows], wanted[i], k)]
                for own, level in zip(anchors.levels[1:], self.levels[1:]):
                    low, high = level[rows].bounds(own[i:i + 1])
                    rows = rows[possible(low[0], high[0], wanted[i], k)]
                exact = scores(anchors.vectors[i:i + 1], self.vectors[rows])[0]
                for number, (low, high) in enumerate(wanted[i]):
                    fits = np.flatnonzero((exact >= low) & (exact <= high))
                    best = fits[np.lexsort((self.ids[rows[fits]], -exact[fits]))[:k]]
                    out += [(int(anchors.ids[i]), number, int(self.ids[rows[j]]), int(exact[j])) for j in best]
        return out


def _best(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``number`` of the wanted range, ``rank``, ``vec_id`` and ``score``, over all shards of the candidates.

    Blocks of anchors meet shards of candidates, both of bounded size.
    """
    shards, blocks = (-(-df.count() // size) or 1 for df, size in ((candidates, SHARD_ROWS), (anchors, BLOCK_ANCHORS)))
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def rows(table: pd.DataFrame) -> Shard:
        return Shard(np.stack(table["x"].to_numpy()), table["vec_id"].to_numpy(), table["label"].to_numpy())

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            wanted = [[(r["low"], r["high"]) for r in ranges] for ranges in asked["wanted"]]
            found = rows(held).search(rows(asked), wanted, k, same_label)
        return pd.DataFrame(found, columns=["anchor_id", "number", "vec_id", "score"]).astype("int64")

    keys = ["block", "shard", "dims"]
    found = (anchors.withColumn("block", deal(blocks, 1)).withColumn("shard", every(shards)).groupBy(*keys)
             .cogroup(candidates.withColumn("shard", deal(shards, 2)).withColumn("block", every(blocks)).groupBy(*keys))
             .applyInPandas(answer, "anchor_id long, number long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """For every anchor and positive the best-scoring vectors of other labels between ``lowest`` and ``highest`` percent of its score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Anchors are the rows of
    ``vectors`` (``vec_id``, ``embedding``, ``label``) that fulfil ``is_anchor``; an anchor's positives are the rows of its label that score
    highest. Scores are whole inner products of floor(scale * x); ties go to smaller ids. Rows with a null id, label, vector or
    component, or a non-finite one, take no part; vectors of different lengths have no score. A row with the anchor's id is no candidate;
    other repeated rows are candidates once each, and a repeated anchor asks once. Anchors without positives or negatives, and an empty
    table, give no rows. Other columns are ignored.
    """
    rows = cut_lineage(quantise(vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL"), scale, "label"))
    anchors = cut_lineage(rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "x", "dims")).alias("own")).select("vec_id", "own.*"))
    pair = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    # The ends of the 64-bit range, which is every score.
    anything = F.array(pair(F.lit(-(1 << 63)), F.lit((1 << 63) - 1)))
    found = _best(anchors.withColumn("wanted", anything), rows, positives, same_label=True)
    # At most ``positives`` ranges for each anchor, numbered by their place in the list.
    known = cut_lineage(found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("good")))
    share = lambda p: pair(F.ceil(p["score"] * lowest / F.lit(100).cast("decimal(3,0)")), F.floor(p["score"] * highest / F.lit(100).cast("decimal(3,0)")))
    asked = anchors.join(known.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("wanted", F.transform("good", share)).drop("good")
    hard = _best(cut_lineage(asked), rows, negatives, same_label=False)
    good = F.col("good")[F.col("number").cast("int")]
    return hard.join(known, "anchor_id").select("anchor_id", good["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                                                good["score"].alias("positive_score"), F.col("score").alias("negative_score"))
