"""Exact nearest vectors by inner product: a ball tree for each shard, searched by branch and bound."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchflow.llm.common import bounded_sample, cut_lineage, read_corpus

K = 10
SCALE = 1024
SHARD_ROWS = 4_096
BLOCK_QUERIES = 2_048
LEAF_ROWS = 128
# Vectors that every query is compared with beforehand, so that the first shards start from a common kth score.
PROBES = 1_024
# Each wave searches so many times as many shards as all before it; the next one starts from every query's kth score so far.
GROWTH = 3


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where no sum can leave its exact range."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2.0 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    wide = queries.astype(object) @ vectors.astype(object).T
    return np.clip(wide, -(1 << 63), (1 << 63) - 1).astype(np.int64)


class BallTree:
    """Vectors halved again and again across their widest direction; each node knows its centre and radius."""

    def __init__(self, vectors: np.ndarray):
        self.centres, self.radii, self.children, self.rows = [], [], [], []
        self._split(vectors.astype(float), np.arange(len(vectors)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _split(self, vectors: np.ndarray, rows: np.ndarray) -> int:
        node, own = len(self.radii), vectors[rows]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        self.centres.append(centre)
        self.radii.append(away.max())
        self.children.append(None)
        self.rows.append(rows)
        if len(rows) > LEAF_ROWS and away.max() > 0:
            far = own[away.argmax()]
            along = own @ (own[np.linalg.norm(own - far, axis=1).argmax()] - far)
            order = np.argsort(along, kind="stable")
            self.children[node] = [self._split(vectors, rows[part]) for part in (order[:len(order) // 2], order[len(order) // 2:])]
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector in a node has a higher inner product with the query than this."""
        queries = queries.astype(float)
        reach = np.linalg.norm(queries, axis=1)[:, None]
        bound = queries @ self.centres.T + reach * self.radii
        return bound + 1e-9 * (np.abs(bound) + reach * np.linalg.norm(self.centres, axis=1)) + 1e-6


def search(tree: BallTree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray, floor: int, k: int) -> list[tuple[int, int]]:
    """The up to ``k`` best (score, id) pairs of at least ``floor``; equal scores go to the smaller id."""
    best: list[tuple[int, int]] = []
    nodes = [(-bounds[0], 0)]
    while nodes and -nodes[0][0] >= floor:
        _, node = heapq.heappop(nodes)
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(nodes, (-bounds[child], child))
            continue
        rows = tree.rows[node]
        found = scores(query[None], vectors[rows])[0]
        good = (found >= floor) & (ids[rows] != own)
        best = sorted(best + list(zip(found[good].tolist(), ids[rows][good].tolist())), key=lambda p: (-p[0], p[1]))[:k]
        if len(best) == k:
            floor = max(floor, best[-1][0])
    return best


def quantise(vectors: DataFrame, scale: int = SCALE, *keep: str) -> DataFrame:
    """``vec_id``, the columns of ``keep`` and the vector as whole numbers, floor(scale * x); without null, non-finite or empty vectors."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~bad)
            .select("vec_id", *keep, F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("x"), F.size("embedding").alias("dims")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def nearest(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors with the highest inner product with each query.

    Queries are the rows of ``vectors`` that fulfil ``is_query``; a query's own id is no candidate. Vectors of different lengths have no
    product. Queries with fewer candidates get all of them. Null and non-finite vectors take no part; repeated rows are candidates
    once each, and a repeated query is answered once; an empty table gives no rows. Blocks of queries meet shards of vectors, both of
    bounded size, in a few waves: what one wave finds tells the next which parts of its trees can't hold anything better.
    """
    rows = cut_lineage(quantise(vectors))
    many = rows.count()
    shards = -(-many // SHARD_ROWS) or 1
    # Named anew, so that Spark can tell them from the vectors they meet.
    queries = cut_lineage(rows.filter(is_query).dropDuplicates(["vec_id"]).select(*[F.col(c).alias(c) for c in rows.columns]))
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    probes = bounded_sample(rows, "vec_id", PROBES).toPandas()
    sample = {d: (_matrix(g["x"]), g["vec_id"].to_numpy()) for d, g in probes.groupby("dims")}

    @F.pandas_udf("long")
    def floor(ids: pd.Series, found: pd.Series) -> pd.Series:
        """A score that k candidates reach for sure."""
        out = []
        for own, x in zip(ids, found):
            known, names = sample.get(len(x), (np.zeros((0, len(x))), np.zeros(0)))
            reached = np.sort(scores(np.asarray(x)[None], known)[0][names != own]) if len(known) else []
            out.append(int(reached[-k]) if len(reached) >= k else -(1 << 63))
        return pd.Series(out, dtype="int64")

    at = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    queries = cut_lineage(queries.withColumn("floor", floor("vec_id", "x")).withColumn("block", at(blocks, 1)))
    rows = rows.withColumn("shard", at(shards, 2))

    def answer(questions: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(questions) and len(shard):
            points, ids, x = _matrix(shard["x"]), shard["vec_id"].to_numpy(), _matrix(questions["x"])
            tree = BallTree(points)
            bounds = tree.bounds(x)
            for i, (own, least) in enumerate(zip(questions["vec_id"], questions["floor"])):
                out += [(own, name, score) for score, name in search(tree, points, ids, x[i], own, bounds[i], least, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["block", "shard", "dims"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = start = None
    for end in wave_ends(shards):
        asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(start or 0), F.lit(end - 1))))
        held = rows.filter(F.col("shard").between(start or 0, end - 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(answer, "query_id long, vec_id long, score long")
        found = found if best is None else found.union(best.select(*found.columns))
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if end < shards:
            best = cut_lineage(best)
            reached = best.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
            queries = queries.join(reached, "vec_id", "left").withColumn("floor", F.greatest("floor", "reached")).drop("reached")
        start = end
    return best.select("query_id", "rank", "vec_id", "score")


def wave_ends(shards: int) -> list[int]:
    """Up to which shard each wave goes: 1, 4, 16 and so on, and the last to the end."""
    ends = [1]
    while ends[-1] * (GROWTH + 1) < shards:
        ends.append(ends[-1] * (GROWTH + 1))
    return ends if ends[-1] == shards else [*ends, shards]


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    return nearest(read_corpus(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
