"""Repeated word windows, centroid clusters and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchflow.llm import centroids, negatives, windows

VECTORS = "vec_id long, embedding array<float>, label int, distance string"


def _texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    make = lambda k: r.choice([" ", "\n", "\t \x0b"]).join(r.choice(["a", "é", "the x", "b"]) + str(r.randrange(9)) for _ in range(k))
    shared = [make(40) for _ in range(5)]
    return [" ".join(r.choice([make(r.randrange(30)), r.choice(shared), r.choice(shared)[r.randrange(60):]]) for _ in range(r.randrange(6))) for _ in range(n)]


def _cut_by_hand(rows: list[tuple], window: int) -> collections.Counter:
    split = [(i, (t or "").encode().split()) for i, t in rows]
    least: dict[tuple, int] = {}
    for i, words in split:
        for at in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[at:at + window])
            least[key] = min(i, least.get(key, i))
    out = collections.Counter()
    for i, words in split:
        gone = {at + j for at in range(len(words) - window + 1) if i is not None and least[tuple(words[at:at + window])] < i for j in range(window)}
        out[(i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())] += 1
    return out


@pytest.mark.parametrize("sizes", [{}, {"chunk": 900, "part": 2_000, "counters": 64}])
def test_repeated_windows_equal_brute_force(spark, sizes):
    texts = _texts(4, 120)
    rows = [(500 - i, t) for i, t in enumerate(texts)] + [(1, None), (2, ""), (3, " \n "), (600, texts[5]), (600, texts[5]), (None, texts[5]), (None, None),
                                                         (700, "same " * 4_000), (701, "same " * 13), (702, "x" * 100_000), (-5, texts[7])]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "c", 1) for r in rows], "doc_id long, text string, chunk string, bits int").repartition(5)
    assert collections.Counter(map(tuple, windows.cut_repeated_windows(docs, **sizes).collect())) == _cut_by_hand(rows, 13)


def test_long_texts_are_split_in_parts(monkeypatch):
    monkeypatch.setattr(windows, "SLAB", 7)
    raw = b"  a bc  " + b"x" * 50 + b"\n\n" + b"word " * 9
    assert [w for part in windows._words(raw) for w in part] == raw.split() and len(list(windows._words(raw))) > 5


def test_no_documents_have_no_windows(spark):
    assert windows.cut_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _vectors(n: int, size: int) -> list[tuple]:
    r = np.random.default_rng(7)
    x = (r.normal(0, 1, (n, size)) + r.normal(0, 1, (5, size))[r.integers(0, 5, n)]).astype("float32")
    x[40:60] = x[40]
    return [(i, v.tolist(), int(r.integers(0, 4)), "x") for i, v in enumerate(x)]


ODD = [(1000, None, 1, "x"), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (1020, [float("nan")] * 6, 1, None), (1030, [float("inf")] * 6, 1, "x"), (1040, [1.0, 2.0], 1, "x"), (1050, [], 1, "x")]


def test_clusters_equal_brute_force(spark):
    rows = _vectors(300, 6)
    rows += rows[:3]
    found = centroids.cluster_vectors(spark.createDataFrame(rows + ODD, VECTORS).repartition(4), clusters=5, rounds=4, dimensions=6).collect()
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64)
    ids = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(rows)], "at int, vec_id long, x array<double>")
    first = [r.at for r in ids.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "x").limit(5).collect()]
    c = x[first].copy()
    for step in range(5):
        away = ((x[:, None] - c[None]) ** 2).sum(2)
        near = away.argmin(1)
        for k in range(5 if step < 4 else 0):
            if (near == k).any():
                c[k] = x[near == k].sum(0) // (near == k).sum()
    least = away.min(1)
    want = collections.Counter((r[0], int(k), int(d), int(least[near == k].sum()), int(least.sum()), tuple(c[k].tolist())) for r, k, d in zip(rows, near, least))
    assert collections.Counter((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found) == want


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [1.0, 2.0], 0, "x"), (2, [3.0, 2.0], 0, "x")]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS), dimensions=2).collect()
    assert sorted(r.cluster for r in found) == [0, 1] and {r.inertia for r in found} == {0}
    assert centroids.cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def _mine_by_hand(rows: list[tuple], every: int) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = x @ x[a]
        order = [int(j) for j in np.lexsort((ids, -score)) if ids[j] != ids[a]]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out |= {(int(ids[a]), int(ids[p]), rank + 1, int(ids[j]), int(score[p]), int(score[j])) for rank, j in enumerate(fit)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 70), ("BLOCK_ANCHORS", 9)):
        monkeypatch.setattr(negatives, name, value)
    rows = _vectors(300, 6)
    unlabelled = [(i, v, None, "x") for i, v, _, _ in rows[:1]]
    vectors = spark.createDataFrame(rows + [(2000, rows[0][1], None, "x")] + ODD, VECTORS).repartition(4)
    found = negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100 and set(map(tuple, found)) == _mine_by_hand(rows, 10)
    assert negatives.mine_negatives(spark.createDataFrame(unlabelled, VECTORS), F.lit(True)).count() == 0


def test_bounds_hold_and_rule_out_candidates():
    r = np.random.default_rng(0)
    x = np.repeat(r.normal(0, 50, (200, 8)), 8, axis=1) + r.normal(0, 5, (200, 64))
    least, most = negatives.Segments.of(x, 8).bounds(negatives.Segments.of(x[:5], 8))
    assert (least <= x[:5] @ x.T).all() and (most >= x[:5] @ x.T).all()
    assert negatives.possible(least[0], most[0], [(-10 ** 9, 10 ** 9)], 3).sum() < 20
