"""Near-duplicate documents by 64-bit SimHash fingerprints, linked through shared blocks of bits."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import cut_lineage, number_rows, read_corpus, whole_groups
from matchflow.llm.graph import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Different fingerprints that one task compares with each other; larger buckets take `_around`.
BUCKET = 8_192


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: each bit is the majority of that bit over the hashes of all shingles.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(words, len(found)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(last), 100_000):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:].tolist(), last[at:at + 100_000])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with the fingerprint ``print`` (64 bits in a signed long) in place of their ``text``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(*[c for c in docs.columns if c != "text"], of("text").alias("print"))


def _block_masks(max_bits: int, n: int) -> list[int]:
    """Masks of the bits that two prints within ``max_bits`` must share in at least one case.

    The 64 bits are cut into blocks; ``max_bits`` differences spoil at most that many blocks, so the pair
    agrees on all the others. More blocks give longer keys; there are as many as keep chance meetings among
    ``n`` prints rare.
    """
    blocks = max_bits + 1
    while 64 * (blocks - max_bits) // blocks < math.log2(max(n, 2)) and blocks < 2 * max_bits + 4:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(bits, blocks - max_bits)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect all prints of a bucket that are connected there: fewer links than prints."""
    found, front, rest = [], [], prints
    while rest.size:
        if not front:
            front, rest = [rest[0]], rest[1:]
        at = front.pop()
        near = np.bitwise_count(rest ^ at) <= max_bits
        if near.any():
            found.append((at, rest[near]))
            front.extend(rest[near])
            rest = rest[~near]
    return found


def _bucket_links(max_bits: int):
    """Links of all buckets of a partition that is sorted by bucket; holds one bucket and one batch."""
    def links(table: np.ndarray, key: np.ndarray, prints: np.ndarray):
        starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (table[1:] != table[:-1]))))
        sizes = np.diff(np.append(starts, len(key)))
        group = np.repeat(np.arange(len(starts)), sizes)
        small = np.repeat(sizes <= 8, sizes)
        for step in range(1, 8):
            i = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
            i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
            if i.size:
                yield prints[i], prints[i + step]
        for s, n in zip(starts[sizes > 8], sizes[sizes > 8]):
            for at, near in _tree(prints[s:s + n], max_bits):
                yield np.full(len(near), at), near

    def run(batches):
        for batch in whole_groups(batches, ["table", "key"]):
            table, key, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            yield from map(_as_batch, links(table, key, prints.view(np.uint64)))

    return run


def _as_batch(pair: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pair], ["a", "b"])


def _around(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among prints that are too many to compare in one task.

    Two prints differ in at most ``max_bits`` bits exactly if some value lies within half of that of both
    (rounded up for one of them). Every print names all values around it, and each value links the prints that
    name it to the smallest of them, so the work is linear in the prints and no group grows with the data.
    """
    def flips(most: int) -> list[int]:
        return [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]

    # With an odd limit one side reaches a bit further, so its values are tagged to link with the other side only.
    near, far = flips(max_bits // 2), flips(max_bits - max_bits // 2)
    named = lambda masks: prints.select("print", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask")).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("value"))
    least = named(near).groupBy("value").agg(F.min("print").alias("a"))
    return named(far).join(least, "value").select("a", F.col("print").alias("b")).filter("a <> b").distinct()


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the different prints within ``max_bits`` bits of each other.

    ``prints`` has one row per different ``print``. Not every close pair is listed, but whatever is connected by
    close pairs is connected by these links.
    """
    masks = _block_masks(max_bits, prints.count())
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("table", "mask")).select(
        "table", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
    large = cut_lineage(keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BUCKET).drop("n"))
    crowded = not large.isEmpty()
    small = keyed.join(large, ["table", "key"], "left_anti") if crowded else keyed
    links = (small.repartition("table", "key").sortWithinPartitions("table", "key")
             .select("table", "key", "print").mapInArrow(_bucket_links(max_bits), "a long, b long"))
    if crowded:
        links = links.union(_around(keyed.join(large, ["table", "key"], "left_semi").select("print").distinct(), max_bits))
    return links


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints``, a stored table with one row per different ``print``, with the ``root`` that all prints of a component share."""
    roots = components(link_prints(prints.select("print"), max_bits))
    return prints.join(roots, F.col("print") == F.col("node"), "left").select(*prints.columns, F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every document.

    Documents whose prints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest
    id of the documents reachable over links, the document itself included. Null and empty texts have print 0
    and are linked like any other. Repeated rows stay repeated; a component whose ids are all null has a null
    id. An empty table gives no rows; other columns are ignored.
    """
    marked = cut_lineage(fingerprints(docs.select("doc_id", "text"), words))
    prints = cut_lineage(marked.groupBy("print").agg(F.min("doc_id").alias("least")))
    placed = _rooted(prints, max_bits)
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = placed.join(named, "root").select("print", "component_id")
    return marked.join(by_print, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: exactly one row of each component stays, with all its columns.

    It is the one with the smallest id; rows without an id come last. Among rows that share an id, or have none, the
    text decides, and equal rows may stand for each other.
    """
    rows = number_rows(docs)
    marked = fingerprints(rows.select("row", "document.doc_id", F.xxhash64("document.text").alias("content"), "document.text"), words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content", "row"))
    prints = cut_lineage(marked.groupBy("print").agg(first.alias("first")))
    kept = _rooted(prints, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint as 16 hex digits and the component of near copies it belongs to."""
    found = near_duplicates(read_corpus(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
