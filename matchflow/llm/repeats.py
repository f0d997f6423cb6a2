"""Remove every passage that occurs elsewhere: windows of a fixed number of bytes, grouped by content in two passes.

Only as much of a window is looked at as it takes to tell it from the others, most significant digit first. The first digit of a window is the
hash of one short piece of its bytes, the piece with the smallest hash. Windows whose piece occurs once are done with. Neighbouring windows mostly
share that piece, so they travel as one run, about one row for 65 bytes of text. The second digit is the hash of the remaining
bytes: of the whole run at first, and window by window only where runs with the same piece differ. Groups that are left after it are the
repeated windows. No suffix array is made: sorting a row for every byte would take many times the disk that the texts do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.llm.common import read_corpus, whole_groups
from matchflow.session import scratch_path

WINDOW = 200
PIECE = 32
# Bytes that one numpy step works on; longer texts are taken in overlapping parts.
SLAB = 1 << 18
# Different runs with one piece whose windows one task compares; more take an aggregation over all tasks.
TOGETHER = 32_768

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)
_RUNS = "id long, piece long, rest long, start long, many long"
_SPANS = "piece long, id long, start long, many long, whole boolean, bytes binary"
_WINDOWS = "id long, piece long, rest long, start long, whole boolean"


def _powers(base: int) -> np.ndarray:
    factors = np.full(2 * SLAB + 1024, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Scanner:
    """Finds the runs of windows that share their piece with the smallest hash."""

    def __init__(self, window: int, piece: int):
        self.window, self.piece = window, piece
        base = 0x5851F42D4C957F2D
        self.up, self.down = _powers(base), _powers(pow(base, -1, 1 << 64))
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)

    def runs(self, parts: list[bytes]) -> tuple[np.ndarray, ...]:
        """For each run: part, first window in it, number of windows, hash of the piece."""
        data = np.frombuffer(b"".join(parts), np.uint8)
        ends = np.cumsum([len(p) for p in parts])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        hashes = (sums[self.piece:] - sums[:-self.piece]) * self.down[:len(data) - self.piece + 1]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
        # The place in the low bits lets the first of equal pieces win and tells where it was.
        width = self.window - self.piece + 1
        marked = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
        marked[:len(hashes)] = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        blocks = marked.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:len(data) - self.window + 1], ahead[width - 1:len(data) - self.window + width])
        inside = np.ones(len(least), bool)
        for end in ends[:-1]:
            inside[max(end - self.window + 1, 0):end] = False
        starts = np.flatnonzero(inside)
        places = (least[starts] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        part = np.searchsorted(ends, starts[first], side="right")
        begin = starts[first] - np.concatenate(([0], ends[:-1]))[part]
        return part, begin, np.diff(np.append(first, len(starts))), hashes[places[first]].view(np.int64)


def _signed(hashes: list[int]) -> np.ndarray:
    return np.array(hashes, np.uint64).view(np.int64)


def _find_runs(window: int, piece: int):
    def parts(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text.cast(pa.binary()).as_buffer() if text.is_valid else b""
                for at in range(0, len(raw) - window + 1, SLAB):
                    yield key, at, bytes(raw[at:at + SLAB + window - 1])

    def rows(scanner: _Scanner, held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        keys, offsets, raws = zip(*held)
        part, begin, many, pieces = scanner.runs(list(raws))
        digest = xxhash.xxh3_64_intdigest
        rest = _signed([digest(raws[p][b:b + m + window - 1]) for p, b, m in zip(part.tolist(), begin.tolist(), many.tolist())])
        columns = [np.array(keys)[part], pieces, rest, begin + np.array(offsets)[part], many]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "piece", "rest", "start", "many"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, held, size = _Scanner(window, piece), [], 0
        for found in parts(batches):
            held.append(found)
            size += len(found[2])
            if size >= SLAB:
                yield rows(scanner, held)
                held, size = [], 0
        if held:
            yield rows(scanner, held)

    return run


def _spans(window: int):
    """The bytes of the runs named in ``runs`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed, runs in zip(batch.column("id").to_pylist(), batch.column("packed").to_pylist(), batch.column("runs").to_pylist()):
                raw = _unpack(packed)
                yield pa.RecordBatch.from_pylist([r | {"id": key, "bytes": raw[r["start"]:r["start"] + r["many"] + window - 1]}
                                                  for r in runs], schema=_ARROW_SPANS)

    return run


_ARROW_SPANS = pa.schema([("piece", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("many", pa.int64()),
                          ("whole", pa.bool_()), ("bytes", pa.binary())])


def _digests(spans: list[bytes], window: int) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    hashes = (digest(x[i:i + window]) for x in spans for i in range(len(x) - window + 1))
    return np.fromiter(hashes, np.uint64, sum(len(x) - window + 1 for x in spans)).view(np.int64)


def _compare(window: int):
    """Runs of windows found twice among the spans with one piece; spans that are repeated whole are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["piece"]):
            piece, key, start, many, whole = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            rest = _digests(batch.column(5).to_pylist(), window)
            of = np.repeat(np.arange(len(many)), many)
            order = np.lexsort((rest, piece[of]))
            same = (rest[order][1:] == rest[order][:-1]) & (piece[of][order][1:] == piece[of][order][:-1])
            twice = np.zeros(len(rest), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            at = np.flatnonzero(twice & ~whole[of])
            first = np.flatnonzero(np.concatenate(([True], (np.diff(at) > 1) | (np.diff(of[at]) > 0)))) if at.size else at
            begin = at[first]
            offset = begin - (np.cumsum(many) - many)[of[begin]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[of[begin]], start[of[begin]] + offset, np.diff(np.append(first, len(at))))],
                                             ["id", "start", "many"])

    return run


def _spell(window: int):
    """All windows of the spans as single rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                piece, key, start, many, whole = (batch.column(i)[at:at + 1_000].to_numpy(zero_copy_only=False) for i in range(5))
                rest = _digests(batch.column(5)[at:at + 1_000].to_pylist(), window)
                begin = np.repeat(start - (np.cumsum(many) - many), many) + np.arange(len(rest))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(key, many), np.repeat(piece, many), rest, begin, np.repeat(whole, many))],
                                                 ["id", "piece", "rest", "start", "whole"])

    return run


@F.pandas_udf(T.BinaryType())
def _pack(texts: pd.Series) -> pd.Series:
    pack = zstandard.ZstdCompressor(3).compress
    return pd.Series([pack((t or "").encode()) for t in texts], dtype=object)


def _unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)


def _keyed(docs: DataFrame) -> DataFrame:
    """All columns but the text as ``row``, the text compressed for the shuffle, and an ``id``.

    A repeated or null document id alone doesn't name a row, so the text is part of the id.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("id"), _pack("text").alias("packed"),
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_windows(docs: DataFrame, texts: DataFrame, window: int = WINDOW, piece: int = PIECE) -> DataFrame:
    """For each ``id`` of ``texts`` (the documents from `_keyed`) the runs of windows that also start anywhere else, as ``cuts``."""
    runs = _stored(docs.select(F.xxhash64("doc_id", "text").alias("id"), "text").mapInArrow(_find_runs(window, piece), _RUNS), "runs")

    # First digit: pieces found once are done with.
    met = runs.groupBy("piece").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("piece")
    shared = _stored(runs.join(met, "piece", "left_semi"), "shared-runs")

    # Second digit, whole runs: equal ones are repeated from end to end.
    kinds = _stored(shared.groupBy("piece", "rest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "many")).alias("first")), "run-kinds")
    equal = shared.join(kinds.filter("n > 1"), ["piece", "rest"], "left_semi").select("id", "start", "many")

    # Second digit, single windows: one run of each kind stands for its equals.
    sizes = kinds.groupBy("piece").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")

    def spans(of: DataFrame) -> DataFrame:
        named = (kinds.join(of.select("piece"), "piece").groupBy("first.id")
                 .agg(F.collect_list(F.struct("piece", "first.start", "first.many", (F.col("n") > 1).alias("whole"))).alias("runs")))
        # Takes all columns of the texts, so that Spark can use one shuffle of them here and for the cutting.
        return texts.join(named, "id").mapInArrow(_spans(window), _SPANS)

    cuts = equal.union(spans(sizes.filter(F.col("kinds") <= TOGETHER)).repartition("piece").sortWithinPartitions("piece")
                       .mapInArrow(_compare(window), "id long, start long, many long"))
    crowded = sizes.filter(F.col("kinds") > TOGETHER)
    if not crowded.isEmpty():
        windows = _stored(spans(crowded).mapInArrow(_spell(window), _WINDOWS), "windows")
        again = windows.groupBy("piece", "rest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        cuts = cuts.union(windows.filter("NOT whole").join(again, ["piece", "rest"], "left_semi")
                          .select("id", "start", F.lit(1).cast("long").alias("many")))
    return cuts.groupBy("id").agg(F.collect_list(F.struct("start", "many")).alias("cuts"))


def cut_out(raw: bytes, cuts: np.ndarray, window: int) -> tuple[bytes, int]:
    """``raw`` without the bytes that the given runs of windows cover, and the number of gaps that leaves."""
    if not len(cuts):
        return raw, 0
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, cuts[:, 0], 1)
    np.add.at(change, cuts[:, 0] + cuts[:, 1] + window - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~covered].tobytes(), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())


def _pairs(cuts) -> np.ndarray:
    return np.array([(c["start"], c["many"]) for c in cuts] if cuts is not None else [], np.int64).reshape(-1, 2)


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of what is left.

    A byte is removed if it lies in ``window`` bytes of UTF-8 that also start at any other place, in the same
    document or another; all are judged on the texts as given. Null texts are empty. Repeated rows repeat each other
    and so lose texts of at least ``window`` bytes whole. An empty table gives no rows.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def describe(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for packed, found in zip(texts, cuts):
            raw = _unpack(packed)
            kept, spans = cut_out(raw, _pairs(found), window)
            rows.append((len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select("doc_id", "text")
    texts = _keyed(docs)
    joined = texts.join(repeated_windows(docs, texts, window), "id", "left")
    return joined.select("row.doc_id", describe("packed", "cuts").alias("found")).select("doc_id", "found.*")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut out of their texts, and all their columns.

    A character of which only some bytes are covered is cut whole. Documents of which nothing is left go; null and empty texts stay, as
    nothing is cut from them. Repeated rows repeat each other. An empty table gives no rows.
    """
    @F.pandas_udf("string")
    def shortened(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([cut_out(_unpack(t), _pairs(c), window)[0].decode(errors="ignore")
                          for t, c in zip(texts, cuts)], dtype=object)

    texts = _keyed(docs)
    joined = texts.join(repeated_windows(docs, texts, window), "id", "left").select("row", "cuts", shortened("packed", "cuts").alias("text"))
    return joined.filter("cuts IS NULL OR text <> ''").select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that occur elsewhere are cut out."""
    return find_repeats(read_corpus(spark, base, "documents"))
