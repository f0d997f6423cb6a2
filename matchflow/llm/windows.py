"""Cut out passages that a document with a smaller id has too: windows of a fixed number of words, found by a count-min sketch.

Most windows of a corpus are found once, and it would cost too much to shuffle them all. So two passes are made over chunks of documents.
In the first, each chunk counts its windows in rows of counters. These sketches are sparse, so only the counters in use travel, in about
a byte and a half each; they are merged slice by slice, and each chunk learns which of its counters reach two. Counters that windows share make
an estimate too high, never too low. In the second pass only windows estimated repeated travel, as 96 bits of hash and a document id, to be grouped
exactly. Both answers are one bit for each entry, in the order in which the chunk sent them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import read_corpus
from matchflow.session import scratch_path

WINDOW = 13
# Bytes of text that form a chunk; a longer document is a chunk of its own.
CHUNK = 8 << 20
# Bytes of text for each slice of the counters, and counters in each row of a slice: about ten for each window.
SLICE = 16 << 20
COUNTERS = 1 << 25
# Bytes that are split into words at a time, and words whose hashes are remembered.
SLAB = 1 << 20
KNOWN_WORDS = 300_000

_CHUNKS = "chunk long, ids array<long>, sizes array<long>, packed binary"
_SENT = "slice int, chunk long, first binary, second binary, ids binary"
_ANSWER = "slice int, chunk long, bits binary"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _squeeze(numbers: np.ndarray) -> bytes:
    """Numbers of one width compressed; bytes of equal weight lie together, so the high ones of small numbers take no room."""
    return zstandard.ZstdCompressor(1).compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes())


def _stretch(packed: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Sketch(NamedTuple):
    """Size of the sketch: every row has ``slices`` times ``counters`` counters."""

    slices: int
    counters: int
    rows: int = 2

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """The counter of each hash, numbered through all slices of a row."""
        return self.slice_of(hashes) * np.uint64(self.counters) + ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(self.counters) >> np.uint64(32))

    def slice_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(self.slices) >> np.uint64(32)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _words(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a part of it at a time."""
    at = 0
    while at < len(raw):
        space = _SPACE.search(raw, at + SLAB)
        end = space.start() if space else len(raw)
        yield raw[at:end].split()
        at = end


@dataclass
class Chunk:
    """Some documents, and two hashes of every window of ``window`` words that lies within one of them."""

    ids: np.ndarray
    named: np.ndarray
    texts: list[bytes]
    words: np.ndarray
    starts: np.ndarray
    documents: np.ndarray
    hashes: tuple[np.ndarray, np.ndarray]

    @classmethod
    def read(cls, ids: pa.ListScalar, sizes: pa.ListScalar, packed: bytes, window: int, known: _Hashes) -> Chunk:
        raw = zstandard.ZstdDecompressor().decompress(packed)
        ends = np.cumsum(sizes.values.to_numpy())
        texts = [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        found = [[np.fromiter(map(known.__getitem__, part), np.uint64, len(part)) for part in _words(text)] for text in texts]
        words = np.array([sum(map(len, parts)) for parts in found], np.int64)
        flat = np.concatenate([part for parts in found for part in parts] + [np.zeros(0, np.uint64)])
        of = np.repeat(np.arange(len(texts)), words)
        starts = np.flatnonzero(of[window - 1:] == of[:len(of) - window + 1]) if len(of) >= window else np.zeros(0, np.int64)
        factors = np.random.default_rng(17).integers(0, 1 << 63, (2, window)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        hashes = []
        for row in factors:
            total = np.zeros(max(len(flat) - window + 1, 0), np.uint64)
            for i, factor in enumerate(row):
                total += flat[i:i + len(total)] * factor
            total = total[starts]
            hashes.append(total ^ (total >> np.uint64(32)))
        return cls(ids.values.fill_null(0).to_numpy(), ids.values.is_valid().to_numpy(zero_copy_only=False), texts, words, starts, of[starts], tuple(hashes))

    def repeated(self, answers: dict[int, bytes], sketch: Sketch) -> np.ndarray:
        """The windows that are estimated to occur at least twice: all their counters do."""
        twice = np.ones(len(self.starts), bool)
        for row in range(sketch.rows):
            used, places = np.unique(sketch.place(self.hashes[row]), return_inverse=True)
            twice &= _read_bits(used // np.uint64(sketch.counters), answers, row * sketch.slices)[places]
        return twice

    def suspects(self, answers: dict[int, bytes], sketch: Sketch) -> tuple[np.ndarray, ...]:
        """Windows estimated repeated, in the order of their hashes; where a new hash begins; and the smallest id with each hash."""
        rows = np.flatnonzero(self.repeated(answers, sketch) & self.named[self.documents])
        first, second = self.hashes[0][rows], (self.hashes[1][rows] >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((self.ids[self.documents[rows]], second, first))
        rows, first, second = rows[order], first[order], second[order]
        begin = np.flatnonzero(np.concatenate(([True], (np.diff(first) > 0) | (second[1:] != second[:-1])))) if len(rows) else rows
        return rows, begin, first[begin], second[begin], self.ids[self.documents[rows[begin]]]


def _by_slice(slices: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The slices that occur in a sorted array, and where each lies."""
    begin = np.flatnonzero(np.concatenate(([True], slices[1:] != slices[:-1]))) if len(slices) else []
    for a, b in zip(begin, [*begin[1:], len(slices)]):
        yield int(slices[a]), slice(int(a), int(b))


def _read_bits(slices: np.ndarray, answers: dict[int, bytes], offset: int) -> np.ndarray:
    bits = np.zeros(len(slices), bool)
    for number, part in _by_slice(slices):
        bits[part] = np.unpackbits(np.frombuffer(answers[number + offset], np.uint8), count=part.stop - part.start)
    return bits


def _pack(limit: int):
    """Put documents together into chunks of about ``limit`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, bytes]] = []
        size, number = 0, TaskContext.get().partitionId() << 32

        def chunk() -> pa.RecordBatch:
            ids, texts = zip(*held)
            packed = zstandard.ZstdCompressor(3).compress(b"".join(texts))
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                                               pa.array([packed], pa.binary())], ["chunk", "ids", "sizes", "packed"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if held and size + len(text) > limit:
                    yield chunk()
                    held, size, number = [], 0, number + 1
                held.append((key, text))
                size += len(text) + 16
        if held:
            yield chunk()

    return run


def _over_chunks(window: int, work):
    """Run ``work`` on every chunk, with the answers it got so far, by their column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            for i in range(batch.num_rows):
                number, ids, sizes, packed, *answers = (column[i] for column in batch.columns)
                found = [{a["slice"]: a["bits"] for a in answer.as_py() or []} for answer in answers]
                yield from work(number.as_py(), Chunk.read(ids, sizes, packed.as_py(), window, known), *found)

    return run


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], ["slice", "chunk", "first", "second", "ids"])


def _fill(sketch: Sketch):
    """The counters that a chunk uses in each row, and which of them it reaches twice by itself."""
    def run(number: int, chunk: Chunk) -> Iterator[pa.RecordBatch]:
        for row in range(sketch.rows):
            used, many = np.unique(sketch.place(chunk.hashes[row]), return_counts=True)
            at, counter = used // np.uint64(sketch.counters), (used % np.uint64(sketch.counters)).astype(np.uint32)
            yield _sent([(s + row * sketch.slices, number, _squeeze(np.diff(counter[part], prepend=np.uint32(0))), np.packbits(many[part] > 1).tobytes(), None)
                         for s, part in _by_slice(at)])

    return run


def _merge(counters: int):
    """Add up one slice of all sketches; a chunk learns which of its counters are two or more."""
    def run(sent: pa.Table) -> pa.Table:
        total = np.zeros(counters, np.uint8)
        used = [np.cumsum(_stretch(x, "u4"), dtype=np.uint32) for x in sent["first"].to_pylist()]
        for found, twice in zip(used, sent["second"].to_pylist()):
            total[found] = np.minimum(total[found] + 1 + np.unpackbits(np.frombuffer(twice, np.uint8), count=len(found)), 2)
        return _answer(sent, [total[found] > 1 for found in used])

    return run


def _answer(sent: pa.Table, bits: list[np.ndarray]) -> pa.Table:
    return pa.table([sent["slice"], sent["chunk"], pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())], ["slice", "chunk", "bits"])


def _ask_exactly(sketch: Sketch):
    """The hashes of windows estimated repeated, each with the smallest document id in the chunk."""
    def run(number: int, chunk: Chunk, estimated: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        _, _, first, second, ids = chunk.suspects(estimated, sketch)
        yield _sent([(s, number, _squeeze(np.diff(first[part], prepend=np.uint64(0))), _squeeze(second[part]), _squeeze(ids[part])) for s, part in _by_slice(sketch.slice_of(first))])

    return run


def _group_exactly(sent: pa.Table) -> pa.Table:
    """A chunk learns for which of its hashes another has a smaller id."""
    first = [np.cumsum(_stretch(x, "u8"), dtype=np.uint64) for x in sent["first"].to_pylist()]
    sizes = np.cumsum([len(x) for x in first])[:-1]
    first, second, ids = np.concatenate(first), *(np.concatenate([_stretch(x, kind) for x in sent[name].to_pylist()]) for name, kind in (("second", "u4"), ("ids", "i8")))
    order = np.lexsort((ids, second, first))
    new = np.concatenate(([True], (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])))
    least = np.empty_like(ids)
    least[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return _answer(sent, np.split(ids > least, sizes))


def _cut(window: int, sketch: Sketch):
    """The documents of a chunk without the words of windows that begin in a document with a smaller id too."""
    def run(number: int, chunk: Chunk, estimated: dict[int, bytes], exact: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
        rows, begin, first, _, least = chunk.suspects(estimated, sketch)
        late = _read_bits(sketch.slice_of(first), exact, 0)
        of = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(rows))))
        gone = chunk.starts[rows[late[of] | (chunk.ids[chunk.documents[rows]] > least[of])]]
        change = np.zeros(int(chunk.words.sum()) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        at, texts, left = 0, [], []
        for text, many in zip(chunk.texts, chunk.words.tolist()):
            keep, parts, done = kept[at:at + many], [], 0
            for words in _words(text):
                parts.append(b" ".join(compress(words, keep[done:done + len(words)].tolist())))
                done += len(words)
            at += many
            texts.append(b" ".join(filter(None, parts)))
            left.append(int(keep.sum()))
        yield pa.RecordBatch.from_arrays([pa.array(chunk.ids, mask=~chunk.named), pa.array(chunk.words), pa.array(chunk.words - left), pa.array(texts, pa.binary())],
                                         ["doc_id", "n_words", "n_removed", "text"])

    return run


def cut_repeated_windows(docs: DataFrame, window: int = WINDOW, chunk: int = CHUNK, part: int = SLICE, counters: int = COUNTERS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left, its words joined by single spaces, for every document.

    A word goes if it lies in ``window`` words of its document that a document with a smaller ``doc_id`` has in the same order. All are judged
    on the texts as given, so the first document keeps its passages and every later one loses them. Words are parted by ASCII white space.
    Null texts are empty. A null id is neither smaller nor larger than others: such documents lose nothing and take nothing; rows with
    equal ids don't take from each other either. An empty table gives no rows; other columns are ignored.

    ``chunk`` and ``part`` are the bytes of text that form a chunk and a slice of the sketch, whose rows have ``counters`` each. They set
    memory and traffic, not the result.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    chunks = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(_pack(chunk), _CHUNKS), "chunks")
    size = chunks.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("size")).agg(F.sum("size")).first()[0] or 0
    sketch = Sketch(size // part + 1, counters)

    def answers(sent: DataFrame, merge, name: str) -> DataFrame:
        """What the chunks learn; one small row for each chunk."""
        bits = stored(sent.groupBy("slice").applyInArrow(merge, _ANSWER), name)
        return bits.groupBy("chunk").agg(F.collect_list(F.struct("slice", "bits")).alias(name))

    estimated = answers(chunks.mapInArrow(_over_chunks(window, _fill(sketch)), _SENT), _merge(counters), "estimated")
    suspected = chunks.join(estimated, "chunk", "left")
    exact = answers(suspected.mapInArrow(_over_chunks(window, _ask_exactly(sketch)), _SENT), _group_exactly, "exact")
    return (suspected.join(exact, "chunk", "left").mapInArrow(_over_chunks(window, _cut(window, sketch)), "doc_id long, n_words long, n_removed long, text binary")
            .withColumn("text", F.col("text").cast("string")))


def document_windows(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when passages of 13 words that an earlier one has are cut out."""
    return cut_repeated_windows(read_corpus(spark, base, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
