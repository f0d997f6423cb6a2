"""Pack documents into training sequences of a fixed length, shortest pack first, almost without padding."""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import number_in_groups, read_corpus
from matchflow.session import scratch_path

MAX_TOKENS = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TEXT = "<|endoftext|>"
# Documents are dealt into so many shares; as few shares as possible are cut to fill the gaps of the packs.
SHARES = 64

_PIECES = "doc_id long, doc_tokens long, start long, length long, crc long, share int, ids binary"
_PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the text of the end token stands for that token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_TEXT: len(ranks)})


@cache
def _load_slow_tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text.

    The fast tokenizer gives up on about a million white-space characters in a row; such texts are read by the slower one of the JSON
    file that lies beside the rank file and gives the same ids.
    """
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_load_slow_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def _cut(path: str, size: int):
    """Tokenize texts and cut them into whole sequences and a rest, whose ids are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, share in zip(*(batch.column(i).to_pylist() for i in range(3))):
                ids = np.append(token_ids(path, text or ""), END_ID).astype("<u4")
                for at in range(0, len(ids), size):
                    piece = ids[at:at + size].tobytes()
                    length = len(piece) // 4
                    rows.append((doc_id, len(ids), at, length, zlib.crc32(piece), share, piece if length < size else None))
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "doc_tokens", "start", "length", "crc", "share", "ids"])

    return run


def shortest_pack_first(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns for pieces given by length: how often each is used, and its (length, offset) slots.

    Lengths are placed longest first, each into the packs that hold least so far; a new pack is opened only if it fits
    into none. Packs with equal contents are one pattern with a count, so the work depends on the number of lengths only.
    """
    open_packs: list[tuple[int, int, int, tuple | None]] = []  # least filled first: used, number, count, slots as a chain
    number = 0
    done = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                used, _, count, slots = heapq.heappop(open_packs)
                now = min(count, left)
                if now < count:
                    heapq.heappush(open_packs, (used, number, count - now, slots))
                    number += 1
                grown = [(now, 1)]
            else:
                used, slots, each = 0, None, size // length
                grown = [(left // each, each), (int(left % each > 0), left % each)]
            for count, times in grown:
                if count:
                    chain = slots
                    for i in range(times):
                        chain = (chain, length, used + i * length)
                    pack = (used + times * length, number, count, chain)
                    number += 1
                    left -= count * times
                    done.append(pack) if pack[0] == size else heapq.heappush(open_packs, pack)
    patterns = []
    for _, _, count, chain in done + sorted(open_packs, key=lambda p: p[1]):
        slots = []
        while chain:
            chain, length, offset = chain
            slots.append((length, offset))
        patterns.append((count, slots))
    return patterns


class Layout:
    """Where every piece goes: firm pieces by their rank among equals, loose ones by their place on a line of gaps."""

    def __init__(self, firm: dict[int, int], loose: dict[int, int], size: int):
        patterns = shortest_pack_first(firm, size)
        counts = np.array([c for c, _ in patterns], np.int64)
        first = np.cumsum(counts) - counts
        slots = sorted((length, p, offset) for p, (_, held) in enumerate(patterns) for length, offset in held)
        self.length, pack, self.offset = np.array(slots, np.int64).reshape(-1, 3).T
        self.first = first[pack]
        before = np.cumsum(counts[pack]) - counts[pack]
        self.before = before - before[np.searchsorted(self.length, self.length)] if len(slots) else before
        used = np.array([sum(length for length, _ in held) for _, held in patterns], np.int64)

        gaps = [(size - u, u, s, c) for u, s, c in zip(used.tolist(), first.tolist(), counts.tolist()) if u < size]
        self.gap = sum(g * c for g, _, _, c in gaps)
        total = sum(n * c for n, c in loose.items())
        rest, after = total - self.gap, int(counts.sum())
        if rest >= 0:
            gaps.append((size, 0, after, rest // size))
            after += rest // size
            # The last tokens lie in sequences whose lengths are powers of two, which need no padding.
            for bit in range(size.bit_length() - 1, -1, -1):
                if rest % size >> bit & 1:
                    gaps.append((1 << bit, 0, after, 1))
                    after += 1
        self.gap_size, self.gap_offset, self.gap_first, many = np.array([g for g in gaps if g[3]], np.int64).reshape(-1, 4).T
        self.gap_start = np.cumsum(self.gap_size * many) - self.gap_size * many
        self.loose_start, at = {}, 0
        for length in sorted(loose):
            self.loose_start[length], at = at, at + length * loose[length]
        self.fits = rest >= 0

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of firm pieces, from their length and their rank (from 0) among pieces as long."""
        keys = (self.length.astype(np.uint64) << np.uint64(48)) + self.before.astype(np.uint64)
        at = np.searchsorted(keys, (length.astype(np.uint64) << np.uint64(48)) + rank.astype(np.uint64), side="right") - 1
        return self.first[at] + rank - self.before[at], self.offset[at]

    def cuts(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of the parts of a loose piece."""
        line, done = self.loose_start[length] + rank * length, 0
        while done < length:
            at = int(np.searchsorted(self.gap_start, line + done, side="right")) - 1
            gap, inside = divmod(line + done - int(self.gap_start[at]), int(self.gap_size[at]))
            part = min(int(self.gap_size[at]) - inside, length - done)
            yield done, part, int(self.gap_first[at]) + gap, int(self.gap_offset[at]) + inside
            done += part


def _plan(found: list[tuple[int, int, int]], size: int) -> tuple[Layout, int]:
    """The layout that leaves no gap and cuts the fewest shares of the documents."""
    share = 0
    while True:
        firm, loose = {}, {}
        for at, length, n in found:
            kind = loose if at < share and length < size else firm
            kind[length] = kind.get(length, 0) + n
        layout = Layout(firm, loose, size)
        if layout.fits or share == SHARES:
            return layout, share
        share = min(share + max(1, share // 4), SHARES)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = MAX_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset there.

    Every document is its ids and an end id. Documents longer than a sequence are cut into whole sequences and a rest. Rests
    are packed by their lengths; the gaps that are left are filled by cutting the rests of a small share of the documents,
    so only sequences whose length is a power of two are shorter than ``size``. ``tokenizer`` is the path of a rank file that all
    workers can read, with the JSON file of the same tokenizer beside it. Null texts are empty and hold the end id only. Repeated rows are packed once each; an empty
    table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "pieces")
    share = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(SHARES)).cast("int")
    docs.select("doc_id", "text", share.alias("share")).mapInArrow(_cut(tokenizer, size), _PIECES).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    # At most one count per share and length.
    layout, cut = _plan([tuple(r) for r in pieces.groupBy("share", "length").count().collect()], size)

    def place_firm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tokens, start, length, crc, rank = batch.columns
            sequence, offset = layout.place(length.to_numpy(), rank.to_numpy() - 1)
            yield pa.RecordBatch.from_arrays([doc, start, length, crc, tokens, pa.array(sequence), pa.array(offset)], _NAMES)

    def place_loose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, start + at, part, zlib.crc32(ids[4 * at:4 * (at + part)]), tokens, sequence, offset)
                    for doc, tokens, start, length, ids, rank in zip(*(c.to_pylist() for c in batch.columns))
                    for at, part, sequence, offset in layout.cuts(length, rank - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 7)], _NAMES)

    is_loose = (F.col("share") < cut) & (F.col("length") < size)
    firm = number_in_groups(pieces.filter(~is_loose).select("doc_id", "doc_tokens", "start", "length", "crc"), ["length"], ["doc_id", "start"])
    placed = firm.select("doc_id", "doc_tokens", "start", "length", "crc", "rank").mapInArrow(place_firm, _PLACED)
    if not cut:
        return placed
    loose = number_in_groups(pieces.filter(is_loose).select("doc_id", "doc_tokens", "start", "length", "ids"), ["length"], ["doc_id", "start"])
    return placed.union(loose.select("doc_id", "doc_tokens", "start", "length", "ids", "rank").mapInArrow(place_loose, _PLACED))


_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def default_tokenizer() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_corpus(spark, base, "documents"), default_tokenizer())
