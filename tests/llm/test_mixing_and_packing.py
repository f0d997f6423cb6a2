"""Budgets, targets and packing on small invented tables."""

from __future__ import annotations

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
import tokenizers

from matchflow.llm import mixing, packing

DOCS = "doc_id long, text string, source string"


def test_fill_exactly_finds_the_best_sum():
    r = random.Random(1)
    for _ in range(60):
        lengths = np.array(r.sample(range(1, 30), 4))
        counts, budget = np.array([r.randrange(4) for _ in lengths]), r.randrange(1, 80)
        taken = mixing.fill_exactly(budget, lengths, counts)
        best = max(s for c in itertools.product(*[range(n + 1) for n in counts]) if (s := int(np.dot(c, lengths))) <= budget)
        assert (taken <= counts).all() and int(taken @ lengths) == best


@pytest.mark.parametrize("target, documents, best", [
    (170_000, {150_000: 1, 160_000: 1}, 160_000), (150_000, {100_000: 1, 90_000: 1, 60_000: 1}, 150_000),
    (150_000, {70_000: 2, 50_000: 2}, 140_000), (2_000_000, {150_000: 5, 400_000: 9, 7: 3}, 1_950_021)])
def test_few_long_documents_fill_a_target(target, documents, best):
    lengths, counts = np.array(list(documents)), np.array(list(documents.values()))
    passes, more = mixing.plan_lengths(target, lengths, counts)
    assert passes == 0 and (more <= counts).all() and int(more @ lengths) == best


def test_mix_reaches_targets(spark):
    r = random.Random(2)
    rows = [(i, " ".join(["w"] * r.randrange(1, 40)), s) for i, s in enumerate(["b"] * 300 + ["a"] * 100 + [None] * 20 + ["c"] * 5)]
    rows += [(900, None, "a"), (901, " \t", "zz"), (902, "x y", "a"), (902, "x y", "a")]
    docs = spark.createDataFrame([(*x, 5) for x in rows], DOCS + ", size int")
    found = mixing.mix_sources(docs).collect()
    assert sorted((f.doc_id, f.size) for f in found) == sorted((i, len((t or "").split())) for i, t, _ in rows)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    source = {i: s for i, _, s in rows}
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for f in found:
        s = source[f.doc_id]
        sizes[s] += f.size
        taken[s] += f.taken
        targets[s] = f.target
        assert f.taken <= 3 * f.size and (f.size == 0 or f.taken % f.size == 0)
    # By hand: weights go round a, b, c, zz, null; full sources drop out and the others share the rest.
    weights, full = {"a": 1, "b": 2, "c": 3, "zz": 1, None: 2}, set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items()}
        over = {s for s in weights if want[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s in weights:
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1
    copies = collections.Counter(d.doc_id for d in mixing.mixed_documents(docs).collect())
    assert all(copies[f.doc_id] * f.size >= f.taken for f in found)


def test_rows_with_shared_or_missing_ids_are_taken_one_by_one(spark):
    r = random.Random(9)
    rows = [(r.choice([None, None, 7, i]), " ".join(["w"] * r.randrange(1, 40)) + f" {i}", s) for i, s in enumerate(["a"] * 300 + ["b"] * 100 + ["c"] * 200)]
    docs = spark.createDataFrame([(*x, 5) for x in rows], DOCS + ", copies int").repartition(3)
    targets = {s.source: s.target for s in mixing.source_targets(mixing.count_words(docs)).collect()}
    mixed, words = mixing.mixed_documents(docs).collect(), collections.Counter()
    for d in mixed:
        words[d.source] += len(d.text.split())
    assert all(abs(words[s] - t) <= 1 for s, t in targets.items())
    assert max(collections.Counter(d.text for d in mixed).values()) <= 3 and mixed[0].copies == 5


def test_shortest_pack_first_holds_every_piece():
    r = random.Random(4)
    counts = {n: r.randrange(1, 50) for n in r.sample(range(1, 65), 25)}
    held = collections.Counter()
    for count, slots in packing.shortest_pack_first(counts, 64):
        end = 0
        for length, offset in sorted(slots, key=lambda s: s[1]):
            assert offset == end
            end += length
            held[length] += count
        assert end <= 64
    assert held == counts


@pytest.mark.parametrize("n", [0, 1, 150])
def test_packing_is_gapless_and_keeps_all_ids(spark, n):
    r = random.Random(6)
    rows = [(i, " ".join(r.choice(["thing", "é", "42", "<|endoftext|>", "!!"]) for _ in range(r.randrange(200)))) for i in range(n)]
    rows += [(500, None), (501, ""), (502, rows[0][1]), (502, rows[0][1])] if n > 1 else []
    path = packing.default_tokenizer()
    found = packing.pack_documents(spark.createDataFrame([(*x, 1) for x in rows], "doc_id long, text string, rank int"), path, 128).collect()
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    sequences, documents = collections.defaultdict(list), collections.Counter()
    for f in found:
        part = np.array(ids[f.doc_id][f.start:f.start + f.length], "<u4")
        assert len(part) == f.length and zlib.crc32(part.tobytes()) == f.ids_crc32 and f.doc_tokens == len(ids[f.doc_id])
        sequences[f.sequence_id].append((f.offset, f.length))
        documents[f.doc_id] += f.length
    assert documents == collections.Counter([i for i, _ in rows for _ in ids[i]])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 128 or end & (end - 1) == 0
    assert sorted(sequences) == list(range(len(sequences)))


def test_a_million_white_space_characters_are_packed(spark):
    rows = [(1, "a" + " " * 1_100_000 + "b"), (2, "\n" * 1_100_000), (3, "short")]
    path = packing.default_tokenizer()
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    for doc_id, text in rows:
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
