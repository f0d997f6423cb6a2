"""Near copies, repeated passages and numbering against brute force, on small invented texts."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
import xxhash

from matchflow.llm import common, repeats, simhash

DOCS = "doc_id long, text string"


def _texts(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    make = lambda k: " ".join(r.choice(["the", "reon", "é", "thwh"]) + str(r.randrange(60)) for _ in range(k))
    shared = [make(70) for _ in range(4)]
    return [" ".join(r.choice([make(r.randrange(80)), r.choice(shared), r.choice(shared)[r.randrange(90):]])
                     for _ in range(r.randrange(6))) for _ in range(n)]


def _odd_rows() -> list[tuple]:
    texts = _texts(5, 90)
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(200, None), (201, ""), (202, "ab " * 500), (203, texts[3]), (203, texts[3]), (None, texts[4]), (None, None),
                   (204, "a" * 199), (205, "b" * 200), (206, "b" * 201)]


def _cut_by_hand(rows: list[tuple], window: int) -> collections.Counter:
    raws, seen = [(t or "").encode() for _, t in rows], collections.Counter()
    for raw in raws:
        seen.update(raw[i:i + window] for i in range(len(raw) - window + 1))
    out = collections.Counter()
    for (doc_id, _), raw in zip(rows, raws):
        covered = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            if seen[raw[i:i + window]] > 1:
                covered[i:i + window] = b"\1" * window
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        spans = sum(1 for part in bytes(covered).split(b"\0") if part)
        out[(doc_id, len(raw), sum(covered), spans, hashlib.sha256(kept).hexdigest())] += 1
    return out


@pytest.mark.parametrize("together, slab", [(repeats.TOGETHER, repeats.SLAB), (1, 700)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, together, slab):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = _odd_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS + ", cuts int, packed string").repartition(3)
    assert collections.Counter(map(tuple, repeats.find_repeats(docs).collect())) == _cut_by_hand(rows, 200)


def test_removing_repeats_keeps_columns_and_clean_texts(spark):
    same = " ".join(f"passage{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "first " + same, "a"), (2, "second " + same, "b"), (3, "clean", None), (4, same, "c")],
                                 DOCS + ", id string")
    found = {r.doc_id: (r.text, r.id) for r in repeats.remove_repeats(docs).collect()}
    # The space before the passage is part of windows that both texts share.
    assert found == {1: ("first", "a"), 2: ("second", "b"), 3: ("clean", None)}


def _fingerprint_by_hand(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 1])
def test_near_copies_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    r = random.Random(3)
    rows = [(i, t) for i, t in enumerate(_texts(8, 30))] + [(90, None), (91, ""), (92, "Ä B"), (92, "Ä B"), (93, "Ä b")]
    for i in range(40):
        words = (r.choice(rows[:30])[1] or "x").split()
        for _ in range(r.randrange(3)):
            words[r.randrange(len(words)) if words else 0:][:1] = ["changed"]
        rows.append((100 + i, " ".join(words[r.randrange(2):])))
    prints = [_fingerprint_by_hand(t) for _, t in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    want = collections.Counter((d, p - (1 << 64) if p >> 63 else p, least[find(i)]) for i, ((d, _), p) in enumerate(zip(rows, prints)))
    assert collections.Counter(map(tuple, simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect())) == want
    kept = {x.doc_id for x in simhash.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == set(least.values())


def test_one_row_of_repeated_rows_survives_both_steps(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("twice"), "a"), (1, text("twice"), "a"), (None, text("unnamed"), "b"), (None, text("unnamed"), "c"),
            (None, text("named"), "d"), (7, text("named"), "e"), (5, text("named"), "f"), (None, text("alone"), "g"), (8, text("alone too"), None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, DOCS + ", row string").repartition(4))
    found = sorted(((r.doc_id, r.text) for r in repeats.remove_repeats(kept).collect()), key=repr)
    assert found == sorted([(1, text("twice")), (None, text("unnamed")), (5, text("named")), (None, text("alone")), (8, text("alone too"))], key=repr)
    assert kept.columns == ["doc_id", "text", "row"] and {r.row for r in kept.collect()} > {"a", "f", "g", None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert repeats.find_repeats(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_numbering_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(common, "RANKED_TOGETHER", 7)
    rows = [("a", i) for i in range(100)] + [("b", 1), (None, 1), (None, 2)]
    found = common.number_in_groups(spark.createDataFrame(rows, "k string, v long"), ["k"], ["v"]).collect()
    ranks = collections.defaultdict(list)
    for row in found:
        ranks[row.k].append(row["rank"])
    assert {k: sorted(v) for k, v in ranks.items()} == {"a": list(range(1, 101)), "b": [1], None: [1, 2]}
