"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def _corpus(spark) -> str:
    base = tempfile.mkdtemp(prefix="corpus-")
    r = random.Random(6)
    words = ["".join(r.choice("abcdefghiklmnoprstuv") for _ in range(r.randrange(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage = text(60)
    rows = [(i, text(r.randrange(40, 400)), "en", f"src{i % 3}", 1) for i in range(150)]
    rows += [(200, rows[0][1], "en", "src0", 1), (201, rows[0][1], "en", "src1", 1), (None, rows[1][1], None, None, None)]
    rows += [(210 + i, f"{text(80)} {passage} {text(80)}", "en", "src2", 1) for i in range(3)]
    rows += [(300, None, None, None, None), (301, "", "en", "src0", 0), (302, "too short", "en", "src0", 9), (303, "same words again " * 200, "en", "src1", 1),
             (304, text(30_000), "en", "src1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 150, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_stages_follow_each_other(spark):
    base = _corpus(spark)
    docs, texts = spark.read.parquet(f"{base}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.columns == columns, name
        texts[name] = [(r.doc_id, r.text) for r in docs.collect()]
    good = {i for i, _ in texts["quality rules"]}
    assert set(range(150)) <= good and not good & {300, 301, 302, 303}
    single = [i for i, _ in texts["near copies"]]
    assert len(single) == len(set(single)) and not {200, 201} & set(single) and 0 in single and 1 in single
    left = dict(texts["repeated passages"])
    assert len(left[210].split()) < 165 and left[5] == dict(texts["near copies"])[5]
    assert {i for i, _ in texts["source weights"]} <= set(single)


def test_run_packs_every_token_once(spark):
    base = _corpus(spark)
    rows = corpus_pipeline.run(spark, base).collect()
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert rows and max(filled.values()) <= 2048 and {r.doc_id for r in rows} <= set(range(400))
    short = [n for n in filled.values() if n < 2048]
    assert sum(short) < 2048


def test_empty_corpus(spark):
    base = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
