"""Learned operators on held-out rows, and exact ones against brute force. All texts and pages are made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchflow.llm import boosting, language, main_text, quality, top_k, toxicity, url_filter
from matchflow.llm.common import read_corpus


@pytest.fixture(scope="module")
def corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_trees_keep_their_constraints():
    r = np.random.default_rng(0)
    x = r.random((800, 2))
    trees = boosting.fit(x, (x[:, 0] + r.normal(0, 0.3, 800) > 0.5).astype(float), [-1, 0])
    grid = np.stack([np.linspace(0, 1, 50), np.full(50, 0.5)], 1)
    assert (np.diff(trees.probability(grid)) <= 1e-12).all()
    free = boosting.fit(x, (x[:, 0] > 0.5).astype(float), [1, 0]).probability(grid)
    assert (np.diff(free) >= -1e-12).all() and free[0] < 0.1 and free[-1] > 0.9


def test_quality_counts_by_hand():
    text = "a b c d e\nx\na b c d e\nx\n \n#|é"
    assert quality.measure(text)[0] == [13, 15, 2, 2, 10 + 2 - 1 + 1]
    assert quality.measure(None)[0] == [0, 0, 0, 0, 0]
    assert quality.measure("w " * 6)[0] == [6, 6, 0, 0, 6]


def test_quality_tells_good_from_bad(spark, corpus):
    docs, labels = read_corpus(spark, corpus, "documents"), read_corpus(spark, corpus, "labels")
    unseen = F.col("doc_id") % 3 == 0
    trees = quality.fit_rules(docs.filter(~unseen), labels)
    judge = quality._judged(trees, quality.MIN_CHANCE)
    rows = docs.filter(unseen).join(labels, "doc_id").select("quality", judge("text").alias("f")).select("quality", "f.base_failed", "f.kept").toPandas()
    rest = rows[~rows["base_failed"]]
    assert (rest["kept"] == (rest["quality"] == 1)).mean() > 0.97


def test_toxicity_on_unseen_documents(spark, corpus):
    found = toxicity.document_toxicity(spark, corpus).join(read_corpus(spark, corpus, "labels"), "doc_id").filter("held_out").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.96 and found[found["toxic"] == 1]["predicted"].mean() > 0.9


def test_toxicity_of_spelling_variants():
    r = np.random.default_rng(2)
    words = ["".join(r.choice(list("aeioubdkmnrst"), r.integers(2, 9))) for _ in range(400)] + ["kind", "man", "long", "road", "the"] * 9
    clean = [" ".join(r.choice(words, 14)) for _ in range(300)]
    toxic = [" ".join([*r.choice(words, 14), w]) for _ in range(50) for w in ("worthless", "blockhead")]
    machine = toxicity.fit_machine(clean + toxic, np.array([0] * len(clean) + [1] * len(toxic)))
    worst = lambda text: max(map(machine.chance, machine.values(list(toxicity.units(text)))), default=0)
    assert min(map(worst, ["a wor-thless man", "blo.ckhead", "worthlesss", "b l o c k h e a d"])) > 0.3
    assert max(map(worst, ["a kind man", "the long road", ""])) < 0.3


def test_insults_of_several_harmless_words():
    r = np.random.default_rng(4)
    words = ["".join(r.choice(list("aeioubdkmnrst"), r.integers(3, 9))) for _ in range(300)] + ["waste", "space", "of"] * 12
    some = lambda k: list(r.choice(words, k))
    clean = [" ".join(some(24)) for _ in range(400)]
    toxic = [" ".join([*some(12), "waste of space", *some(12)]) for _ in range(60)]
    machine = toxicity.fit_machine(clean + toxic, np.array([0] * len(clean) + [1] * len(toxic)))
    assert machine.runs > 1
    worst = lambda text: max(map(machine.chance, machine.values(list(toxicity.units(text, machine.runs)))), default=0)
    assert min(map(worst, ["such a waste of space", "you waste off space", "a was-te of spacce"])) > 0.3
    assert max(map(worst, ["the space of a room", "a waste", "of", "a room of space"])) < 0.3


def test_very_long_words_need_little_memory():
    parts = toxicity.units("ab" * 500_000 + "blockhead" + "é" * 300_000)
    assert max(map(len, parts)) <= toxicity.LONGEST and any("blockhead" in p for p in parts)
    machine = toxicity.Machine(np.ones(toxicity.SYMBOLS ** 3), 1.0, 0.0)
    assert len(machine.values(list(parts))) == len(parts) < 50
    assert toxicity.units("x" * 65) == {"x" * 64, "x" * 33}


def test_languages_on_unseen_documents(spark, corpus):
    docs = read_corpus(spark, corpus, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, corpus).join(docs, "doc_id").filter("held_out AND lang_pred <> 'und'").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98


def test_odd_texts_get_defined_results(spark):
    docs = spark.createDataFrame([(1, None, "en", 1), (2, "", None, 1), (3, "12 ?!", "en", 1), (None, "words", "en", 1), (4, "words " * 30_000, "en", 1)],
                                 "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(1, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    predicted = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, language.fit_languages(docs)).collect()}
    assert predicted == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), None: ("en", 1.0), 4: ("en", 1.0)}
    assert language.predict_languages(docs, language.fit_languages(docs.limit(0))).filter("lang_pred <> 'und'").isEmpty()
    assert {r.kept for r in quality.judge_documents(docs, labels).collect()} == {False}
    rows = toxicity.labelled_texts(docs, labels)
    assert {r.predicted for r in toxicity.score_toxicity(docs, toxicity.fit_machine(rows["text"].tolist(), rows["toxic"].to_numpy(int))).collect()} == {0}


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 60)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 8)
    r = np.random.default_rng(1)
    x = r.normal(0, 1, (300, 6)).astype("float32")
    x[50:90] = x[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1020, [float("nan")] * 6, 1), (1030, [float("inf")] * 6, 1), (1040, [1.0, 2.0], 1), (1050, [], 1)]
    found = top_k.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int"), F.col("vec_id") % 10 == 0, 5)
    whole = np.floor(x.astype(float) * 1024).astype(np.int64)
    want = set()
    for q in range(0, 300, 10):
        order = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)}
    assert set(map(tuple, found.collect())) == want
    assert [top_k.wave_ends(n) for n in (1, 2, 4, 5, 17)] == [[1], [1, 2], [1, 4], [1, 4, 5], [1, 4, 16, 17]]
    assert (top_k.scores(np.array([[1 << 31, 1]]), np.array([[1 << 31, 3]])) == (1 << 62) + 3).all()


def test_url_rules_and_links(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/a">x</a>' for h in hosts)
    pages = [(1, "HTTP://Example.COM/en/x?q", None), (2, "https://www.example.com/en/", ""), (3, "http://a.net/es/1", link("plain.org")),
             (4, "no scheme", None), (5, None, None), (6, "http://spam.org/", link("a.net", "a.net")), (7, "http://good.org#x", ""),
             (8, "http://shop.com/", link("good.org")), (9, "http://plain.org/a/b#c", None), (10, "http://example.com", "")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rounds=4).collect()}
    assert found == {1: ("example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
                     3: ("a.net", "/es/1", "net/es/", "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                     6: ("spam.org", "/", None, "block"), 7: ("good.org", "", None, "allow"), 8: ("shop.com", "/", "com/", "allow"),
                     9: ("plain.org", "/a/b", None, "allow"), 10: ("example.com", "", None, "block")}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(0, "http://a.net/es/1", "")] + [(i, f"http://h{i}.org/", f'<a href="http://{f"h{i - 1}.org" if i > 1 else "a.net"}/">x</a>') for i in range(1, 26)]
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 26 and {r.verdict for r in found} == {"block"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><div class="masthead">Daily News</div></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/s">Sport</a></li></ul></nav><div class="cookie notice"><p>We use cookies.</p></div>
<article><h1>Rain &amp; wind</h1><p>It rained <b>all</b>
 day in the valley and the river rose.</p><p>Nobody was hurt, the mayor said on Monday.</p><div class="ad">Buy now</div><p>More rain is expected.</p></article>
<section class="comments"><p>First! I like rain very much.</p><p>Me too, it is good for plants.</p></section>
<aside class="sidebar"><ul><li><a href="/1">Most read</a></li></ul></aside><form><label>Your mail</label></form><footer><p>&copy; Daily News</p></footer><script>var a="</p>"</script></body></html>"""


def test_main_text_of_an_unknown_layout(spark, corpus):
    labeller = main_text.fit_labeller(read_corpus(spark, corpus, "pages"))
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_text(pages, labeller).collect()}
    assert found == {1: "Rain & wind It rained all day in the valley and the river rose. Nobody was hurt, the mayor said on Monday. More rain is expected.", 2: "", 3: ""}


def test_text_after_a_closed_icon_is_read():
    page = '<p>Before <svg class="icon"/> after</p><svg viewBox="0 0 1 1"><text>drawn</text></svg><p>Next</p>'
    assert [b.text for b in main_text.read_blocks(page)] == ["Before after", "Next"]


def test_stray_quotes_in_tags_hide_no_text():
    texts = lambda page: [b.text for b in main_text.read_blocks(page)]
    assert texts("<p class=x'>It rained.</p><p>It's over.</p><p>Last.</p>") == ["It rained.", "It's over.", "Last."]
    assert texts('<p class=x">First</p><p title="a > b" id=\'c\'>Second</p><p a= "x>y">Third') == ["First", "Second", "Third"]
    assert len(texts("<p class=x' \"a>word</p>" * 100_000)) == 100_000
    assert texts("<svg a='1' b=\"2\" " + "c='3' " * 5_000 + "><text>drawn</text></svg><p>seen") == ["seen"]
    assert texts('<svg ' + 'a="' * 50_001 + '<p>x') == []


def test_every_word_of_a_block_counts():
    block = lambda last: main_text.Block("word " * 300 + last, ("html", "div"), 0)
    one, other = main_text.vectors([block("notice"), block("story")], {})
    assert (one != other).any()
