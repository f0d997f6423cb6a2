"""Toxic documents: a support vector machine with a subsequence string kernel on words and short runs of words.

Two strings are alike if they share triples of letters in the same order; triples may have gaps, which weigh less the longer
they are. So insults are found with letters put in, left out or stuck on. The machine works on Nystroem features: the
kernel between a string and a few landmarks. Runs of words are read only if the labelled texts hold insults that no single word gives away.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import bounded_sample, read_corpus, split_of

DECAY = 0.6
SPAN = 7
SYMBOLS = 32
LANDMARKS = 400
# Labelled documents of each class and telling words that the machine is fitted to.
FIT_ROWS = 3_000
FIT_WORDS = 1_500
CACHED_WORDS = 400_000
# Longer words are read in parts that overlap by half, so no table or text grows with the length of a word.
LONGEST = 64
# Words that an insult may consist of, and toxic texts that such a run must turn up in: passages that a few texts share are no insults.
RUN, RUN_TEXTS = 3, 20
THRESHOLD = 0.3


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all letter triples within ``SPAN`` letters, and their weights scaled to length one."""
    places = np.array([(i, j, k) for i in range(length) for j in range(i + 1, min(i + SPAN - 1, length))
                       for k in range(j + 1, min(i + SPAN, length))]).reshape(-1, 3)
    weights = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
    return places, weights / max(np.sqrt((weights ** 2).sum()), 1e-9)


def _codes(words: list[str]) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1)
    # ASCII letters have a symbol each; others share the few that are left.
    symbols = np.where(letters < 128, letters & 31, 27 + letters % 5).astype(np.int64)
    places, _ = _triples(letters.shape[1])
    return (symbols[:, places[:, 0]] * SYMBOLS + symbols[:, places[:, 1]]) * SYMBOLS + symbols[:, places[:, 2]]


def _by_length(words: list[str]):
    """Rows, words and length of words as long; a mark (symbol 0) stands before and behind each."""
    words = [f"@{w}@" for w in words]
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, 2_000_000 // (int(length) * 20 + 1))
        for at in range(0, len(rows), step):
            yield rows[at:at + step], [words[r] for r in rows[at:at + step]], int(length)


def spell(words: list[str]) -> np.ndarray:
    """The weights of all triples of each word, one row for each word."""
    out = np.zeros((len(words), SYMBOLS ** 3), np.float32)
    for rows, some, length in _by_length(words):
        if length >= 5:
            np.add.at(out, (rows[:, None], _codes(some)), _triples(length)[1].astype(np.float32))
    return out


def kernel(words: list[str], spelled: np.ndarray) -> np.ndarray:
    """The kernel between each word and each row of ``spelled``."""
    table, out = np.ascontiguousarray(spelled.T), np.zeros((len(words), len(spelled)), np.float32)
    for rows, some, length in _by_length(words):
        weights = _triples(length)[1].astype(np.float32)
        for at in range(0, len(some) if length >= 5 else 0, 200):
            out[rows[at:at + 200]] = np.einsum("wtm,t->wm", table[_codes(some[at:at + 200])], weights)
    return out


def _plain_words(text: str | None) -> list[str]:
    return (text or "").lower().translate(_PUNCTUATION).split()


def _runs(words: list[str], most: int) -> set[str]:
    """Runs of two to ``most`` words."""
    return {" ".join(words[i:i + n]) for n in range(2, most + 1) for i in range(len(words) - n + 1)}


def units(text: str | None, most: int = 1) -> set[str]:
    """The different lower-cased words of a text without ASCII punctuation, and its runs of up to ``most`` words.

    Single letters in a row are also read as one word.
    """
    words = _plain_words(text)
    found = set(words) | _runs(words, most)
    run: list[str] = []
    for at in [i for i, w in enumerate(words) if len(w) == 1] + [-9]:
        if run and at != last + 1:
            if len(run) > 3:
                found.add("".join(run))
            run = []
        if at >= 0:
            run.append(words[at])
        last = at
    for word in [w for w in found if len(w) > LONGEST]:
        found.remove(word)
        found.update(word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2))
    return found


_PUNCTUATION = {ord(c): None for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"}


@dataclass
class Machine:
    """The fitted machine: one weight for each triple, the line from the highest value to a chance, and the words of the runs it reads."""

    weights: np.ndarray
    slope: float
    offset: float
    runs: int = 1

    def values(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), -1.0)
        for rows, some, length in _by_length(words):
            if length >= 5:
                out[rows] = self.weights[_codes(some)] @ _triples(length)[1]
        return out

    def chance(self, value: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * value + self.offset, -30, 30))))


def _support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        near = y * (x @ w) < 1
        a = x[near] * weight[near, None]
        new = np.linalg.solve(a.T @ x[near] + ridge * len(x) * np.eye(len(w)), a.T @ y[near])
        if np.allclose(new, w, atol=1e-8):
            break
        w = (w + new) / 2 if _ > 10 else new
    return w


def _first_of_copies(texts: list[str | None]) -> list[int]:
    """Texts that share no sampled run of three words with an earlier one: copies would make all their words look telling."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for at, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = np.array([zlib.crc32(b" ".join(words[i:i + 3])) for i in range(max(len(words) - 2, 1))], np.uint64)
        marks = {(k, int(((runs * np.uint64(factor)) % np.uint64(4294967291)).min())) for k, factor in enumerate((3, 40503, 2654435761, 1013904223))}
        if not marks & seen:
            kept.append(at)
        seen |= marks
    return kept


def _surprise(toxic: int, clean: int, share: float) -> float:
    """How unlikely (as a negative logarithm) it is that so many of a word's texts are toxic by chance."""
    n = toxic + clean
    part = toxic / n
    if part <= 2 * share and part < 0.9:
        return 0.0
    return toxic * np.log(part / share) + (clean * np.log((1 - part) / (1 - share)) if clean else 0.0)


def _limit(sizes: Counter, share: float) -> float:
    """The surprise that chance reaches for half a word in the whole corpus.

    ``sizes`` counts the words by the number of their texts. Words in too few texts could never reach it, so they aren't counted as tries.
    """
    tries = sum(sizes.values())
    for size in range(1, max(sizes, default=0) + 1):
        limit = np.log(2 * max(tries, 1))
        if -size * np.log(share) > limit:
            break
        tries -= sizes[size]
    return limit if sizes else 0.0


def _telling_runs(texts: list[str | None], toxic: np.ndarray, explained: np.ndarray) -> list[str]:
    """Runs of words that tell toxic texts in which no single word does."""
    seen: dict[str, list[int]] = {}
    for text in (t for t, label, known in zip(texts, toxic, explained) if label and not known):
        for run in _runs(_plain_words(text), RUN):
            seen.setdefault(run, [0, 0])[1] += 1
    share = (toxic & ~explained).sum() / max((~explained).sum(), 1)
    limit = np.log(2 * max(len(seen), 1))
    seen = {run: n for run, n in seen.items() if n[1] >= RUN_TEXTS}
    for text in (t for t, label in zip(texts, toxic) if seen and not label):
        for run in _runs(_plain_words(text), RUN) & seen.keys():
            seen[run][0] += 1
    return sorted((run for run, (c, t) in seen.items() if _surprise(t, c, share) > limit), key=lambda run: (-seen[run][1], run))[:FIT_WORDS]


def fit_machine(texts: list[str | None], toxic: np.ndarray) -> Machine:
    """Fit to labelled texts.

    A word tells that a sentence is toxic if chance can't explain how many of its texts are. Other words are taken from the
    clean texts; after each fit the ones that score highest are added, until they stay below the insults.
    """
    first = _first_of_copies(texts)
    texts, toxic = [texts[i] for i in first], toxic[first].astype(bool)
    bags = [units(t) for t in texts]
    seen: dict[str, list[int]] = {}
    for bag, label in zip(bags, toxic.astype(int).tolist()):
        for word in bag:
            seen.setdefault(word, [0, 0])[label] += 1
    many = [max(int((~toxic).sum()), 1), max(int(toxic.sum()), 1)]
    share = many[1] / sum(many)
    limit = _limit(Counter(map(sum, seen.values())), share)
    telling = sorted((w for w, (c, t) in seen.items() if len(w) >= 3 and _surprise(t, c, share) > limit),
                     key=lambda w: (-seen[w][1], w))[:FIT_WORDS]
    clean = sorted((w for w, (c, t) in seen.items() if c and len(w) >= 3), key=lambda w: (-seen[w][0], w))
    explained = np.array([not bag.isdisjoint(telling) for bag in bags], bool)
    together = _telling_runs(texts, toxic, explained)
    runs = max((run.count(" ") + 1 for run in together), default=1)
    if together:
        telling += together
        bags = [units(t, runs) for t in texts]
        apart = Counter(run for text, label in zip(texts, toxic) if not label for run in _runs(_plain_words(text), runs))
        clean += sorted(apart.keys() - set(together), key=lambda run: (-apart[run], run))[:20_000]
    if not telling or not clean:
        return Machine(np.zeros(SYMBOLS ** 3), 0.0, -30.0)
    others = clean[:1_000] + clean[1_000::max(1, len(clean) // 1_000)]
    for _ in range(4):
        words = telling + others
        y = np.array([1.0] * len(telling) + [-1.0] * len(others))
        half = LANDMARKS // 2
        marks = np.concatenate([np.arange(0, len(telling), -(-len(telling) // half)),
                                len(telling) + np.arange(0, len(others), -(-len(others) // half))])
        spelled = spell([words[i] for i in marks])
        values, vectors = np.linalg.eigh((spelled @ spelled.T).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        x = kernel(words, spelled) @ root
        w = _support_vectors(x, y, np.where(y > 0, len(others) / len(telling), 1.0))
        machine = Machine(spelled.T.astype(float) @ (root @ w[:-1]), 1.0, 0.0)
        known = set(others)
        fresh = [c for c in clean if c not in known]
        ranked = machine.values(fresh)
        hard = [fresh[i] for i in np.argsort(-ranked)[:800] if ranked[i] + w[-1] > -0.8]
        if not hard:
            break
        others += hard
    # A text is as toxic as its worst word: the chance is fitted to that value of every text.
    machine.runs = runs
    order = list(set().union(*bags))
    value = dict(zip(order, machine.values(order)))
    worst = np.array([max((value[w] for w in bag), default=-1.0) for bag in bags])
    machine.slope, machine.offset = _logistic(worst, toxic.astype(float))
    return machine


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w = w + np.linalg.solve((a * (p * (1 - p) + 1e-6)[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (y - p) - 1e-2 * w)
    return float(max(w[0], 0.0)), float(w[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> pd.DataFrame:
    """At most ``limit`` toxic and as many clean documents with their texts."""
    labels = labels.filter("doc_id IS NOT NULL").select("doc_id", "toxic")
    known = bounded_sample(labels.filter("toxic = 1"), "doc_id", limit).union(bounded_sample(labels.filter("toxic = 0"), "doc_id", limit))
    return (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").toPandas()
            .sort_values(["doc_id", "toxic"], ignore_index=True))


def score_toxicity(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every document, from its whole text.

    Texts that are null, empty or without words of three letters get the lowest score. Repeated rows are judged alike; other columns are
    ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in parts:
            if len(known) > CACHED_WORDS:
                known = {}
            bags = [units(t, shared.value.runs) for t in texts]
            new = list(set().union(*bags).difference(known))
            known.update(zip(new, shared.value.values(new).tolist()))
            yield pd.Series([shared.value.chance(max(map(known.__getitem__, bag), default=-1.0)) for bag in bags], dtype=float)

    return docs.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a quarter of them, marked ``held_out``, is never learned from."""
    docs, labels = read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels")
    held_out = split_of(F.col("doc_id"), 4) == 2
    rows = labelled_texts(docs, labels.filter(~held_out))
    machine = fit_machine(rows["text"].tolist(), rows["toxic"].to_numpy(int))
    return score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")
