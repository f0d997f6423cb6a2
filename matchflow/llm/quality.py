"""Quality rules: exact text statistics with fixed limits, then boosted trees for what the limits let pass."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import boosting
from matchflow.llm.common import bounded_sample, read_corpus

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Labelled documents the trees are fitted to, and the chance of being good that a document needs to stay.
FIT_ROWS = 20_000
MIN_CHANCE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees see, with the direction in which each may move the score.
FEATURES = {"log_words": 0, "mean_word": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "capital_share": -1, "digit_share": 0, "other_share": 0, "distinct_share": 0}

_SPACE, _SYMBOLS = np.frombuffer(b"\t\n\v\f\r ", np.uint8), np.frombuffer(b"#*$%&|<>", np.uint8)


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the features of one text; a null text is empty.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts their code points,
    ``n_symbols`` the characters #*$%&|<>, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words that lie in a run of five words found at least twice in the text.
    """
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = int(seen[:128].sum() + seen[192:].sum() - seen[_SPACE].sum())
    symbols = int(seen[_SYMBOLS].sum())
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    dup_lines = len(lines) - len(set(lines))
    ids = np.fromiter(map(hash, words), np.int64, n)
    repeated = _in_repeated_windows(ids)
    each = max(n, 1)
    features = [np.log1p(n), chars / each, symbols / each, dup_lines / max(len(lines), 1), repeated / each,
                seen[65:91].sum() / max(chars, 1), seen[48:58].sum() / max(chars, 1),
                (seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()) / max(chars, 1),
                len(np.unique(ids)) / each]
    return [n, chars, symbols, dup_lines, repeated], [float(v) for v in features]


def _in_repeated_windows(ids: np.ndarray) -> int:
    if len(ids) < WINDOW + 1:
        return 0
    mixed = np.zeros(len(ids) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + len(mixed)].view(np.uint64)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    starts = np.flatnonzero(np.isin(mixed, twice))
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def fit_rules(docs: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> boosting.Trees:
    """Trees that tell good documents (``quality`` 1) from bad ones, fitted to at most ``limit`` labelled rows.

    Without labelled documents of both kinds the trees let everything pass that is as likely good as not.
    """
    known = bounded_sample(labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality"), "doc_id", limit)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t)[1] for t in texts])

    # The labels are at most `limit` rows, so they go to the documents and no text is shuffled.
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "quality", features("text").alias("x")).toPandas().sort_values(["doc_id", "quality"]))
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return boosting.fit(x, rows["quality"].to_numpy(float), list(FEATURES.values()))


def _judged(trees: boosting.Trees, min_chance: float):
    kind = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, chance double, kept boolean"

    @F.pandas_udf(kind)
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts, features = zip(*map(measure, texts)) if len(texts) else ((), ())
        out = pd.DataFrame(np.array(counts, np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)
        out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        out["chance"] = trees.probability(np.array(features, float).reshape(-1, len(FEATURES)))
        out["kept"] = ~out["base_failed"] & (out["chance"] >= min_chance)
        return out

    return judge


def judge_documents(docs: DataFrame, labels: DataFrame, min_chance: float = MIN_CHANCE) -> DataFrame:
    """Counts, ``base_failed``, the trees' ``chance`` of being good, and ``kept`` for every document.

    Null and empty texts have no words and fail. Repeated rows are judged alike; other columns of ``docs`` are
    ignored. An empty table gives no rows.
    """
    judge = _judged(fit_rules(docs, labels), min_chance)
    return docs.select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame, labels: DataFrame, min_chance: float = MIN_CHANCE) -> DataFrame:
    """The documents that pass, with all their columns, in one pass over the texts.

    Null and empty texts have no words and go. Repeated rows are judged alike; an empty table gives no rows.
    """
    judge = _judged(fit_rules(docs, labels), min_chance)
    return docs.filter(judge("text").getField("kept"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document with trees fitted to the labelled ones."""
    return judge_documents(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"))
