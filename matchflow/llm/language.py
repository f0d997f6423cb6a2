"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import bounded_sample, read_corpus, split_of

FEATURES = 1 << 14
SIZES = (1, 2, 3)
SMOOTHING = 0.5
# Documents the model is fitted to, and characters that one numpy step reads.
FIT_ROWS = 20_000
SLAB = 1 << 20
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one, two and three characters occurs in the lower-cased text."""
    counts = np.zeros(FEATURES, np.int64)
    lowered = text.lower()
    for at in range(0, len(lowered), SLAB):
        codes = np.frombuffer(lowered[at:at + SLAB + max(SIZES) - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        for size in SIZES:
            starts = min(SLAB, len(codes) - size + 1)
            if starts <= 0:
                continue
            mixed = np.full(starts, size, np.uint32)
            for i in range(size):
                mixed = (mixed ^ codes[i:i + starts]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed % np.uint32(FEATURES), minlength=FEATURES)
    return counts


def fit_languages(docs: DataFrame, limit: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each n-gram in each, from at most ``limit`` rows with ``lang`` and ``text``."""
    known = bounded_sample(docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang"), "doc_id", limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "gram", "n"])

    # The sample is at most `limit` ids, so it goes to the documents; counts come back as one number for a language and n-gram.
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("lang", "text")
    rows = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    table = np.full((FEATURES, len(langs)), SMOOTHING)
    table[rows["gram"].to_numpy(int), np.searchsorted(langs, rows["lang"].to_numpy(str)) if langs else []] += rows["n"].to_numpy(float)
    return langs, np.log(table / table.sum(0)) if langs else table


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the chance of that language among the learned ones, for every document.

    Texts that are null or have no letter are ``und`` with score 0, and so is everything if no language was learned. Ties go to
    the language that sorts first. Repeated rows are judged alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        langs, chances = shared.value
        out = []
        for text in texts:
            if not langs or not text or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0))
                continue
            counts = gram_counts(text)
            seen = np.flatnonzero(counts)
            fit = counts[seen] @ chances[seen]
            best = int(fit.argmax())
            out.append((langs[best], float(1 / np.exp(fit - fit[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document; a third of them, marked ``held_out``, is never learned from."""
    docs = read_corpus(spark, base, "documents")
    held_out = split_of(F.col("doc_id"), 3) == 1
    found = predict_languages(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
