"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is fitted on a bounded sample of labelled texts (``ROWS_PER_LANGUAGE`` of each language, chosen by a hash of
the row), so its size and cost do not grow with the corpus. It is a matrix of log probabilities, n-gram buckets by
languages, which is sent to every task. Texts are scored a block at a time, by looking up only the n-grams they have.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.llm.words import BASE, blocks, mix

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 8_000
UNKNOWN = "und"
SMOOTHING = 0.1  # of the probability, spread evenly: a few foreign words don't outweigh the rest of a text
GATHER = 1 << 19


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    ngrams: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of the texts in turn, and where each text's begin (one more bound at the end).

    Texts are folded to lower case and stand between line ends, so that first and last letters count as such.
    """
    gap = "\n" * (max(ORDERS) - 1)
    folded = [text.lower() for text in texts]
    codes = np.frombuffer((gap + gap.join(folded) + gap).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = len(codes) - len(gap)
    rows, key = np.empty((count, len(ORDERS)), np.int32), np.zeros(count, np.uint64)
    for i in range(max(ORDERS)):
        key = key * BASE + codes[i : i + count] + np.uint64(1)
        if i + 1 in ORDERS:
            rows[:, ORDERS.index(i + 1)] = mix(key) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    bounds = np.cumsum([0] + [len(text) + len(gap) for text in folded])
    return rows.reshape(-1), bounds * len(ORDERS)


def fit(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without either are left out. Without any row, all is unknown."""
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    share = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    # A text's hash decides on it, so copies of one text are in or out together.
    chance = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    rows = rows.join(F.broadcast(share), "lang").where(chance * F.col("rows") < rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in blocks(batches):
            buckets, bounds = ngram_buckets(batch.column("text").to_pylist())
            langs = np.array(batch.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(langs)), np.diff(bounds))
            for lang in set(langs):
                mine = langs == lang
                counts = np.bincount(buckets[: bounds[-1]][mine[owner]], minlength=BUCKETS)
                found[lang] = found.get(lang, 0) + counts
                texts[lang] = texts.get(lang, 0) + int(mine.sum())
        for lang, counts in found.items():
            at = np.flatnonzero(counts)
            table = {"lang": [lang] * len(at), "bucket": at.astype(np.int32), "n": counts[at], "texts": [texts[lang] if i == 0 else 0 for i in range(len(at))]}
            yield from pa.table(table).to_batches()

    counts = rows.mapInArrow(count, "lang string, bucket int, n long, texts long").groupBy("lang", "bucket")
    learned = counts.agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).toPandas()
    languages = sorted(learned["lang"].unique())
    matrix, prior = np.zeros((BUCKETS, max(1, len(languages)))), np.ones(max(1, len(languages)))
    for i, lang in enumerate(languages):
        own = learned[learned["lang"] == lang]
        matrix[own["bucket"], i] += own["n"]
        prior[i] += own["texts"].sum()
    matrix += SMOOTHING * np.maximum(matrix.sum(axis=0), 1) / BUCKETS
    return LanguageModel(languages, np.log(prior / prior.sum()), np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def text_scores(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Log joint probability of each text (rows) with each language (columns)."""
    buckets, bounds = ngram_buckets(texts)
    sums = np.tile(model.prior, (len(texts), 1))
    for at in range(0, int(bounds[-1]), GATHER):
        part = model.ngrams[buckets[at : min(at + GATHER, bounds[-1])]]
        first, last = np.searchsorted(bounds, [at, at + len(part) - 1], side="right") - 1
        cuts = np.maximum(bounds[first : last + 1] - at, 0)
        sums[first : last + 1] += np.add.reduceat(part, cuts, axis=0, dtype=np.float64)
    return sums


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score (the language's posterior probability) added; both names are replaced
    if present. A null text, or one without a letter, gets 'und' and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            joint = text_scores(texts, model)
            best = joint.argmax(axis=1)
            score = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
            known = [bool(model.languages) and next(filter(str.isalpha, text), None) is not None for text in texts]
            names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)]
            columns = {c: batch.column(c) for c in kept}
            yield pa.record_batch(columns | {"lang_pred": pa.array(names), "score": np.where(known, score, 0.0)})

    schema = documents.select(kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return documents.select(kept).mapInArrow(label, schema)
