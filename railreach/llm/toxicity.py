"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme-value statistics.

1. Each word of the labelled texts gets the log-odds of toxic against clean texts under a Dirichlet prior that is
   proportional to its count in both. Only words that are surely ``FLOOR`` above even odds score; every other word
   costs ``DRIFT``.
2. One linear scan of a text finds all its maximal segments, none of which can be extended or cut to score more.
3. By extreme-value theory, chance text of n words has about n * exp(-lambda * s) segments that score s or more. The evidence of a
   text is how unlikely its best segments are together: a single strong one, or many weaker ones that chance would not put
   there. These are its passages. A logistic curve over the evidence gives the probability.

The model is fitted on a bounded sample of labelled texts (``FIT_ROWS``), so its size does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.llm.words import blocks, split_words
from railreach.operators.common import materialize

FIT_ROWS = 40_000
PRIOR = 0.1
SURE = 2.5
FLOOR = 1.0
DRIFT = 0.05
THRESHOLD = 0.3


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their scores, lambda, and the logistic curve's slope and offset."""

    words: np.ndarray
    scores: np.ndarray
    rate: float
    slope: float
    offset: float


def maximal_segments(at: np.ndarray, gains: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, word after the last, score), best first.

    Words ``at`` score ``gains``, all others cost ``drift``. One pass, with a stack of candidates (Ruzzo and Tompa).
    """
    stack: list[tuple[int, int, float, float]] = []  # first word, end, total before, total after
    total, last = 0.0, 0
    for word, gain in zip(at.tolist(), gains.tolist()):
        total -= drift * (word - last)
        start, before, total, last = word, total, total + gain, word + 1
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k -= 1
            if k < 0 or stack[k][3] >= total:
                break
            start, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((start, last, before, total))
    return sorted(((a, b, after - before) for a, b, before, after in stack), key=lambda s: (-s[2], s[0]))


def passages(column: pa.Array, words: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each text its number of words and its maximal segments."""
    found = split_words(column)
    if len(words):
        at = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
        hits = np.flatnonzero(words[at] == found.hashes)
    else:
        at = hits = np.zeros(0, np.int64)
    cuts = np.searchsorted(hits, found.offsets)
    for i, (first, end) in enumerate(zip(found.offsets, found.offsets[1:])):
        own = hits[cuts[i] : cuts[i + 1]]
        yield int(end - first), maximal_segments(own - first, scores[at[own]]) if len(own) else []


def _word_scores(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Words that surely speak for toxic text, their log-odds, and lambda of the clean texts' word scores."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, toxic = split_words(batch.column("text")), np.array(batch.column("toxic").to_pylist(), np.int64)
            owner = np.repeat(toxic, np.diff(words.offsets))
            keys, place = np.unique(words.hashes, return_inverse=True)
            both = np.bincount(place * 2 + owner, minlength=2 * len(keys)).reshape(-1, 2)
            yield pa.record_batch({"word": keys.view(np.int64), "clean": both[:, 0], "foul": both[:, 1]})

    counts = labelled.mapInArrow(count, "word long, clean long, foul long").groupBy("word")
    counts = materialize(counts.agg(F.sum("clean").alias("clean"), F.sum("foul").alias("foul")))
    n0, n1 = (float(x or 0) for x in counts.agg(F.sum("clean"), F.sum("foul")).first())
    if not n0 or not n1:
        return np.zeros(0, np.uint64), np.zeros(0), 1.0
    prior = PRIOR * (F.col("clean") + F.col("foul"))
    mass = PRIOR * (n0 + n1)
    y0, y1 = F.col("clean") + prior * n0 / (n0 + n1), F.col("foul") + prior * n1 / (n0 + n1)
    odds = F.log(y1 / (n1 + mass * n1 / (n0 + n1) - y1)) - F.log(y0 / (n0 + mass * n0 / (n0 + n1) - y0))
    sure = odds - SURE * F.sqrt(1 / y0 + 1 / y1)
    rows = counts.select("word", odds.alias("odds"), y0.alias("y0")).where(sure > FLOOR).toPandas()
    words = rows["word"].to_numpy().view(np.uint64)
    order, gains = np.argsort(words), rows["odds"].to_numpy()
    chance = rows["y0"].to_numpy() / (n0 + mass)

    def excess(rate: float) -> float:
        return float((chance * np.exp(rate * gains)).sum() + (1 - chance.sum()) * math.exp(-rate * DRIFT) - 1)

    low, high = 1e-6, 1e-6
    while len(gains) and excess(high) < 0 and high < 50:
        low, high = high, high * 2
    for _ in range(50):
        low, high = ((low + high) / 2, high) if excess((low + high) / 2) < 0 else (low, (low + high) / 2)
    return words[order], gains[order], high


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a little shrinkage."""
    x, theta = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (toxic - p) - 1e-2 * theta)
        theta = theta + np.clip(step, -2, 2)
    return float(max(theta[0], 0.0)), float(theta[1])


def fit(labelled: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (text, toxic 0/1); rows with a null in either are left out, copies of a text count once."""
    data = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    data = data.where("text is not null and toxic in (0, 1)")
    total = data.count()
    chance = F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    data = data.where(chance * total < rows).groupBy(F.xxhash64("text"), "toxic").agg(F.first("text").alias("text"))
    data = materialize(data.select("text", "toxic"))
    words, scores, rate = _word_scores(data)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [significant(n, segments, rate)[0] for n, segments in passages(batch.column("text"), words, scores)]
            yield pa.record_batch({"evidence": pa.array(found, pa.float64()), "toxic": batch.column("toxic")})

    seen = data.mapInArrow(measure, "evidence double, toxic int").toPandas()
    if not len(seen):
        return ToxicityModel(words, scores, rate, 0.0, -3.0)
    return ToxicityModel(words, scores, rate, *_curve(seen["evidence"].to_numpy(), seen["toxic"].to_numpy()))


def significant(n_words: int, segments: list[tuple[int, int, float]], rate: float) -> tuple[float, int]:
    """The evidence of a text, and how many of its ``segments`` (best first) it comes from.

    With ``m`` segments expected by chance at the score of the r-th best, r or more of them have a probability of at most
    exp(r - m) * (m / r) ** r. The least likely r counts, less what so many tries would find anyway.
    """
    if not segments:
        return 0.0, 0
    count = np.arange(1, len(segments) + 1)
    log_m = math.log(n_words) - rate * np.array([score for _, _, score in segments])
    unlikely = count * (np.log(count) - log_m) - count + np.exp(np.minimum(log_m, 50)) - np.log(count * (count + 1) / 2)
    unlikely[np.log(count) <= log_m] = 0.0
    best = int(np.argmax(unlikely))
    return (float(unlikely[best]), best + 1) if unlikely[best] > 0 else (0.0, 0)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (probability of toxic text, 0 to 1) and ``passages`` (first_word, end_word, score of
    every significant segment, best first) added; both names are replaced if present. Null and empty texts have no passage
    and score as clean as a text can.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("score", "passages")]
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            found = list(passages(batch.column("text"), model.words, model.scores))
            weighed = [significant(n, segments, model.rate) for n, segments in found]
            evidence = np.array([value for value, _ in weighed], float)
            values = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.offset, -30, 30)))
            spans = [[dict(zip(("first_word", "end_word", "score"), s)) for s in segments[:n]] for (_, segments), (_, n) in zip(found, weighed)]
            columns = {c: batch.column(c) for c in kept}
            yield pa.record_batch(columns | {"score": values, "passages": pa.array(spans, kind)})

    added = {"score": F.lit(0.0), "passages": F.lit(None).cast("array<struct<first_word:long,end_word:long,score:double>>")}
    return documents.select(kept).mapInArrow(rate, documents.select(kept).withColumns(added).schema)
