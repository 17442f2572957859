"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Fixed rules reject texts that are too short or repeat themselves. Four further measures (symbols, repeated lines, repeated
words, odd word length) reject a text beyond a cutoff. Cutoffs come from labelled documents: for each measure and stratum
(a language, say), cutoffs are tried from the loosest on, for as long as an exact binomial bound shows that at most
``RISK`` of good texts lie beyond. As the order of trials is fixed and they stop at the first failure, a stratum's
measure counts as one test; ``CONFIDENCE`` is divided by the number of such tests. So with 95 % confidence all bounds
hold at once, and each measure rejects at most ``RISK`` of the good texts of each stratum. Of these safe cutoffs the one
that separates best is taken: most bad texts beyond it, where a good one counts ``COST`` times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.llm.words import blocks, per_text, sequence_hashes, span_hashes, split_words

RISK = 0.01
CONFIDENCE = 0.05
COST = 20
STEPS = 200
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it more than once, and whether it comes after an equal one."""
    order = np.lexsort((keys, owners))
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text: words, code points in words, symbols, repeated lines, words in repeated windows."""
    words = split_words(column, lower=False)
    data, bounds, offsets = words.data, words.bounds, words.offsets
    n_words = np.diff(offsets)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_points = points[words.ends] - points[words.starts]

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 10)) if len(ends) else ends
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owners = np.searchsorted(bounds, starts, side="right") - 1
    later = repeated(span_hashes(data, starts, ends), owners)[1]

    owner = np.repeat(np.arange(len(n_words)), n_words)
    windows = sequence_hashes(words.hashes, WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    again = inside[repeated(windows[inside], owner[inside])[0]]
    depth = np.zeros(len(owner) + 1, np.int64)
    np.add.at(depth, again, 1)
    np.add.at(depth, again + WINDOW, -1)
    return {
        "n_words": n_words,
        "word_chars": per_text(word_points, offsets),
        "n_symbols": per_text(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(owners[later], minlength=len(n_words)),
        "n_repeat_words": per_text(np.cumsum(depth[:-1]) > 0, offsets),
    }


def with_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts of each ``text`` added; a null text counts as empty. Columns of the counts' names
    are replaced."""
    kept = [c for c in documents.columns if c not in COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            counts = {k: v.astype(np.int64) for k, v in text_counts(batch.column("text")).items()}
            yield pa.record_batch({c: batch.column(c) for c in kept} | counts)

    schema = documents.select(kept).withColumns({c: F.lit(0).cast("long") for c in COUNTS}).schema
    return documents.select(kept).mapInArrow(count, schema)


def base_failed() -> Column:
    """The fixed rules: fewer than 10 words, or over 20 % of them in windows that occur twice or more."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def measures() -> dict[str, Column]:
    """Each measure from 0 (unsuspicious) to 1."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbols": F.least(F.col("n_symbols") / words, F.lit(1.0)),
        "repeated_lines": F.least(F.col("n_dup_lines") * 10 / words, F.lit(1.0)),
        "repeated_words": F.col("n_repeat_words") / words,
        "word_length": F.least(F.abs(F.log(F.greatest(length, F.lit(0.1)) / 5.5)) / 3, F.lit(1.0)),
    }


def _step(measure: Column) -> Column:
    return F.ceil(measure * STEPS).cast("int")


def surely_below(beyond: int, total: int, risk: float, level: float) -> bool:
    """Whether the exact upper bound (1 - level) for a share is at most ``risk``, given ``beyond`` of ``total`` cases."""
    if not total or beyond > risk * total:
        return False
    tail, k = 0.0, beyond
    top = math.lgamma(total + 1) + total * math.log1p(-risk)
    while k >= 0:
        term = math.exp(top - math.lgamma(k + 1) - math.lgamma(total - k + 1) + k * math.log(risk / (1 - risk)))
        tail += term
        if tail > level or term < tail * 1e-17:
            break
        k -= 1
    return tail <= level


def cutoffs(labelled: DataFrame, stratum: str, risk: float = RISK, confidence: float = CONFIDENCE) -> dict[tuple[str, str], int]:
    """For each (stratum, measure) the greatest step that still passes.

    ``labelled`` has the counts, ``quality`` (1 good, 0 bad) and a column named ``stratum``; a null stratum is one of its
    own, ''. Only the histograms, at most ``STEPS`` + 1 rows for each stratum, measure and label, leave the executors.
    Where no cutoff can be guaranteed, nothing is rejected.
    """
    parts = F.explode(F.create_map(*[x for k, v in measures().items() for x in (F.lit(k), _step(v))])).alias("measure", "step")
    rows = labelled.select(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "quality", parts)
    seen: dict[tuple[str, str], np.ndarray] = {}
    for row in rows.where("quality in (0, 1)").groupBy("stratum", "measure", "quality", "step").count().collect():
        seen.setdefault((row[0], row[1]), np.zeros((2, STEPS + 1), np.int64))[row[2], row[3]] = row[4]
    out = {}
    for key, (bad, good) in seen.items():
        beyond, worth, best, total = 0, 0, (0, STEPS), int(good.sum())
        for step in range(STEPS - 1, -1, -1):
            beyond += int(good[step + 1])
            worth += int(bad[step + 1]) - COST * int(good[step + 1])
            if not surely_below(beyond, total, risk, confidence / len(seen)):
                break
            best = max(best, (worth, step))
        out[key] = best[1]
    return out


def with_verdict(counted: DataFrame, stratum: str, limits: dict[tuple[str, str], int]) -> DataFrame:
    """``counted`` with base_failed and kept added: kept texts pass the fixed rules and lie within all cutoffs of their
    stratum. Strata without labelled documents have no cutoffs."""
    own = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    beyond = F.lit(False)
    for name, value in measures().items():
        mine = [(s, limit) for (s, m), limit in limits.items() if m == name and limit < STEPS]
        if mine:
            table = F.create_map(*[F.lit(x) for pair in mine for x in pair])
            beyond = beyond | F.coalesce(_step(value) > table[own], F.lit(False))
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & ~beyond)
