"""Benchmark passages in documents, reworded ones included, by latent semantic retrieval.

Benchmark items are cut into passages of at most ``PASSAGE`` words and documents into windows of two such lengths, each
half over the next, so that a copied passage lies whole in a window.

1. Over all documents, the words of the benchmark get their inverse frequency by cells of ``PASSAGE`` words.
2. A window goes on if the squared weights of its words reach what any passage needs at least to match. This loses nothing.
3. A randomised SVD of the TF-IDF matrix of these windows and the passages gives the latent space: the tasks multiply their
   rows with a random matrix and back, and only the product, words by ``RANK``, is gathered.
4. Windows and passages with a cosine of at least ``COSINE`` there are candidates. So are all that share enough of the
   passage's rarest words: too few of them rule out a leak, so none is lost where other words fill the window.
5. A candidate is a leak if the longest common subsequence covers ``OVERLAP`` of the passage, and more than half of its last
   ``ANSWER`` words, which hold the answer, are in the window too.

Passages are searched ``BLOCK`` at a time, which bounds all that is sent to the tasks whatever the benchmark's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm.stored import store
from railreach.llm.words import Words, blocks, split_words
from railreach.operators.common import materialize

PASSAGE = 48
RANK = 128
COSINE = 0.35
OVERLAP = 0.8
ANSWER = 5
SHARED = 6  # of the rarest words; more make fewer false candidates, and longer lists to look through
BLOCK = 1000
CACHED = 256  # words whose rows of the latent space are summed at once
SPARE = 8  # more random columns than RANK make the SVD's leading directions exact
MATCHES = "doc_id long, text_hash long, item_id long, first_word long, cosine double, overlap double"


class Passages(NamedTuple):
    """``vocabulary``: sorted word hashes. Passage i belongs to items[i]; its words are places in the vocabulary."""

    vocabulary: np.ndarray
    items: list[int]
    words: list[np.ndarray]


def read_passages(rows: list[pa.RecordBatch]) -> Passages:
    """Cut the items of ``rows`` (item_id, text) into passages of about equal length."""
    items, hashes = [], []
    for batch in rows:
        words = split_words(batch.column("text"))
        for item, a, b in zip(batch.column("item_id").to_pylist(), words.offsets, words.offsets[1:]):
            for part in np.array_split(words.hashes[a:b], -(-(b - a) // PASSAGE)) if b > a else []:
                items.append(item)
                hashes.append(part)
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return Passages(vocabulary, items, [np.searchsorted(vocabulary, part) for part in hashes])


def _known_words(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that the vocabulary has, and their places in it."""
    # Most words aren't in it: a table over 20 bits of the hash spares them the search.
    bits = np.zeros(1 << 20, bool)
    bits[vocabulary >> np.uint64(44)] = True
    maybe = np.flatnonzero(bits[words.hashes >> np.uint64(44)])
    at = np.minimum(np.searchsorted(vocabulary, words.hashes[maybe]), len(vocabulary) - 1)
    hit = vocabulary[at] == words.hashes[maybe]
    return maybe[hit], at[hit]


def _cells(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The number of cells before each text's first one, and for each text its number of cells."""
    count = -(-np.diff(words.offsets) // PASSAGE)
    return np.cumsum(count) - count, count


def _cell_of(at: np.ndarray, words: Words, first: np.ndarray) -> np.ndarray:
    owner = np.searchsorted(words.offsets, at, side="right") - 1
    return first[owner] + (at - words.offsets[owner]) // PASSAGE


def word_weights(documents: DataFrame, passages: Passages) -> np.ndarray:
    """Squared inverse frequency of the passages' words over the cells of all documents. Squared, as benchmark items are told
    apart by their rare words, and a window has many common ones."""
    shared = documents.sparkSession.sparkContext.broadcast(passages.vocabulary)
    size = len(passages.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, vocabulary = np.zeros(size + 1, np.int64), shared.value
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            at, place = _known_words(words, vocabulary)
            first, cells = _cells(words)
            keys = np.sort(_cell_of(at, words, first) * size + place)
            keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
            total[:-1] += np.bincount(keys % size, minlength=size)
            total[-1] += cells.sum()
        found = np.flatnonzero(total)
        yield pa.record_batch({"place": found, "n": total[found]})

    rows = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size + 1)
    total[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return np.log((total[-1] + 2) / (total[:-1] + 1)) ** 2


def least_weight(passages: Passages, weights: np.ndarray) -> float:
    """The smallest sum of squared weights that a window with enough of a passage's words can have."""
    least = math.inf
    for part in passages.words:
        once = np.sort(weights[np.unique(part)] ** 2)
        missing = len(part) - math.ceil(OVERLAP * len(part))
        least = min(least, float(once[: max(1, len(once) - missing)].sum()))
    return least * 0.999


def hopeful_windows(documents: DataFrame, passages: Passages, weights: np.ndarray) -> DataFrame:
    """doc_id, text_hash, first_word and the known words (2 bytes each, as a block has fewer than 65,536) of every window that
    could hold a passage, and ``before``, how many of these words the window before it has too."""
    least = least_weight(passages, weights)
    shared = documents.sparkSession.sparkContext.broadcast((passages.vocabulary, weights**2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, squares = shared.value
        size = len(vocabulary)
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            at, place = _known_words(words, vocabulary)
            first, cells = _cells(words)
            cell = _cell_of(at, words, first)
            keys = np.unique(cell * size + place)
            mass = np.bincount(keys // size, squares[keys % size], minlength=int(cells.sum()) + 1)
            owner = np.repeat(np.arange(len(cells)), cells)
            inner = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, bool)
            # A text's last cell has a window of its own only if the text has no other.
            chosen = np.flatnonzero((mass[:-1] + np.where(inner, mass[1:], 0) >= least) & (inner | (cells[owner] == 1)))
            bounds = np.searchsorted(cell, np.column_stack([chosen, chosen + 1 + inner[chosen]]))
            follows = np.append(False, (np.diff(chosen) == 1) & inner[chosen[:-1]])[: len(chosen)]
            before = np.where(follows, np.searchsorted(cell, chosen + 1) - bounds[:, 0], 0)
            known = place.astype("<u2")
            ids = {c: batch.column(c).take(pa.array(owner[chosen])) for c in ("doc_id", "text_hash")}
            parts = pa.array([known[a:b].tobytes() for a, b in bounds], pa.binary())
            yield pa.record_batch(ids | {"first_word": (chosen - first[owner[chosen]]) * PASSAGE, "known": parts, "before": before})

    return documents.mapInArrow(cut, "doc_id long, text_hash long, first_word long, known binary, before long")


def _weighted(rows: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF of each row's distinct words: row numbers, word places and weights scaled to rows of length 1."""
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    keys, times = np.unique(owner * len(weights) + np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), return_counts=True)
    row, place = keys // len(weights), keys % len(weights)
    value = (1 + np.log(times)) * weights[place]
    length = np.sqrt(np.bincount(row, value**2, minlength=len(rows)))
    return row, place, value / np.maximum(length[row], 1e-12)


def _products(groups: np.ndarray, n: int, value: np.ndarray, place: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """A sparse matrix of ``n`` rows, given by ascending row numbers, values and places, times ``matrix``. Some rows at a time,
    so that what is summed fits the processor's cache."""
    out = np.zeros((n, matrix.shape[1]), np.float32)
    value = value.astype(np.float32)[:, None]
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    bounds = np.append(starts, len(groups))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CACHED, side="right")) - 1)
        a, b = bounds[at], bounds[to]
        out[groups[starts[at:to]]] = np.add.reduceat(matrix.take(place[a:b], axis=0) * value[a:b], starts[at:to] - a, axis=0)
        at = to
    return out


def _back_and_forth(rows: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The rows' TF-IDF matrix A applied as A^T A to ``basis``."""
    row, place, value = _weighted(rows, weights)
    seen = _products(row, len(rows), value, place, basis)
    order = np.argsort(place, kind="stable")
    return _products(place[order], len(weights), value[order], row[order], seen)


def latent_space(windows: DataFrame, passages: Passages, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """An orthonormal basis (words by rank) of the leading right singular vectors of windows and passages, where all
    passages together weigh as much as all windows. Each window gives the words that the one before it doesn't have, so that
    every word is read once."""
    size = len(weights)
    width = min(rank + SPARE, size)
    start = np.random.default_rng(0).standard_normal((size, width), np.float32)
    shared = windows.sparkSession.sparkContext.broadcast((weights, start))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, start = shared.value
        total = np.zeros(start.shape, np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows = [np.frombuffer(x, "<u2")[n:] for x, n in zip(part.column("known").to_pylist(), part.column("before").to_pylist())]
                total += _back_and_forth(rows, weights, start)
        found = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"place": found, "row": pa.array([total[i].tobytes() for i in found], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(-1, width)
        places, order = table["place"].to_numpy(), np.argsort(table["place"].to_numpy(), kind="stable")
        kept, first = np.unique(places[order], return_index=True)
        sums = np.add.reduceat(rows[order], first, axis=0)
        return pa.table({"place": kept, "row": pa.array([x.tobytes() for x in sums], pa.binary())})

    fresh = windows.where(F.length("known") > 2 * F.col("before"))
    partial = fresh.select("known", "before").mapInArrow(multiply, "place long, row binary")
    summed = partial.groupBy(F.pmod("place", F.lit(64))).applyInArrow(lambda table: add(table), "place long, row binary").toArrow()
    product = _back_and_forth(passages.words, weights, start) * max(1.0, fresh.count() / len(passages.words))
    if summed.num_rows:
        product[summed["place"].to_numpy()] += np.frombuffer(b"".join(summed["row"].to_pylist()), np.float32).reshape(-1, width)
    left, _, _ = np.linalg.svd(product, full_matrices=False)
    return np.ascontiguousarray(left[:, :rank], np.float32)


def common_subsequence(marks: dict[int, int], length: int, row: list[int]) -> int:
    """Length of the longest common subsequence of ``row`` and a passage, whose words' places are bits in ``marks``."""
    full = state = (1 << length) - 1
    for word in row:
        both = state & marks.get(word, 0)
        state = (state + both | state - both) & full
    return length - state.bit_count()


def _marks(part: np.ndarray) -> dict[int, int]:
    marks: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        marks[word] = marks.get(word, 0) | 1 << i
    return marks


class RareWords(NamedTuple):
    """For each word the passages that have it among their rarest (``owners`` from ``starts``), and how many of these words
    each passage shares at least with a window that holds it."""

    starts: np.ndarray
    owners: np.ndarray
    needed: np.ndarray


def rare_words(passages: Passages, weights: np.ndarray) -> RareWords:
    """A leak may lack some words of its passage. Of that many and ``SHARED`` more, it has ``SHARED``, whichever they are."""
    places, needed = [], []
    for part in passages.words:
        once = np.unique(part)
        missing = len(part) - math.ceil(OVERLAP * len(part))
        needed.append(max(1, min(SHARED, len(once) - missing)))
        places.append(once[np.argsort(-weights[once], kind="stable")][: missing + needed[-1]])
    owners, place = np.repeat(np.arange(len(places)), [len(x) for x in places]), np.concatenate(places)
    starts = np.append(0, np.cumsum(np.bincount(place, minlength=len(weights))))
    return RareWords(starts, owners[np.argsort(place, kind="stable")], np.array(needed))


def share_enough(row: np.ndarray, place: np.ndarray, n: int, rare: RareWords) -> np.ndarray:
    """Which of ``n`` windows, given by their distinct words, share enough rare words with which passages."""
    times = rare.starts[place + 1] - rare.starts[place]
    at = np.arange(times.sum()) + np.repeat(rare.starts[place] - (np.cumsum(times) - times), times)
    pairs = np.repeat(row, times) * len(rare.needed) + rare.owners[at]
    return np.bincount(pairs, minlength=n * len(rare.needed)).reshape(n, -1) >= rare.needed


def matches(windows: DataFrame, passages: Passages, weights: np.ndarray, basis: np.ndarray) -> DataFrame:
    """Candidates by cosine or shared rare words, then checked word by word."""

    def project(row: np.ndarray, place: np.ndarray, value: np.ndarray, n: int, basis: np.ndarray) -> np.ndarray:
        seen = _products(row, n, value, place, basis)
        return seen / np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1e-9)

    wanted = project(*_weighted(passages.words, weights), len(passages.words), basis)
    shared = windows.sparkSession.sparkContext.broadcast((passages, weights, basis, wanted, rare_words(passages, weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, weights, basis, wanted, rare = shared.value
        marks = [(_marks(part), len(part), _marks(part[-ANSWER:]), len(part[-ANSWER:])) for part in passages.words]
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows = [np.frombuffer(x, "<u2") for x in part.column("known").to_pylist()]
                row, place, value = _weighted(rows, weights)
                cosines = project(row, place, value, len(rows), basis) @ wanted.T
                found = []
                for i, j in np.argwhere((cosines >= COSINE) | share_enough(row, place, len(rows), rare)).tolist():
                    whole, length, answer, last = marks[j]
                    known = rows[i].tolist()
                    common = common_subsequence(whole, length, known)
                    if common >= OVERLAP * length and 2 * common_subsequence(answer, last, known) > last:
                        found.append((i, passages.items[j], float(cosines[i, j]), common / length))
                ids = part.select(["doc_id", "text_hash", "first_word"]).take(pa.array([x[0] for x in found], pa.int64()))
                items, cosine, overlap = ([x[k] for x in found] for k in (1, 2, 3))
                columns = {c: ids.column(c) for c in ("doc_id", "text_hash")} | {"item_id": pa.array(items, pa.int64()), "first_word": ids.column("first_word")}
                yield pa.record_batch(columns | {"cosine": pa.array(cosine, pa.float64()), "overlap": pa.array(overlap, pa.float64())})

    return windows.mapInArrow(search, MATCHES)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which of ``documents`` (doc_id, text) hold which items of ``benchmark`` (item_id, text): doc_id, text_hash, item_id,
    first_word (of the window), cosine and overlap of the item's best passage.

    An item counts as leaked if any of its passages is found. Null and empty texts on either side match nothing, items
    without an id are left out, repeated documents give one row, and other columns are ignored.
    """
    spark: SparkSession = documents.sparkSession
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")]
    texts = documents.select(columns)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna().distinct()
    items = materialize(items.withColumn("n_words", F.size(F.split("text", r"[\x20\x09-\x0D]+"))))
    parts = 1 + int(items.agg(F.sum(F.ceil(F.col("n_words") / PASSAGE))).first()[0] or 0) // BLOCK
    found = [spark.createDataFrame([], MATCHES)]
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        passages = read_passages(own.toArrow().to_batches())
        if not passages.items:
            continue
        weights = word_weights(texts, passages)
        windows = store(hopeful_windows(texts, passages, weights), "windows")
        found.append(matches(windows, passages, weights, latent_space(windows, passages, weights)))
    best = F.max_by(F.struct("first_word", "cosine", "overlap"), F.struct("overlap", "cosine", -F.col("first_word"))).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "text_hash", "item_id").agg(best).select("doc_id", "text_hash", "item_id", "best.*")
