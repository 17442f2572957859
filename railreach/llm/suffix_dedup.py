"""Repeated passages across and within documents, by a sparse suffix array over words.

1. Of every ``WINDOW`` neighbouring word positions the one with the smallest hash of its next ``STEM`` words is an anchor.
   The choice depends on content alone, so all copies of a passage of ``LEAST`` = STEM + WINDOW - 1 words have an anchor in
   common. The suffixes that start at anchors are the sparse array, about one for 13 words.
2. Only suffixes whose stem occurs twice or more go on. They are sorted by the words that follow the stem, and each is
   compared with its neighbours, as the longest common prefix is always with one of them. That extends matches to the
   right; sorting by the words before the anchor extends them to the left. Extension stops after ``WINDOW - 1`` words,
   since a longer match holds the next anchor too.
3. A stem's best matches to the left and to the right can be in different places. Where a stem has three or more surroundings,
   the windows of ``LEAST`` words around it are counted, and only those found twice stay.
4. Matches of at least ``LEAST`` words are joined into spans. ``without_repeats`` removes them but for their first occurrence.

Equal suffixes are sorted once, not once for each copy, so a passage in a third of all documents stays one row of the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from railreach.llm.stored import store
from railreach.llm.words import Words, blocks, mix, powers, split_words
from railreach.operators.common import materialize

STEM = 26
WINDOW = 25
LEAST = STEM + WINDOW - 1
SIDE = WINDOW - 1


def stem_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each ``STEM`` words in a row (as many as fit), from running sums."""
    count = max(0, len(words) - STEM + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(len(words)), out=sums[1:])
    return mix((sums[STEM:] - sums[:count]) * powers(len(words) + 1, -1)[:count]) if count else np.zeros(0, np.uint64)


def anchors(stems: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of the smallest stem hash of each ``WINDOW`` in a row within one text; the last of equal ones.

    The texts' words lie one after another, text i from offsets[i] to offsets[i+1]."""
    if len(stems) < WINDOW:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(24, len(stems).bit_length()))
    last = np.uint64((1 << int(bits)) - 1)
    low, step = (stems >> bits << bits) | (last - np.arange(len(stems), dtype=np.uint64)), 1
    while 2 * step <= WINDOW:  # each value becomes the least of twice as many
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    low = np.minimum(low[: len(stems) - WINDOW + 1], low[WINDOW - step :])
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(low)] - np.arange(len(low))
    return np.unique((last - (low[room >= LEAST] & last)).astype(np.int64))


def _with_text_hash(documents: DataFrame) -> DataFrame:
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")]
    return documents.select(columns)


def anchor_table(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, stem and at (its first word) of every anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            stems = stem_hashes(words.hashes)
            found = anchors(stems, words.offsets)
            owner = np.searchsorted(words.offsets, found, side="right") - 1
            rows = {c: batch.column(c).take(pa.array(owner)) for c in ("doc_id", "text_hash")}
            yield pa.record_batch(rows | {"stem": stems[found].view(np.int64), "at": found - words.offsets[owner]})

    return documents.mapInArrow(find, "doc_id long, text_hash long, stem long, at long")


def with_sides(chosen: DataFrame) -> DataFrame:
    """The words around each chosen anchor: ``chosen`` has doc_id, text_hash, text and anchors (stem, at, first_doc).

    ``right`` holds the hashes of the ``SIDE`` words after the stem and ``left`` those before the anchor, nearest first, 4
    bytes each and cut short at the text's ends. ``place`` is a hash of all three.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            short = (words.hashes >> np.uint64(32)).astype(">u4")
            lists = batch.column("anchors")
            count = lists.value_lengths().to_numpy()
            stems, ats, firsts = (lists.flatten().field(i) for i in range(3))
            owner = np.repeat(np.arange(len(count)), count)
            begin, end = words.offsets[owner], words.offsets[owner + 1]
            at = ats.to_numpy() + begin
            right = [short[a:b].tobytes() for a, b in zip(at + STEM, np.minimum(at + STEM + SIDE, end))]
            left = [short[a:b][::-1].tobytes() for a, b in zip(np.maximum(at - SIDE, begin), at)]
            rows = {c: batch.column(c).take(pa.array(owner)) for c in ("doc_id", "text_hash")}
            sides = {"right": pa.array(right, pa.binary()), "left": pa.array(left, pa.binary())}
            yield pa.record_batch(rows | {"stem": stems, "at": ats, "first_doc": firsts} | sides)

    found = chosen.mapInArrow(look, "doc_id long, text_hash long, stem long, at long, first_doc long, right binary, left binary")
    return found.withColumn("place", F.xxhash64("stem", "right", "left"))


def _common(a: bytes, b: bytes) -> int:
    """Words that two sides have in common from their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // 4
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return (8 * n - differ.bit_length()) // 32


def neighbour_matches(suffixes: DataFrame, side: str) -> DataFrame:
    """place and n, the most words that a suffix shares on one side with another of its stem.

    Distinct suffixes are sorted over all tasks. Each task compares neighbours and passes on its first and last rows, which
    are compared with those of the tasks beside it.
    """
    rows = suffixes.select("stem", F.col(side).alias("words"), "place")
    sorted_rows = rows.repartitionByRange("stem", "words", "place").sortWithinPartitions("stem", "words", "place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = first = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("stem", "words", "place"))):
                first = first or row
                if last and last[0] == row[0]:
                    n = _common(last[1], row[1])
                    out += [(last[2], n, None, None), (row[2], n, None, None)]
                last = row
            yield _match_rows(out)
        if last:
            yield _match_rows([(row[2], None, row[0], row[1]) for row in (first, last)])

    kind = "place long, n int, stem long, words binary"
    found = materialize(sorted_rows.mapInArrow(compare, kind))
    edges = found.where("n is null").distinct().coalesce(1).sortWithinPartitions("stem", "words", "place").mapInArrow(compare, kind)
    return found.union(edges).where("n is not null").groupBy("place").agg(F.max("n").alias(side))


def _match_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = {"place": pa.int64(), "n": pa.int32(), "stem": pa.int64(), "words": pa.binary()}
    return pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})


def _windows(places: DataFrame) -> DataFrame:
    """place, n, k and key of every window of ``LEAST`` words within reach: ``k`` words before the stem, ``SIDE - k`` after it.

    ``places``: place, n, stem, the words ``left`` and ``right`` of it, and how far matches reach there (``to_left``, ``to_right``).
    """
    k = F.explode(F.sequence(F.greatest(F.lit(0), SIDE - F.col("to_right")), F.least(F.lit(SIDE), "to_left"))).alias("k")
    rows = places.select("place", "n", "stem", "left", "right", k)
    return rows.select("place", "n", "k", F.expr(f"xxhash64(stem, substring(left, 1, 4 * k), substring(right, 1, 4 * ({SIDE} - k)))").alias("key"))


def _reaching(places: DataFrame, reach: DataFrame) -> DataFrame:
    return places.join(reach.select("place", F.col("left").alias("to_left"), F.col("right").alias("to_right")), "place")


def true_reach(places: DataFrame, reach: DataFrame) -> DataFrame:
    """``reach`` (place, right, left) cut to windows that occur twice or more, and without places that have none.

    With one other place of the same stem, or copies of the place itself, both sides match in the same text anyway.
    """
    crowded = places.groupBy("stem").agg(F.count("*").alias("places"), F.min("n").alias("least")).where("places > 2 and least = 1")
    unsure = materialize(_reaching(places.join(crowded, "stem", "left_semi"), reach))
    windows = _windows(unsure)
    twice = windows.groupBy("key").agg(F.sum("n").alias("times")).where("times > 1")
    found = windows.join(twice, "key").groupBy("place").agg((SIDE - F.min("k")).alias("right"), F.max("k").alias("left"))
    return reach.join(unsure.select("place"), "place", "left_anti").select("place", "right", "left").union(found)


def _repeats(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All suffixes with a repeated stem, their distinct surroundings, and how far true repeats reach around each of these."""
    texts = _with_text_hash(documents)
    found = store(anchor_table(texts), "anchors")
    twice = found.groupBy("stem").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where("n > 1")
    # Stored, so that the join has shuffles of its own, whose large partitions Spark can split.
    twice = store(twice, "repeated-stems")
    own = found.join(twice, "stem").groupBy("doc_id", "text_hash")
    own = own.agg(F.collect_set(F.struct("stem", "at", "first_doc")).alias("anchors"))
    same = texts["doc_id"].eqNullSafe(own["doc_id"]) & (texts["text_hash"] == own["text_hash"])
    chosen = texts.join(own, same).select(texts["*"], own["anchors"])
    suffixes = store(with_sides(chosen), "suffixes")

    places = suffixes.groupBy("place").agg(*[F.first(c).alias(c) for c in ("stem", "right", "left")], F.count("*").alias("n"))
    places = store(places, "places")
    right, left = neighbour_matches(places, "right"), neighbour_matches(places, "left")
    copies = places.where("n > 1").select("place", F.expr("length(right) div 4").alias("right"), F.expr("length(left) div 4").alias("left"))
    reach = right.withColumn("left", F.lit(0)).union(left.select("place", F.lit(0), "left")).union(copies)
    reach = reach.groupBy("place").agg(F.max("right").alias("right"), F.max("left").alias("left")).where(f"left + right + {STEM} >= {LEAST}")
    reach = store(reach, "reach")
    return suffixes, places, store(true_reach(places, reach), "true-reach")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Spans of ``documents`` (doc_id, text) that occur elsewhere too: doc_id, first_word, end_word, n_words, first_doc.

    Words are counted from 0, and end_word is the one after the last. Case of A-Z is ignored. Every passage of at least
    ``LEAST`` words with a second occurrence, in the same text or another, is covered; spans that touch are joined, and the
    left and right part of a span may have their other occurrences in different places. ``first_doc`` is the smallest doc_id
    with a part of the span; to remove repeats use ``without_repeats``, which knows the first occurrence of each part. Null and short
    texts have no spans. Repeated rows are copies of each other and give their spans once. Other columns are ignored.
    """
    suffixes, _, reach = _repeats(documents)
    spans = suffixes.select("doc_id", "text_hash", "place", "at", "first_doc").join(reach, "place")
    spans = spans.select("doc_id", "text_hash", (F.col("at") - F.col("left")).alias("first_word"), (F.col("at") + STEM + F.col("right")).alias("end_word"), "first_doc")

    order = W.partitionBy("doc_id", "text_hash").orderBy("first_word", "end_word")
    before = F.max("end_word").over(order.rowsBetween(W.unboundedPreceding, -1))
    marked = spans.withColumn("new", F.coalesce(F.col("first_word") > before, F.lit(True)).cast("int"))
    joined = marked.withColumn("span", F.sum("new").over(order.rowsBetween(W.unboundedPreceding, 0)))
    merged = joined.groupBy("doc_id", "text_hash", "span").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"), F.min("first_doc").alias("first_doc"))
    return merged.select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "first_doc")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with every repeated passage left only where it occurs first, by doc_id and place in the text.

    Words go that lie in a later occurrence of a window of ``LEAST`` words and in no first one. So each passage survives once,
    whole, also where two of them touch or overlap. What else stands in a text stays as it is. Rows with the same doc_id and
    text are one text to this, and all keep the same words. A text that loses all its words becomes what lay between them.
    """
    suffixes, places, reach = _repeats(documents)
    spot = F.struct("doc_id", "text_hash", "at")
    first = suffixes.groupBy("place").agg(F.min(spot).alias("first"))
    windows = materialize(_windows(_reaching(places, reach)).join(first, "place").select("place", "k", "key", "first"))
    earliest = windows.groupBy("key").agg(F.min("first").alias("earliest"))
    own = windows.join(earliest, "key").where("first <=> earliest")
    own = own.groupBy("place").agg(F.first("first").alias("first"), F.max("k").alias("keep_left"), (SIDE - F.min("k")).alias("keep_right"))
    rows = suffixes.join(reach.select("place", F.col("left").alias("to_left"), F.col("right").alias("to_right")), "place").join(own, "place", "left")
    stays = F.coalesce(F.col("first").eqNullSafe(spot), F.lit(False))
    cuts = rows.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct((F.col("at") - F.col("to_left")).alias("a"), (F.col("at") + STEM + F.col("to_right")).alias("b"))).alias("_repeated"),
        F.collect_set(F.when(stays, F.struct((F.col("at") - F.col("keep_left")).alias("a"), (F.col("at") + STEM + F.col("keep_right")).alias("b")))).alias("_kept"))
    cuts = cuts.withColumnsRenamed({"doc_id": "_cut_id", "text_hash": "_cut_hash"})
    same = documents["doc_id"].cast("long").eqNullSafe(cuts["_cut_id"]) & (F.xxhash64(documents["text"]) == cuts["_cut_hash"])
    marked, names = documents.join(cuts, same, "left").select(documents["*"], cuts["_repeated"], cuts["_kept"]), documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            texts = batch.column("text").to_pylist()
            lists = zip(*(batch.column(len(names) + side).to_pylist() for side in (0, 1)))
            for i, (repeated, kept) in enumerate(lists):
                if repeated:
                    texts[i] = _without(words, i, repeated, kept)
            columns = {c: batch.column(i) for i, c in enumerate(names)}
            yield pa.record_batch(columns | {"text": pa.array(texts, pa.string())})

    return marked.mapInArrow(cut, documents.schema)


def _without(words: Words, i: int, repeated: list[dict], kept: list[dict]) -> str:
    """Text ``i`` without the words that are repeated and not kept, each with what separates it from the next."""
    starts = np.append(words.starts[words.offsets[i] : words.offsets[i + 1]], words.bounds[i + 1])
    gone = np.zeros(len(starts) - 1, bool)
    for spans, value in ((repeated, True), (kept, False)):
        for span in spans:
            gone[span["a"] : span["b"]] = value
    stays = np.repeat(np.append(True, ~gone), np.diff(np.append(words.bounds[i], starts)))
    return words.data[words.bounds[i] : words.bounds[i + 1]][stays].tobytes().decode()
