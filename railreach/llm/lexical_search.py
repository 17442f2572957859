"""Ranked lexical search: the best documents for each of many queries, by a BM25-like score in whole numbers.

1. One pass over the texts keeps, of every document, its number of terms and how often it has the terms of the queries.
2. A task goes through these in blocks of documents. Each term has a bitmap of the block's documents. The bitmaps of a query's
   terms, turned by 90 degrees, give each document a mask of the terms it has, and documents with the same mask form a group.
   No document of a group can score more than its terms' best parts together. Groups are scored in descending order of that
   bound, until the bound falls below the ``k``-th best score found so far. So the result is exact.
3. The best of the tasks are merged in two steps, the first over many parts of the documents at once.

A term is a maximal run of ASCII letters and digits and of all characters beyond ASCII; only A-Z is folded to lower case.
Queries are read in blocks of about ``BLOCK_BYTES`` of text, so what the driver holds and sends out doesn't grow with their number.
Rows without text have no terms. Each row with a term is a document of its own, repeated rows included; one without a doc_id
counts in the statistics but isn't returned. Repeated rows of a query count once, and texts under one item_id are one query.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from railreach.llm.stored import store
from railreach.llm.words import blocks, split_words
from railreach.operators.ranking import rank_within

BLOCK_BYTES = 8 << 20
PARTS = 1000
GROUPS = 64
SCALE = 1_000_000_000

#: The bytes that terms are made of.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Query(NamedTuple):
    """Distinct terms of a query, as positions in the vocabulary, and how often it has each."""

    terms: np.ndarray
    times: np.ndarray


def read_queries(texts: dict[object, list[str]]) -> tuple[np.ndarray, list[Query]]:
    """The sorted hashes of all terms in ``texts``, and each entry as a query over them."""
    hashes = [split_words(pa.array(rows, pa.string()), letters=LETTERS).hashes for rows in texts.values()]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return vocabulary, [Query(*np.unique(np.searchsorted(vocabulary, h), return_counts=True)) for h in hashes]


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, n_terms, and the terms of ``vocabulary`` it has (``terms``) with their ``times``."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"), letters=LETTERS)
            place = np.searchsorted(known.value, words.hashes)
            place[place == len(known.value)] = 0
            hits = np.flatnonzero(known.value[place] == words.hashes)
            owner = np.searchsorted(words.offsets, hits, side="right") - 1
            pairs, times = np.unique(owner * len(known.value) + place[hits], return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(known.value)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_terms": pa.array(np.diff(words.offsets), pa.int64()),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(pairs % len(known.value), pa.int32())),
                    "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64())),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>").where("n_terms > 0")


class Block:
    """Documents with their terms' parts of a score (before weights), and a bitmap of documents for each term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        lists = batch.column("terms")
        self.ids = batch.column("doc_id").to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        self.terms = lists.flatten().to_numpy()
        times, owner = batch.column("times").flatten().to_numpy(), np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        self.parts = SCALE * times // (1000 * times + 8 * batch.column("length").to_numpy()[owner])
        self.best = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.best, self.terms, self.parts)
        self.bitmaps = np.zeros((vocabulary, -(-len(self.ids) // 8)), np.uint8)
        np.bitwise_or.at(self.bitmaps, (self.terms, owner >> 3), (128 >> (owner & 7)).astype(np.uint8))

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents sorted by their mask of ``terms``, the start of each group, and each group's terms as 0 or 1."""
        has = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.ids))
        masks = np.packbits(has, axis=0)
        docs = np.flatnonzero(masks.any(axis=0))
        masks = np.ascontiguousarray(np.pad(masks[:, docs].T, ((0, 0), (0, -len(masks) % 8)))).view(np.uint64)
        order = np.lexsort(masks.T)
        masks = masks[order]
        starts = np.flatnonzero(np.concatenate([[True], (masks[1:] != masks[:-1]).any(axis=1)])) if len(docs) else order
        return docs[order], starts, has[:, docs[order[starts]]].T

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The whole score of each of ``docs``; every one has a term."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[docs] - starts, sizes)
        return np.add.reduceat(self.parts[at] * weights[self.terms[at]], starts)


def better(best: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (score, doc_id) of ``best`` and new ones; equal scores by ascending doc_id, none of 0."""
    rows = np.concatenate([best, np.stack([scores, ids], axis=1)[scores > 0]])
    return rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:k]]


def search_block(block: Block, query: Query, weights: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
    """``best`` with what ``block`` adds to it: groups by descending bound until none can reach the k-th score."""
    if not len(query.terms):
        return best
    own = weights[query.terms] * query.times
    docs, starts, has = block.groups(query.terms)
    bounds = has.astype(np.int64) @ (own * block.best[query.terms])
    order, ends = np.argsort(-bounds, kind="stable"), np.append(starts[1:], len(docs))
    bounds, spread, at = bounds[order], np.zeros(len(weights), np.int64), 0
    spread[query.terms] = own
    while at < len(order):
        least = best[-1, 0] if len(best) == k else 1
        to = min(at + GROUPS, int(np.searchsorted(-bounds, -least, side="right")))
        if to <= at:
            break
        found = np.concatenate([docs[starts[g] : ends[g]] for g in order[at:to]])
        best, at = better(best, block.scores(found, spread), block.ids[found], k), to
    return best


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``documents`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank from 1, doc_id, score."""
    rows = items.select("item_id", "text").distinct()
    n_blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(n_blocks):
        texts: dict[object, list[str]] = {}
        for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            texts.setdefault(row.item_id, []).append(row.text)
        part = _search_all(documents, texts, items.schema["item_id"], k)
        found = part if found is None else found.union(part)
    return found


def _search_all(documents: DataFrame, texts: dict[object, list[str]], key: StructField, k: int) -> DataFrame:
    """``search`` for one block of queries."""
    spark = documents.sparkSession
    vocabulary, queries = read_queries(texts)
    schema = StructType([StructField("item_id", key.dataType), StructField("doc_id", LongType()), StructField("score", LongType())])
    if not len(vocabulary):
        return spark.createDataFrame([], schema).selectExpr("item_id", "1 AS rank", "doc_id", "score")
    counted = store(term_counts(documents, vocabulary), "query-terms")
    n_documents, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
    holders = Counter({row.term: row["count"] for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()})
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) for t in range(len(vocabulary))]
    kind = to_arrow_type(key.dataType)
    sent = spark.sparkContext.broadcast((list(texts), queries, np.array(weights, np.int64)))

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, weights = sent.value
        best = [np.zeros((0, 2), np.int64)] * len(queries)
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, len(weights))
                best = [search_block(block, q, weights, b, k) for q, b in zip(queries, best)]
        rows = np.concatenate(best)
        owner = pa.array(np.repeat(np.arange(len(best)), [len(b) for b in best]))
        yield pa.record_batch({"item_id": pa.array(names, kind).take(owner), "doc_id": pa.array(rows[:, 1]), "score": pa.array(rows[:, 0])})

    # The length compared with the mean, in hundredths; the product can be beyond 64 bits.
    length = f"CAST(25 + (CAST(n_terms AS DECIMAL(19, 0)) * 75 * {n_documents}) div {n_terms or 1} AS LONG)"
    usable = counted.where("doc_id IS NOT NULL AND size(terms) > 0").selectExpr("doc_id", "terms", "times", f"{length} AS length")
    candidates = usable.mapInArrow(best_of_task, schema)
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    near = rank_within(candidates.withColumn("part", part), ["item_id", "part"], order, k).drop("rank")
    return rank_within(near, ["item_id"], order, k).selectExpr("item_id", "rank + 1 AS rank", "doc_id", "score")
