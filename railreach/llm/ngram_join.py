"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams by T-occurrence search.

Two documents are linked when their sets of distinct 5-word shingles have a Jaccard similarity of at least 0.8.

1. Every document gets its set's size, a signature of the whole set and its ``SKETCH`` smallest shingle hashes.
   Documents with the same set form one class, and only one of each class goes on.
2. Inverted lists over the sketches find classes that may be linked. The smallest hashes of a union of two sets are a
   random sample of it, so linked classes share at least ``T`` of them (chance of fewer: below ``RISK`` per link). By
   the T-occurrence rule each class may leave out its ``T - 1`` longest lists, which are the common passages.
   What still shares a list forms a cluster around the list's smallest member.
3. In pieces of bounded size, DivideSkip searches the full sets: the short inverted lists are merged with a heap that
   skips what can't reach the count, and candidates are looked up in the long lists by binary search. A found
   document leaves the index, so that a group of n near copies takes about n searches and not n * n.
   Clusters of more than one piece share a pivot; what the pivot's group doesn't hold is searched in all pieces.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from railreach.llm.graph import connected_components
from railreach.llm.words import blocks, mix, shingles, split_words
from railreach.operators.common import materialize

SIMILARITY = 80  # per cent
SHINGLE = 5
SKETCH = 64
RISK = 1e-12
PIECE_SHINGLES = 1_000_000
HEAP_POSTINGS = 2_000


def sure_overlap(sketch: int, percent: int, risk: float) -> int:
    """The largest T so that of ``sketch`` random elements of a union fewer than T are common with chance below ``risk``."""
    p, below = percent / 100, 0.0
    for t in range(sketch + 1):
        below += math.comb(sketch, t) * p**t * (1 - p) ** (sketch - t)
        if below > risk:
            return t
    return sketch


def document_sets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, the set's signature (sign_a, sign_b) and its smallest hashes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            sets = [shingles(words.hashes[a:b], SHINGLE) for a, b in zip(words.offsets, words.offsets[1:])]
            sums = [(s.sum(dtype=np.uint64), mix(s ^ np.uint64(SHINGLE)).sum(dtype=np.uint64)) for s in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "text_hash": batch.column("text_hash"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "sign_a": pa.array(np.array([a for a, _ in sums], np.uint64).view(np.int64)),
                    "sign_b": pa.array(np.array([b for _, b in sums], np.uint64).view(np.int64)),
                    "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )

    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(profile, "doc_id long, text_hash long, n_shingles long, sign_a long, sign_b long, sketch array<long>")


def candidate_links(classes: DataFrame) -> DataFrame:
    """Star-shaped links (a, b) between classes that share one of their shorter sketch lists."""
    sure = sure_overlap(SKETCH, SIMILARITY, RISK)
    needed = F.least(F.lit(sure), F.ceil(F.col("n_shingles") * SIMILARITY / 100))
    postings = classes.select("rep", needed.alias("needed"), F.explode("sketch").alias("token"))
    lists = postings.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    shared = postings.join(lists, "token")
    place = F.row_number().over(W.partitionBy("rep").orderBy(F.desc("length"), "token"))
    short = materialize(shared.withColumn("place", place).where("place >= needed").select("token", "rep"))
    first = short.groupBy("token").agg(F.min("rep").alias("a"))
    return short.join(first, "token").where("a != rep").select("a", F.col("rep").alias("b")).distinct()


class Index:
    """Inverted lists over the shingle sets of the documents that are still to be found."""

    def __init__(self, sets: list[np.ndarray], members: list[int]):
        self.members, self.sizes = members, np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate([sets[i] for i in members]) if members else np.zeros(0, np.uint64)
        owners = np.repeat(np.array(members, np.int64), [len(sets[i]) for i in members])
        order = np.argsort(tokens, kind="stable")
        tokens, self.owners = tokens[order], owners[order]
        self.keys, starts = np.unique(tokens, return_index=True)
        self.bounds = np.append(starts, len(tokens))

    def lists(self, query: np.ndarray) -> list[np.ndarray]:
        """The query's inverted lists, longest first."""
        if not len(self.keys):
            return []
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        at = at[self.keys[at] == query]
        at = at[np.argsort(self.bounds[at] - self.bounds[at + 1], kind="stable")]
        return [self.owners[a:b] for a, b in zip(self.bounds[at], self.bounds[at + 1])]

    def search(self, query: np.ndarray, found: np.ndarray) -> list[int]:
        """Documents not yet found whose set is similar enough to the query's (DivideSkip)."""
        least = -(-SIMILARITY * len(query) // 100)
        lists = self.lists(query)
        if len(lists) < least:
            return []
        long = min(least - 1, round(least / (0.01 * math.log2(len(lists[0]) + 1) + 1)))
        docs, counts = merge_lists(lists[long:], least - long)
        needed = -(-SIMILARITY * (len(query) + self.sizes[docs]) // (100 + SIMILARITY))
        hopeful = ~found[docs] & (counts + long >= needed)
        for left in range(long - 1, -1, -1):
            if not hopeful.all():
                docs, counts, needed = docs[hopeful], counts[hopeful], needed[hopeful]
            if not len(docs):
                return []
            postings = lists[left]
            at = np.minimum(np.searchsorted(postings, docs), len(postings) - 1)
            counts = counts + (postings[at] == docs)
            hopeful = counts + left >= needed
        return docs[counts >= needed].tolist()


def merge_lists(lists: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Values in at least ``least`` of the sorted lists, ascending, and their number of lists.

    A heap merges them and skips ahead in lists whose values can't reach the count. Once there are many postings, as
    in a large group of near copies, few can be skipped, and the same merge runs over arrays.
    """
    if sum(map(len, lists)) <= HEAP_POSTINGS:
        pairs = list(merge_skip([postings.tolist() for postings in lists], least))
        return np.array([v for v, _ in pairs], np.int64), np.array([n for _, n in pairs], np.int64)
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    return values[counts >= least], counts[counts >= least]


def merge_skip(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """Values found in at least ``least`` of the sorted lists, with their number of lists."""
    heap = [(postings[0], k, 0) for k, postings in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= least:
        value, same = heap[0][0], []
        while heap and heap[0][0] == value:
            same.append(heapq.heappop(heap))
        if len(same) >= least:
            yield value, len(same)
            target = value + 1
        else:
            while heap and len(same) < least - 1:
                same.append(heapq.heappop(heap))
            if not heap:
                return
            target = max(heap[0][0], value + 1)
        for _, k, at in same:
            at = bisect_left(lists[k], target, at)
            if at < len(lists[k]):
                heapq.heappush(heap, (lists[k][at], k, at))


def linked_groups(sets: list[np.ndarray]) -> list[int]:
    """For each set, the position of the first set of its group; groups are closed under links."""
    root, found = list(range(len(sets))), np.array([not len(s) for s in sets], bool)
    index, gone = Index(sets, [i for i in root if not found[i]]), 0
    for seed in range(len(sets)):
        if found[seed]:
            continue
        found[seed], gone, ahead = True, gone + 1, [seed]
        while ahead:
            near = index.search(sets[ahead.pop()], found)
            for doc in near:
                found[doc], root[doc] = True, seed
            ahead += near
            gone += len(near)
            if 2 * gone > len(index.members):
                index, gone = Index(sets, [i for i in index.members if not found[i]]), 0
    return root


def _sets(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """The rows whose text has the set they are asked for, in order of ``rep``, with the sets."""
    table, sets = table.sort_by("rep").combine_chunks(), []
    for batch in blocks(iter(table.select(["text"]).to_batches())):
        words = split_words(batch.column("text"))
        sets += [shingles(words.hashes[a:b], SHINGLE) for a, b in zip(words.offsets, words.offsets[1:])]
    signs = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    keep = np.flatnonzero(signs == table["sign_a"].to_numpy())
    return table.take(pa.array(keep)), [sets[i] for i in keep]


def search_pieces(table: pa.Table) -> pa.Table:
    """Links (a, b) from each document to the smallest one of its group, among the pieces of one bin."""
    table, sets = _sets(table)
    reps = table["rep"].to_numpy()
    roots = reps[np.array(linked_groups(sets), np.int64)]
    return pa.table({"a": reps[roots != reps], "b": roots[roots != reps]})


def search_across(table: pa.Table) -> pa.Table:
    """Links (a, b) from each asking document to the groups (one link each) of a piece's own documents."""
    table, sets = _sets(table)
    reps, asks, group = table["rep"].to_numpy(), table["asks"].to_numpy(), table["component"].to_numpy()
    index, links = Index(sets, np.flatnonzero(~asks).tolist()), set()
    none = np.zeros(len(sets), bool)
    for i in np.flatnonzero(asks):
        links |= {(int(reps[i]), int(group[j])) for j in index.search(sets[i], none) if group[j] != group[i]}
    pairs = sorted(links)
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def class_links(texts: DataFrame, classes: DataFrame, piece_shingles: int = PIECE_SHINGLES) -> DataFrame:
    """Links (a, b) between classes whose components are those of all true links. ``texts``: doc_id, text.

    A cluster is what shares a list with one pivot, its smallest member. Every true link lies within a cluster.
    """
    star = candidate_links(classes)
    members = star.select(F.col("a").alias("pivot"), F.col("b").alias("rep")).union(star.select("a", "a").distinct())
    members = materialize(members.join(classes.select("rep", "n_shingles", "sign_a"), "rep"))
    clusters = members.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / piece_shingles).alias("pieces"))
    clusters = materialize(clusters)
    bins = 1 + 4 * (members.agg(F.sum("n_shingles")).first()[0] or 0) // piece_shingles

    piece = F.pmod(F.xxhash64("rep"), "pieces").alias("piece")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")
    own = members.join(clusters, "pivot").select("pivot", "rep", "sign_a", "pieces", piece)
    shared = own.where("rep = pivot and pieces > 1").select("pivot", "rep", "sign_a", every)
    home = F.pmod(F.xxhash64("pivot", "piece"), F.lit(bins)).alias("bin")
    placed = own.drop("pieces").union(shared).select("rep", "sign_a", home).distinct()
    placed = placed.join(texts, F.col("rep") == F.col("doc_id")).select("bin", "rep", "sign_a", "text")
    links = materialize(placed.groupBy("bin").applyInArrow(search_pieces, "a long, b long").distinct())
    if clusters.where("pieces > 1").isEmpty():
        return links

    groups = connected_components(links)
    split = own.where("pieces > 1").join(groups, F.col("rep") == F.col("node"), "left")
    split = materialize(split.select(own["*"], F.coalesce("component", "rep").alias("component")))
    main = split.where("rep = pivot").select("pivot", F.col("component").alias("main"))
    asking = split.join(main, "pivot").where("component != main")
    asking = asking.select("pivot", "rep", "sign_a", "component", every, F.lit(True).alias("asks"))
    rows = split.select("pivot", "rep", "sign_a", "component", "piece", F.lit(False).alias("asks")).union(asking)
    rows = rows.join(texts, F.col("rep") == F.col("doc_id")).drop("doc_id")
    return links.union(materialize(rows.groupBy("pivot", "piece").applyInArrow(search_across, "a long, b long")))


def near_duplicate_groups(documents: DataFrame, piece_shingles: int = PIECE_SHINGLES) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, text_hash.

    ``component_id`` is the smallest doc_id reachable by links, itself included. A null or wordless text has no
    shingles and is linked with nothing. Repeated rows each give a row. A row without doc_id takes no part in the
    search, but falls in its set's group. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = materialize(document_sets(texts))
    sign = ["sign_a", "sign_b", "n_shingles"]
    classes = profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*sign)
    classes = materialize(classes.agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch")))
    groups = connected_components(class_links(texts, classes, piece_shingles))
    named = classes.join(groups, F.col("rep") == F.col("node"), "left")
    named = named.select(*sign, F.coalesce("component", "rep").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return profiles.join(named, sign, "left").select("doc_id", "n_shingles", own.alias("component_id"), "text_hash")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that with the smallest doc_id; texts without words all stay.

    Rows without a doc_id are kept by their texts, as long as no row with one is in their group.
    """
    groups = near_duplicate_groups(documents)
    alone = F.when(F.col("component_id").isNull() | (F.col("n_shingles") == 0), F.col("text_hash"))
    first = groups.groupBy("component_id", alone).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("row"))
    chosen = first.select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")).distinct()
    marked = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_own"), F.col("doc_id").cast("long").alias("_key"))
    kept = marked.join(chosen, marked["_key"].eqNullSafe(chosen["_id"]) & (marked["_own"] == chosen["_hash"]), "left_semi")
    times = F.row_number().over(W.partitionBy("_key", "_own").orderBy("_key"))
    return kept.withColumn("_times", times).where("_times = 1").select("row.*")
