"""Near-duplicate texts by SimHash: texts whose 64-bit fingerprints differ in few bits, found through a Gray-order index.

1. A text's fingerprint has the bits that are set in more than half of the hashes of its 3-word shingles. Only distinct
   fingerprints go on, so exact copies cost nothing more.
2. Fingerprints with at most ``RADIUS`` differing bits agree in one of ``RADIUS + 1`` blocks of bits. Those that agree in a block
   form a cell. Cells of more than ``CELL_CODES`` are cut again by the bits that are left, until all are small.
3. Within a bin of cells, the fingerprints are sorted by their rank in the Gray code, so that neighbours differ in few bits. Each
   node of the tree above them holds the bits, wherever they stand, that all below it share and no node above it holds. A search
   adds up the differences from the top and leaves out whole groups once there are too many, or once the group is linked with
   the searched fingerprint anyway. So a large group of near copies isn't compared pair by pair.

Rows without text or words have fingerprint zero and link like any other. Repeated rows are kept; rows without a doc_id get the
smallest doc_id of their group, or null if it has none. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railreach.llm.graph import connected_components
from railreach.operators.common import broadcast_within, materialize

SHINGLE = 3
SEED = 42
RADIUS = 3
CELL_CODES = 20_000
BIN_CODES = 30_000
SMALLEST_WIDTH = 24  # so few free bits leave a cell small enough for one task, whatever the data
MAX_LARGE_CELLS = 2_000_000
FAN = 4
QUERIES = 256
PAIRS = 1 << 21
HASHES = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a UTF-8 text as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[min(SHINGLE, len(words)) - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES):
        part = ends[at : at + HASHES]
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + HASHES], part)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, code): the fingerprint of every text as a signed long."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "code": pa.array(codes.view(np.int64))})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(profile, "doc_id long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``root`` names each group by its first member and stays flat."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, above := root[root]):
            root[:] = above


class GrayIndex:
    """Distinct codes in Gray order, under nodes that each hold the bits shared by up to ``FAN`` nodes below."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.root = np.arange(len(codes))
        bits, shared, levels = self.codes, np.full(len(codes), ~np.uint64(0)), []
        while len(bits) > FAN:
            starts = np.arange(0, len(bits), FAN)
            above = np.arange(len(bits)) // FAN
            varied = np.bitwise_or.reduceat(bits ^ bits[starts][above], starts)
            common = np.bitwise_and.reduceat(shared, starts) & ~varied
            levels.append((bits, shared & ~common[above]))
            bits, shared = bits[starts], common
        self.levels = [*levels, (bits, shared)]
        self._name_groups()

    def _name_groups(self) -> None:
        """For every node, the group that all codes below it belong to, or -1."""
        names, self.groups = self.root, [self.root]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(names), FAN)
            low, high = np.minimum.reduceat(names, starts), np.maximum.reduceat(names, starts)
            names = np.where(low == high, low, -1)
            self.groups.append(names)

    def link_all(self) -> np.ndarray:
        """Link all codes with at most ``RADIUS`` differing bits; for each code, the position of its group's first."""
        top = len(self.levels) - 1
        for at in range(0, len(self.codes), QUERIES):
            queries = np.arange(at, min(at + QUERIES, len(self.codes)))
            nodes = np.arange(len(self.levels[top][0]))
            ahead, found = [(top, np.repeat(queries, len(nodes)), np.tile(nodes, len(queries)), np.zeros(len(queries) * len(nodes), np.uint8))], False
            while ahead:
                level, query, node, differing = ahead.pop()
                bits, own = self.levels[level]
                differing = differing + np.bitwise_count((self.codes[query] ^ bits[node]) & own[node])
                hopeful = np.flatnonzero((differing <= RADIUS) & (self.groups[level][node] != self.root[query]))
                query, node, differing = query[hopeful], node[hopeful], differing[hopeful]
                if not level:
                    link(self.root, query, node)
                    found |= len(query) > 0
                    continue
                for part in range(0, len(query), PAIRS // FAN):
                    cut = slice(part, part + PAIRS // FAN)
                    below = (node[cut, None] * FAN + np.arange(FAN)).ravel()
                    real = below < len(self.levels[level - 1][0])
                    ahead.append((level - 1, np.repeat(query[cut], FAN)[real], below[real], np.repeat(differing[cut], FAN)[real]))
            if found:
                self._name_groups()
        return self.root


def _without_block(rest: Column, at: int, size: int, width: int) -> Column:
    """``rest`` (its low ``width`` bits count) without the ``size`` bits from ``at`` on."""
    low = rest.bitwiseAND(F.lit((1 << at) - 1))
    return low if at + size >= width else low.bitwiseOR(F.shiftleft(F.shiftrightunsigned(rest, at + size), at))


def search_bins(codes: DataFrame) -> DataFrame:
    """(bin, code) rows so that any two codes with at most ``RADIUS`` differing bits are together in a bin."""
    cells, width, small = codes.select("code", F.lit(0).cast("long").alias("cell"), F.col("code").alias("rest")), 64, None
    while True:
        size = -(-width // (RADIUS + 1))
        blocks = [(at, min(size, width - at)) for at in range(0, width, size)]
        parts = [
            F.struct(
                F.xxhash64("cell", F.lit(at), F.shiftrightunsigned("rest", at).bitwiseAND(F.lit((1 << n) - 1))).alias("cell"),
                _without_block(F.col("rest"), at, n, width).alias("rest"),
            )
            for at, n in blocks
        ]
        cells = materialize(cells.select("code", F.explode(F.array(*parts)).alias("part")).select("code", "part.*"))
        width -= min(n for _, n in blocks)
        large = materialize(cells.groupBy("cell").count().where(F.col("count") > CELL_CODES).select("cell"))
        done = width <= SMALLEST_WIDTH or large.isEmpty()
        if not done:
            large = broadcast_within(large, MAX_LARGE_CELLS)
        ready = (cells if done else cells.join(large, "cell", "left_anti")).select("code", "cell")
        small = ready if small is None else small.union(ready)
        if done:
            bins = 1 + small.count() // BIN_CODES
            return small.select(F.pmod("cell", F.lit(bins)).alias("bin"), "code")
        cells = cells.join(large, "cell", "left_semi")


def _search(table: pa.Table) -> pa.Table:
    """Links (a, b) from each code of a bin to the first of its group there."""
    index = GrayIndex(np.unique(table["code"].to_numpy()).view(np.uint64))
    codes, root = index.codes.view(np.int64), index.link_all()
    linked = root != np.arange(len(root))
    return pa.table({"a": codes[linked], "b": codes[root[linked]]})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) -> doc_id, code, component_id: one row per row, with the smallest doc_id that links reach."""
    coded = materialize(fingerprints(documents))
    first = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first")))
    links = search_bins(first.select("code")).groupBy("bin").applyInArrow(_search, "a long, b long").distinct()
    groups = materialize(connected_components(links))
    named = first.join(groups, F.col("code") == F.col("node"), "left").select("code", "first", F.coalesce("component", "code").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return coded.join(named.join(lowest, "component").select("code", "component_id"), "code").select("doc_id", "code", "component_id")
