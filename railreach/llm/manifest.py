"""A Merkle manifest of a document table: one root digest for the whole dataset, and a check of any row against it.

Every row is a leaf: the SHA-256 of its fields. The leaves of a language, by ascending doc_id, are folded into a subroot: as long
as there are several nodes, every ``FAN`` of them in a row become one, the SHA-256 of their digests as hex text. The subroots, by
language (null first, then bytewise), are folded into the root in the same way.

1. The leaves are sorted over all tasks, and their places are counted from the sizes of the sorted pieces.
2. Tasks fold blocks of ``FAN ** LEVELS`` neighbours to one node each, then blocks of these, until one root is left.
3. On the way back down each block learns the siblings above it. In a block, every parent keeps a copy of its hash state before
   each child. To fold in another digest for one row, that state is resumed with the new digest and the siblings to its right
   only, level by level; nothing to the left is hashed again.

No task holds more than a block. Null fields count as such, and differ from empty texts. Repeated rows are leaves of their own,
side by side; rows without a doc_id come first. Other columns are ignored. An empty table has no root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from railreach.llm.stored import store
from railreach.operators.common import broadcast_within, materialize

FAN = 2
LEVELS = 10
MAX_RUNS = 1_000_000
NODE = "tree long, slot long, size long, digest string"
PATH = "tree long, slot long, before array<string>, after array<string>, subroot string, root string"
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(*fields: Column) -> Column:
    """The SHA-256 of fields as hex text: each with its length in bytes ahead, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place in the group (``slot``, from 0) and the group's ``size``. ``order`` should leave few ties.

    Rows are sorted over all tasks and written; only the sizes of the pieces, one or a few per task, are added up.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = store(placed.withColumn("_row", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftrightunsigned("_row", 33)
    runs = placed.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = W.partitionBy("_group")
    start = F.sum("_n").over(whole.orderBy("_task")) - F.col("_n") - F.col("_first")
    runs = materialize(runs.select("_group", "_task", start.alias("_start"), F.sum("_n").over(whole).alias("size")))
    same = (task == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group"))
    return placed.join(broadcast_within(runs, MAX_RUNS), same).select(*rows.columns, (F.col("_row") + F.col("_start")).alias("slot"), "size")


class Parent:
    """A node over some children, with a copy of its hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in ``slot``."""
        return resumed(self.states[slot], child, self.children[slot + 1 :])


def resumed(state, child: bytes, right: list[bytes]) -> bytes:
    """The digest of a parent whose hash ``state`` was kept, with ``child`` and the siblings to its right."""
    state = state.copy()
    state.update(child)
    for sibling in right:
        state.update(sibling)
    return state.hexdigest().encode()


def fold(digests: list[bytes], size: int, most: int) -> list[list[Parent]]:
    """The parents above a block of neighbours, ``most`` levels at most; ``size`` is the number of nodes in the whole tree."""
    levels: list[list[Parent]] = []
    while size > 1 and len(levels) < most:
        levels.append([Parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
        digests, size = [parent.digest for parent in levels[-1]], -(-size // FAN)
    return levels


def siblings(levels: list[list[Parent]], slot: int) -> tuple[list[bytes], list[bytes]]:
    """What stands before and after a node, and after that each parent of it, in their runs."""
    before, after = [], []
    for level in levels:
        slot, at = divmod(slot, FAN)
        before.append(b"".join(level[slot].children[:at]))
        after.append(b"".join(level[slot].children[at + 1 :]))
    return before, after


def _read(nodes: pa.Table, most: int, column: str = "digest") -> tuple[pa.Table, list[bytes], list[list[Parent]]]:
    nodes = nodes.sort_by("slot")
    digests = [text.encode() for text in nodes[column].to_pylist()]
    return nodes, digests, fold(digests, nodes["size"][0].as_py(), most)


def _top(nodes: pa.Table, most: int) -> pa.Table:
    """The one node above a block."""
    nodes, digests, levels = _read(nodes, most)
    tree, slot, size = (nodes[c][0].as_py() for c in ("tree", "slot", "size"))
    top = levels[-1][0].digest if levels else digests[0]
    return pa.table({"tree": [tree], "slot": [slot // FAN**most], "size": [-(-size // FAN**most)], "digest": [top.decode()]})


def _paths(nodes: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """The siblings on the way from each node of a block to the root."""
    nodes, digests, levels = _read(nodes, most)
    up = above.to_pylist()[0]
    ways = [siblings(levels, i) for i in range(len(digests))]
    return pa.table(
        {
            "tree": nodes["tree"],
            "slot": nodes["slot"],
            "before": pa.array([[b.decode() for b in before] + up["before"] for before, _ in ways], pa.list_(pa.string())),
            "after": pa.array([[a.decode() for a in after] + up["after"] for _, after in ways], pa.list_(pa.string())),
            "subroot": pa.array([up["subroot"]] * len(digests), pa.string()),
            "root": pa.array([up["root"]] * len(digests), pa.string()),
        }
    )


def _prove(leaves: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """Every leaf of a block with the digest of its siblings, and the root that its ``current`` digest gives."""
    leaves, digests, levels = _read(leaves, most, "leaf")
    up = above.to_pylist()[0]
    before, after = ([text.encode() for text in up[side]] for side in ("before", "after"))
    states, rest, proofs, roots = [sha256(b) for b in before], b"".join(b + a for b, a in zip(before, after)), [], []
    for i, current in enumerate(leaves["current"].to_pylist()):
        proofs.append(sha256(b"".join(b + a for b, a in zip(*siblings(levels, i))) + rest).hexdigest())
        node, slot = current.encode(), i
        for level in levels:
            slot, at = divmod(slot, FAN)
            node = level[slot].folded(at, node)
        for state, right in zip(states, after):
            node = resumed(state, node, [right])
        roots.append(node.decode())
    n = len(digests)
    shared = {side: pa.array([up[side]] * n, pa.string()) for side in ("subroot", "root")}
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], **shared, "proof_sha256": proofs, "folded_root": roots})


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them, block by block, until each tree has one."""
    stages = [nodes]
    while not stages[-1].where("size > 1").isEmpty():
        stages.append(materialize(stages[-1].groupBy("tree", _block(most)).applyInArrow(lambda block: _top(block, most), NODE)))
    return stages


def _block(most: int) -> Column:
    return F.expr(f"slot div {FAN**most}").alias("block")


def _below(nodes: DataFrame, above: DataFrame, most: int, step, schema: str) -> DataFrame:
    """``step`` on each block of ``nodes`` and what ``above`` knows of its top."""
    blocks = nodes.groupBy("tree", _block(most)).cogroup(above.groupBy("tree", "slot"))
    return blocks.applyInArrow(lambda block, top: step(block, top, most), schema)


def proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (lang, doc_id, leaf, current) -> doc_id, leaf, subroot, root, proof_sha256 and folded_root, a row each.

    ``leaf`` is a row's digest when the manifest is made, ``current`` its digest now: the row is unchanged if ``folded_root``,
    the root with ``current`` in its place, is still ``root``. A task folds ``levels`` levels of the tree at a time.
    """
    leaves = store(leaves.select("lang", F.col("doc_id").cast("long"), "leaf", "current").withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")
    languages = numbered(leaves.select("lang", F.lit(0).alias("top")).distinct(), "top", ["lang"])
    languages = materialize(languages.select(F.col("lang").alias("_lang"), F.col("slot").alias("tree"), F.col("size").alias("trees")))
    placed = numbered(leaves, "lang", ["doc_id", "leaf", "_at"])
    placed = placed.join(broadcast_within(languages, MAX_RUNS), F.col("lang").eqNullSafe(F.col("_lang")))
    placed = store(placed.select("tree", "slot", "size", "doc_id", "leaf", "current"), "manifest-places")

    inner = _climb(placed.withColumnRenamed("leaf", "digest").select("tree", "slot", "size", "digest"), levels)
    subroots = inner[-1].join(broadcast_within(languages, MAX_RUNS), "tree")
    outer = _climb(materialize(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("slot"), F.col("trees").alias("size"), "digest")), levels)

    none = F.array().cast("array<string>")
    above = outer[-1].select("tree", "slot", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(outer[:-1]):
        above = materialize(_below(nodes, above, levels, _paths, PATH))
    named = outer[0].select(F.col("slot").alias("tree"), F.col("digest").alias("subroot"))
    above = above.select(F.col("slot").alias("tree"), F.lit(0).cast("long").alias("slot"), "before", "after", "root").join(named, "tree")
    above = materialize(above.select("tree", "slot", "before", "after", "subroot", "root"))
    for nodes in reversed(inner[1:-1]):
        above = materialize(_below(nodes, above, levels, _paths, PATH))
    return _below(placed, above, levels, _prove, PROOF)
