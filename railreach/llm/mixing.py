"""Mixing sources to target weights: a token budget goes down a tree of groups, and each leaf gives a prefix of its epochs.

The tree has one level per column, say domain, language and source. Each node passes its budget to its children in
proportion to their weights. A child can take no more than ``max_epochs`` times the tokens below it. What it can't take
goes to its siblings, and as a node's own capacity is the sum of its children's, a shortage reaches the node above only
when all siblings are full.

Each leaf's documents form one stream: all of them in a seeded random order, then all again in another order, and so on.
The leaf gives the longest prefix of that stream that fits its budget. So a document's number of copies follows from the
leaf's whole epochs and from a cutoff for its random key in the last one. That cutoff is found by sums over ranges of keys;
only the range that it falls in is sorted, so that a leaf of any size is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from railreach.operators.common import materialize

MAX_EPOCHS = 4
#: Children without a stated weight share by their tokens to this power: large ones are held back, small ones raised. Beside
#: siblings with stated weights they get together what their part of the tokens is, so that neither kind crowds out the other.
TEMPERATURE = 0.7
RANGE_ROWS = 50_000
LOWEST = -(1 << 63)


def _path(levels: list[str], depth: int) -> Column:
    """A node's name: the values of the first ``depth`` levels, each led by a separator; nulls count as ''."""
    return F.concat(F.lit(""), *[F.concat(F.lit("\x1f"), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in levels[:depth]])


def _order(seed: int, epoch: Column) -> Column:
    """The random key of a document in one epoch; copies of a row are alike and share it."""
    return F.xxhash64("_id", "_text", F.lit(seed), epoch)


def _shares(children: DataFrame) -> DataFrame:
    """Add ``budget`` to ``children`` (parent, given, weight, capacity): shares of ``given`` by weight, none above its
    capacity. In order of capacity per weight, children are full up to one point and share the rest in proportion."""
    rank = W.partitionBy("parent").orderBy(F.col("capacity") / F.col("weight"), "node")
    full = F.coalesce(F.sum("capacity").over(rank.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    heavy = F.sum("weight").over(rank.rowsBetween(0, W.unboundedFollowing))
    level = F.greatest((F.col("given") - full) / heavy, F.lit(0.0))
    # The first child that isn't full sets the level for itself and all after it.
    placed = children.withColumn("level", F.when(F.col("capacity") > level * F.col("weight"), level))
    first = F.first("level", ignorenulls=True).over(rank.rowsBetween(W.unboundedPreceding, 0))
    share = F.coalesce(first * F.col("weight"), F.col("capacity"))
    return placed.withColumn("budget", F.least(share, "capacity")).drop("level")


def _damped() -> Column:
    return F.pow("tokens", F.lit(TEMPERATURE))


def _weight(stated: Column) -> Column:
    """A node's stated weight, or else its damped tokens on the scale of its siblings' stated weights."""
    total = lambda which, x: F.sum(F.when(which, x)).over(W.partitionBy("parent"))
    per_token = F.try_divide(total(stated > 0, stated), total(stated > 0, F.col("tokens")))
    scale = per_token * F.try_divide(total(stated.isNull(), F.col("tokens")), total(stated.isNull(), _damped()))
    return F.coalesce(stated, _damped() * F.coalesce(scale, F.lit(1.0)))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns, tokens) -> node, tokens, budget, where node names the leaf."""
    table = F.create_map(*[F.lit(x) for path, w in weights.items() for x in ("".join(f"\x1f{p}" for p in path), float(w))]) if weights else None
    given = None
    for depth in range(1, len(levels) + 1):
        nodes = leaves.select(_path(levels, depth).alias("node"), _path(levels, depth - 1).alias("parent"), "tokens")
        nodes = nodes.groupBy("node", "parent").agg(F.sum("tokens").cast("double").alias("tokens"))
        weight = _weight(table[F.col("node")]) if table is not None else _damped()
        # A weight of 0 leaves a node out.
        nodes = nodes.withColumn("capacity", F.when(weight > 0, F.col("tokens") * max_epochs).otherwise(0.0))
        nodes = nodes.withColumn("weight", F.greatest(weight, F.lit(1e-12)))
        nodes = nodes.withColumn("given", F.lit(float(budget))) if given is None else nodes.join(given, "parent")
        shared = _shares(nodes)
        given = shared.select(F.col("node").alias("parent"), F.col("budget").alias("given"))
    return shared.select("node", "tokens", "budget")


def mixture_plan(sized: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """What each leaf gives: node, epochs (whole ones) and cutoff (the greatest key taken from the next one).

    ``sized``: _id, _text (a hash of the text), _tokens and the level columns. ``budget`` is all tokens if not given.
    """
    leaves = materialize(sized.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("rows")))
    total, rows = leaves.agg(F.sum("tokens"), F.sum("rows")).first()
    wanted = float(total or 0) if budget is None else float(budget)
    planned = leaf_budgets(leaves, levels, weights, wanted, max_epochs)
    # Sums of doubles may miss a whole epoch by a hair.
    epochs = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1.0)) + 1e-9)
    rest = F.col("budget") - epochs * F.col("tokens") + 1e-3
    open_ = (epochs < max_epochs) & ((rest >= 1) | (F.col("tokens") == 0))
    planned = planned.select("node", epochs.alias("epochs"), rest.alias("rest"), open_.alias("open"))
    planned = materialize(planned)

    bits = max(0, math.ceil(math.log2(max(1, (rows or 0) / RANGE_ROWS))))
    keyed = sized.select(_path(levels, len(levels)).alias("node"), "_id", "_text", "_tokens").join(planned, "node")
    keyed = keyed.select("node", "rest", _order(seed, F.col("epochs")).alias("key"), F.col("_tokens").alias("tokens"))
    keyed = keyed.withColumn("range", F.shiftright("key", 63 - bits))
    ranges = keyed.groupBy("node", "rest", "range").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(W.partitionBy("node").orderBy("range")) - F.col("tokens")
    split = ranges.withColumn("before", before).where("before <= rest and before + tokens > rest").select("node", "range", "before")
    inside = keyed.join(split, ["node", "range"])
    upto = F.col("before") + F.sum("tokens").over(W.partitionBy("node", "range").orderBy("key"))
    last = inside.withColumn("upto", upto).groupBy("node").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("key"))).alias("last"), F.min("key").alias("first")
    )
    # A leaf without a split range has no tokens at all: its documents cost nothing and go along once.
    cutoff = F.when(F.col("open"), F.coalesce("last", F.col("first") - 1, F.lit(-LOWEST - 1))).otherwise(F.lit(LOWEST))
    return materialize(planned.join(last, "node", "left").select("node", "epochs", cutoff.alias("cutoff")))


def sized_rows(documents: DataFrame, levels: list[str], tokens: Column) -> DataFrame:
    """The slim table that a plan is made from; ``documents`` needs doc_id and text."""
    size = F.coalesce(tokens.cast("long"), F.lit(0))
    return documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), size.alias("_tokens"), *levels)


def with_copies(rows: DataFrame, plan: DataFrame, levels: list[str], seed: int = 0) -> DataFrame:
    """``rows`` (with _id and _text) with ``copies``, how often each goes into the mixture; 0 leaves it out."""
    own = plan.select(F.col("node").alias("_node"), F.col("epochs").alias("_epochs"), F.col("cutoff").alias("_cutoff"))
    placed = rows.drop("copies").withColumn("_node", _path(levels, len(levels))).join(own, "_node", "left")
    copies = F.col("_epochs") + (_order(seed, F.col("_epochs")) <= F.col("_cutoff")).cast("long")
    return placed.withColumn("copies", F.coalesce(copies, F.lit(0))).drop("_node", "_epochs", "_cutoff")


def mix(documents: DataFrame, tokens: Column, levels: dict[str, Column], weights: dict[tuple, float], budget: float | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0, counted: DataFrame | None = None) -> DataFrame:
    """``documents`` as often as the mixture takes each one, with their own columns.

    ``tokens`` is a document's size, an expression over ``counted``, which is ``documents`` itself or the same rows with a
    column more. ``levels`` gives the tree from the top: a name and an expression over ``documents`` for each level. Null values form a
    group of their own, empty texts cost nothing and go with their epoch, repeated rows stay together, and an empty table
    stays empty.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    own_levels = dict(zip(names, levels.values()))
    # The rows' own columns are packed up, so that their names can't clash with those used here.
    placed = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), *[level.alias(name) for name, level in own_levels.items()])
    sized = sized_rows((documents if counted is None else counted).withColumns(own_levels), names, tokens)
    plan = mixture_plan(materialize(sized), names, weights, budget, max_epochs, seed)
    taken = with_copies(placed, plan, names, seed).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return taken.select("row.*")
