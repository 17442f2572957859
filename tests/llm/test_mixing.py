"""Budgets against a plain recursive version, and what ends up in a mixture."""

import random

from pyspark.sql import functions as F

from railreach.llm.mixing import TEMPERATURE, leaf_budgets, mix

LEVELS = ["kind", "lang", "source"]


def pour(budget, children):
    """Shares of a budget by weight, none above its capacity: give in proportion until nobody is over-full."""
    shares, open_ = {}, dict(children)
    while open_:
        total = sum(w for w, _ in open_.values())
        full = [k for k, (w, cap) in open_.items() if budget * w / total >= cap]
        if not full:
            return shares | {k: budget * w / total for k, (w, _) in open_.items()}
        for k in full:
            shares[k] = open_.pop(k)[1]
        budget -= sum(shares[k] for k in full)
    return shares


def expected(leaves, weights, budget, epochs, path=()):
    if len(path) == len(LEVELS):
        return {path: budget}
    children = {}
    for leaf, tokens in leaves.items():
        if leaf[: len(path)] == path:
            children[leaf[: len(path) + 1]] = children.get(leaf[: len(path) + 1], 0) + tokens
    shares = pour(budget, {k: (weights.get(k, n**TEMPERATURE), n * epochs) for k, n in children.items()})
    return {k: v for child, share in shares.items() for k, v in expected(leaves, weights, share, epochs, child).items()}


def test_budgets_go_to_siblings_before_ancestors(spark):
    rng = random.Random(3)
    leaves = {(k, l, s): rng.choice([1, 5, 40, 900]) for k in "ab" for l in "xyz" for s in "1234" if rng.random() < 0.8}
    weights = {("a",): 3.0, ("b",): 1.0, ("a", "x"): 5.0, ("a", "y"): 1.0, ("a", "z"): 1.0}
    table = spark.createDataFrame([(*k, n) for k, n in leaves.items()], "kind string, lang string, source string, tokens long")
    for budget in (10, 700, 5_000, 10**6):
        got = {tuple(r.node.split("\x1f")[1:]): r.budget for r in leaf_budgets(table, LEVELS, weights, budget, 2).collect()}
        want = expected(leaves, weights, budget, 2)
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 * (1 + want[k]) for k in want), (budget, got, want)


def test_unstated_siblings_get_their_part_of_the_tokens(spark):
    leaves = [("en", 200_000_000), ("de", 200_000_000), (None, 150_000_000), ("xx", 50_000_000), ("no", 10**6)]
    table = spark.createDataFrame(leaves, "lang string, tokens long")
    weights = {("en",): 0.75, ("de",): 0.25, ("no",): 0.0}
    got = {r.node[1:]: r.budget / 6e8 for r in leaf_budgets(table, ["lang"], weights, 6e8, 4).collect()}
    damped = 3**TEMPERATURE / (1 + 3**TEMPERATURE)
    want = {"en": 0.5, "de": 0.5 / 3, "": damped / 3, "xx": (1 - damped) / 3, "no": 0}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want), got


def documents(spark, n=400):
    rows = [(i, "w " * (1 + i % 7), "s0" if i % 3 else f"s{i % 5}", i) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")


def test_prefix_fits_the_budget_and_epochs_repeat(spark):
    docs, size = documents(spark), F.length("text") / 2
    total = docs.agg(F.sum(size)).first()[0]
    for share in (0.3, 1.0, 2.5):
        out = mix(docs, size, {"source": F.col("source")}, {}, share * total)
        assert out.columns == docs.columns
        assert share * total - 7 * 5 <= out.agg(F.sum(size)).first()[0] <= share * total + 1
        times = [r["count"] for r in out.groupBy("doc_id", "source").count().collect()]
        assert max(times) <= 4
    again = mix(docs.repartition(7), size, {"source": F.col("source")}, {}, 0.3 * total)
    first = mix(docs, size, {"source": F.col("source")}, {}, 0.3 * total)
    assert sorted(again.collect()) == sorted(first.collect())


def test_odd_rows(spark):
    rows = [(None, None, None, 1), (1, "", "s", 2), (1, "", "s", 2), (2, "a b", None, None), (2, "a b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    whole = mix(docs, F.length("text"), {"source": F.col("source")}, {})
    assert sorted(map(str, whole.collect())) == sorted(map(str, docs.collect()))
    assert mix(docs.limit(0), F.length("text"), {"source": F.col("source")}, {}).count() == 0


def test_other_columns_are_kept_whatever_their_names(spark):
    rows = [(i, "text", f"id{i}", None, i, 7, "a") for i in range(5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _id string, _node string, copies long, _copy int, row string")
    got = mix(documents, F.lit(10), {"source": F.col("row")}, {})
    assert got.columns == documents.columns and sorted(map(tuple, got.collect())) == rows
