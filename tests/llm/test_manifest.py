"""The manifest against a plain recursive tree over made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from railreach.llm import manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_fold(nodes):
    """The root of a tree and each leaf's siblings up to it."""
    paths, owner = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = owner[i] // 2 * 2
            path += [(nodes[j], j < owner[i]) for j in range(run, min(run + 2, len(nodes))) if j != owner[i]] or [None]
            owner[i] //= 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows):
    """``rows``: (lang, doc_id, leaf, current)."""
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    langs = sorted({row[0] for row in rows}, key=order)
    trees = {lang: sorted((r for r in rows if r[0] == lang), key=lambda r: (order(r[1]), r[2])) for lang in langs}
    folded = {lang: plain_fold([r[2] for r in trees[lang]]) for lang in langs}
    root, tops = plain_fold([folded[lang][0] for lang in langs])
    for top, lang in zip(tops, langs):
        for (_, doc, leaf, current), path in zip(trees[lang], folded[lang][1]):
            node = current
            for step in path + top:
                node = sha(node) if step is None else sha(step[0], node) if step[1] else sha(node, step[0])
            yield doc, leaf, folded[lang][0], root, sha(*(step[0] for step in path + top if step)), node


@pytest.mark.parametrize("levels", [10, 2])
def test_proofs_match_a_plain_tree(spark, levels):
    rng = random.Random(levels)
    rows = []
    for lang, count in ((None, 5), ("", 1), ("de", 2), ("en", 70), ("fr", 33), ("é", 16), ("z", 1)):
        for _ in range(count):
            leaf = sha(str(rng.random()))
            rows.append((lang, len(rows) * 7 % 1000, leaf, rng.choice([leaf, leaf, sha("changed")])))
    rows += [("en", None, sha("x"), sha("x")), ("en", None, sha("x"), sha("x")), ("en", 3, sha("y"), sha("y"))]
    rng.shuffle(rows)
    got = manifest.proofs(spark.createDataFrame(rows, "lang string, doc_id long, leaf string, current string"), levels).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_proofs(rows)))
    unchanged = {row[2] for row in rows if row[2] == row[3]}
    assert all((r.root == r.folded_root) == (r.leaf in unchanged) for r in got)


def test_digests_and_small_tables(spark):
    rows = [(12, None, "é", ""), (None, "-", "1:a", None)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    got = documents.select(manifest.digest(*[F.col(c) for c in documents.columns]).alias("leaf")).collect()
    assert [r.leaf for r in got] == [plain_leaf(row) for row in rows]
    leaves = spark.createDataFrame([("en", 1, sha("a"), sha("b"))], "lang string, doc_id long, leaf string, current string")
    assert [tuple(r) for r in manifest.proofs(leaves).collect()] == [(1, sha("a"), sha("a"), sha("a"), sha(), sha("b"))]
    assert manifest.proofs(leaves.limit(0)).count() == 0
