"""Ranked search against scores of every pair of a query and a document."""

import math
import random
import re
from collections import Counter

import pytest

from railreach.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    counted = [(doc, c, sum(c.values())) for doc, c in counted if c]
    n_documents, n_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 25 + 75 * n * n_documents // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def texts(rng, count, longest):
    word = lambda: rng.choice(["W", "w", "é", "x-", "É"]) + str(min(int(rng.expovariate(0.02)), 400))
    return [rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("batch", [10_000, 17])
def test_search_matches_all_pairs(spark, batch):
    rng = random.Random(11)
    documents = [*enumerate(texts(rng, 400, 60)), (400, None), (401, ""), (402, "w1 " * 3000), *((i, "w2 w3 w200") for i in range(403, 430))]
    items = [*enumerate(texts(rng, 12, 130)), (12, ""), (13, None), (14, "absent"), (15, "w3 w2 w2")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = lexical_search.search(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 7)
    got = {(r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == plain_search(documents, items, 7)


def test_odd_rows(spark, monkeypatch):
    documents = [(1, "red fox", "a"), (1, "red fox", "a"), (None, "red fox", "b"), (2, "blue", None), (3, "blue whale", None)]
    items = [("q", "Fox"), ("q", "Fox"), ("q", "whale"), (None, "red")]
    frame, asked = spark.createDataFrame(documents, "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id string, text string")
    want = plain_search([d[:2] for d in documents], [("q", "fox whale"), (None, "red")], 10)
    for size in (1 << 20, 4):  # all queries at once, and in blocks
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", size)
        assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in lexical_search.search(frame, asked).collect()} == want
    assert lexical_search.search(frame.limit(0), asked).count() == lexical_search.search(frame, asked.limit(0)).count() == 0
