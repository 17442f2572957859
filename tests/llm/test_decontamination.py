"""Planted benchmark passages, exact and reworded, among made-up documents."""

import random

import numpy as np
import pyarrow as pa

from railreach.llm.decontamination import COSINE, PASSAGE, _marks, _products, common_subsequence, hopeful_windows, latent_space, leaked_items, read_passages


def plain_subsequence(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(1, 70))] for _ in range(2))
        assert common_subsequence(_marks(np.array(a)), len(a), b) == plain_subsequence(a, b)


def test_products_of_few_words_a_row():
    rng = np.random.default_rng(5)
    whole = rng.random((40, 30)) * (rng.random((40, 30)) < 0.1)
    whole[[0, 7, 39]] = 0  # rows without a word
    matrix = rng.standard_normal((30, 8)).astype(np.float32)
    row, place = np.nonzero(whole)
    assert np.allclose(_products(row, 40, whole[row, place], place, matrix), whole @ matrix, atol=1e-5)
    assert not _products(row[:0], 3, whole[0, :0], place[:0], matrix).any()


def test_finds_planted_passages_only(spark):
    rng = random.Random(2)
    common = "the of and to in a is that for it".split()
    rare = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(4, 9)))
    sentence = lambda n: [rng.choice(common) if rng.random() < 0.5 else rare() for _ in range(n)]
    items = [sentence(rng.randint(12, 120)) for _ in range(60)]
    docs, planted = [], set()
    for i in range(400):
        words = sentence(rng.randint(0, 300))
        if i % 5 == 0:
            item = rng.randrange(len(items))
            copy = list(items[item])
            for _ in range(len(copy) // 10 if i % 2 else 0):  # reworded: a tenth of the words
                copy[rng.randrange(len(copy) - 5)] = rare()
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() for w in copy]
            planted.add((i, item))
        docs.append((i, " ".join(words), 1))
    out = leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id long"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in out} == planted


def test_finds_plain_items_among_rare_words(spark):
    rng = random.Random(4)
    plain = [f"plain{i}" for i in range(60)]
    items = [rng.sample(plain, 16), [f"rare{i}" for i in range(80)]]
    page = items[1][:40] + items[0] + items[1][40:]
    docs = [(i, " ".join(rng.choices(plain, k=200))) for i in range(100)] + [(100, " ".join(page))]
    out = leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in out} == {(100, 0), (100, 1)}
    assert min(r.cosine for r in out) < COSINE


def test_latent_space_knows_the_last_cell(spark):
    words = [f"word{i}" for i in range(3 * PASSAGE)]
    passages = read_passages(pa.table({"item_id": [1], "text": [" ".join(words)]}).to_batches())
    docs = spark.createDataFrame([(1, 1, " ".join(words)), (2, 2, " ".join(words[:PASSAGE]))], "doc_id long, text_hash long, text string")
    weights = np.ones(len(words))
    windows = hopeful_windows(docs, passages, weights)
    fresh = [(r.doc_id, x) for r in windows.collect() for x in np.frombuffer(r.known, "<u2")[r.before :].tolist()]
    assert sorted(fresh) == sorted([(1, x) for part in passages.words for x in part.tolist()] + [(2, x) for x in passages.words[0].tolist()])
    # Only the documents have the last cell's words here, so the space has a direction for them only if that cell was read.
    basis = latent_space(windows, passages._replace(items=[1], words=passages.words[:1]), weights, 2)
    assert np.linalg.norm(basis[passages.words[2]]) > 0.5


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(None, None), (1, ""), (2, text), (2, text), (None, text), (3, "word1")], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), (7, text), (7, text), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in leaked_items(docs, items).collect()) == [(0, 7), (2, 7)]
    assert leaked_items(docs.limit(0), items).count() == leaked_items(docs, items.limit(0)).count() == 0
