"""The language model's counts against plain ones, its probabilities' sum, and its gain over word frequencies."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from railreach.llm import language_model
from railreach.llm.language_model import as_gaps, distinct, encode, frequent_words, from_gaps, scores, seat, squeeze, unsqueeze


def test_seating_follows_the_restaurant_process():
    rng = np.random.default_rng(0)
    # The expected number of tables by the plain recursion, one customer after another.
    fresh, discount, expected = 0.8, 0.5, {1: 1.0}
    for n in range(1, 12):
        nxt = {}
        for t, p in expected.items():
            new = fresh / (fresh + n - discount * t)
            nxt[t], nxt[t + 1] = nxt.get(t, 0) + p * (1 - new), nxt.get(t + 1, 0) + p * new
        expected = nxt
    got = seat(np.full(200_000, 12), np.full(200_000, fresh), discount, rng)
    assert abs(got.mean() - sum(t * p for t, p in expected.items())) < 0.02
    assert seat(np.array([0, 1]), np.ones(2), 0.5, rng).tolist() == [0, 1]


def test_counts_and_gain(spark):
    rng = random.Random(4)
    pairs = {"a": ["x", "y"], "b": ["z", "w"], "c": ["x", "w"]}

    def text():
        return " ".join(f"{k} {rng.choice(pairs[k])}".upper() if rng.random() < 0.3 else f"{k} {rng.choice(pairs[k])}" for k in rng.choices("abc", k=rng.randint(1, 40)))

    rows = [(i, text() + (f" new{i}" if i % 3 == 0 else ""), i % 5 == 0) for i in range(600)] + [(900, None, True), (901, "", False), (902, " never seen ", True), (None, "a x", None), (1, "a x", False), (1, "a x", False)]
    out = scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(out) == len(rows)
    split = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(w for _, t, held in rows if held is False for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(split(t)), sum(counts[w] > 0 for w in split(t)), round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(t)), 6)) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in out) == want
    assert {r.train_tokens for r in out} == {n}
    held = [r for r in out if r.held_out and r.doc_id and r.doc_id < 900]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_probabilities_sum_to_one(spark):
    train = [(i, " ".join(random.Random(i).choices("abcdefgh", k=30)), False) for i in range(200)]
    # One-word texts: the chance of each first word, of an end at once, and of a word never seen.
    ask = [(1000 + i, w, True) for i, w in enumerate(["a", "b", "c", "d", "e", "f", "g", "h", ""])] + [(1100, "unseen", True)]
    out = {r.doc_id: r.score for r in scores(spark.createDataFrame(train + ask, "doc_id long, text string, held_out boolean")).collect()}
    # A text's score holds its end too, whose chance after each letter is about one in 31.
    total = 10 ** out[1008] + sum(10 ** out[1000 + i] * 31 for i in range(8))
    assert 0.8 < total < 1.2


def test_whole_words_are_contexts_however_the_work_is_split(spark, monkeypatch):
    # Made-up words with one ending: only the whole word before tells what follows.
    rng = random.Random(3)
    follows = {f"{a}{b}ation": f"{b}{a}ward" for a in "bcdfghjklm" for b in "aeiou"}
    text = lambda: " ".join(f"the {w} {follows[w]}" for w in rng.choices(sorted(follows), k=30))
    rows = spark.createDataFrame([(i, text(), i % 10 == 0) for i in range(400)], "doc_id long, text string, held_out boolean").cache()

    def per_token():
        out = scores(rows).where("held_out").agg(F.sum("score") / F.sum("n_tokens"), F.sum("n_known")).first()
        return out[0], out[1]

    whole = per_token()
    # One of 50 words after each "the", then nothing left to guess.
    assert -0.75 < whole[0] < -math.log10(50) / 3 + 0.05
    monkeypatch.setattr(language_model, "PART_BYTES", 10_000)
    frequent = language_model.frequent_words(rows, 1, 30)
    assert frequent.slices.max() >= 9
    split = per_token()
    assert split[1] == whole[1] and abs(split[0] - whole[0]) < 0.03


def test_places_as_gaps():
    texts = [[5, 5, 0], [], [65535], [65534, 65536, 400_000], [131070, 0]]
    gaps, ends = as_gaps(np.array(sum(texts, [])), np.append(0, np.cumsum([len(x) for x in texts])))
    assert [from_gaps(gaps[a:b]).tolist() for a, b in zip(ends, ends[1:])] == [sorted(x) for x in texts]


def test_places_of_several_lists_at_once():
    lists = [[0, 3, 1023], [7], [2, 2, 900]]
    sizes = np.array([len(x) for x in lists])
    gaps, _ = as_gaps(np.array(sum(lists, [])), np.append(0, np.cumsum(sizes)))
    assert from_gaps(gaps, sizes).tolist() == sum(lists, [])


def test_arrays_survive_squeezing():
    for kind in ("<u2", "<u4", "<u8"):
        for values in ([], [5], [1, 2**16 - 1, 0, 7]):
            assert unsqueeze(squeeze(np.array(values, kind)), kind).tolist() == values
    values = np.array([7, 3, 7, 1, 3] * 100_000)
    found, places = distinct(values)
    assert found.tolist() == [1, 3, 7] and (found[places] == values).all()


def test_encoded_texts_are_small(spark):
    # Made-up words, drawn like those of a language: few are frequent, most are rare.
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"w{k}" for k in np.minimum(rng.zipf(1.3, 300), 10**6)), False) for i in range(2000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    size = sum(len(text) for _, text, _ in rows)
    encoded = encode(texts, 1, frequent_words(texts, size, 1))
    binary = [c for c, kind in encoded.dtypes if kind == "binary"]
    stored = encoded.select(sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in binary).alias("n")).agg(F.sum("n")).first()[0]
    assert stored < size


def test_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert scores(none).count() == 0
    alone = scores(spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens) == (3, 0, 0) and alone.score < 0.01
