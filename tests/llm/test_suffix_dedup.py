"""Repeated passages against a plain search for repeated 50-word windows, on made-up texts."""

import random

from railreach.llm.suffix_dedup import LEAST, repeated_passages, without_repeats


def covered(texts):
    """Words of each text that lie in a window of ``LEAST`` words found twice or more anywhere."""
    seen = {}
    for i, text in texts:
        words = (text or "").lower().split()
        for at in range(len(words) - LEAST + 1):
            seen.setdefault(tuple(words[at : at + LEAST]), []).append((i, at))
    return {(i, at + k) for places in seen.values() if len(places) > 1 for i, at in places for k in range(LEAST)}


def found(spark, rows):
    out = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, stem long")).collect()
    return {(r.doc_id, k) for r in out for k in range(r.first_word, r.end_word)}, out


def test_same_words_as_the_plain_search(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(2, 7)))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 60, 75, 130, 400)]
    rows = []
    for i in range(120):
        parts = [[word() for _ in range(rng.randint(0, 90))]]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages), [word() for _ in range(rng.randint(0, 40))]]
        rows.append((i, " ".join(w.title() if i % 2 else w for part in parts for w in part), 0))
    rows += [(500, rows[7][1], 0), (501, rows[7][1], 0), (502, "x " * 300, 0)]
    got, out = found(spark, rows)
    assert got == covered([(r[0], r[1]) for r in rows])
    assert all(r.first_doc <= r.doc_id and r.n_words >= LEAST for r in out)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(70))
    rows = [(None, None, 1), (1, "", 1), (2, " \n ", None), (3, "few words", 1), (4, text, 1), (4, text, 1), (None, text, 1)]
    got, out = found(spark, rows)
    assert {(r.doc_id, r.first_word, r.end_word, r.first_doc) for r in out} == {(4, 0, 70, 4), (None, 0, 70, 4)}
    assert found(spark, rows[:4])[1] == []
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def passage(rng, n):
    return [f"w{rng.getrandbits(40):x}" for _ in range(n)]


def test_matches_with_two_partners_are_no_repeat(spark):
    rng, rows = random.Random(9), []
    for _ in range(150):  # the middle and one side are shared with either partner, never 50 words with the same
        left, stem, right = passage(rng, 20), passage(rng, 27), passage(rng, 20)
        for words in (left + stem + right, left + stem + passage(rng, 20), passage(rng, 20) + stem + right):
            rows.append((len(rows), " ".join(words), 0))
    shared = passage(rng, 70)
    rows += [(len(rows) + i, " ".join(passage(rng, 30) + shared[i : i + 60] + passage(rng, 30)), 0) for i in range(4)]
    got, _ = found(spark, rows)
    assert got == covered([(r[0], r[1]) for r in rows]) and got


def windows(text):
    words = (text or "").lower().split()
    return [tuple(words[i : i + LEAST]) for i in range(len(words) - LEAST + 1)]


def test_every_passage_survives_once(spark):
    rng = random.Random(2)
    a, b, c = passage(rng, 60), passage(rng, 80), passage(rng, 55)
    texts = {3: a, 10: a + b, 20: b, 30: ["start"] + c + ["middle"] + c + ["end"], 40: a[:58] + c + passage(rng, 5), 50: ["short"]}
    rows = [(i, "  ".join(words).replace("w1", "W1"), 0) for i, words in texts.items()] + [(60, None, 0), (60, "", 0)]
    left = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, stem long"))
    assert left.columns == ["doc_id", "text", "stem"]
    got = {(r.doc_id, r.text is None): r.text for r in left.collect()}
    assert len(got) == len(rows) and got[3, False] == rows[0][1] and got[20, False].split() == [] and got[50, False] == "short"
    assert got[10, False].lower().split() == b and got[30, False].lower().split() == ["start", *c, "middle", "end"]
    before = [w for _, text, _ in rows for w in windows(text)]
    after = [w for text in got.values() for w in windows(text)]
    assert {w for w in before if before.count(w) > 1} <= set(after) and len(after) == len(set(after))
