"""Near-duplicate groups against all pairs of made-up texts."""

import random

from railreach.llm.ngram_join import near_duplicate_groups, one_of_each_group


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 3)
    texts = [[word() for _ in range(rng.randint(0, 80))] for _ in range(25)]
    rows = []
    for i in range(180):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 2, 3]) if words else 0):
            words[rng.randrange(len(words))] = word()
        rows.append((i, " ".join(words), "x"))
    sets = [shingles(t) for _, t, _ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    documents = spark.createDataFrame(rows, "doc_id long, text string, component string")
    want = {(i, len(sets[i]), find(i)) for i in range(len(rows))}
    for size in (1_000_000, 300):  # in one piece, and in many
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, size).collect()} == want
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {c for _, _, c in want}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A  b"), (None, "a b"), (None, "only here"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).where("doc_id is not null").collect()}
    assert got == {(1, 0, 1), (2, 0, 2), (3, 1, 3), (4, 1, 3)}
    kept = one_of_each_group(documents).collect()
    assert sorted(map(str, kept)) == sorted(map(str, [r for r in documents.distinct().collect() if r.text != "A  b" and (r.doc_id or r.text != "a b")]))
    assert near_duplicate_groups(documents.limit(0)).count() == one_of_each_group(documents.limit(0)).count() == 0


def test_other_columns_are_kept_whatever_their_names(spark):
    rows = [(i, "one two three four five six", f"id{i}", i + 10, None, i) for i in range(3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _id string, _key long, _own string, _times long")
    assert [tuple(r) for r in one_of_each_group(documents).collect()] == rows[:1]
