"""SimHash groups against all pairs, and the index on made-up fingerprints."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from railreach.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def near_codes(rng, centres, size):
    """Codes around few centres: many pairs at 3 and at 4 differing bits."""
    middle = [rng.getrandbits(64) for _ in range(centres)]
    return sorted({rng.choice(middle) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(size)})


def test_index_links_like_all_pairs():
    rng = random.Random(3)
    for centres, size in ((400, 500), (10, 500), (1, 700), (1, 1), (2, 3)):
        codes = near_codes(rng, centres, size)
        index = simhash.GrayIndex(np.array(codes, np.uint64))
        got = [int(x) for x in index.link_all()]
        groups = {}
        for code, root in zip(index.codes, got):
            groups.setdefault(root, set()).add(int(code))
        want = {}
        for code, root in zip(codes, plain_groups(codes)):
            want.setdefault(root, set()).add(code)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_cells_hold_every_close_pair(spark, monkeypatch):
    codes = near_codes(random.Random(5), 3, 150)
    monkeypatch.setattr(simhash, "CELL_CODES", 20)
    monkeypatch.setattr(simhash, "BIN_CODES", 100)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    rows = simhash.search_bins(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    bins = {}
    for row in rows:
        bins.setdefault(row.code, set()).add(row.bin)
    close = [(a, b) for i, a in enumerate(codes) for b in codes[:i] if bin(a ^ b).count("1") <= 3]
    at = dict(zip(codes, signed))
    assert close and all(bins[at[a]] & bins[at[b]] for a, b in close)


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdéfg") for _ in range(rng.randint(1, 4)))
    texts = [[word() for _ in range(rng.choice([0, 1, 2, 3, 60, 300]))] for _ in range(20)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One word"), (4, "ONE WORD"), (5, "a " * 70_000)]
    for i in range(6, 160):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 0, 1, 2]) if words else 0):
            words[rng.randrange(len(words))] = word()
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    codes = [plain_fingerprint(text) for _, text in rows]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.code % (1 << 64), r.component_id) for r in got} == {(i, c, g) for i, (c, g) in enumerate(zip(codes, plain_groups(codes)))}
    assert len(got) == len(rows) and len(set(plain_groups(codes))) > 5


def test_odd_rows(spark):
    rows = [(7, "x y", 1), (7, "x y", 1), (None, "x y", 1), (9, "X  y", 1), (None, "something else entirely", 1), (8, None, 1), (3, "", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, code int")
    got = simhash.near_duplicate_groups(documents).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in got))) == sorted(
        map(str, [(7, 7), (7, 7), (None, 7), (9, 7), (None, None), (8, 3), (3, 3)]))
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0
