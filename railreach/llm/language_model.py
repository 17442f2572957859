"""Language-model scores of whole texts by a hierarchical Pitman-Yor model of words.

Restaurants form a tree. Each different word that comes before others has its own, so their number grows with the corpus. Above
them is one for each of ``CONTEXTS`` endings of that word, then one for each of ``CLASSES`` shorter endings, and one for all words.
A dish is a word. Its probability discounts its count in a restaurant and leaves the rest to the parent's probability. Pairs of
words that were never seen thus lean on longer, then shorter endings, then the whole corpus.

Seating is sampled by Gibbs sweeps: all customers of a dish leave and are seated again, given all else. Probabilities are
averaged over ``SAMPLES`` seatings. Two kinds of tasks share the work:

- ``Part`` has all customers of some words in the restaurants of endings, where each table is a customer of the parent. Only the
  number of tables of each restaurant is exchanged between rounds, and that has a fixed size.
- ``Followers`` has whole restaurants of single words. Frequent words are split by the words that follow (``frequent_words``), and
  their totals are shared. The endings' restaurants seat every token, not just these restaurants' tables, so both kinds work at once.

Texts are encoded once. A unit of texts sends each task the counts of the task's words or pairs and gets their probabilities back
in the same order. A word or pair is sent once for each unit, however often it occurs there. Of the texts themselves only the
sequence of words is kept: the pairs and their order follow from it (``pairs_of``). All arrays travel compressed (``squeeze``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.llm.stored import store
from railreach.llm.words import blocks, mix, split_words
from railreach.operators.common import materialize

CLASS_BITS, CONTEXT_BITS = 6, 10
CLASSES, CONTEXTS = 1 << CLASS_BITS, 1 << CONTEXT_BITS
SUB_BITS = CONTEXT_BITS - CLASS_BITS
ROUNDS = 2
SAMPLES = 4
STRENGTH = 1.0
UNIT_BYTES = 20_000_000  # of text; a task holds one unit at a time
PART_BYTES = 16_000_000
SAMPLE_BYTES = 50_000_000  # of text, to find the words that need splitting
COMMON_WORDS = 1 << 18  # that have a short number as followers
END = np.uint64(0x5BD1E9955BD1E995)
ENCODED = (
    "unit long, part int, before int, words binary, sizes binary, contexts binary, counts binary, "
    "doc_id array<long>, held_out array<boolean>, lengths binary, tokens binary, endings binary, split binary"
)


def squeeze(values: np.ndarray) -> bytes:
    """An array's length and its compressed bytes: first all lowest bytes, then the next ones, as these are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return np.int64(len(values)).tobytes() + pa.Codec("zstd", compression_level=3).compress(planes.tobytes(), asbytes=True)


def unsqueeze(data: bytes, kind: str) -> np.ndarray:
    size, n = np.dtype(kind).itemsize, int(np.frombuffer(data, np.int64, 1)[0])
    planes = np.frombuffer(pa.decompress(pa.py_buffer(data).slice(8), n * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def packed(chances: np.ndarray) -> np.ndarray:
    """Probabilities in 2 bytes each: 3000 steps for each power of ten, and the last value for none."""
    with np.errstate(divide="ignore"):
        return np.where(chances > 0, np.clip(np.rint(-3000 * np.log10(chances)), 0, 65534), 65535).astype("<u2")


def unpacked(steps: np.ndarray) -> np.ndarray:
    return np.append(10 ** (np.arange(65535) / -3000), 0.0)[steps]


def as_gaps(places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of each text (``ends`` bound the texts) in ascending order, as 2-byte gaps, and the texts' new bounds.

    65535 adds as much to the gap that follows it.
    """
    size = int(places.max(initial=0)) + 1
    gaps = np.sort(np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * size + places) % size
    starts = ends[:-1][np.diff(ends) > 0]
    first = gaps[starts]
    gaps[1:] -= gaps[:-1].copy()
    gaps[starts] = first
    more = np.append(0, np.cumsum(gaps // 65535))
    out = np.full(len(gaps) + more[-1], 65535, "<u2")
    out[np.arange(len(gaps)) + more[1:]] = gaps % 65535
    return out, ends + more[ends]


def from_gaps(gaps: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """The places of one text, or of several with so many gaps each (at least one)."""
    places = np.cumsum(gaps, dtype=np.int64)
    if sizes is not None and len(sizes):
        starts = np.cumsum(sizes) - sizes
        places -= np.repeat(places[starts] - gaps[starts], sizes)
    return places[gaps < 65535]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts have equal ranges of hashes, so ascending words have ascending parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and the place of each value among them, in 4 bytes."""
    found, places = np.unique(values, return_inverse=True)
    return found, places.astype(np.int32)


class Frequent(NamedTuple):
    """Words (ascending hashes) whose restaurants are split, each into how many slices, and later their customers.
    ``common`` are the most frequent words, split or not, in descending order."""

    words: np.ndarray
    slices: np.ndarray
    customers: np.ndarray | None = None
    common: np.ndarray | None = None

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` of those that are split, and their places here."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.flatnonzero(self.words[place] == words)
        return at, place[at]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """4-byte numbers of ``words``: small ones for common words, which compress well, and parts of the hash for others."""
        low = words & np.uint64(0xFFFFFFFF)
        out = np.where(low < COMMON_WORDS, low + np.uint64(COMMON_WORDS), low).astype("<u4")
        order = np.argsort(self.common)
        _, ours, theirs = np.intersect1d(words, self.common[order], assume_unique=True, return_indices=True)
        out[ours] = order[theirs]
        return out

    def hashes(self, numbers: np.ndarray) -> np.ndarray:
        """The low 32 bits of the hashes that ``numbers`` stand for."""
        out, at = numbers.astype(np.int64), np.flatnonzero(numbers < COMMON_WORDS)
        out[at] = (self.common & np.uint64(0xFFFFFFFF)).astype(np.int64)[numbers[at]]
        return out


class Pairs(NamedTuple):
    """Different pairs of neighbouring words, as places among the unit's words: by part, then by word before. ``first`` are
    the rows where another word before or part begins, and ``tokens`` has the row of every token."""

    left: np.ndarray
    right: np.ndarray
    part: np.ndarray
    first: np.ndarray
    tokens: np.ndarray


def pairs_of(place: np.ndarray, ranges: np.ndarray, split: tuple[np.ndarray, np.ndarray], frequent: Frequent, parts: int) -> Pairs:
    """The pairs in a sequence of words. ``ranges`` has the part of each word, ``split`` the places of frequent words here and
    in ``frequent``. Their followers are dealt to slices by the followers' parts."""
    # A text's first word follows an end, like that of the text before.
    keys, tokens = distinct(np.append(place[-1:], place[:-1]).astype(np.int64) * len(ranges) + place)
    left, right = (keys // len(ranges)).astype(np.int32), (keys % len(ranges)).astype(np.int32)
    del keys
    part, known = ranges[left], np.full(len(ranges), -1)
    known[split[0]] = split[1]
    at = np.flatnonzero(known[left] >= 0)
    if len(at):
        which = known[left[at]]
        slice_ = ranges[right[at]] * frequent.slices[which].astype(np.int64) // parts
        part[at] = part_of(mix(frequent.words[which] + slice_.astype(np.uint64)), parts)
    order = np.argsort(part, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    left, right, part = left[order], right[order], part[order]
    first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (part[1:] != part[:-1])))
    return Pairs(left, right, part, first, rank[tokens])


class Tables(NamedTuple):
    """What tasks know of all restaurants: customers and tables of each, by level, with the levels' discounts."""

    customers: list[np.ndarray]
    tables: list[np.ndarray]
    discounts: list[float]
    tokens: int
    words: int


def tokens_and_contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (each text's words and one end), their contexts, and the texts' bounds."""
    words = split_words(column)
    letters = np.zeros(len(words.hashes), np.uint64)
    keys = []
    for back in range(1, 5):
        at = words.ends - back
        letter = np.where(at >= words.starts, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
        letter += np.where((letter >= 65) & (letter <= 90), 32, 0).astype(np.uint64)
        letters = letters << np.uint64(8) | letter
        keys.append(letters)
    klass = mix(keys[1] + np.uint64(1)) >> np.uint64(64 - CLASS_BITS)
    ending = klass << np.uint64(SUB_BITS) | mix(keys[3] + np.uint64(2)) >> np.uint64(64 - SUB_BITS)
    ends = words.offsets[1:]
    hashes = np.insert(words.hashes, ends, END)
    # A token's context is the word before; the first word of a text follows nothing.
    before = np.insert(ending, ends, np.uint64(0))
    contexts = np.concatenate([before[:1] * np.uint64(0), before[:-1]]) if len(before) else before
    return hashes, contexts.astype(np.int64), words.offsets + np.arange(len(words.offsets))


def frequent_words(documents: DataFrame, size: int, parts: int) -> Frequent:
    """Words with more than one part's share of all tokens. They come from a sample of about ``SAMPLE_BYTES``, as they only decide
    how work is split; a word with less than a 100,000th of the tokens stays whole."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words, n = np.unique(tokens_and_contexts(batch.column("text"))[0], return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": n})

    some = documents.select("text").sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=0)
    counted = materialize(some.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    found = counted.where(F.col("n") > total * max(1 / parts, 1e-5)).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    common = counted.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()["word"].to_numpy().view(np.uint64)
    return Frequent(words[order], np.ceil(n[order] / max(total, 1) * parts).astype(np.uint64), common=common)


def encode(documents: DataFrame, parts: int, frequent: Frequent) -> DataFrame:
    """Units of texts as rows: one per part of the words and one per part of the words before them (with counts outside the
    held-out texts), and one with the texts as a sequence of words."""

    def unit_rows(unit: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, out = pa.concat_arrays([x[0] for x in held]), pa.concat_arrays([x[1] for x in held])
        hashes, contexts = np.concatenate([x[2] for x in held]), np.concatenate([x[3] for x in held])
        length = np.concatenate([np.diff(x[4]) for x in held])
        held.clear()
        words, place = distinct(hashes)
        endings = np.zeros(len(words), "<u2")
        endings[place[:-1]] = contexts[1:]
        del hashes, contexts
        ranges, split = part_of(words, parts), frequent.find(words)
        pairs = pairs_of(place, ranges, split, frequent, parts)
        train = np.repeat(~out.to_numpy(zero_copy_only=False), length)
        seen = np.bincount(pairs.tokens[train], minlength=len(pairs.left))
        rows, above = distinct(pairs.right.astype(np.int64) << CONTEXT_BITS | endings[pairs.left])
        counts = np.bincount(above, seen, minlength=len(rows)).astype("<u4")
        sizes = np.bincount(rows >> CONTEXT_BITS, minlength=len(words))
        at = np.append(0, np.cumsum(sizes))
        contexts = as_gaps(rows & CONTEXTS - 1, at)[0]
        del rows, above
        cut = lambda x, bounds: pa.array([squeeze(x[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
        own, start = np.unique(ranges, return_index=True)
        bounds = np.append(start, len(words))
        wanted = {"unit": np.full(len(own), unit), "part": own.astype(np.int32), "words": cut(words, bounds), "sizes": cut(sizes.astype("<u2"), bounds)}
        yield _row_batch(wanted | {"contexts": cut(contexts, at[bounds]), "counts": cut(counts, at[bounds])}, len(own))
        own, start = np.unique(pairs.part, return_index=True)
        bounds = np.append(start, len(pairs.part))
        groups = np.searchsorted(pairs.first, bounds)
        wanted = {"unit": np.full(len(own), unit), "before": own.astype(np.int32), "words": cut(words[pairs.left[pairs.first]], groups)}
        wanted |= {"sizes": cut(np.diff(np.append(pairs.first, len(pairs.part))).astype("<u4"), groups)}
        yield _row_batch(wanted | {"contexts": cut(frequent.numbers(words)[pairs.right], bounds), "counts": cut(seen.astype("<u4"), bounds)}, len(own))
        del pairs, seen
        # Words with many contexts are frequent: they get small numbers.
        rank = np.empty(len(words), "<u4")
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(words))
        arrays = {"lengths": length.astype("<u4"), "tokens": rank[place], "endings": endings, "split": np.concatenate(split).astype("<u4")}
        lists = {"doc_id": pa.ListArray.from_arrays([0, len(ids)], ids), "held_out": pa.ListArray.from_arrays([0, len(out)], out)}
        yield _row_batch({"unit": [unit]} | lists | {k: pa.array([squeeze(x)], pa.binary()) for k, x in arrays.items()}, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in blocks(batches):
            hashes, contexts, bounds = tokens_and_contexts(batch.column("text"))
            held.append((batch.column("doc_id"), batch.column("held_out"), hashes, contexts.astype("<u2"), bounds))
            size += batch.column("text").nbytes
            if size >= UNIT_BYTES:
                yield from unit_rows(unit, held)
                unit, held, size = unit + 1, [], 0
        if held:
            yield from unit_rows(unit, held)

    return documents.mapInArrow(run, ENCODED)


_KINDS = {"unit": pa.int64(), "part": pa.int32(), "before": pa.int32(), "doc_id": pa.list_(pa.int64()), "held_out": pa.list_(pa.bool_())}


def _row_batch(columns: dict, n: int) -> pa.RecordBatch:
    names = [x.split()[0] for x in ENCODED.split(", ")]
    return pa.record_batch({c: columns[c] if c in columns else pa.nulls(n, _KINDS.get(c, pa.binary())) for c in names})


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables after all customers of each dish were seated; ``fresh`` is the weight of opening a table.

    The first 16 come one by one, later ones in groups that grow by an eighth, within which the odds stay as they are.
    """
    tables = np.minimum(customers, 1)
    left, seated = np.flatnonzero(customers > 1), 1
    while len(left):
        group = np.minimum(max(1, seated // 8) if seated >= 16 else 1, customers[left] - seated)
        odds = fresh[left] / (fresh[left] + seated - discount * tables[left])
        tables[left] += rng.binomial(group, odds)
        seated += max(1, seated // 8) if seated >= 16 else 1
        left = left[customers[left] > seated]
    return tables


class Part:
    """All customers for one part of the words: a row for each word and context, under rows for word and class, and word."""

    def __init__(self, messages: list[dict]):
        self.messages = messages
        read = lambda name, kind: np.concatenate([unsqueeze(m[name], kind) for m in messages])
        words, sizes = read("words", "<u8"), read("sizes", "<u2").astype(np.int64)
        self.vocabulary, place = np.unique(words, return_inverse=True)
        keys = np.repeat(place, sizes) << CONTEXT_BITS | from_gaps(read("contexts", "<u2"), sizes)
        self.keys, self.asked = np.unique(keys, return_inverse=True)
        counts = np.bincount(self.asked, read("counts", "<u4"), minlength=len(self.keys)).astype(np.int64)
        shorter = self.keys >> SUB_BITS
        self.class_start = np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1]))
        shorter = shorter[self.class_start]
        self.word_of_class = shorter >> CLASS_BITS
        self.word_start = np.flatnonzero(np.append(True, self.word_of_class[1:] != self.word_of_class[:-1]))
        self.rooms = [self.keys & CONTEXTS - 1, shorter & CLASSES - 1, np.zeros(len(self.vocabulary), np.int64)]
        self.parent = [np.repeat(np.arange(len(shorter)), np.diff(np.append(self.class_start, len(self.keys)))), self.word_of_class]
        self.frequency = np.add.reduceat(np.add.reduceat(counts, self.class_start), self.word_start)
        self.customers = [counts, None, None]
        self.tables = [np.minimum(counts, 1), None, None]
        self._send_up(0)
        self.tables[1] = np.minimum(self.customers[1], 1)
        self._send_up(1)
        self.tables[2] = np.minimum(self.customers[2], 1)

    def _send_up(self, level: int) -> None:
        self.customers[level + 1] = np.add.reduceat(self.tables[level], (self.class_start, self.word_start)[level])

    def probabilities(self, all_: Tables) -> list[np.ndarray]:
        """Of each row's word in its restaurant, by level."""
        above, out = np.full(len(self.vocabulary), 1 / (all_.words + 1)), [None] * 3
        for level in (2, 1, 0):
            room, discount = self.rooms[level], all_.discounts[level]
            if level < 2:
                above = out[level + 1][self.parent[level]]
            fresh = STRENGTH + discount * all_.tables[level][room]
            out[level] = (self.customers[level] - discount * self.tables[level] + fresh * above) / (STRENGTH + all_.customers[level][room])
        return out

    def sweep(self, all_: Tables, rng: np.random.Generator) -> None:
        """Seat all customers again, from the most specific restaurants up."""
        for level in range(3):
            above = self.probabilities(all_)[level + 1][self.parent[level]] if level < 2 else 1 / (all_.words + 1)
            fresh = (STRENGTH + all_.discounts[level] * all_.tables[level][self.rooms[level]]) * above
            self.tables[level] = seat(self.customers[level], fresh, all_.discounts[level], rng)
            if level < 2:
                self._send_up(level)

    def totals(self) -> np.ndarray:
        """Tables and customers of each restaurant, rows with one and with two customers by level, tokens and words."""
        sums = [np.bincount(self.rooms[k], x[k], minlength=n) for k, n in enumerate((CONTEXTS, CLASSES, 1)) for x in (self.tables, self.customers)]
        few = [float((c == n).sum()) for c in self.customers for n in (1, 2)]
        return np.concatenate([*sums, few, [self.frequency.sum(), (self.frequency > 0).sum()]])


class Followers:
    """Restaurants of single words: a row for each pair of words. ``frequent`` tells of those that other parts have slices of."""

    def __init__(self, messages: list[dict], frequent: Frequent):
        self.messages = messages
        read = lambda name, kind: np.concatenate([unsqueeze(m[name], kind) for m in messages])
        self.words, room = np.unique(read("words", "<u8"), return_inverse=True)
        keys = np.repeat(room, read("sizes", "<u4")) << 32 | frequent.hashes(read("contexts", "<u4"))
        keys, self.asked = np.unique(keys, return_inverse=True)
        self.customers = np.bincount(self.asked, read("counts", "<u4"), minlength=len(keys)).astype(np.int64)
        self.tables = np.minimum(self.customers, 1)
        self.room = keys >> 32
        self.dish = np.unique(keys & 0xFFFFFFFF, return_inverse=True)[1]
        ones, twos = (self.customers == 1).sum(), (self.customers == 2).sum()
        self.discount = min(0.95, max(0.05, (ones + 0.5) / (ones + 2 * twos + 1)))

    def totals(self, rows: np.ndarray) -> np.ndarray:
        """Sums over each word's restaurant, as far as it is here."""
        return np.bincount(self.room, rows, minlength=len(self.words))

    def probabilities(self, frequent: Frequent, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's own part of the probability, and what each word leaves to the parent, averaged over seatings."""
        whole, scale = self.totals(self.customers), np.ones(len(self.words))
        # Dishes are dealt to slices at random, so all slices together have about as many times the tables.
        at, place = frequent.find(self.words)
        if len(at):
            whole[at], scale[at] = frequent.customers[place], frequent.slices[place]
        own = rest = 0.0
        for sweep in range(SAMPLES + 1):
            # The words before are dealt to parts at random, so a dish's tables here tell how common it is everywhere.
            shares = np.bincount(self.dish, self.tables) / max(1, self.tables.sum())
            fresh = (STRENGTH + self.discount * (self.totals(self.tables) * scale)[self.room]) * shares[self.dish]
            self.tables = seat(self.customers, fresh, self.discount, rng)
            if sweep:
                own = own + (self.customers - self.discount * self.tables) / (STRENGTH + whole)[self.room] / SAMPLES
                rest = rest + (STRENGTH + self.discount * self.totals(self.tables) * scale) / (STRENGTH + whole) / SAMPLES
        return own, np.minimum(rest, 1)


def with_customers(encoded: DataFrame, frequent: Frequent) -> Frequent:
    """``frequent`` with the customers of all slices together."""
    if not len(frequent.words):
        return frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(frequent.words))
        for batch in batches:
            for row in batch.to_pylist():
                at, place = frequent.find(unsqueeze(row["words"], "<u8"))
                starts = np.cumsum(np.append(0, unsqueeze(row["sizes"], "<u4")))[:-1]
                np.add.at(total, place, np.add.reduceat(unsqueeze(row["counts"], "<u4").astype(float), starts)[at])
        yield pa.record_batch({"place": np.arange(len(total)), "n": total})

    rows = encoded.where("before is not null").select("words", "sizes", "counts")
    summed = rows.mapInArrow(run, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(frequent.words))
    total[summed["place"].to_numpy()] = summed["n"].to_numpy()
    return frequent._replace(customers=total)


def follower_answers(followers: DataFrame, frequent: Frequent) -> DataFrame:
    """For every unit and part: each pair's own probability, and the weight of the parent's for each word before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _parts(batches, lambda messages: Followers(messages, frequent)):
            own, rest = map(packed, part.probabilities(frequent, np.random.default_rng([ROUNDS + 1, number])))
            at = 0
            for message in part.messages:
                n, words = int(unsqueeze(message["sizes"], "<u4").sum()), np.searchsorted(part.words, unsqueeze(message["words"], "<u8"))
                row = {"unit": message["unit"], "before": number, "chances": squeeze(own[part.asked[at : at + n]])}
                yield pa.RecordBatch.from_pylist([row | {"rest": squeeze(rest[words])}], _ANSWER)
                at += n

    return followers.mapInArrow(run, ANSWER)


def _as_tables(totals: np.ndarray) -> Tables:
    cuts = np.cumsum([CONTEXTS, CONTEXTS, CLASSES, CLASSES, 1, 1])
    *sums, rest = np.split(totals, cuts)
    discounts = [min(0.95, max(0.05, (rest[2 * k] + 0.5) / (rest[2 * k] + 2 * rest[2 * k + 1] + 1))) for k in range(3)]
    return Tables(sums[1::2], sums[::2], discounts, int(rest[6]), int(rest[7]))


def _parts(batches: Iterator[pa.RecordBatch], kind: Callable[[list[dict]], Part | Followers] = Part) -> Iterator[tuple[int, Part | Followers]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("part")[i].as_py(), kind(batch.column("messages")[i].as_py())


def sample(parts: DataFrame, known: Tables | None, round_: int) -> Tables:
    """One round over all parts: two sweeps each, then what they say of the restaurants. Without ``known`` every word has
    one table in each restaurant."""
    shared = parts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * (CONTEXTS + CLASSES + 1) + 8)
        for number, part in _parts(batches):
            rng = np.random.default_rng([round_, number])
            for _ in range(2 if shared.value else 0):
                part.sweep(shared.value, rng)
            total += part.totals()
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": at, "n": total[at]})

    summed = parts.mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * (CONTEXTS + CLASSES + 1) + 8)
    total[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return _as_tables(total)


def answers(parts: DataFrame, known: Tables) -> DataFrame:
    """For every unit and part: each word's count, its number of contexts, and the averaged probability in each of them."""
    shared = parts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in _parts(batches):
            rng, mean = np.random.default_rng([ROUNDS, number]), 0.0
            part.sweep(shared.value, rng)
            for _ in range(SAMPLES):
                part.sweep(shared.value, rng)
                mean = mean + part.probabilities(shared.value)[0] / SAMPLES
            asked, at = packed(mean)[part.asked], 0
            for message in part.messages:
                n = int(unsqueeze(message["sizes"], "<u2").sum())
                words = np.searchsorted(part.vocabulary, unsqueeze(message["words"], "<u8"))
                row = {"unit": message["unit"], "part": number, "counts": squeeze(part.frequency[words].astype("<u8"))}
                yield pa.RecordBatch.from_pylist([row | {"sizes": message["sizes"], "chances": squeeze(asked[at : at + n])}], _ANSWER)
                at += n

    return parts.mapInArrow(run, ANSWER)


ANSWER = "unit long, part int, before int, counts binary, sizes binary, chances binary, rest binary"
_ANSWER = pa.schema([(x.split()[0], _KINDS.get(x.split()[0], pa.binary())) for x in ANSWER.split(", ")])


def scores(documents: DataFrame) -> DataFrame:
    """Score ``documents`` (doc_id, text, held_out) with a model of those that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by
    smoothed word frequencies alone) and score (that of the model). Only A-Z is folded to lower case, and each text has one
    more token, its end. A null or empty text is just an end; null ``held_out`` counts as held out. Repeated rows are scored,
    and learned from, as often as they occur. Without training texts all words are equally unknown.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    texts = documents.select(*columns, F.coalesce(F.col("held_out"), F.lit(True)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_parts = 1 + size // PART_BYTES
    frequent = frequent_words(texts, size, n_parts)
    encoded = store(encode(texts, n_parts, frequent), "encoded-texts")
    split = frequent._replace(common=None)
    messages = F.collect_list(F.struct("unit", "words", "sizes", "contexts", "counts")).alias("messages")
    parts = store(encoded.where("part is not null").groupBy("part").agg(messages), "word-parts")
    followers = encoded.where("before is not null").groupBy(F.col("before").alias("part")).agg(messages)
    known = sample(parts, None, 0)
    for round_ in range(1, ROUNDS + 1):
        known = sample(parts, known, round_)
    n, v = known.tokens, known.words

    def add(texts: pa.Table, replies: pa.Table) -> pa.Table:
        def read(kind: str, name: str, type_: str) -> list[np.ndarray]:
            own = replies.filter(replies[kind].is_valid()).sort_by(kind)
            return [unsqueeze(x, type_) for x in own[name].to_pylist()]

        own = {c: unsqueeze(texts[c][0].as_py(), "<u2" if c == "endings" else "<u4") for c in ("lengths", "tokens", "endings", "split")}
        counts = read("part", "counts", "<u8")
        ranges = np.repeat(np.sort(replies["part"].drop_null().to_numpy()).astype(np.int64), [len(x) for x in counts])
        place = np.argsort(-np.concatenate(read("part", "sizes", "<u2")).astype(np.int64), kind="stable").astype(np.int32)[own.pop("tokens")]
        pairs = pairs_of(place, ranges, np.split(own["split"], 2), split, n_parts)
        above = distinct(pairs.right.astype(np.int64) << CONTEXT_BITS | own["endings"][pairs.left])[1]
        sizes, tokens = np.diff(np.append(pairs.first, len(pairs.left))), pairs.tokens
        del pairs
        chances = unpacked(np.concatenate(read("part", "chances", "<u2")))[above]
        chances *= np.repeat(unpacked(np.concatenate(read("before", "rest", "<u2"))), sizes)
        chances += unpacked(np.concatenate(read("before", "chances", "<u2")))
        np.log10(chances, out=chances)
        counts = np.concatenate(counts).astype(float)
        base = np.log10((counts + 0.1) / (n + 0.1 * (v + 1)))
        # Each text has at least its end.
        starts = np.cumsum(own["lengths"], dtype=np.int64) - own["lengths"]
        sums = [np.add.reduceat(x[rows], starts) for x, rows in (((counts > 0).astype(np.int64), place), (base, place), (chances, tokens))]
        added = {"n_tokens": own["lengths"].astype(np.int64), "n_known": sums[0], "train_tokens": np.full(len(starts), n), "base_score": sums[1], "score": sums[2]}
        return pa.table({c: pa.concat_arrays(texts[c].chunks).flatten() for c in ("doc_id", "held_out")} | added)

    replies = answers(parts, known).union(follower_answers(followers, with_customers(encoded, frequent)))
    own = encoded.where("part is null and before is null").select("unit", "doc_id", "held_out", "lengths", "tokens", "endings", "split").groupBy("unit")
    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return own.cogroup(replies.groupBy("unit")).applyInArrow(add, kinds)
