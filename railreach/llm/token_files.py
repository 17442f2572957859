"""Token ids of a corpus in raw binary files, with a minimal perfect hash index for access by document key.

A shard file is nothing but the ids of its documents one after another, little-endian, 2 bytes each if the vocabulary
fits and 4 if not; documents stand in ascending order of doc_id over all shards. A document's key is its doc_id and ``nth``,
the number of documents with the same id before it. The index is a table with one row for each part of the keys. A part maps each of its n keys to one of n slots without storing the keys: on each level a
key's hash picks a bit, and keys alone on theirs settle there; the others go to the next level. A slot holds the shard,
offset and length of its document and a fingerprint of its key, so that a lookup takes constant time and an unknown key is
told apart (but for one in 4 billion).
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from railreach.llm.words import blocks, mix
from railreach.session import run_folder

SHARD_BYTES = 16_000_000  # of text
PART_KEYS = 1_000_000
MEMO = 150_000  # words, about 300 bytes each
END = 2


class Encoder:
    """Encodes texts as raw ids with a tokenizer file, remembering the ids of words it has seen.

    A byte-level tokenizer treats each word with its leading blank alone, so a text's ids are those of its words in turn.
    A text where a blank stands beside other white space is cut by the tokenizer's own pattern instead, and tokenizers of
    other kinds get whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        before = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in before["added_tokens"]]
        self.by_word = not before["normalizer"] and not self._has_special(" ") and (before["pre_tokenizer"] or {}) == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True,
        }
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.opens_word = np.array([(token or "").startswith("Ġ") for token in tokens])
        self.words: dict[str, bytes | None] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Words are told apart by Arrow, so that Python sees each distinct one once a call."""
        if not self.by_word:
            return self._whole(texts.to_pylist())
        rows = pa.compute.split_pattern(texts.cast(pa.large_string()), " ")
        bounds = rows.offsets.to_numpy()
        coded = rows.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        if len(self.words) > MEMO:  # most words are rare; those of this call hold the common ones
            self.words = {word: self.words[word] for word in words if word in self.words}
        self._learn([word for word in words if word not in self.words])
        firsts = np.unique(codes[bounds[:-1]])
        opening = [words[i] for i in firsts]
        known = [self.words[word] for word in words]
        known += [None if self._is_odd(word) and (word or len(words) > 1) else ids for word, ids in zip(opening, self._whole(opening))]
        codes[bounds[:-1]] = len(words) + np.searchsorted(firsts, codes[bounds[:-1]])

        odd = np.array([ids is None for ids in known])
        table = np.frombuffer(b"".join([ids or b"" for ids in known]), self.kind)
        sizes = np.array([len(ids or b"") for ids in known], np.int64) // self.kind.itemsize
        places = (np.cumsum(sizes) - sizes)[codes]
        ends = np.cumsum(sizes[codes])
        ids = table[np.repeat(places - ends + sizes[codes], sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[bounds]
        out = [ids[start:end].tobytes() for start, end in zip(cuts[:-1], cuts[1:])]
        rest = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(odd[codes])])[bounds]))
        for i, whole in zip(rest, self._whole(texts.take(pa.array(rest)).to_pylist())):
            out[i] = whole
        return out

    def _has_special(self, text: str) -> bool:
        return any(token in text or text == " " and " " in token for token in self.special)

    def _is_odd(self, word: str) -> bool:
        """Whether a text with this word must be encoded whole."""
        return not word or word.strip() != word or self._has_special(word)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word after a blank; None for odd ones. Several words are encoded as one text,
        whose ids are parted before each token that starts with a blank."""
        is_odd = self._is_odd if self._has_special("\n".join(words)) else lambda word: not word or word.strip() != word
        plain = [word for word in words if not is_odd(word)]
        if len(plain) < len(words):
            self.words.update(dict.fromkeys(filter(is_odd, words)))
        groups = [plain[at : at + 20] for at in range(0, len(plain), 20)]
        found = self.tokenizer.encode_batch_fast([" " + " ".join(group) for group in groups], add_special_tokens=False)
        ids = np.array([i for encoding in found for i in encoding.ids], self.kind)
        starts = [*np.flatnonzero(self.opens_word[ids]).tolist(), len(ids)]
        self.words.update(zip(plain, [ids[i:j].tobytes() for i, j in zip(starts, starts[1:])], strict=True))

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.kind).tobytes() for encoding in found]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, which serves many tasks."""
    return Encoder(path)


def _nth(ids: pa.Array, last: tuple, seen: int) -> np.ndarray:
    """For each of the sorted ``ids`` the number of equal ones before it; ``seen`` rows with the id ``last`` came earlier."""
    known, keys, at = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy(), np.arange(len(ids))
    new = np.append(True, (keys[1:] != keys[:-1]) | (known[1:] != known[:-1]))[: len(ids)]
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return nth + np.where(np.cumsum(new) == 1, seen, 0) if last == tuple(ids[:1].to_pylist()) else nth


def write_shards(documents: DataFrame, tokenizer: str, folder: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the ids of all texts (null: none), each document followed by ``END``, and return where each one lies:
    doc_id, nth, shard, path, offset (ids before it in the shard), n_tokens.

    Each attempt of a task writes a file of its own, and only those named in the result count, so lost executors and
    repeated tasks do no harm. Documents without an id come first and those with the same id in order of their texts.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = 1 + (rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) // shard_bytes
    placed = rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        system, root = pa.fs.FileSystem.from_uri(folder)
        path = f"{root}/ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        end = np.array([END], encode.kind).tobytes()
        out, last, seen = None, (), 0
        for batch in blocks(batches):
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(path)
            ids = encode.encode(batch.column("text"))
            sizes = np.array([len(x) // encode.kind.itemsize + 1 for x in ids], np.int64)
            out.write(b"".join([part for x in ids for part in (x, end)]))
            places = offset + np.cumsum(sizes) - sizes
            offset += int(sizes.sum())
            n = len(ids)
            nth = _nth(batch.column("doc_id"), last, seen)
            if n:
                last, seen = tuple(batch.column("doc_id")[-1:].to_pylist()), int(nth[-1]) + 1
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "nth": nth, "shard": np.full(n, shard), "path": [path] * n, "offset": places, "n_tokens": sizes, "width": np.full(n, encode.kind.itemsize)})
        if out is not None:
            out.close()

    places = placed.mapInArrow(write, "doc_id long, nth long, shard long, path string, offset long, n_tokens long, width long")
    places.write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")


def _slots(hashes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key hash; -1 if it has none."""
    slots, before, left = np.full(len(hashes), -1, np.int64), 0, np.arange(len(hashes))
    for level, bits in enumerate(levels):
        taken = np.cumsum(bits)
        at = (mix(hashes[left] + np.uint64(level + 1)) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[at]
        slots[left[hit]] = before + taken[at[hit]] - 1
        before, left = before + int(taken[-1]), left[~hit]
    return slots


def perfect_levels(hashes: np.ndarray) -> list[np.ndarray]:
    """Bit arrays that give distinct key hashes distinct slots 0 to n-1."""
    levels, left = [], hashes
    while len(left):
        size = len(left) + len(left) // 4 + 1
        at = (mix(left + np.uint64(len(levels) + 1)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def _key_hashes(keys: pa.Table) -> np.ndarray:
    ids, nth = keys["doc_id"], keys["nth"].to_numpy().astype(np.uint64)
    hashes = mix(ids.fill_null(0).to_numpy().astype(np.int64).view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    hashes = np.where(ids.is_null().to_numpy(), np.uint64(0x2545F4914F6CDD1D), hashes)
    return np.where(nth > 0, mix(hashes + nth * np.uint64(0x9E3779B97F4A7C15)), hashes)


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id", "nth"), F.lit(parts)).alias("part")


INDEX = "part long, parts long, level_sizes array<long>, levels binary, fingerprints binary, shards binary, offsets binary, lengths binary"


def build_index(places: DataFrame, part_keys: int = PART_KEYS) -> DataFrame:
    """The index table of ``places`` (doc_id, nth, shard, offset, n_tokens), about ``part_keys`` keys to a row. Documents without an
    id are numbered like those that share one."""
    parts = 1 + places.count() // part_keys

    def build(table: pa.Table) -> pa.Table:
        hashes = _key_hashes(table)
        levels = perfect_levels(hashes)
        order = np.argsort(_slots(hashes, levels))
        prints = (hashes[order] >> np.uint64(32)).astype("<u4")
        columns = {"fingerprints": prints, "shards": table["shard"].to_numpy()[order], "offsets": table["offset"].to_numpy()[order], "lengths": table["n_tokens"].to_numpy()[order]}
        head = {"part": table["part"][:1], "parts": [parts], "level_sizes": [[len(bits) for bits in levels]]}
        return pa.table(head | {"levels": [np.packbits(np.concatenate(levels)).tobytes()]} | {k: [v.tobytes()] for k, v in columns.items()})

    keyed = places.select(_part(parts), "doc_id", "nth", "shard", "offset", "n_tokens")
    return keyed.groupBy("part").applyInArrow(build, INDEX)


def locate(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each ``doc_id`` of ``keys``: doc_id, shard, offset, n_tokens; keys that the index lacks give no row. An id that
    ``keys`` has several times, or null, leads to as many of its documents."""
    parts = (index.select("parts").first() or [1])[0]

    def find(wanted: pa.Table, part: pa.Table) -> pa.Table:
        row = part.to_pylist()[0] if part.num_rows else None
        if row is None or not wanted.num_rows:
            return pa.table({k: pa.array([], pa.int64()) for k in ("doc_id", "shard", "offset", "n_tokens")})
        bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8), count=sum(row["level_sizes"])).astype(bool)
        hashes = _key_hashes(wanted)
        slots = _slots(hashes, np.split(bits, np.cumsum(row["level_sizes"])[:-1]))
        prints = np.frombuffer(row["fingerprints"], "<u4")
        known = (slots >= 0) & (prints[slots] == (hashes >> np.uint64(32)).astype("<u4"))
        found = {k: np.frombuffer(row[v], np.int64)[slots[known]] for k, v in (("shard", "shards"), ("offset", "offsets"), ("n_tokens", "lengths"))}
        return pa.table({"doc_id": wanted["doc_id"].filter(pa.array(known))} | found)

    # Numbered in runs of 10,000, as an id may have more documents than fit in one array.
    times = keys.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.count("*").alias("n"))
    runs = times.select("doc_id", "n", F.explode(F.expr("sequence(0L, n - 1, 10000L)")).alias("first"))
    numbered = runs.select("doc_id", F.explode(F.expr("sequence(first, least(first + 10000, n) - 1)")).alias("nth"))
    wanted = numbered.select(_part(parts), "doc_id", "nth")
    return wanted.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(find, "doc_id long, shard long, offset long, n_tokens long")


def read_ids(located: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """``located`` documents with their raw ``ids`` (binary, little-endian, ``width`` bytes each) and ``start``, the number
    of ids before them in the whole corpus. ``shards``: shard, path, width, start. Each shard is read in order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, file = pa.fs.FileSystem.from_uri(folder)[0], None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, ids = batch.slice(at, 256), []
                for name, offset, n, width in zip(*(part.column(c).to_pylist() for c in ("path", "offset", "n_tokens", "width"))):
                    if name != path:
                        path, file = name, system.open_input_file(name)
                    ids.append(file.read_at(n * width, offset * width))
                start = pa.compute.add(part.column("start"), part.column("offset"))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "start": start, "n_tokens": part.column("n_tokens"), "width": part.column("width"), "ids": ids})

    placed = located.join(F.broadcast(shards), "shard").repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, width long, ids binary")


def shard_table(places: DataFrame) -> DataFrame:
    """One row per shard file: shard, path, width and start, the number of ids in the shards before it."""
    shards = places.groupBy("shard").agg(F.first("path").alias("path"), F.first("width").alias("width"), F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1))
    return shards.select("shard", "path", "width", F.coalesce(before, F.lit(0)).alias("start"))


def ids_crc32(ids: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the checksum of each document's ids as unsigned 32-bit little-endian integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, bodies = batch.column("width").to_pylist(), batch.column("ids").to_pylist()
            sums = [zlib.crc32(np.frombuffer(body, f"<u{width}").astype("<u4").tobytes()) for body, width in zip(bodies, widths)]
            yield pa.record_batch({c: batch.column(c) for c in ("doc_id", "start", "n_tokens")} | {"ids_crc32": pa.array(sums, pa.int64())})

    return ids.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_ids(spark: SparkSession, documents: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame, str]:
    """Encode ``documents`` into a new folder of the shared file system: its index, its shards and its path."""
    folder = run_folder(spark, "token-ids")
    folder = folder if "://" in folder else f"file://{folder}"
    places = write_shards(documents, tokenizer, folder)
    build_index(places).write.parquet(f"{folder}/index")
    shard_table(places).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/shards"), folder
