"""Token counts and token files against the tokenizers library, on made-up texts with odd characters."""

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from railreach.llm.queries import token_digests, tokenizer_file
from railreach.llm.token_counts import WordCounts, vocabulary, with_token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
PIECES = ["the ", "tion", "a", "b", " ", "  ", "\n", "\t", "▁", "é", "日", "😀", "<s>", "<|endoftext|>", "don't", "12", "."]


def texts(n):
    rng = random.Random(6)
    return [None, "", " ", "x" * 5000] + ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_counts_equal_a_unigram_tokenizer(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    exact = Tokenizer(models.Unigram(vocabulary(model), unk_id=0, byte_fallback=True))
    exact.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    rows = spark.createDataFrame([(t, 5) for t in texts(800)], "text string, n_tokens int")
    for r in with_token_counts(rows, model).collect():
        assert r.n_tokens == len(exact.encode(r.text or "", add_special_tokens=False).ids), r.text


def test_counts_equal_a_merge_tokenizer(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    exact, rng = SentencePieceProcessor(model_file=model), random.Random(8)
    pieces = [exact.id_to_piece(rng.randrange(259, 32000)).replace("▁", " ") for _ in range(3000)]
    odd = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)] + ["".join(rng.choices("aeinst ", k=30)) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts(800) + odd], "text string")
    for r in with_token_counts(rows, model, merges=True).collect():
        assert r.n_tokens == len(exact.encode(r.text or "")), r.text


def test_token_files_round_trip(spark):
    rows = [(i * 7 % 811, t) for i, t in enumerate(texts(800))]
    exact, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    got = {r.doc_id: r for r in token_digests(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    assert token_digests(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_is_read_back(spark):
    rows = [(None, "no id"), (None, "no id either"), (0, "zero"), (4, "a copy"), (4, "a copy"), (4, "another text with this id"), (5, None)]
    exact, start, want = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0, []
    for doc, text in rows:
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((start, doc, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_digests(spark, spark.createDataFrame(rows[::-1], "doc_id long, text string")).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want


def test_counting_forgets_words_beyond_its_limit():
    table = WordCounts([("▁a", -1.0), ("▁b", -1.0), ("c", -2.0)])
    assert table.of_texts(["a b ac", None], remember=3) == [4, 0] and len(table) == 3
    assert table.of_texts(["a b ac bc"], remember=3) == [6] and not table
