"""Token counts by a SentencePiece tokenizer, without producing the tokens.

The vocabulary and its scores come from a SentencePiece model file. Texts are read as that library reads them: a blank in
front, and blanks written as ``▁``. An Aho-Corasick automaton finds all pieces that end at each character, and dynamic
programming carries the best cut's number of pieces forward; the path itself isn't kept. What is best depends on the model:

- Unigram models (``WordCounts``) take the cut with the highest sum of scores.
- Merge models (BPE, ``MergeCounts``) join neighbours in order of their scores. Their cut is the only one in which merging any two
  neighbouring pieces from their characters gives these two again, so the pieces before an end decide which piece ends there.

Ties are settled as these tokenizers do. In unigram models, of equal scores for the same end the earliest start, that is the longest last
piece, wins; in merge models the leftmost of equal merges goes first. A character that no single piece covers counts as its UTF-8
bytes, and scores ``UNKNOWN_PENALTY`` below the worst piece. No piece has a blank after another character, so words are counted one by one, each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.llm.words import blocks

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
MEMO_WORDS = 1_000_000
MEMO_LENGTH = 64
MEMO_SEAMS = 2_000_000


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, in order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class WordCounts(dict):
    """Word -> number of pieces of ``▁word``, computed when first asked for. Long words aren't kept."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in dict(pieces).items():
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"piece {piece!r} spans two words")
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self.count(BLANK + word)
        if len(word) <= MEMO_LENGTH:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Pieces of the best cut of ``text``, with blanks already written as ``▁``."""
        scores, counts = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        at = 0  # ends up to here have their best score
        single = False
        # For one end, matches come longest first, so a later one must be strictly better.
        for end, (length, score) in self.automaton.iter(text):
            end += 1
            while at < end:
                if at and not single:
                    self._unknown(text, at, scores, counts)
                at, single = at + 1, False
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
            single |= length == 1
        while at <= len(text):
            if at and not single:
                self._unknown(text, at, scores, counts)
            at, single = at + 1, False
        return counts[-1]

    def _unknown(self, text: str, end: int, scores: list[float], counts: list[int]) -> None:
        total = scores[end - 1] + self.unknown
        if total > scores[end]:
            scores[end], counts[end] = total, counts[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))

    def of_text(self, text: str) -> int:
        """Pieces of a whole text; an empty text has none."""
        if not text:
            return 0
        words = text.replace(BLANK, " ").split(" ")
        if "" not in words:
            return sum(map(self.__getitem__, words))
        # Runs of blanks can form pieces of their own: they go with the word that follows.
        total, run = 0, ""
        for word in words[:-1]:
            if word:
                total += self.count(run + BLANK + word) if run else self[word]
            run = "" if word else run + BLANK
        return total + (self.count(run + BLANK + words[-1]) if run or not words[-1] else self[words[-1]])

    def of_texts(self, texts: list[str | None], remember: int) -> list[int]:
        """Pieces of each text. If more than ``remember`` words are known afterwards, they are forgotten."""
        sizes = [self.of_text(text or "") for text in texts]
        if len(self) > remember:
            self.clear()
        return sizes


class MergeCounts(WordCounts):
    """The same for a merge model. ``pieces`` are those that merging can give, so no bytes and no control symbols."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__(pieces)
        self.scores = dict(pieces)
        self.pieces = ["", *self.scores]
        for i, piece in enumerate(self.pieces[1:], 1):
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.seams: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its characters."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, seam: int) -> bool:
        """Whether two pieces can be neighbours; piece 0 stands for a text's start or an unknown character."""
        if len(self.seams) >= MEMO_SEAMS:
            self.seams.clear()
        pair = [self.pieces[i] for i in divmod(seam, len(self.pieces)) if i]
        fits = self.seams[seam] = self.merged("".join(pair)) == pair
        return fits

    def count(self, text: str) -> int:
        """Pieces of ``text``, with blanks already written as ``▁``."""
        known, size = self.seams.get, len(self.pieces)
        last, counts = [0] * (len(text) + 1), [0] * (len(text) + 1)
        at = 1  # ends before this one are settled
        for end, (length, piece) in self.automaton.iter(text):
            end += 1
            while at < end:
                counts[at] = counts[at] or self._bytes(text, at, counts)
                at += 1
            if not counts[end]:
                seam = last[end - length] * size + piece
                fits = known(seam)
                if fits or fits is None and self._fits(seam):
                    counts[end], last[end] = counts[end - length] + 1, piece
        while at <= len(text):
            counts[at] = counts[at] or self._bytes(text, at, counts)
            at += 1
        return counts[-1]

    def _bytes(self, text: str, end: int, counts: list[int]) -> int:
        return counts[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))


def merge_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores that a SentencePiece merge model can give by merging."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    other = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not other(i)]


@lru_cache(maxsize=1)
def word_counts(path: str, merges: bool = False) -> WordCounts:
    """One table for each worker process, which serves many tasks."""
    return MergeCounts(merge_pieces(path)) if merges else WordCounts(vocabulary(path))


def with_token_counts(documents: DataFrame, model: str, merges: bool = False, remember: int = MEMO_WORDS) -> DataFrame:
    """``documents`` with ``n_tokens`` (long) added, replacing a column of that name. ``model``: a SentencePiece file that
    every executor can open, ``merges``: whether it is a merge (BPE) model. A null or empty text has 0 tokens. Each worker keeps
    the counts of up to ``remember`` words, about 110 bytes each: fewer take less memory and more time."""
    kept = [c for c in documents.columns if c != "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_counts(model, merges)
        for batch in blocks(batches):
            sizes = table.of_texts(batch.column("text").to_pylist(), remember)
            yield pa.record_batch({c: batch.column(c) for c in kept} | {"n_tokens": pa.array(sizes, pa.int64())})

    return documents.select(kept).mapInArrow(count, documents.select(kept).withColumn("n_tokens", F.lit(0).cast("long")).schema)
