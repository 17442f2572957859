"""The corpus operators as jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm import language, language_model, lexical_search, manifest, mixing, quality, simhash, token_files, toxicity
from railreach.llm.decontamination import leaked_items
from railreach.llm.ngram_join import near_duplicate_groups
from railreach.llm.stored import store
from railreach.llm.suffix_dedup import repeated_passages
from railreach.llm.token_counts import with_token_counts
from railreach.operators.common import materialize
from railreach.tables import load


#: Target shares: long texts before short ones, then languages; sources go by their damped size.
MIXTURE = {
    ("long",): 0.7, ("short",): 0.3,
    ("long", "en"): 0.6, ("long", "de"): 0.15, ("long", "fr"): 0.15, ("long", "es"): 0.1,
    ("short", "en"): 0.4, ("short", "de"): 0.2, ("short", "fr"): 0.2, ("short", "es"): 0.2,
}
LONG_TEXT = 2000


def mixture_levels() -> dict[str, Column]:
    """The tree that target shares are set for: kind of text, language, source."""
    kind = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return {"kind": kind, "lang": F.col("lang"), "source": F.col("source")}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def fold(folds: int) -> Column:
    """A document's fold, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, so that one of each group can be kept."""
    return near_duplicate_groups(load(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(documents.where(fold(4) != 2).select("text", "lang"))
    named = language.predict(documents.select("doc_id", "text"), model)
    return named.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def labelled_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents outside the held-out fold.

    The model learns from ``toxicity.FIT_ROWS`` texts at most. Their labels are chosen first: so few are sent to where the
    texts are, and no text is moved.
    """
    known = labels.select("doc_id", "toxic").where((fold(4) != 2) & F.col("toxic").isin(0, 1)).distinct()
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(chance * known.count() < toxicity.FIT_ROWS)
    return toxicity.fit(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, and whether it should go."""
    documents = load(spark, sf_dir, "documents")
    scored = toxicity.score(documents.select("doc_id", "text"), labelled_toxicity(documents, load(spark, sf_dir, "labels")))
    chosen = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", chosen, F.size("passages").alias("n_passages"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it, with cutoffs set per language."""
    counted = quality.with_counts(load(spark, sf_dir, "documents").select("doc_id", "lang", "text")).drop("text")
    counted = materialize(counted)
    labelled = counted.where(~quality.base_failed()).join(load(spark, sf_dir, "labels").select("doc_id", "quality"), "doc_id")
    judged = quality.with_verdict(counted, "lang", quality.cutoffs(labelled, "lang"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def token_digests(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to files, read every document back by its key, and give place and checksum."""
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    index, shards, folder = token_files.store_ids(spark, documents, tokenizer)
    return token_files.ids_crc32(token_files.read_ids(token_files.locate(documents, index), shards, folder))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document in binary files, and what keyed access to them gives back."""
    return token_digests(spark, load(spark, sf_dir, "documents").select("doc_id", "text"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document, to plan training runs without tokenizing for good."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents, tokenizer_file("piece_bpe_32k.model"), merges=True).select("doc_id", "n_tokens")


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a language model of nine tenths of the documents predicts each of them."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text")
    return language_model.scores(documents.withColumn("held_out", fold(10) == 0))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often every document goes into a mixture of as many tokens as there are, with shares by ``MIXTURE``."""
    levels = mixture_levels()
    counted = with_token_counts(load(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source"), tokenizer_file("piece_bpe_32k.model"), merges=True)
    sized = store(mixing.sized_rows(counted.withColumns(levels), list(levels), F.col("n_tokens")), "sized-documents")
    plan = mixing.mixture_plan(sized, list(levels), MIXTURE)
    return mixing.with_copies(sized, plan, list(levels)).select(F.col("_id").alias("doc_id"), *levels, F.col("_tokens").alias("n_tokens"), "copies")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return leaked_items(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark")).drop("text_hash")


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once in the documents."""
    return repeated_passages(load(spark, sf_dir, "documents"))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash of every document and its group of near duplicates by that."""
    groups = simhash.near_duplicate_groups(load(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a model could have learned it from."""
    return lexical_search.search(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))


def manifest_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of the documents, held against a copy in which a seventh of them have a wrong length.

    The wrong copy shows that every changed row is found: ``verified`` is false for it, and true for all others.
    """
    documents = load(spark, sf_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    wrong = [F.expr("try_add(n_chars, 1L)") if i == 3 else field for i, field in enumerate(fields)]
    leaf = manifest.digest(*fields)
    current = F.when((fold(7) == 0) & F.col("n_chars").isNotNull(), manifest.digest(*wrong)).otherwise(F.col("leaf"))
    proofs = manifest.proofs(documents.withColumn("leaf", leaf).withColumn("current", current))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
