"""From raw documents to token files: five stages, each over all that the one before kept.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last return the columns of ``documents``; the
result is written as Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm import mixing, toxicity
from railreach.llm.decontamination import leaked_items
from railreach.llm.ngram_join import one_of_each_group
from railreach.llm.queries import MIXTURE, labelled_toxicity, mixture_levels, token_digests, tokenizer_file
from railreach.llm.stored import store
from railreach.llm.token_counts import with_token_counts
from railreach.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model of the labelled ones."""
    model = labelled_toxicity(docs, load(spark, sf_dir, "labels"))
    rated = toxicity.score(docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns if c != "text"}), model)
    clean = rated.where(F.col("score") < toxicity.THRESHOLD)
    return clean.select([F.col(c if c == "text" else f"_{c}").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaks = leaked_items(docs, load(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs["text"]) == leaks["_hash"])
    return docs.join(leaks.distinct(), same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as there are, with target shares by kind of text, language and source; scarce groups repeat."""
    # Workers also hold what the other stages left there, so they remember fewer words.
    counted = with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"), merges=True, remember=150_000)
    return mixing.mix(docs, F.col("n_tokens"), mixture_levels(), MIXTURE, counted=counted)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in binary files, with each document's place and checksum as read back."""
    return token_digests(spark, docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
