"""The whole pipeline over a few made-up documents, odd rows and extra columns among them."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(30))
    clean = [(i, " ".join(f"w{i}x{k}" for k in range(20)), "en", "s") for i in range(10)]
    rows = clean + [(50, clean[3][1], "en", "s"), (51, f"before {item} after", "en", "s"), (52, None, None, None), (None, "", "en", "s"), (52, None, None, None)]
    docs = spark.createDataFrame([(*r, 1, 2.0) for r in rows], "doc_id long, text string, lang string, source string, n_tokens int, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_tokens", "score"]
    assert {r.doc_id for r in docs.collect()} == {*range(10), 52, None}
    out = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The document without an id is written too, so it has a row like all others.
    assert None in out and out <= {*range(10), 52, None}
