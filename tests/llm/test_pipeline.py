"""The whole corpus pipeline on a small table with odd rows, and stages that keep columns of any name."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from trendlens.llm import block_naming, mixing, simhash

#: Names that the stages use for columns of their own.
NAMES = ["_id", "_sha", "_hash", "_text_sha", "_text_hash", "_row", "_source", "_lang", "_topic", "_tokens", "_sampled", "row", "class"]


@pytest.mark.parametrize("stage", [block_naming.drop_exact_duplicates, simhash.drop_near_duplicates, lambda docs: mixing.mix(docs, keep=1.0)])
def test_stages_return_other_columns_unchanged(spark, stage):
    rows = [(i, f"Made-up text number {i} of several words" if i % 5 else None, "web", "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in NAMES))
    got = stage(docs)
    assert got.columns == docs.columns
    kept = got.collect()
    assert kept and all(row[name] == f"{name}{row.doc_id}" for row in kept for name in NAMES)


def test_the_pipeline_packs_what_it_keeps(spark):
    folder = data_dir("odd")
    pieces = corpus_pipeline.run(spark, folder)
    whole = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n"), F.min("start").alias("start")).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    assert 0 < len(whole) < len(texts) and {r.doc_id for r in whole} <= set(texts)
    assert all(r.n == r.doc_tokens and r.start == 0 for r in whole)
    assert len({(texts[r.doc_id] or "").lower() for r in whole}) == len(whole)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
