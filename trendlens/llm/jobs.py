"""Corpus jobs over a folder of tables: each reads the whole ``documents`` table and returns a row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import block_naming, inner_product_search, mixing, packing, quality, secret_spans, simhash, token_files, toxicity
from trendlens.llm.samples import id_remainder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as Huffman-coded files and summarise what the files decode to."""
    return token_files.encoded_documents(spark, table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by doc_id, is held out of training."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), id_remainder(5) != 0)
    scored = docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", secret_spans.find_secrets(F.col("text"), secret_spans.train(docs)).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_spans.PATTERNS
    ]
    fixed = F.filter("found", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *counts, F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return block_naming.exact_duplicates(table(spark, folder, "documents"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document after raking sources, languages and topics, and whether it is drawn."""
    return mixing.mixed_documents(table(spark, folder, "documents")).select(
        "doc_id",
        F.col("_source").alias("source"),
        F.col("_lang").alias("lang"),
        F.col("_topic").alias("topic"),
        F.col("_tokens").alias("tokens"),
        F.col("_probability").alias("probability"),
        F.col("_sampled").alias("sampled"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the labels, by doc_id, is held out of training."""
    docs = table(spark, folder, "documents")
    network = quality.train(docs, table(spark, folder, "labels"), id_remainder(4) != 2)
    scored = docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), quality.score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products, among all embeddings, of every fiftieth one."""
    return inner_product_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
