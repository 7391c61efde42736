"""Bounded samples of labelled documents for training small models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(modulus: int) -> Column:
    """crc32 of doc_id as text, modulo ``modulus``: splits documents into fixed folds. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, longest: int, use: Column) -> pd.DataFrame:
    """text and label of at most ``rows`` labelled documents for which ``use`` holds, in an order set by doc_id alone.

    Only the sample leaves out texts of over ``longest`` characters, so that its
    size is bounded; models built from it score whole texts of any length.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & use)
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.char_length("text") <= longest)
    # At most ``rows`` ids and labels are broadcast.
    found = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toPandas()
    return found.sort_values(["doc_id", "text"], ignore_index=True).head(rows)
