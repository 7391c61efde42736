"""Exact duplicates by deterministic block naming: equal texts, and only they, end in one integer name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored

#: Characters in a block.
BLOCK = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Text with A-Z in lower case and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` in sorted order, each with an integer ``name`` of its own."""
    return parts.select(*keys).distinct().sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Names of the distinct blocks under short keys, and the key seed used.

    Block contents are sorted and named once; documents then look names up by a
    128-bit key, so contents move only once. That two contents never share a
    key is checked, and another seed taken if they do.
    """
    seed = 0
    while True:
        blocks = texts.select(F.explode("blocks").alias("block"))
        names = stored(_named(blocks, ["block"]).select(*_key(F.col("block"), seed), "name"), "block_names")
        if names.groupBy("a", "b").count().where("count > 1").isEmpty():
            return names, seed
        seed += 2


def _key(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(seed + 1), block).alias("b")]


def document_names(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (row, doc_id, text_sha256) and their identities (row, size, name).

    Texts are cut into blocks of BLOCK characters, blocks are sorted into integer
    names, and neighbouring names are paired and named again until one is left.
    Two rows have the same (size, name) exactly if their lower-cased texts are
    equal; ``size`` is the number of blocks.
    """
    text = ascii_lower(F.col("text"))
    cut = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    texts = docs.select("doc_id", text.alias("norm")).withColumn(
        "blocks", F.when(F.col("norm") == "", F.array(F.lit(""))).otherwise(cut)
    )
    names, seed = _name_blocks(texts)
    numbered = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("norm", 256).alias("text_sha256"),
        F.transform("blocks", lambda block: F.struct(*_key(block, seed))).alias("keys"),
    )
    rows = stored(numbered, "document_blocks")
    placed = rows.select("row", F.size("keys").cast("long").alias("size"), F.posexplode("keys").alias("pos", "key"))
    current = stored(
        placed.select("row", "size", F.col("pos").cast("long").alias("pos"), "key.a", "key.b").join(names, ["a", "b"]).drop("a", "b"),
        "named_blocks",
    )
    whole = [current.where("size = 1")]
    longest = current.agg(F.max("size")).first()[0] or 1
    reach = 1
    while reach < longest:
        half = F.col("pos") % 2
        pairs = (
            current.where(F.col("size") > reach)
            .groupBy("row", "size", F.expr("pos div 2").alias("pos"))
            .agg(
                F.max(F.when(half == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = stored(pairs, "name_pairs")
        names = stored(_named(pairs, ["left", "right"]), "pair_names")
        current = stored(pairs.join(names, ["left", "right"]).select("row", "size", "pos", "name"), "named_pairs")
        reach *= 2
        whole.append(current.where((F.col("size") <= reach) & (F.col("size") > reach // 2)))
    identities = whole[0]
    for more in whole[1:]:
        identities = identities.unionByName(more)
    return rows.select("row", "doc_id", "text_sha256"), identities.select("row", "size", "name")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest doc_id stays (of repeated rows with
    that doc_id, one). Needs only doc_id and text; an empty table gives no rows.
    """
    rows, identities = document_names(docs)
    members = stored(rows.join(identities, "row"), "document_names")
    groups = members.groupBy("size", "name").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    # Stored, so that a join with a group of very many copies can be split between tasks.
    found = members.join(stored(groups, "document_groups"), ["size", "name"])
    return found.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row for each text that ``exact_duplicates`` tells apart."""
    stay = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    # A row's own columns travel in a struct, where their names can't clash with these.
    marked = docs.select("doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("_text_sha"), F.struct("*").alias("_row"))
    kept = marked.join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_sha") == F.col("_sha")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_sha"]).select("_row.*")
