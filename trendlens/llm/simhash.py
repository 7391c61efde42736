"""SimHash near-duplicates: an inverted index over byte positions finds all fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import components
from trendlens.llm.storage import stored

#: Words in a shingle, and the most differing bits of a link.
SHINGLE, DISTANCE = 3, 2


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of the text's word shingles, A-Z in lower case; 0 without words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1].tolist()
    digest, n = xxhash.xxh64_intdigest, len(begins)
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(begins, ends[shingle - 1 :].tolist())), ">u8", n)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(octets[at : at + 65536], axis=1).sum(axis=0, dtype=np.int64) for at in range(0, n, 65536))
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_hash (tells rows with equal doc_id apart) and fingerprint (signed long) of every whole text."""

    def score(batches):
        for part in batches:
            found = np.array([fingerprint(text, shingle) for text in part["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": part["doc_id"], "text_hash": part["text_hash"], "fingerprint": found})

    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("string"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInPandas(
        score, "doc_id string, text_hash long, fingerprint long"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def bucket_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is connected within a bucket: each member to the least one it reaches.

    Members agree in all but ``distance`` bytes. Instead of comparing all pairs,
    each member looks up the values up to ``distance`` flipped bits away.
    """
    values = np.unique(members.view(np.uint64))
    if len(values) == 2:
        return [(int(values[0]), int(values[1]))] if int(values[0] ^ values[1]).bit_count() <= distance else []
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << i for i in range(64) if varying >> i & 1]
    flips = [sum(chosen) for n in range(1, distance + 1) for chosen in combinations(bits, n)]
    near = []
    for flip in flips:
        other = values ^ np.uint64(flip)
        at = np.searchsorted(values, other).clip(max=len(values) - 1)
        here = np.flatnonzero((values[at] == other) & (at < np.arange(len(values))))
        if len(here):
            near.append((here, at[here]))
    if not near:
        return []
    a, b = (np.concatenate(side) for side in zip(*near))
    root = np.arange(len(values))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(values)))
    return list(zip(values[root[linked]].tolist(), values[linked].tolist()))


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) connecting all fingerprints that reach each other in steps of ``distance`` bits.

    Fingerprints ``distance`` bits apart share at least 8 - ``distance`` of their
    8 positional bytes. The index therefore has a posting list for each such set
    of byte positions and values: two fingerprints meet in one exactly if their
    tally of shared positional bytes reaches that minimum. Met pairs are then
    verified bit by bit. Distinct fingerprints in a list differ only in
    ``distance`` bytes, so its length is bounded whatever the number of documents.
    """
    masks = [sum(255 << 8 * p for p in kept) for kept in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = fingerprints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("positions", "octets"),
    )
    lists = postings.groupBy("positions", "octets").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")

    def verify(batches):
        for part in batches:
            links = [link for members in part["members"] for link in bucket_links(np.asarray(members, np.int64), distance)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})

    return lists.select("members").mapInPandas(verify, "a long, b long").distinct()


def near_duplicate_classes(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, text_hash, fingerprint and class (its least fingerprint) of every document.

    Documents are in one class if a chain of fingerprints, each at most
    ``distance`` bits from the next, connects them. Null and wordless texts have
    fingerprint zero and link like any other. An empty table gives no rows.
    """
    prints = stored(with_fingerprints(docs, shingle), "simhashes")
    found = stored(components(fingerprint_links(prints, distance)), "simhash_classes")
    joined = prints.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return stored(joined.select("doc_id", "text_hash", "fingerprint", F.coalesce("component", "fingerprint").alias("class")), "near_classes")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the least doc_id of its class."""
    members = near_duplicate_classes(docs, shingle, distance)
    least = stored(members.groupBy("class").agg(F.min("doc_id").alias("component_id")), "class_ids")
    return members.join(least, "class").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with all its columns and one row of each class: the one with the least doc_id."""
    members = near_duplicate_classes(docs, shingle, distance)
    first = members.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))).alias("first"))
    stay = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    # A row's own columns travel in a struct, where their names can't clash with these.
    marked = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text_hash"), F.struct("*").alias("_row"))
    kept = marked.join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select("_row.*")
