"""Fixity audit of web archives: Merkle trees over records and offset ranges find where replicas differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored

#: Bytes of an offset range, and ranges in a block of ranges.
RANGE, BLOCK = 1 << 20, 64
#: What a node at each level is identified by, from offset ranges up to the root.
LEVELS = [["shelf", "archive", "block", "range"], ["shelf", "archive", "block"], ["shelf", "archive"], ["shelf"], []]


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the tree: one per archive and offset, with the record's length, digest and place.

    Needs archive, offset and record (bytes); nulls count as empty text, offset
    0 and no bytes. Records repeated at one offset share a leaf whose digest
    covers each of them.
    """
    body = F.coalesce("record", F.lit(b""))
    hashed = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce(F.col("offset").cast("long"), F.lit(0)).alias("offset"),
        F.length(body).cast("long").alias("length"),
        F.sha2(body, 256).alias("digest"),
    )
    # Sums of the digests' 32-bit words depend on every record but not on their order, and need no list of them.
    words = [F.sum(F.conv(F.substring("digest", at, 8), 16, 10).cast("long")) for at in range(1, 65, 8)]
    same = hashed.groupBy("archive", "offset").agg(
        F.max("length").alias("length"), F.concat_ws(":", F.count("*"), *words).alias("digest")
    )
    span = F.floor(F.col("offset") / RANGE)
    return (
        same.withColumn("digest", F.sha2("digest", 256))
        .withColumn("shelf", F.substring(F.sha2("archive", 256), 1, 2))
        .withColumn("range", span)
        .withColumn("block", F.floor(span / BLOCK))
    )


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Stored levels of the tree, leaves first; a node's digest covers its children's names and digests in order."""
    levels = [stored(record_hashes(records), "record_hashes")]
    names = ["offset", "range", "block", "archive", "shelf"]
    for keys, name in zip(LEVELS, names):
        children = F.array_sort(F.collect_list(F.struct(F.col(name), F.col("digest"))))
        text = F.concat_ws("\n", F.transform(children, lambda c: F.concat_ws(" ", c[name].cast("string"), c["digest"])))
        levels.append(stored(levels[-1].groupBy(*keys).agg(F.sha2(text, 256).alias("digest")), "merkle_level"))
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ: archive, offset, length, replica_length and fault (altered, missing or extra in the replica).

    Roots are compared first; from there only children of differing nodes are.
    Equal or empty replicas give no rows.
    """
    ours, theirs = merkle_tree(original), merkle_tree(replica)
    suspects, above = None, []
    if ours[-1].first() == theirs[-1].first():
        ours, theirs = [x.limit(0) for x in ours], [x.limit(0) for x in theirs]
    for level in range(len(LEVELS) - 1, -1, -1):
        keys = LEVELS[level - 1] if level else [*LEVELS[0], "offset"]
        left, right = ours[level], theirs[level].withColumnsRenamed({"digest": "replica_digest", "length": "replica_length"})
        if suspects is not None:
            left, right = (side.join(suspects, above, "left_semi") for side in (left, right))
        differ = left.join(right, keys, "full").where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
        if level:
            suspects, above = stored(differ.select(*keys), "suspects"), keys
    return _faults(differ)


def _faults(differ: DataFrame) -> DataFrame:
    fault = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return differ.select("archive", "offset", "length", "replica_length", fault.alias("fault"))
