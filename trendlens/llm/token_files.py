"""Token-id files: canonical length-limited Huffman codes in blocks that decode independently."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.storage import running_total, stored
from trendlens.llm.word_tokenizer import runs, word_tokenizer
from trendlens.session import run_dir

#: Ids between two bit-offset checkpoints.
BLOCK = 256
#: Documents handled at once inside a task.
DOCS = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    if n == 1:
        return np.ones(1, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(limit):
        weights = np.concatenate([single, packages])
        rank = np.argsort(weights, kind="stable")
        levels.append(rank < n)
        weights = weights[rank]
        pairs = len(weights) // 2
        packages = weights[0 : 2 * pairs : 2] + weights[1 : 2 * pairs : 2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        lengths[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """A canonical Huffman code: symbols ordered by (length, id) take consecutive codewords."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.bits = int(self.lengths.max(initial=1))
        # Left-aligned in a field of ``bits`` bits, codewords are running sums of the slots taken before.
        slots = np.left_shift(1, self.bits - self.lengths)
        self.first = np.concatenate([[0], np.cumsum(slots)])[:-1]
        size = int(self.ids.max(initial=0)) + 1
        self.code_of, self.length_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code_of[self.ids] = self.first >> (self.bits - self.lengths)
        self.length_of[self.ids] = self.lengths
        self.table_id = np.zeros(1 << self.bits, np.uint32)
        self.table_length = np.ones(1 << self.bits, np.int64)
        filled = int(slots.sum())
        self.table_id[:filled] = np.repeat(self.ids, slots)
        self.table_length[:filled] = np.repeat(self.lengths, slots)

    def encode(self, docs: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
        """Per document: its bits in whole 32-bit words, and the bit offset of every BLOCK-th id."""
        sizes = np.array([len(d) for d in docs])
        ids = np.concatenate(docs).astype(np.int64)
        length = self.length_of[ids]
        ends = np.cumsum(length)
        begins = ends - length
        first = np.cumsum(sizes) - sizes
        total = np.add.reduceat(length, first)
        words = (total + 31) // 32
        word_at = np.cumsum(words) - words
        inside = begins - np.repeat(begins[first], sizes)
        at = inside + np.repeat(word_at * 32, sizes)
        word = at >> 5
        wide = self.code_of[ids] << (64 - (at & 31) - length).astype(np.uint64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
        sums = np.zeros(int(words.sum()) + 1, np.uint64)
        sums[word[starts]] = np.add.reduceat(wide, starts)
        out = (sums >> np.uint64(32)).astype(np.uint32)
        out[1:] |= sums[:-1].astype(np.uint32)
        raw = out.astype(">u4").tobytes()
        bits = [raw[4 * a : 4 * (a + n)] for a, n in zip(word_at.tolist(), words.tolist())]
        marks = [inside[a : a + n : BLOCK].astype("<u8").tobytes() for a, n in zip(first.tolist(), sizes.tolist())]
        return bits, marks

    def decode(self, bits: list[bytes], marks: list[bytes], sizes: list[int]) -> list[np.ndarray]:
        """The ids of each document; all blocks advance together, one table lookup per id."""
        words = np.frombuffer(b"".join(bits) + bytes(8), ">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        per_doc = [np.frombuffer(m, "<u8").astype(np.int64) for m in marks]
        blocks = np.array([len(m) for m in per_doc])
        base = np.cumsum([0, *(8 * len(b) for b in bits[:-1])])
        at = np.concatenate(per_doc) + np.repeat(base, blocks)
        left = np.full(len(at), BLOCK)
        last = np.cumsum(blocks) - 1
        left[last] = np.array(sizes) - (blocks - 1) * BLOCK
        order = np.argsort(-left, kind="stable")
        at, left = at[order], left[order]
        out = np.zeros((len(at), BLOCK), np.uint32)
        live = np.searchsorted(-left, -np.arange(BLOCK), side="left")
        mask, field = np.uint64((1 << self.bits) - 1), 64 - self.bits
        for step, n in enumerate(live.tolist()):
            if not n:
                break
            now = at[:n]
            slot = (pairs[now >> 5] >> (field - (now & 31)).astype(np.uint64)) & mask
            out[:n, step] = self.table_id[slot]
            at[:n] = now + self.table_length[slot]
        back = np.empty_like(out)
        back[order] = out
        flat, begin = back.reshape(-1), (np.cumsum(blocks) - blocks) * BLOCK
        return [flat[a : a + n] for a, n in zip(begin.tolist(), sizes)]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), DOCS):
            yield batch.iloc[at : at + DOCS]


def _ids(raw: bytes, n: int) -> np.ndarray:
    """``n`` ids that take two or four bytes each."""
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens, ids and ids_crc32 of every whole text, ``end_id`` appended.

    ids are little-endian, of two bytes each where the text's ids allow it, else
    four; ids_crc32 is taken over four bytes each. A null text counts as empty;
    a null doc_id stays null. Other columns are not read.
    """

    def encode(batches):
        end = end_id.to_bytes(4, "little")
        for part in (batch.iloc[run] for batch in batches for run in runs(batch["text"])):
            wide = [x + end for x in word_tokenizer(tokenizer).encode(part["text"].tolist())]
            ids = [np.frombuffer(x, "<u4") for x in wide]
            small = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else x.tobytes() for x in ids]
            digests = [zlib.crc32(x) for x in wide]
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": [len(x) for x in ids], "ids": small, "ids_crc32": digests})

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInPandas(encode, "doc_id string, n_tokens long, ids binary, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def count_ids(tokens: DataFrame) -> DataFrame:
    """token_id and its count over all documents; each task sends one row per distinct id."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for part in _chunks(batches):
            found = np.bincount(np.concatenate([*map(_ids, part["ids"], part["n_tokens"])]), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token_id": seen, "n": total[seen]})

    return tokens.select("ids", "n_tokens").mapInPandas(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def file_order() -> list[Column]:
    """The order of documents in the files; equal doc_ids follow the digest of their ids."""
    return [F.col("doc_id").asc_nulls_first(), F.col("ids_crc32"), F.col("n_tokens")]


def write_token_files(tokens: DataFrame, path: str, limit: int = 16) -> None:
    """Write documents' ids to ``path`` in ascending doc_id order, coded by their global counts.

    ``path/code`` holds the code lengths (they define the canonical code),
    ``path/documents`` one row per document: doc_id, n_tokens, the code bits
    and the bit offset of each 256th id. The counts reach the driver: one row
    per id of the vocabulary. ``limit`` is raised where the vocabulary needs
    longer codes. Rows with equal doc_id are all kept; nulls come first.
    """
    spark = tokens.sparkSession
    counts = count_ids(tokens).orderBy("token_id").toPandas()
    ids = counts["token_id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(), max(limit, len(ids).bit_length())) if len(ids) else ids
    table = pd.DataFrame({"token_id": ids, "length": lengths})
    spark.createDataFrame(table, "token_id long, length long").coalesce(1).write.parquet(f"{path}/code")
    if not len(ids):
        ids, lengths = np.zeros(1, np.int64), np.ones(1, np.int64)
    shared = spark.sparkContext.broadcast((ids, lengths))

    def encode(batches):
        code = Code(*shared.value)
        for part in _chunks(batches):
            bits, marks = code.encode([*map(_ids, part["ids"], part["n_tokens"])])
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": part["n_tokens"], "bits": bits, "marks": marks})

    kind = tokens.schema["doc_id"].dataType
    # The ids are put in order before they are coded: dealing by range reads its rows twice.
    order = file_order()
    ranged = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    coded = ranged.select(F.col("doc_id").cast("string"), "n_tokens", "ids").mapInPandas(
        encode, "doc_id string, n_tokens long, bits binary, marks binary"
    )
    coded.withColumn("doc_id", F.col("doc_id").cast(kind)).write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit) decoded from files of ``write_token_files``."""
    table = spark.read.parquet(f"{path}/code").toPandas()
    shared = spark.sparkContext.broadcast((table["token_id"].to_numpy(np.int64), table["length"].to_numpy(np.int64)))

    def decode(batches):
        code = Code(*shared.value)
        for part in _chunks(batches):
            sizes = part["n_tokens"].tolist()
            ids = code.decode(part["bits"].tolist(), part["marks"].tolist(), sizes)
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": sizes, "ids": [x.astype("<u4").tobytes() for x in ids]})

    files = spark.read.parquet(f"{path}/documents")
    found = files.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        decode, "doc_id string, n_tokens long, ids binary"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(files.schema["doc_id"].dataType))


def encoded_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the corpus as token-id files and summarise what they decode to.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, read back from the files. An empty table gives no rows.
    """
    path = run_dir(spark, "token_files")
    write_token_files(stored(tokenize(docs, tokenizer, end_id), "token_ids"), path)
    read = read_token_files(spark, path).select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return running_total(stored(read, "token_digests"), file_order(), "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
