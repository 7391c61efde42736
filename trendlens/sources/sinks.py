"""Sinks: partitioned JSON with per-partition success markers, CSV and Parquet tables.

Every writer is safe to repeat: a rerun of the same batch overwrites exactly the
partitions it wrote before (dynamic partition overwrite), so a retried task,
a lost executor or a replayed micro-batch never duplicates output.
"""

from __future__ import annotations

import logging
import os
import re
import time
import uuid
from collections.abc import Iterable
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# CSV dialect for post files: header row, '"' quotes fields and escapes itself, so a
# trailing backslash is plain text; white space is kept; null is an empty field and
# the empty string is the quoted field "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# Reading: an unquoted empty field is null and "" is the empty string. The null marker
# is set to NUL so that the empty string read from "" is not also taken for null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed CSV that reads back to the same rows with :func:`read_csv_table`."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_partitioned_json(df: DataFrame, path: str, by: list[str]) -> None:
    """Write JSON under ``by`` partition folders, replacing only the partitions present in ``df``.

    Only for partitions that are complete in ``df``, such as closed windows: rows
    written to them earlier are replaced. Data that later deliveries add to is
    appended by :func:`trendlens.streaming.jobs.archive_stream` instead.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .json(path)
    )


# Characters written as %XX in partition folder names: control characters and "#%'*/:=?\{[]^ plus DEL.
PARTITION_ESCAPED = set(chr(c) for c in range(1, 32)) | set("\"#%'*/:=?\\\x7f{[]^")
# Folder value of a null or empty partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(by: list[str], values: list[str | None]) -> str:
    """Folder of one partition within its table: ``col=value`` levels, values as text with reserved characters escaped."""
    parts = []
    for col, value in zip(by, values):
        text = "".join(f"%{ord(ch):02X}" if ch in PARTITION_ESCAPED else ch for ch in value or "") or DEFAULT_PARTITION
        parts.append(f"{col}={text}")
    return "/".join(parts)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, if Spark keeps it in a local or mounted folder; else None."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return where.getPath() if where.getScheme() == "file" else None


def add_to_folders(df: DataFrame, path: str, by: list[str], name: str, tasks: int) -> int:
    """Write ``df`` as JSON, a file ``name`` in each of its ``by`` partition folders; logs and returns their number.

    For rows that fill very many folders below the mounted ``path``. There Spark's
    own writer starts a process for each new folder and file, to set its mode,
    which takes far longer than writing its few rows. Files of other names stay,
    and a repeated call with the same rows and ``name`` replaces what it wrote. A
    file appears whole or not at all.
    """
    started = time.monotonic()
    rows = df.repartition(tasks, *by).sortWithinPartitions(*by)
    line = F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in by]))

    def write(batches):
        rows = (row for part in batches for row in zip(*(c.to_pylist() for c in part.columns)))
        folders = 0
        for folders, (values, group) in enumerate(groupby(rows, key=lambda row: row[:-1]), 1):
            folder = f"{path}/{partition_folder(by, values)}"
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"  # readers skip names that start with a dot
            with open(unfinished, "w", encoding="utf-8", newline="\n") as out:
                out.writelines(f"{row[-1]}\n" for row in group)
            os.replace(unfinished, f"{folder}/{name}")
        yield pa.RecordBatch.from_pydict({"folders": [folders]})

    texts = rows.select(*[F.col(c).cast("string").alias(c) for c in by], line.alias("_line"))
    folders = texts.mapInArrow(write, "folders long").agg(F.sum("folders")).first()[0] or 0
    log.info("added to %d folders by %s in %s in %.1f s", folders, ", ".join(by), path, time.monotonic() - started)
    return folders


def _arrow_store(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for ``path``, and the path there: local, HDFS, S3, Google or Azure storage."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path)))


def _mark_with_arrow(path: str, folders: Iterable[str]) -> int:
    store, base = _arrow_store(path)
    marked = 0
    for folder in folders:
        where = f"{base.rstrip('/')}/{folder}"
        if store.get_file_info(where).type != fs.FileType.Directory:
            raise FileNotFoundError(f"no folder {where} to mark")
        store.open_output_stream(f"{where}/{SUCCESS_MARKER}").close()
        marked += 1
    return marked


def _mark_with_spark(spark: SparkSession, path: str, folders: Iterable[str]) -> int:
    jvm = spark.sparkContext._jvm
    store = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marked = 0
    for marked, folder in enumerate(folders, 1):
        store.create(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{folder}/{SUCCESS_MARKER}"), True).close()
    return marked


def mark_partitions(path: str, by: list[str], written: DataFrame) -> int:
    """Create a success marker in every partition folder that holds rows of ``written``; returns their number.

    Each task marks the folders of its share of the partition values, so the
    driver gets no more than counts. Storage that only Spark can reach is marked
    from the driver, one folder after another.
    """
    values = written.select(*[F.col(c).cast("string").alias(c) for c in by]).distinct()

    def mark(batches):
        for part in batches:
            names = (partition_folder(by, row) for row in zip(*(part[c].to_pylist() for c in by)))
            yield pa.RecordBatch.from_pydict({"marked": [_mark_with_arrow(path, names)]})

    try:
        _arrow_store(path)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        folders = (partition_folder(by, list(row)) for row in values.toLocalIterator())
        return _mark_with_spark(written.sparkSession, path, folders)
    return values.mapInArrow(mark, "marked long").agg(F.sum("marked")).first()[0] or 0


def publish_partitions(df: DataFrame, path: str, by: list[str]) -> int:
    """Write finished rows as partitioned JSON, then mark each written partition ready.

    Meant for closed windows only (append-mode output of a watermarked
    aggregation), where each partition is complete once written; ``by`` must
    then include the window column so that a replay overwrites, and does not
    add to, what it wrote before. Logs and returns the number of folders.
    """
    started = time.monotonic()
    df = df.persist()  # the few finished rows, not what they were made from
    try:
        write_partitioned_json(df, path, by)
        folders = mark_partitions(path, by, df)
        log.info("published %d folders by %s to %s in %.1f s", folders, ", ".join(by), path, time.monotonic() - started)
        return folders
    finally:
        df.unpersist()
