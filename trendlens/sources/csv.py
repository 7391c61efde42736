"""Headed CSV files of posts: typed reading with ingest positions, and the Parquet ingest job."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.session import run_dir
from trendlens.sources.sinks import CSV_READ_OPTIONS, write_table
from trendlens.sources.tables import POST_FIELDS

# Header names the post id is delivered under.
POST_ID_HEADERS = ["Tweet Id", "Tweet_Id", "TweetId"]

INTEGER_TEXT = r"^-?[0-9]+\z"

# How one record's text is read; the header and line breaks are dealt with before.
RECORD_OPTIONS = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "multiLine")}

#: A run of a file that one task reads, as the scan splits it, and the number of that task.
BLOCK = ["file", "start", "length", "task"]


def _odd_quotes() -> Column:
    """Whether the line has an odd number of quotes, so that a record goes on behind it or ends in it."""
    return (F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))) % 2 == 1


def _with_count(lines: DataFrame, met: Column, into: str) -> DataFrame:
    """Adds ``into``: how many lines that meet the condition the task has read before.

    Such lines come twice for a moment, which puts the running number of all
    later lines ahead of ``at``. So lines are counted while they are read, and
    none has to be moved, sorted or kept for it.
    """
    copies = F.explode(F.when(met, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))
    twice = lines.withColumn("copy", copies).withColumn(into, F.monotonically_increasing_id() - F.col("at"))
    return twice.where("copy = 1").drop("copy")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its block and what its task has read before it.

    ``at`` counts the lines of a task up by one, ``switches`` those with an odd
    number of quotes, each of which switches between outside and inside quotes.
    So the lines of a block that begin a record are either those with an even
    number of switches before them or the others; ``even`` and ``uneven`` count both.
    """
    place = [F.col(f"_metadata.{c}") for c in ("file_path", "file_block_start", "file_block_length")]
    block = [c.alias(n) for c, n in zip([*place, F.spark_partition_id()], BLOCK)]
    lines = spark.read.option("lineSep", "\n").text(path).select(*block, F.monotonically_increasing_id().alias("at"), "value")
    counted = _with_count(_with_count(lines, _odd_quotes(), "switches"), F.col("switches") % 2 == 0, "even")
    return counted.withColumn("uneven", F.col("at") - F.col("even"))


def _record_starts(odd: Column, first: Column, lines: Column) -> Column:
    """How many of a block's lines begin a record, by whether the block begins outside (``out``) or inside quotes (``in``).

    ``odd`` are the lines with an odd number of quotes, in order: each switches between outside and inside.
    """
    begin = F.struct(F.lit(0).cast("long").alias("out"), F.lit(0).cast("long").alias("in"), first.alias("at"), F.lit(True).alias("outside"))

    def switch(done: Column, at: Column) -> Column:
        n = at + 1 - done["at"]
        return F.struct(
            (done["out"] + F.when(done["outside"], n).otherwise(0)).alias("out"),
            (done["in"] + F.when(done["outside"], 0).otherwise(n)).alias("in"),
            (at + 1).alias("at"),
            (~done["outside"]).alias("outside"),
        )

    return F.aggregate(F.concat(odd, F.array(first + lines - 1)), begin, switch)


def _blocks(lines: DataFrame) -> DataFrame:
    """For each block: which of its lines begin a record, how many do, and how their count becomes the position in the file.

    A line break ends a record if an even number of quotes stands before it in
    the file. Only the lines with an odd number of quotes are gathered, and the
    table has one row for each task that reads, so neither grows with the text.
    """
    odd = F.array_sort(F.collect_list(F.when(_odd_quotes(), F.col("at"))))
    found = lines.groupBy(*BLOCK).agg(
        F.min("at").alias("first"),
        F.count(F.lit(1)).alias("lines"),
        odd.alias("odd"),
        F.min_by("value", "at").alias("header"),
        *(F.min(c).alias(c) for c in ("switches", "even", "uneven")),
    )
    found = found.withColumn("starts", _record_starts(F.col("odd"), F.col("first"), F.col("lines")))
    file = Window.partitionBy("file").orderBy("start")
    earlier = file.rowsBetween(Window.unboundedPreceding, -1)
    switched = F.coalesce(F.sum(F.size("odd")).over(earlier), F.lit(0))
    found = found.withColumn("inside", switched % 2 == 1).withColumn("records", F.when(F.col("inside"), F.col("starts.in")).otherwise(F.col("starts.out")))
    found = found.withColumn("evenly", (F.col("switches") % 2 == 1) == F.col("inside"))
    counted = F.when(F.col("evenly"), F.col("even")).otherwise(F.col("uneven"))
    return found.select(
        *BLOCK,
        "evenly",
        (F.coalesce(F.sum("records").over(earlier), F.lit(0)) - counted).alias("ahead"),
        "records",
        F.first("header").over(file).alias("header"),
    )


def _with_offsets(blocks: DataFrame) -> DataFrame:
    """Adds ``offset``: the rows, headers not counted, of all files whose names come first."""
    files = blocks.groupBy("file").agg((F.sum("records") - 1).alias("rows"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.join(files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")), "file")


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """header, row_seq and text of every record but the headers.

    A record on one line, as most are, is passed on as it is read. Only the
    lines of longer records are dealt out, by record, to be put together.
    """
    found = lines.join(blocks.withColumn("known", F.lit(True)), BLOCK, "left")
    begins = (F.col("switches") % 2 == 0) == F.col("evenly")
    earlier = F.when(F.col("evenly"), F.col("even")).otherwise(F.col("uneven")) + F.col("ahead")
    # The header is record 0 of its file; a line that begins no record belongs to the one before.
    number = earlier - F.when(begins, 0).otherwise(1)
    checked = F.when(F.col("known").isNull(), F.raise_error(F.lit("the files were split differently while they were read"))).otherwise(number)
    whole = F.coalesce(begins, F.lit(False)) & ~_odd_quotes()
    numbered = found.select("header", "offset", "start", "at", "value", checked.alias("number"), whole.alias("whole"))
    posts = numbered.where("number > 0").withColumn("row_seq", F.col("offset") + F.col("number") - 1)
    parts = F.array_sort(F.collect_list(F.struct("start", "at", "value")))
    joined = posts.where("NOT whole").groupBy("header", "row_seq").agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"))
    records = posts.where("whole").select("header", "row_seq", "value").unionByName(joined)
    return records.select("header", "row_seq", F.regexp_replace("value", "\r$", "").alias("text"))


def _fields(names: list[str]) -> Column:
    """The fields of a record, as text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_csv("text", schema.toDDL(), RECORD_OPTIONS)


def _typed(fields: Column, names: list[str]) -> Column:
    """The post columns of a record whose fields are ``names``."""
    typed = []
    for name, kind in POST_FIELDS:
        if name not in names:
            value = F.lit(None).cast(kind)
        elif isinstance(kind, T.IntegerType):
            value = F.when(fields[name].rlike(INTEGER_TEXT), fields[name].try_cast("int"))
        else:
            value = fields[name] if isinstance(kind, T.StringType) else fields[name].try_cast(kind)
        typed.append(value.alias(name))
    return F.struct(*typed)


def _field_names(header: str) -> list[str]:
    return ["Tweet_Id" if name in POST_ID_HEADERS else name for name in next(csv.reader([header.rstrip("\r")]))]


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed posts from headed CSV files, with ``row_seq`` = position in file order.

    Quoted fields may hold commas, doubled quotes, newlines and backslashes; a
    field that holds a quote must be quoted. An empty field is null; text such
    as ``NA``, ``null`` or ``007`` stays text and white space is kept. Each
    file's own header decides its column order, and any of the id headers
    ``Tweet Id``, ``Tweet_Id`` or ``TweetId`` is accepted; the declared schema
    then types every column (counters that are not integers become null). Files
    are ordered by name and rows keep their order inside each file. An empty
    line is no post, but has a position.

    Many tasks read one large file, also where its fields hold line breaks: a
    first pass counts quotes by block, which tells where records begin.
    """
    lines = _lines(spark, path)
    counted, placed = run_dir(spark, "csv_blocks"), run_dir(spark, "csv_blocks")
    write_table(_blocks(lines), counted)
    write_table(_with_offsets(spark.read.parquet(counted)), placed)  # stored first, as it reads the blocks twice
    blocks = spark.read.parquet(placed)
    headers = [row.header for row in blocks.select("header").distinct().collect()]  # a few layouts, however many files
    layouts = {f"fields_{i}": (F.col("header") == header, _field_names(header)) for i, header in enumerate(headers)}
    # The fields are columns of their own, so that a record is parsed once and not for each post column.
    parsed = [F.when(own, _fields(names)).alias(fields) for fields, (own, names) in layouts.items()]
    post = F.lit(None)
    for fields, (own, names) in layouts.items():
        post = F.when(own, _typed(F.col(fields), names)).otherwise(post)
    if not headers:
        post = F.struct(*(F.lit(None).cast(kind).alias(name) for name, kind in POST_FIELDS))
    records = _records(lines, blocks).where(F.col("text") != "").select("header", "row_seq", *parsed)
    return records.select("row_seq", post.alias("post")).select("row_seq", "post.*")


def ingest_posts_csv(spark: SparkSession, csv_path: str, table_path: str) -> int:
    """Load headed post CSV files into a Parquet table; returns the number of rows read."""
    write_table(read_posts_csv(spark, csv_path), table_path)
    return spark.read.parquet(table_path).count()
