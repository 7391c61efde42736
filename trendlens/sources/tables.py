"""Schemas of the stored tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Posts columns in their stored order, after the ingest position row_seq.
POST_FIELDS = [
    ("Datetime", T.StringType()),
    ("Tweet_Id", T.StringType()),
    ("Text", T.StringType()),
    ("Username", T.StringType()),
    ("Permalink", T.StringType()),
    ("User", T.StringType()),
    ("Outlinks", T.StringType()),
    ("CountLinks", T.StringType()),
    ("ReplyCount", T.IntegerType()),
    ("RetweetCount", T.IntegerType()),
    ("LikeCount", T.IntegerType()),
    ("QuoteCount", T.IntegerType()),
    ("ConversationId", T.StringType()),
    ("Language", T.StringType()),
    ("Source", T.StringType()),
    ("Media", T.StringType()),
    ("QuotedTweet", T.StringType()),
    ("MentionedUsers", T.StringType()),
    ("hashtag", T.StringType()),
    ("hastag_counts", T.IntegerType()),
    ("event_time", T.TimestampType()),
]
POST_SCHEMA = T.StructType(
    [T.StructField("row_seq", T.LongType())] + [T.StructField(n, t) for n, t in POST_FIELDS]
)
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("read_time", T.TimestampType()),
    ]
)

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

SCHEMAS = {
    "posts": POST_SCHEMA,
    "post_records": RECORD_SCHEMA,
    "signal_points": SIGNAL_SCHEMA,
    "price_ticks": TICK_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table; filters and projections reach the Parquet scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one stored table with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as a
    single ``<name>.parquet`` file is streamed from its parent folder with a
    file-name filter. New files appearing later are picked up by later
    triggers; ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
