"""Deliveries of posts, each loaded whole or refused whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import parse_datetime, strict_datetime
from trendlens.sources.sinks import write_table


def delivery_report(posts: DataFrame) -> DataFrame:
    """Rows of each delivery and whether it can be loaded; if not, the first row with a Datetime that can't be read."""
    unreadable = (F.col("Datetime") != "") & parse_datetime("Datetime").isNull()
    first = F.min(F.when(unreadable, F.struct("row_seq", "Datetime"))).alias("first")
    found = posts.groupBy("delivery").agg(F.count(F.lit(1)).alias("rows"), first)
    return found.select(
        "delivery",
        "rows",
        F.col("first").isNull().alias("loaded"),
        F.col("first.row_seq").alias("bad_row_seq"),
        F.col("first.Datetime").alias("bad_datetime"),
    )


def load_deliveries(posts: DataFrame, table: str, report: str) -> DataFrame:
    """Add the deliveries in ``posts`` (column ``delivery``) to a Parquet table, with post_time in UTC; returns the report.

    One unreadable Datetime refuses its whole delivery. Sent again once it is
    mended, it is loaded then; a delivery that is sent twice replaces itself.
    The report is written before any post, so it also tells what a load that
    stopped midway was about to do.
    """
    write_table(delivery_report(posts), report)
    found = posts.sparkSession.read.parquet(report)
    accepted = posts.join(found.where("NOT loaded"), "delivery", "left_anti").withColumn("post_time", strict_datetime("Datetime"))
    spread = accepted.hint("rebalance", "delivery")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(table)
    return found
