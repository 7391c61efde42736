"""Cloud cost roll-ups over line items and saved cost-service responses.

Amounts stay exact decimals end to end; sums of ``decimal(28,10)`` widen to
``decimal(38,10)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record types left out of cost totals.
EXCLUDED_RECORD_TYPES = ["Credit", "Refund"]

# Group name the cost service gives charges without a region.
NO_REGION = "NoRegion"

AMOUNT_TYPE = T.DecimalType(28, 10)

_METRIC = T.StructType([T.StructField("Amount", T.StringType()), T.StructField("Unit", T.StringType())])
COST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField(
            "GroupDefinitions",
            T.ArrayType(T.StructType([T.StructField("Type", T.StringType()), T.StructField("Key", T.StringType())])),
        ),
        T.StructField(
            "ResultsByTime",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "TimePeriod",
                            T.StructType([T.StructField("Start", T.StringType()), T.StructField("End", T.StringType())]),
                        ),
                        T.StructField("Total", T.MapType(T.StringType(), _METRIC)),
                        T.StructField(
                            "Groups",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("Keys", T.ArrayType(T.StringType())),
                                        T.StructField("Metrics", T.MapType(T.StringType(), _METRIC)),
                                    ]
                                )
                            ),
                        ),
                        T.StructField("Estimated", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)


def filter_costs(items: DataFrame, start=None, end=None, exclude=EXCLUDED_RECORD_TYPES) -> DataFrame:
    """Lines with ``start <= usage_date < end`` whose record type is not excluded.

    A null record type is kept. The date range is a plain predicate on the
    scan, so Parquet row groups outside it are skipped.
    """
    cond = ~F.coalesce(F.col("record_type").isin(list(exclude)), F.lit(False))
    if start is not None:
        cond = cond & (F.col("usage_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("usage_date") < F.lit(end).cast("date"))
    return items.where(cond)


def cost_by_dimension(items: DataFrame, dims=("region",), granularity: str = "month", lines: bool = False) -> DataFrame:
    """Exact cost per period and dimensions (and unit): null regions become ``NoRegion``.

    The sum is null only when every amount in the group is null.
    """
    keys: list[Column] = [F.trunc("usage_date", granularity).alias("period_start")]
    for d in dims:
        col = F.coalesce(F.col(d), F.lit(NO_REGION)) if d == "region" else F.col(d)
        keys.append(col.alias(d))
    keys.append(F.col("unit"))
    aggs = [F.sum("amount").cast(T.DecimalType(38, 10)).alias("amount")]
    if lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return items.groupBy(*keys).agg(*aggs)


def cost_spike_days(items: DataFrame, days: int = 30, times: int = 3) -> DataFrame:
    """Days on which a service cost more than ``times`` its daily average of the ``days`` before.

    Days without cost count as zero in the average, so a service that had none
    is reported on its first day. The first ``days`` of the data are not judged.
    A window holds one service's daily sums, not its lines.
    """
    kept = filter_costs(items)
    # 34 digits leave room for the exact multiplication below.
    cost = F.coalesce(F.sum("amount"), F.lit(0)).cast(T.DecimalType(34, 10))
    daily = kept.groupBy("usage_date", "service", "unit").agg(cost.alias("amount"))
    before = Window.partitionBy("service", "unit").orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1)
    prior = F.coalesce(F.sum("amount").over(before), F.lit(0)).cast(T.DecimalType(38, 10))
    start = kept.agg(F.min("usage_date")).scalar()
    above = F.col("amount") * F.lit(Decimal(days)) > F.col("prior_amount").cast(T.DecimalType(34, 10)) * F.lit(Decimal(times))
    judged = daily.withColumn("prior_amount", prior).where(F.col("usage_date") >= F.date_add(start, days))
    return judged.where((F.col("amount") > 0) & above).select(
        "usage_date", "service", "unit", F.col("amount").cast(T.DecimalType(38, 10)).alias("amount"), "prior_amount"
    )


def cost_statements(reports: DataFrame) -> DataFrame:
    """What each saved cost response states about each of its periods, groups and metrics still nested."""
    doc = reports.select("report_id", "requested_at", F.from_json("body", COST_REPORT_SCHEMA).alias("doc"))
    group_by = F.coalesce(F.array_join("doc.GroupDefinitions.Key", "|"), F.lit(""))
    periods = doc.select("report_id", "requested_at", group_by.alias("group_by"), F.inline("doc.ResultsByTime"))
    return periods.select(
        F.to_date("TimePeriod.Start").alias("period_start"),
        F.to_date("TimePeriod.End").alias("period_end"),
        "group_by",
        "requested_at",
        "report_id",
        F.col("Estimated").alias("estimated"),
        F.col("Groups").alias("groups"),
    )


def current_costs(statements: DataFrame) -> DataFrame:
    """The latest known cost of each period: one row per group and metric of the response requested last.

    That response counts whole: a group it lacks is gone, even if older ones have
    it. Statements may be in any order and repeated.
    """
    key = ["period_start", "period_end", "group_by"]
    # Only names and times are compared; the nested groups of outdated statements are never moved.
    last = statements.groupBy(*key).agg(F.max(F.struct("requested_at", "report_id")).alias("last"))
    same = [statements[c].eqNullSafe(last[c]) for c in key]
    kept = statements.join(last, [*same, F.struct("requested_at", "report_id") == F.col("last")], "left_semi")
    groups = kept.dropDuplicates([*key, "report_id"]).select(*key, "report_id", "estimated", F.inline("groups"))
    metrics = groups.select(*key, "report_id", "estimated", F.array_join("Keys", "|").alias("group_key"), F.explode("Metrics").alias("metric", "m"))
    amount = F.col("m.Amount").try_cast(AMOUNT_TYPE).alias("amount")
    return metrics.select(*key, "group_key", "metric", amount, F.col("m.Unit").alias("unit"), "estimated", "report_id")


def flatten_cost_reports(reports: DataFrame, body: str = "body", keep=("report_id",)) -> DataFrame:
    """One row per (report, period, group, metric) of saved cost responses.

    ``group_key`` joins the group's keys with ``|``; ``amount`` is the exact
    decimal of the amount text. Periods without groups give no rows.
    """
    doc = reports.select(*keep, F.from_json(F.col(body), COST_REPORT_SCHEMA).alias("doc"))
    periods = doc.select(*keep, F.inline("doc.ResultsByTime"))
    groups = periods.select(
        *keep,
        F.to_date("TimePeriod.Start").alias("period_start"),
        F.to_date("TimePeriod.End").alias("period_end"),
        "Estimated",
        F.inline("Groups"),
    )
    metrics = groups.select(
        *keep,
        "period_start",
        "period_end",
        F.array_join("Keys", "|").alias("group_key"),
        "Estimated",
        F.explode("Metrics").alias("metric", "m"),
    )
    return metrics.select(
        *keep,
        "period_start",
        "period_end",
        "group_key",
        "metric",
        F.col("m.Amount").try_cast(AMOUNT_TYPE).alias("amount"),
        F.col("m.Unit").alias("unit"),
        F.col("Estimated").alias("estimated"),
    )


def report_totals(flat: DataFrame) -> DataFrame:
    """Exact sums of flattened responses per report, period, metric and unit, with group counts."""
    return flat.groupBy("report_id", "period_start", "metric", "unit").agg(
        F.sum("amount").cast(T.DecimalType(38, 10)).alias("amount"),
        F.count(F.lit(1)).alias("groups"),
    )


def read_cost_report(spark, path: str) -> DataFrame:
    """Saved cost responses stored as (possibly indented) JSON documents, one per file, flattened.

    Each file is one document; ``report_id`` is the file's position in name order.
    """
    file = F.col("_metadata.file_path").alias("_file")
    # Only names go through the one task that numbers them; the listing opens no file.
    names = spark.read.format("binaryFile").load(path).select(file)
    numbered = names.select("_file", F.row_number().over(Window.orderBy("_file")).cast("bigint").alias("report_id"))
    docs = spark.read.text(path, wholetext=True).select(file, F.col("value").alias("body"))
    return flatten_cost_reports(docs.join(numbered, "_file"))
