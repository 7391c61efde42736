"""Table profiling: shape, summary statistics, null and distinct counts, histograms, box plots.

Each profile is one or two passes of partial/final aggregation, so map tasks
reduce their rows before anything is shuffled. Exact quantiles are read off
the distribution of distinct values; approximate ones come from sketches
merged in two levels. Values needed by a second pass over the rows (time
bounds) travel as scalar subqueries, which Spark computes once and inlines as
literals: no collect on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import POST_COUNTERS, parse_datetime

QUARTILES = [0.25, 0.5, 0.75]

# Sketch size for approximate distinct counts: 2^14 buckets, about 0.8% relative
# standard error, and exact counts while a sketch is still in its list/set modes.
HLL_LG_CONFIG_K = 14

# Size of the quantile sketches: k = 1000 keeps the rank error near 0.3% of n.
KLL_K = 1000

# Merge groups of two-level sketch merges: each map task's partial sketches go to one of
# this many merge tasks, so the final merge sees at most this many sketches per column.
MERGE_FANOUT = 256


def _merge_group(fanout: int = MERGE_FANOUT):
    """Key that sends all rows of one input partition to the same merge group."""
    return F.pmod(F.spark_partition_id(), F.lit(fanout))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows (repeats included) and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def _per_metric(df: DataFrame, cols: list[str], fields) -> DataFrame:
    """One global aggregation, then one output row per column via ``inline``."""
    aggs = []
    for c in cols:
        aggs.append(F.struct(F.lit(c).alias("metric"), *[f(c).alias(n) for n, f in fields]).alias(c))
    return df.agg(*aggs).select(F.inline(F.array(*cols)))


def value_distribution(df: DataFrame, cols=None) -> DataFrame:
    """(metric, value, c): how many rows hold each non-null value of each column.

    A distributed hash aggregation with map-side combining, so the result has
    one row per distinct value and is the only input exact quantiles need.
    """
    cols = cols or POST_COUNTERS
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "metric", "value")
    return values.where(F.col("value").isNotNull()).groupBy("metric", "value").agg(F.count(F.lit(1)).alias("c"))


# Width of the value blocks used for running counts over a value distribution; for
# integer columns a block holds at most this many distinct values.
VALUE_BLOCK = 1 << 16


def running_counts(dist: DataFrame, block: float = VALUE_BLOCK) -> DataFrame:
    """Add ``_cum`` (rows with a value at most this one) and ``_n`` (rows) per metric.

    The running count is a prefix sum over the sorted distinct values. It is
    taken inside blocks of ``block`` consecutive values, and each block adds the
    totals of all earlier blocks of its metric from a small per-block table, so
    no task sorts a whole column's distinct values.
    """
    blocked = dist.withColumn("_blk", F.floor(F.col("value") / F.lit(block)))
    totals = blocked.groupBy("metric", "_blk").agg(F.sum("c").alias("_bsum"))
    earlier = Window.partitionBy("metric").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "metric",
        "_blk",
        F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bsum").over(Window.partitionBy("metric")).alias("_n"),
    )
    inside = Window.partitionBy("metric", "_blk").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    with_inner = blocked.withColumn("_inner", F.sum("c").over(inside))
    joined = with_inner.join(offsets, ["metric", "_blk"])
    return joined.withColumn("_cum", F.col("_offset") + F.col("_inner")).drop("_blk", "_inner", "_offset")


def quartiles_from_distribution(dist: DataFrame, block: float = VALUE_BLOCK) -> DataFrame:
    """(metric, n, q25, q50, q75) interpolated linearly at position p * (n - 1).

    Running counts over the sorted distinct values locate the order statistics
    on either side of each position.
    """
    ranked = running_counts(dist, block)
    aggs = [F.max("_n").alias("n")]
    for p, name in zip(QUARTILES, ["q25", "q50", "q75"]):
        h = (F.col("_n") - 1) * F.lit(p)
        lower = F.min(F.when(F.col("_cum") > F.floor(h), F.col("value")))
        upper = F.min(F.when(F.col("_cum") > F.ceil(h), F.col("value")))
        aggs.append((lower + F.max(h - F.floor(h)) * (upper - lower)).alias(name))
    return ranked.groupBy("metric").agg(*aggs)


def describe_numeric(df: DataFrame, cols=None) -> DataFrame:
    """Per column: count, mean, sample std, min, linearly interpolated quartiles, max.

    Count, mean, deviation and extremes come from one global aggregation with
    fixed-size buffers; the quartiles come from the value distribution, so no
    task ever merges per-task value maps.
    """
    cols = cols or POST_COUNTERS
    fields = [
        ("count", lambda c: F.count(c)),
        ("mean", lambda c: F.avg(c)),
        ("std", lambda c: F.stddev_samp(c)),
        ("min", lambda c: F.min(c).cast("double")),
        ("max", lambda c: F.max(c).cast("double")),
    ]
    stats = _per_metric(df, cols, fields)
    quart = quartiles_from_distribution(value_distribution(df, cols)).drop("n")
    joined = stats.join(quart, "metric", "left")
    return joined.select("metric", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quartiles(df: DataFrame, cols=None, k: int = KLL_K, fanout: int = MERGE_FANOUT) -> DataFrame:
    """Per column: exact non-null count and approximate quartiles (values present in the column).

    Each column is summarised by a KLL quantile sketch. Partial sketches are
    merged in two levels (``fanout`` merge tasks, then one final merge of at
    most ``fanout`` sketches), so no task receives a sketch from every map task.
    """
    cols = cols or POST_COUNTERS
    staged = df.select(_merge_group(fanout).alias("_g"), *cols)
    partial = staged.groupBy("_g").agg(
        *[F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), k).alias(f"_s{i}") for i, c in enumerate(cols)],
        *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    structs = []
    for i, c in enumerate(cols):
        n = F.sum(f"_n{i}")
        merged = F.kll_merge_agg_bigint(f"_s{i}", k)
        quartiles = [
            F.when(n > 0, F.kll_sketch_get_quantile_bigint(merged, F.lit(p))).cast("double").alias(name)
            for p, name in zip(QUARTILES, ["q25", "q50", "q75"])
        ]
        structs.append(F.struct(F.lit(c).alias("metric"), n.alias("count"), *quartiles).alias(c))
    return partial.agg(*structs).select(F.inline(F.array(*cols)))


def box_stats(df: DataFrame, cols=None) -> DataFrame:
    """Box-plot numbers per column: quartiles, whiskers and outlier count.

    Quartiles interpolate between order statistics. A whisker is the furthest
    value within 1.5 IQR of the box and never inside the box; outliers lie
    beyond the fences. Everything is read off the value distribution (one row
    per distinct value), which is joined with its own quartiles per metric.
    """
    cols = cols or POST_COUNTERS
    dist = value_distribution(df, cols)
    quart = quartiles_from_distribution(dist)
    iqr = F.col("q75") - F.col("q25")
    lo_fence, hi_fence = F.col("q25") - 1.5 * iqr, F.col("q75") + 1.5 * iqr
    x = F.col("value")
    fenced = dist.join(quart, "metric").groupBy("metric", "q25", "q50", "q75").agg(
        F.least(F.min(F.when(x >= lo_fence, x)), F.first("q25")).alias("lower_whisker"),
        F.greatest(F.max(F.when(x <= hi_fence, x)), F.first("q75")).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((x < lo_fence) | (x > hi_fence), F.col("c"))), F.lit(0)).alias("outliers"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "metric string")
    return every.join(fenced, "metric", "left").select(
        "metric", "q25", "q50", "q75", "lower_whisker", "upper_whisker",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def _type_names(df: DataFrame):
    """Literal map from column name to its Spark type name in lower case."""
    pairs = []
    for f in df.schema.fields:
        pairs += [F.lit(f.name), F.lit(f.dataType.simpleString().lower())]
    return F.create_map(*pairs)


def missing_counts(df: DataFrame, name: str = "missing") -> DataFrame:
    """Null count per column, one row per column; empty strings are not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", name)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, null count and exact distinct non-null count.

    Every value is turned into its column and a 128-bit key of its text; grouping
    by these removes repeats inside each map task, and a second grouping counts
    keys and nulls per column. So no text is shuffled, whatever its length. One
    more hash tells apart values that share a key, should that ever happen: such
    a key counts as two values.
    """
    cols = df.columns
    values = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        )
    )
    hashes = {"high": F.xxhash64("value"), "low": F.xxhash64(F.lit(1), "value"), "check": F.hash("value")}
    keys = values.select("column_name", *(F.when(F.col("value").isNotNull(), h).alias(n) for n, h in hashes.items()))
    groups = keys.groupBy("column_name", "high", "low").agg(
        F.count(F.lit(1)).alias("n"), F.min("check").alias("least"), F.max("check").alias("most")
    )
    per_column = groups.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("high").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        (F.count("high") + F.count_if(F.col("least") != F.col("most"))).alias("distinct_count"),
    )
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return every.join(per_column, "column_name", "left").select(
        "column_name",
        _type_names(df)[F.col("column_name")].alias("data_type"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
    )


def approx_profile_columns(
    df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K, fanout: int = MERGE_FANOUT
) -> DataFrame:
    """Per column: type, exact null count and a sketch estimate of distinct non-null values.

    One pass: each task builds one HyperLogLog sketch per column, and the
    sketches are merged in two levels (``fanout`` merge tasks, then one final
    union of at most ``fanout`` sketches per column). Values are hashed to 64
    bits first so empty strings count as a value; the sketch stays exact for
    small counts.
    """
    cols = df.columns
    staged = df.select(_merge_group(fanout).alias("_g"), *cols)
    partial = staged.groupBy("_g").agg(
        *[
            F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))), lg_config_k).alias(f"_s{i}")
            for i, c in enumerate(cols)
        ],
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.sum(f"_n{i}").alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(f"_s{i}")).alias("approx_distinct"),
        ).alias(c)
        for i, c in enumerate(cols)
    ]
    rows = partial.agg(*structs).select(F.inline(F.array(*cols)))
    return rows.select(
        "column_name",
        _type_names(df)[F.col("column_name")].alias("data_type"),
        "null_count",
        "approx_distinct",
    )


def approx_distinct_per_window(
    df: DataFrame, key: str = "Username", ts: str = "post_time", size: str = "1 hour",
    lg_config_k: int = HLL_LG_CONFIG_K,
) -> DataFrame:
    """(window_end, rows, approx_users): exact rows and a sketch count of distinct keys per window."""
    sketch = F.hll_sketch_agg(F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))), lg_config_k)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, size).alias("window"))
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(sketch).alias("approx_users"))
        .select(F.col("window.end").alias("window_end"), "rows", "approx_users")
    )


def time_histogram(df: DataFrame, col: str = "Datetime", bins: int = 24) -> DataFrame:
    """Equal-width histogram of parsed post times from the earliest to the latest.

    Times are integer microseconds; bin = min((x - lo) * bins div (hi - lo), bins - 1),
    so the maximum lands in the last bin and equal bounds put everything in bin 0.
    Empty bins appear with count 0. The bounds reach the binning pass as a
    scalar subquery, and the final zero-fill joins at most ``bins`` rows on each side.
    """
    x = df.select(F.unix_micros(parse_datetime(col)).alias("x")).where(F.col("x").isNotNull())
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    b = bounds.select(F.struct("lo", "hi").alias("b")).scalar()
    lo, hi = b["lo"], b["hi"]
    span = hi - lo
    bin_of = F.when(span == 0, F.lit(0)).otherwise(F.least((F.col("x") - lo) * bins / span, F.lit(bins - 1)))
    counts = x.select(F.floor(bin_of).cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        F.timestamp_micros("lo").alias("range_start"),
        F.timestamp_micros("hi").alias("range_end"),
    )
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "range_start", "range_end"
    )
