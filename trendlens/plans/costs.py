"""Cost jobs: monthly roll-ups of line items and flattening of saved cost responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import costs
from trendlens.session import run_dir, use_utc
from trendlens.sources.sinks import write_table
from trendlens.sources.tables import read_table

# Date range of the monthly roll-up by region (end exclusive).
REGION_ROLLUP_START = "2024-06-01"
REGION_ROLLUP_END = "2024-06-30"


def monthly_cost_by_region(items: DataFrame, start=REGION_ROLLUP_START, end=REGION_ROLLUP_END) -> DataFrame:
    """Cost per month, region and unit over ``[start, end)``, credits and refunds left out."""
    kept = costs.filter_costs(items, start, end)
    return costs.cost_by_dimension(kept, ("region",))


def monthly_cost_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cost per region for June 2024 (to the 30th, exclusive) without credits and refunds."""
    use_utc(spark)
    return monthly_cost_by_region(read_table(spark, folder, "cost_lines"))


MONTHLY_COST_BY_REGION_JOB_SQL = f"""
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS period_start, coalesce(region, 'NoRegion') AS region,
  unit, CAST(sum(amount) AS DECIMAL(38, 10)) AS amount
FROM cost_lines
WHERE usage_date >= DATE '{REGION_ROLLUP_START}' AND usage_date < DATE '{REGION_ROLLUP_END}'
  AND NOT coalesce(record_type IN ('Credit', 'Refund'), false)
GROUP BY ALL
"""


def monthly_cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and line count per month, region, service and unit; credits and refunds left out."""
    use_utc(spark)
    kept = costs.filter_costs(read_table(spark, folder, "cost_lines"))
    return costs.cost_by_dimension(kept, ("region", "service"), lines=True)


MONTHLY_COST_BY_SERVICE_SQL = """
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS period_start, coalesce(region, 'NoRegion') AS region,
  service, unit, CAST(sum(amount) AS DECIMAL(38, 10)) AS amount, count(*) AS lines
FROM cost_lines
WHERE NOT coalesce(record_type IN ('Credit', 'Refund'), false)
GROUP BY ALL
"""

_FLAT_REPORTS_SQL = """
SELECT report_id, CAST(p.TimePeriod.Start AS DATE) AS period_start, CAST(p.TimePeriod."End" AS DATE) AS period_end,
  array_to_string(g.Keys, '|') AS group_key, m.key AS metric,
  TRY_CAST(m.value.Amount AS DECIMAL(28, 10)) AS amount, m.value.Unit AS unit, p.Estimated AS estimated
FROM (
  SELECT report_id, unnest(doc.ResultsByTime) AS p FROM (
    SELECT report_id, from_json(body, '{"ResultsByTime": [{"TimePeriod": {"Start": "VARCHAR", "End": "VARCHAR"},
      "Groups": [{"Keys": ["VARCHAR"], "Metrics": "MAP(VARCHAR, STRUCT(Amount VARCHAR, Unit VARCHAR))"}],
      "Estimated": "BOOLEAN"}]}') AS doc
    FROM cost_reports)),
  LATERAL (SELECT unnest(p.Groups) AS g),
  LATERAL (SELECT unnest(map_entries(g.Metrics)) AS m)
"""


def cost_report_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every saved cost response and write the flat table; returns that table."""
    use_utc(spark)
    flat = costs.flatten_cost_reports(read_table(spark, folder, "cost_reports"))
    out = f"{run_dir(spark, 'cost_report_flatten_job')}/flat"
    write_table(flat, out)
    return spark.read.parquet(out)


COST_REPORT_FLATTEN_JOB_SQL = _FLAT_REPORTS_SQL


def cost_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact totals of the flattened responses per report, period, metric and unit."""
    use_utc(spark)
    return costs.report_totals(costs.flatten_cost_reports(read_table(spark, folder, "cost_reports")))


COST_REPORT_TOTALS_SQL = f"""
SELECT report_id, period_start, metric, unit, CAST(sum(amount) AS DECIMAL(38, 10)) AS amount, count(*) AS groups
FROM ({_FLAT_REPORTS_SQL}) GROUP BY ALL
"""


def cost_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a service cost over three times its average of the 30 days before."""
    use_utc(spark)
    return costs.cost_spike_days(read_table(spark, folder, "cost_lines"))


COST_SPIKE_DAYS_SQL = """
WITH kept AS (SELECT * FROM cost_lines WHERE NOT coalesce(record_type IN ('Credit', 'Refund'), false)),
daily AS (SELECT usage_date, service, unit, CAST(coalesce(sum(amount), 0) AS DECIMAL(30, 10)) AS amount FROM kept GROUP BY ALL),
judged AS (SELECT *, CAST(coalesce(sum(amount) OVER (PARTITION BY service, unit ORDER BY usage_date
  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS DECIMAL(38, 10)) AS prior_amount FROM daily)
SELECT usage_date, service, unit, CAST(amount AS DECIMAL(38, 10)) AS amount, prior_amount FROM judged
WHERE amount > 0 AND 10 * amount > prior_amount AND usage_date >= (SELECT min(usage_date) FROM kept) + 30
"""


def add_cost_reports(reports: DataFrame, path: str) -> DataFrame:
    """Append what ``reports`` state to the statements at ``path``; returns the latest known costs of all of them.

    Reports may come in any order, and adding one again changes nothing.
    """
    stated = costs.cost_statements(reports)
    write_table(stated, path, mode="append")
    return costs.current_costs(reports.sparkSession.read.schema(stated.schema).parquet(path))


def current_cost_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all saved cost responses into a written table of the latest known cost of each period."""
    use_utc(spark)
    base = run_dir(spark, "current_cost_table_job")
    current = add_cost_reports(read_table(spark, folder, "cost_reports"), f"{base}/statements")
    write_table(current, f"{base}/current")
    return spark.read.schema(current.schema).parquet(f"{base}/current")


CURRENT_COST_TABLE_JOB_SQL = """
WITH periods AS (
  SELECT report_id, requested_at, coalesce(array_to_string(list_transform(doc.GroupDefinitions, lambda g: g.Key), '|'), '') AS group_by,
    unnest(doc.ResultsByTime) AS p
  FROM (SELECT report_id, requested_at, from_json(body, '{"GroupDefinitions": [{"Key": "VARCHAR"}],
    "ResultsByTime": [{"TimePeriod": {"Start": "VARCHAR", "End": "VARCHAR"},
    "Groups": [{"Keys": ["VARCHAR"], "Metrics": "MAP(VARCHAR, STRUCT(Amount VARCHAR, Unit VARCHAR))"}],
    "Estimated": "BOOLEAN"}]}') AS doc FROM cost_reports)),
latest AS (
  SELECT CAST(p.TimePeriod.Start AS DATE) AS period_start, CAST(p.TimePeriod."End" AS DATE) AS period_end, * FROM periods
  QUALIFY row_number() OVER (PARTITION BY period_start, period_end, group_by ORDER BY requested_at DESC, report_id DESC) = 1)
SELECT period_start, period_end, group_by, array_to_string(g.Keys, '|') AS group_key, m.key AS metric,
  TRY_CAST(m.value.Amount AS DECIMAL(28, 10)) AS amount, m.value.Unit AS unit, p.Estimated AS estimated, report_id
FROM latest, LATERAL (SELECT unnest(p.Groups) AS g), LATERAL (SELECT unnest(map_entries(g.Metrics)) AS m)
"""
