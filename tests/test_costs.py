"""Current costs under any order of delivery, and days of unusual cost."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.oracle import rows_of
from trendlens.operators.costs import cost_spike_days
from trendlens.plans.costs import add_cost_reports


def response(groups, start="2024-01-01"):
    """A made-up cost response about one period, by service."""
    stated = [{"Keys": [name], "Metrics": {"UnblendedCost": {"Amount": amount, "Unit": "USD"}}} for name, amount in groups.items()]
    period = {"TimePeriod": {"Start": start, "End": "2024-02-01"}, "Groups": stated, "Estimated": False}
    return json.dumps({"GroupDefinitions": [{"Type": "DIMENSION", "Key": "SERVICE"}], "ResultsByTime": [period]})


def test_current_costs_do_not_depend_on_the_order_of_delivery(spark, scratch):
    at = [dt.datetime(2024, 2, day) for day in (1, 2, 3)]
    rows = [
        (1, at[0], response({"disk": "5.0", "queue": "1.25"})),
        (2, at[1], response({"disk": "6.0"})),  # corrects the first and no longer has the queue
        (3, at[1], response({"disk": "7.5"})),  # requested at the same moment: the larger id counts
        (4, at[0], response({"disk": "9"}, start="2024-01-15")),  # overlaps, but is another period
        (5, at[0], response({"disk": "2"}, start="2024-01-20")),
        (6, at[2], response({}, start="2024-01-20")),  # nothing is left of this period
        (7, at[2], "{broken"),
    ]
    reports = spark.createDataFrame(rows, "report_id long, requested_at timestamp, body string")
    current = add_cost_reports(reports, f"{scratch}/once")
    want = [(str(r.period_start), r.group_key, r.amount, r.report_id) for r in current.orderBy("period_start").collect()]
    assert want == [("2024-01-01", "disk", Decimal("7.5"), 3), ("2024-01-15", "disk", Decimal(9), 4)]
    for part in (F.col("report_id") > 2, F.col("report_id") < 5, F.lit(True)):  # newest first, some more than once
        later = add_cost_reports(reports.where(part), f"{scratch}/parts")
    assert rows_of(later) == rows_of(current)


def test_cost_spikes(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day + dt.timedelta(i), "disk", "USD", None, Decimal(10)) for i in range(40)]
    rows += [
        (day + dt.timedelta(35), "disk", "USD", None, Decimal("20")),  # 30 that day: three times the average is not above it
        (day + dt.timedelta(36), "disk", "USD", "Usage", Decimal("30")),
        (day + dt.timedelta(36), "disk", "USD", "Credit", Decimal("-30")),
        (day + dt.timedelta(5), "queue", "USD", None, Decimal(1)),  # too early to judge
        (day + dt.timedelta(38), "queue", None, None, Decimal("0.0000000001")),
        (day + dt.timedelta(39), "queue", None, None, None),
    ]
    items = spark.createDataFrame(rows, "usage_date date, service string, unit string, record_type string, amount decimal(28,10)")
    got = [(str(r.usage_date), r.service, r.amount, r.prior_amount) for r in cost_spike_days(items).orderBy("usage_date").collect()]
    assert got == [("2024-02-06", "disk", Decimal(40), Decimal(320)), ("2024-02-08", "queue", Decimal("1E-10"), Decimal(0))]
    assert cost_spike_days(items.limit(0)).count() == 0
