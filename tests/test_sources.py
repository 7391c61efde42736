"""CSV, JSON and cost-report sources and sinks keep every row and value."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

from trendlens.operators import costs
from trendlens.sources.csv import read_posts_csv
from trendlens.sources.sinks import _mark_with_spark, publish_partitions, read_csv_table, write_csv
from trendlens.sources.tables import POST_FIELDS

HEADER = [name for name, _ in POST_FIELDS]


def _csv_line(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        else:
            out.append('"' + v.replace('"', '""') + '"')
    return ",".join(out)


def _row(**kw):
    values = {name: None for name in HEADER}
    values.update(kw)
    return [values[n] for n in HEADER]


def test_read_posts_csv_edge_cases(spark, scratch):
    # Made-up post rows for the test: quoted newline, doubled quotes, final backslash,
    # an empty field, an empty quoted field, text that looks like null, leading zeros.
    header = ["Tweet Id" if h == "Tweet_Id" else h for h in HEADER]
    rows = [
        _row(Tweet_Id="1", Text='line one,\nline "two" \\', Username="007", LikeCount="3"),
        _row(Tweet_Id="2", Text="", Username="NA", Source=" padded ", LikeCount="3.0"),
        _row(Tweet_Id="3", Username="null", event_time="2024-03-01T00:00:01.250000Z"),
    ]
    with open(os.path.join(scratch, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n" + "\n".join(_csv_line(r) for r in rows) + "\n")
    got = read_posts_csv(spark, scratch).orderBy("row_seq").collect()
    assert [r.row_seq for r in got] == [0, 1, 2]
    assert got[0].Text == 'line one,\nline "two" \\' and got[0].Username == "007" and got[0].LikeCount == 3
    assert got[1].Text == "" and got[1].Username == "NA" and got[1].Source == " padded " and got[1].LikeCount is None
    assert got[2].Text is None and got[2].Username == "null"
    assert got[2].event_time == dt.datetime(2024, 3, 1, 0, 0, 1, 250000)


def test_read_posts_csv_positions_across_files(spark, scratch):
    for i, ids in enumerate([["a", "b", "c"], ["d"], ["e", "f"]]):
        with open(os.path.join(scratch, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.write("TweetId,Text\n" + "\n".join(f'"{x}","t{x}"' for x in ids) + "\n")
    got = read_posts_csv(spark, scratch).orderBy("row_seq").collect()
    assert [(r.row_seq, r.Tweet_Id) for r in got] == list(enumerate("abcdef"))


def test_csv_round_trip_keeps_spaces_and_nulls(spark, scratch):
    df = spark.createDataFrame([(" a ", None, 1), ("", "x\n\"y\"\\", None)], "s string, t string, n int")
    write_csv(df, scratch)
    back = read_csv_table(spark, scratch, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_partitioned_json_keeps_leading_zeros_with_schema(spark, scratch):
    t = dt.datetime(2024, 1, 1, 1, 0)
    df = spark.createDataFrame([("007", 5, t)], "Username string, ReactionCount bigint, event_time timestamp")
    publish_partitions(df, scratch, ["event_time", "Username"])
    back = spark.read.schema("ReactionCount bigint, event_time timestamp, Username string").json(scratch).first()
    assert (back.Username, back.ReactionCount, back.event_time) == ("007", 5, t)
    marked = [d for d, _, files in os.walk(scratch) if "_SUCCESS" in files and any(f.endswith(".json") for f in files)]
    assert len(marked) == 1


def test_every_partition_is_marked_whatever_its_name(spark, scratch):
    names = ["a/b", "x=y", "100% ü", "it's", "#[1]^", "trailing ", None, "", "a:b\\c"]
    df = spark.createDataFrame([(n, i % 2, i) for i, n in enumerate(names)], "name string, half int, n int")
    assert publish_partitions(df, f"file://{scratch}/out", ["half", "name"]) == len(names)
    folders = {d for d, _, files in os.walk(scratch) if any(f.endswith(".json") for f in files)}
    assert len(folders) == len(names) and all(os.path.exists(f"{d}/_SUCCESS") for d in folders)
    assert _mark_with_spark(spark, f"{scratch}/out", ["half=0"]) == 1 and os.path.exists(f"{scratch}/out/half=0/_SUCCESS")


def test_filter_costs_keeps_untyped_lines(spark):
    rows = [
        (dt.date(2024, 6, 1), "Usage", decimal.Decimal("1.5")),
        (dt.date(2024, 6, 2), None, decimal.Decimal("2.25")),
        (dt.date(2024, 6, 3), "Credit", decimal.Decimal("-1")),
        (dt.date(2024, 6, 30), "Usage", decimal.Decimal("9")),
    ]
    df = spark.createDataFrame(rows, "usage_date date, record_type string, amount decimal(28,10)")
    kept = costs.filter_costs(df, "2024-06-01", "2024-06-30")
    assert sorted(r.amount for r in kept.collect()) == [decimal.Decimal("1.5"), decimal.Decimal("2.25")]


def test_cost_by_region_exact_decimals_and_no_region(spark):
    rows = [
        (dt.date(2024, 6, 1), None, "USD", decimal.Decimal("0.1000000001")),
        (dt.date(2024, 6, 9), None, "USD", decimal.Decimal("0.2000000002")),
        (dt.date(2024, 6, 9), "r1", None, None),
    ]
    df = spark.createDataFrame(rows, "usage_date date, region string, unit string, amount decimal(28,10)")
    got = {(r.region, r.unit): r.amount for r in costs.cost_by_dimension(df, ("region",)).collect()}
    assert got == {("NoRegion", "USD"): decimal.Decimal("0.3000000003"), ("r1", None): None}


def test_flatten_cost_report(spark):
    # A made-up saved cost response for the test: one period with two groups, one without groups.
    doc = {
        "GroupDefinitions": [{"Type": "DIMENSION", "Key": "REGION"}],
        "ResultsByTime": [
            {
                "TimePeriod": {"Start": "2024-06-01", "End": "2024-07-01"},
                "Total": {},
                "Groups": [
                    {"Keys": ["NoRegion"], "Metrics": {"UnblendedCost": {"Amount": "0.1234567891", "Unit": "USD"}}},
                    {"Keys": ["a", "b"], "Metrics": {"UnblendedCost": {"Amount": "2", "Unit": "USD"},
                                                    "UsageQuantity": {"Amount": "7", "Unit": "N/A"}}},
                ],
                "Estimated": True,
            },
            {"TimePeriod": {"Start": "2024-07-01", "End": "2024-08-01"}, "Total": {}, "Groups": [], "Estimated": False},
        ],
    }
    df = spark.createDataFrame([(1, json.dumps(doc, indent=2))], "report_id bigint, body string")
    flat = costs.flatten_cost_reports(df)
    got = sorted((r.group_key, r.metric, r.amount, r.estimated) for r in flat.collect())
    assert got == [
        ("NoRegion", "UnblendedCost", decimal.Decimal("0.1234567891"), True),
        ("a|b", "UnblendedCost", decimal.Decimal("2.0000000000"), True),
        ("a|b", "UsageQuantity", decimal.Decimal("7.0000000000"), True),
    ]
    totals = {(r.metric, r.unit): (r.amount, r.groups) for r in costs.report_totals(flat).collect()}
    assert totals[("UnblendedCost", "USD")] == (decimal.Decimal("2.1234567891"), 2)


def test_read_cost_report_files(spark, scratch):
    # A made-up saved cost response for the test, indented over many lines.
    doc = {"ResultsByTime": [{"TimePeriod": {"Start": "2024-06-01", "End": "2024-07-01"}, "Total": {},
                              "Groups": [{"Keys": ["r1"], "Metrics": {"UnblendedCost": {"Amount": "1.5", "Unit": "USD"}}}],
                              "Estimated": False}]}
    with open(os.path.join(scratch, "report.json"), "w") as f:
        json.dump(doc, f, indent=4)
    got = costs.read_cost_report(spark, scratch).collect()
    assert [(r.report_id, r.group_key, r.amount) for r in got] == [(1, "r1", decimal.Decimal("1.5000000000"))]


def test_each_csv_file_keeps_its_own_column_order(spark, scratch):
    for name, text in (("a", "Tweet Id,Username,Text\n1,u,hello\n"), ("b c", "Text,Tweet_Id,LikeCount,Username\nhi,2,7,v\nyo,3,8,w\n")):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
    got = read_posts_csv(spark, scratch).orderBy("row_seq").select("row_seq", "Tweet_Id", "Username", "Text", "LikeCount").collect()
    assert [tuple(r) for r in got] == [(0, "1", "u", "hello", None), (1, "2", "v", "hi", 7), (2, "3", "w", "yo", 8)]
