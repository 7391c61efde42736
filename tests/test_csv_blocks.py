"""One CSV file read by many tasks gives the rows and positions that a sequential reader finds."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from trendlens.sources.csv import _blocks, _lines, _records, _with_offsets, read_posts_csv


@pytest.fixture()
def small_blocks(spark):
    """Files are split every few hundred bytes, so that records and single fields run over several blocks."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "500")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_is_read_by_many_tasks(spark, scratch, small_blocks, end):
    rng = random.Random(4)
    pieces = ["plain", 'said "so"', "\n", "\n\n", ",", '"', "é世", " ", "\\", 'x"\n"y', "long " * 300]
    want = []
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(["Tweet Id", "Text", "LikeCount"])
            for i in range(300):
                text = "".join(rng.choice(pieces[: 11 if i % 40 == 0 else 10]) for _ in range(rng.randint(1, 6)))
                out.writerow([f"{name}{i}", text, i])
                want.append((len(want), f"{name}{i}", text, i))
    got = read_posts_csv(spark, scratch)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 20
    assert sorted(tuple(r) for r in got.select("row_seq", "Tweet_Id", "Text", "LikeCount").collect()) == want


def test_an_empty_folder_line_or_file(spark, scratch):
    for name, text in {"a": "", "b": "Tweet_Id,Text\n", "c": "Text,TweetId\nx,1\n\ny,2"}.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    rows = read_posts_csv(spark, scratch).orderBy("row_seq")
    assert [(r.row_seq, r.Tweet_Id, r.Text) for r in rows.collect()] == [(0, "1", "x"), (2, "2", "y")]
    assert read_posts_csv(spark, f"{scratch}/a.csv").count() == 0
    assert rows.where(F.col("Username").isNotNull()).count() == 0


def test_records_on_one_line_are_neither_moved_nor_sorted(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('Tweet_Id,Text\n1,x\n2,"two\nlines"\n3,"y, z"\n4,"\n\n"\n')
    rows = read_posts_csv(spark, scratch)
    assert [(r.row_seq, r.Text) for r in rows.orderBy("row_seq").collect()] == [(0, "x"), (1, "two\nlines"), (2, "y, z"), (3, "\n\n")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(header" in plan
    assert plan.count("from_csv(") == plan.count("FileScan text") == 2  # a record is parsed once, not for each column


def test_other_blocks_than_those_counted_are_an_error(spark, scratch, small_blocks):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("Tweet_Id,Text\n" + "1,some text\n" * 200)
    counted = spark.createDataFrame(_with_offsets(_blocks(_lines(spark, scratch))).collect())
    assert _records(_lines(spark, scratch), counted).count() == 200
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.set(name, "700")
    with pytest.raises(Exception, match="split differently"):
        _records(_lines(spark, scratch), counted).collect()
