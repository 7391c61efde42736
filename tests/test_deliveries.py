"""Deliveries with strict time reading: refused whole, loaded once they are mended."""

import pytest
from pyspark.sql import functions as F

from trendlens.functions import strict_datetime
from trendlens.sources.deliveries import load_deliveries

SCHEMA = "delivery long, row_seq long, Datetime string"
GOOD = "2024-03-01 01:00:00+02:00"


def test_a_refused_delivery_is_loaded_once_it_is_mended(spark, scratch):
    rows = [(0, 1, GOOD), (0, 2, None), (0, 3, ""), (1, 4, GOOD), (1, 6, "soon"), (1, 5, "2024-02-30 00:00:00+00:00"), (2, 7, GOOD)]

    def load(rows):
        report = load_deliveries(spark.createDataFrame(rows, SCHEMA), f"{scratch}/posts", f"{scratch}/report")
        table = spark.read.parquet(f"{scratch}/posts").orderBy("row_seq")
        return sorted(map(tuple, report.collect())), [(r.row_seq, r.post_time and r.post_time.hour) for r in table.collect()]

    report, loaded = load(rows)
    assert report == [(0, 3, True, None, None), (1, 3, False, 5, "2024-02-30 00:00:00+00:00"), (2, 1, True, None, None)]
    assert loaded == [(1, 23), (2, None), (3, None), (7, 23)]
    mended = [(d, at, GOOD if text and text != GOOD else text) for d, at, text in rows if d == 1]
    report, loaded = load(mended)
    assert report == [(1, 3, True, None, None)] and [at for at, _ in loaded] == list(range(1, 8))
    assert load(mended)[1] == loaded


def test_strict_reading_names_the_bad_text(spark):
    texts = spark.createDataFrame([(GOOD,), ("",), (None,)], "t string")
    assert [r[0] is None for r in texts.select(strict_datetime("t")).collect()] == [False, True, True]
    with pytest.raises(Exception, match="unreadable post time: yesterday"):
        texts.select(strict_datetime(F.lit("yesterday"))).collect()
