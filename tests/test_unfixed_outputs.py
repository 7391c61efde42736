"""Jobs without a fixed expected output, checked by accuracy, brute force or round trip."""

from __future__ import annotations

import json
import math

import duckdb
import pytest

from tests.conftest import data_dir
from trendlens.plans import records, signal


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learned_scores_find_the_injected_dips(spark, folder):
    where = data_dir(folder)
    rows = signal.learned_signal_anomaly_scores(spark, where).collect()
    dip = [r for r in rows if 241 <= r.time % 36000 <= 259 and r.value == -17.0]
    assert dip and all(r.is_anomaly for r in dip)
    assert all(r.score is None and not r.is_anomaly for r in rows if r.value is None)
    normal = [r for r in rows if r.value is not None and abs(r.value - (10 + 10 * math.sin((r.time / 100) % 360))) < 1.0]
    false_flags = sum(1 for r in normal if r.is_anomaly)
    assert false_flags <= 0.02 * len(normal)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encoded_records_round_trip(spark, folder):
    where = data_dir(folder)
    enc = {r.row_seq: (r.partition_key, json.loads(r.data)) for r in records.post_record_encode_job(spark, where).collect()}
    cols = duckdb.sql(f"SELECT * EXCLUDE (event_time) FROM '{where}/posts.parquet'")
    names = cols.columns
    for row in cols.fetchall():
        post = dict(zip(names, row))
        key, payload = enc[post["row_seq"]]
        assert key == post["Username"]
        for name, value in post.items():
            if name == "row_seq":
                continue
            sent = payload["Tweet Id" if name == "Tweet_Id" else name]
            assert sent == (None if value is None else str(value))
