"""Record decoding against the plain-Python statement of its rules, and edge cases."""

from __future__ import annotations

import json

import duckdb
import pytest

from tests import brute
from tests.conftest import data_dir
from trendlens.plans import records as plans
from trendlens.sources.tables import RECORD_SCHEMA

DECODED = [
    "Datetime", "Tweet_Id", "Text", "Username", "ReplyCount", "RetweetCount", "LikeCount", "QuoteCount",
    "Language", "hashtag", "hastag_counts", "event_time",
]


def _first_reads(folder):
    return duckdb.sql(
        f"SELECT shard_id, sequence_number, data, read_time FROM '{folder}/post_records.parquet' "
        "QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY read_time) = 1"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_post_records_matches_brute_force(spark, folder):
    where = data_dir(folder)
    expected = {(s, q): brute.decode_post(bytes(d)) for s, q, d, _ in _first_reads(where)}
    got = {(r.shard_id, r.sequence_number): r for r in plans.decode_post_records(spark, where).collect()}
    assert set(got) == set(expected)
    for key, (row, reason) in expected.items():
        r = got[key]
        assert r.reject_reason == reason, key
        if row is None:
            assert all(r[c] is None for c in DECODED)
        else:
            assert {c: r[c] for c in DECODED} == row, key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_are_the_rejected_first_reads(spark, folder):
    where = data_dir(folder)
    first = {(s, q): (bytes(d), t) for s, q, d, t in _first_reads(where)}
    expected = {}
    for key, (data, _) in first.items():
        _, reason = brute.decode_post(data)
        if reason:
            expected[key] = (reason, data.decode("utf-8", "replace"))
    got = {(r.shard_id, r.sequence_number): (r.reason, r.payload) for r in plans.post_record_rejects(spark, where).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_text_matches_python_replacement(spark, folder):
    where = data_dir(folder)
    raw = duckdb.sql(f"SELECT sequence_number, shard_id, data FROM '{where}/post_records.parquet'").fetchall()
    expected = sorted((q, s, bytes(d).decode("utf-8", "replace"), _valid(bytes(d))) for q, s, d in raw)
    got = sorted(tuple(r) for r in plans.decode_payload_text(spark, where).collect())
    assert got == expected


def _valid(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _records(spark, payloads):
    rows = [("1", "s0", "k", bytearray(p.encode("utf-8")), None, None) for p in payloads]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _redelivered(spark, copies):
    """Made-up records: 200 keys, of which every tenth is delivered ``copies`` times."""
    rows = [(str(i), "s", bytes([i % 7]), i + c) for i in range(200) for c in range(copies if i % 10 == 0 else 1)]
    return spark.createDataFrame(rows, "sequence_number string, shard_id string, data binary, read_time long")
