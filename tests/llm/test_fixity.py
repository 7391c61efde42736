"""Merkle audits against record-by-record comparison; the damage is made up for the test."""

from hashlib import sha256

from trendlens.llm.fixity import audit


def test_finds_exactly_the_damaged_records(spark):
    schema = "archive string, offset long, record binary, length string"
    rows = [(f"a{i % 7}.warc", i * 300_000, f"record {i}".encode() * 50, "x") for i in range(400)]
    rows += [(None, None, None, None), ("a1.warc", 300_000, b"record again", "x")]
    replica = list(rows)
    replica[10] = (*rows[10][:2], rows[10][2][:-1] + b"?", "x")
    del replica[399]
    replica.append(("b.warc", 5, b"new", "x"))
    got = audit(spark.createDataFrame(rows, schema), spark.createDataFrame(replica, schema)).collect()
    assert sorted((r.archive, r.offset, r.fault) for r in got) == [
        ("a0.warc", 399 * 300_000, "missing"), ("a3.warc", 3_000_000, "altered"), ("b.warc", 5, "extra"),
    ]
    same = spark.createDataFrame(rows, schema)
    assert audit(same, same.repartition(5)).count() == 0
    assert audit(same.limit(0), same.limit(0)).count() == 0
    assert audit(same, same.limit(0)).count() == 401


def test_every_record_at_a_shared_offset_counts(spark):
    bodies = sorted((f"record {i}".encode() for i in range(12)), key=lambda body: sha256(body).digest())
    schema = "archive string, offset long, record binary"
    original, replica = (
        spark.createDataFrame([("a.warc", None, body) for body in some], schema)
        for some in ([b for b in bodies if b != bodies[5]], [b for b in bodies if b != bodies[7]])
    )
    assert [(r.archive, r.offset, r.fault) for r in audit(original, replica).collect()] == [("a.warc", 0, "altered")]
