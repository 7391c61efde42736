"""Raking against targets worked out by hand, and sampling by the fitted rates."""

import random
from collections import Counter

from pyspark.sql import functions as F

from trendlens.llm.mixing import mix, mixed_documents, raked


def test_marginals_reach_their_targets(spark):
    rows = [(i, "word " * 40, ["en", "de"][i % 3 == 0], "hot" if i % 5 else f"s{i % 4}", 200) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    temper = {"source": 0.5, "lang": 1.0, "topic": 1.0}
    placed = mixed_documents(docs, keep=0.3, temper=temper).cache()
    got = {r[0]: r[1] for r in placed.groupBy("source").agg(F.sum(F.col("_probability") * F.col("_tokens"))).collect()}
    shares = {"hot": 0.8**0.5, **{f"s{k}": 0.05**0.5 for k in range(4)}}
    for source, share in shares.items():
        there = {"hot": 4800, **{f"s{k}": 300 for k in range(4)}}[source] * 50
        assert abs(got[source] - min(there, 0.3 * 300000 * share / sum(shares.values()))) < 0.03 * there
    drawn = placed.where("_sampled").agg(F.sum("_tokens")).first()[0]
    assert abs(drawn - sum(got.values())) < 0.05 * 300000


def test_every_total_is_near_its_target_with_many_sources(spark):
    draw = random.Random(3)
    rows = []
    for source in range(80):
        size = 1000 * (40 if source == 0 else draw.uniform(0.2, 2))
        rows += [
            (f"s{source}", f"l{lang}", f"t{topic}", size * draw.random() * (10 if lang == source % 6 else 1))
            for lang in range(6) for topic in range(3)
        ]
    cells = spark.createDataFrame(rows, "_source string, _lang string, _topic string, tokens double")
    got = raked(cells, 0.5, {"source": 0.7, "lang": 0.7, "topic": 1.0}).collect()
    assert len(got) == len(rows) and all(0 < r.weight <= r.tokens for r in got)
    for name, power in (("_source", 0.7), ("_lang", 0.7), ("_topic", 1.0)):
        there, kept = Counter(), Counter()
        for r in got:
            there[r[name]] += r.tokens
            kept[r[name]] += r.weight
        low, high = 0.0, 1e6
        for _ in range(200):  # the rate at which the targets, none above what is there, add up to half
            rate = (low + high) / 2
            short = sum(min(n, rate * n**power) for n in there.values()) < 0.5 * sum(there.values())
            low, high = (rate, high) if short else (low, rate)
        assert all(abs(kept[k] / min(n, rate * n**power) - 1) < 0.003 for k, n in there.items())


def test_contradicting_targets_come_to_an_end(spark):
    rows = [("a", "en", "x", 9000.0), ("b", "de", "x", 500.0), ("c", "de", "x", 500.0), ("d", "de", "y", 10.0)]
    cells = spark.createDataFrame(rows, "_source string, _lang string, _topic string, tokens double")
    got = raked(cells, 0.5, {"source": 0.5, "lang": 0.9, "topic": 1.0}).collect()
    assert len(got) == 4 and all(0 < r.weight <= r.tokens for r in got)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "x | y" * 5000, "en", "a", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int")
    assert mixed_documents(docs).count() == 4
    assert mix(docs, keep=1.0).columns == docs.columns
    assert mix(docs.limit(0)).count() == 0
