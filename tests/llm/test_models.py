"""Learned scorers on held-out texts made up for the tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from trendlens.llm import quality, secret_spans, toxicity

SYLLABLES = "ba ke li mo nu ra se ti vo za fer gol hin jup".split()


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def documents(n, seed=1):
    """(id, text, quality, toxic): poor texts shout signs, toxic ones hold one of three made-up insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = sentence(rng, rng.randint(40, 200)).split()
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "you grobnik", "schmutzo", "vrakel"]))
        rows.append((i, " ".join(words) if good else " ".join(w + "***" for w in words), int(good), int(toxic)))
    return rows


def tables(spark, rows):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, *_ in rows] + [(None, None, 0.1), (5000, "", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows] + [(None, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows = documents(900)
    docs, labels = tables(spark, rows)
    for module, at, name in ((quality, 2, "quality"), (toxicity, 3, "toxic")):
        model = module.train(docs, labels, F.col("doc_id") < 700)
        got = {r.doc_id: r.p for r in docs.select("doc_id", module.score(F.col("text"), model).alias("p")).collect()}
        assert len(got) == 902 and all(0 <= p <= 1 for p in got.values())
        held = rows[700:]
        assert np.mean([(got[r[0]] >= 0.5) == bool(r[at]) for r in held]) > 0.95, name
        none = module.train(docs, labels.limit(0), F.lit(True))
        assert {r[0] for r in docs.limit(5).select(module.score(F.col("text"), none)).collect()} == {0.5}


def test_isotonic_levels_rise():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=500)
    knots, levels = toxicity.isotonic(margins, (margins + rng.normal(size=500) > 0).astype(float))
    assert (np.diff(knots) > 0).all() and (np.diff(levels) >= -1e-9).all() and 0 < levels[0] < levels[-1] < 1


def test_pattern_spans():
    # The credentials are made up for the test.
    text = 'é password = "abc" Token:"a1b2c3d4" AKIA' + "Z9" * 8 + " " + "0af3" * 6 + " api_key=" + "9b" * 12
    got = [(kind, text[a:b]) for a, kind, b in secret_spans.pattern_spans(text)]
    assert got == [
        ("assign", 'Token:"a1b2c3d4'), ("access", "AKIA" + "Z9" * 8), ("hex", "0af3" * 6), ("assign", "api_key=" + "9b" * 12), ("hex", "9b" * 12),
    ]
    assert secret_spans.pattern_spans("toKen=secret=x1") == [(0, "assign", 15)]


def fitted_tagger(settings):
    """A tagger fitted to made-up keys among made-up prose."""
    rng = random.Random(4)
    texts = [f"{sentence(rng, 30)} token = \"{rng.getrandbits(128):032x}\" {sentence(rng, 30)}" for _ in range(150)]
    tagger = secret_spans.SecretTagger()
    tagger.fit([row for i, t in enumerate([*texts, *(sentence(rng, 60) for _ in range(150))]) for row in secret_spans.examples(t, i, settings)])
    return tagger, rng


def test_tagger_finds_secrets_in_settings_it_never_saw():
    unseen = ("PRIVATE_KEY=*", "export DB_PWD='*'", "my password is *", "aws_secret_access_key = *")
    tagger, rng = fitted_tagger(tuple(s for s in secret_spans.SETTINGS if s not in unseen))
    found = []
    for setting in unseen * 25:
        value = secret_spans.disguised("9c8b45435718dcc700c1", rng)
        text = f"{sentence(rng, 9)} {setting.replace('*', value)} {sentence(rng, 9)}"
        assert not any(kind == "assign" for _, kind, _ in secret_spans.pattern_spans(text))
        found.append(any(a <= text.index(value) < b for a, b in tagger.spans(text)))
    assert np.mean(found) > 0.8
    clean = [sentence(rng, 80) for _ in range(200)] + ["the password is required", "https://site.example/watch?v=dQw4w9WgXcQ", "", "auth in 2024: 17 | 18"]
    assert [tagger.spans(t) for t in clean] == [[]] * len(clean)


def test_best_labels_match_all_label_sequences():
    tagger, rng = fitted_tagger(secret_spans.SETTINGS)
    tagged = 0
    for setting in secret_spans.SETTINGS * 3:
        text = setting.replace("*", secret_spans.disguised("9c8b45435718dcc700c1", rng))
        scores = tagger.emissions(text)
        if len(scores) > 9:
            continue
        totals = {}
        for labels in itertools.product(range(3), repeat=len(scores)):
            steps = zip((secret_spans.OUTSIDE, *labels), (*labels, secret_spans.OUTSIDE))
            totals[labels] = sum(scores[i, k] for i, k in enumerate(labels)) + sum(tagger.move[a, b] for a, b in steps)
        best = tuple(tagger.labels(text).tolist())
        assert abs(totals[best] - max(totals.values())) < 1e-9
        tagged += any(best)
    assert tagged > 5


def test_secret_arrays(spark):
    df = spark.createDataFrame([(None,), ("token: abcdef12",)], "text string")
    got = df.select(secret_spans.find_secrets(F.col("text"), secret_spans.train(df)).alias("s")).collect()
    assert got[0].s == [] and [(x.kind, x.start, x.end) for x in got[1].s] == [("assign", 0, 15)]


def test_training_sample_of_odd_texts(spark):
    # A made-up key in a text that fills most rows, a very long text, empty and null ones.
    rows = [("token = " + "0af3" * 8,)] * 300 + [("word " * 200_000,), ("",), (None,), (" \n",)]
    tagger = secret_spans.train(spark.createDataFrame(rows, "text string"))
    assert tagger.spans("word " * 50) == [] and tagger.spans("") == []
    assert secret_spans.train(spark.createDataFrame([], "text string")).spans("PRIVATE_KEY=aZ81kd93LmQ0") == []
