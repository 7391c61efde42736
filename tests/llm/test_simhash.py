"""SimHash classes against all pairs compared by brute force."""

import re

import numpy as np
import xxhash

from trendlens.llm import simhash
from trendlens.llm.components import components


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_classes_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 400)) for _ in range(6)]
    texts = [None, "", " \t", "One", "one Two", "Ünï Ä b", *base]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[int(rng.integers(400))] = f"new{rng.integers(99)}"
            texts.append(" ".join(words))
    rows = [(i if i != 20 else None, t, "x") for i, t in enumerate(texts)] + [(6, base[0], "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    want = sorted((str(r[0]), f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want
    assert len(set(ids.values())) < len(rows) - 20
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(ids.values()))


def test_large_buckets_link_what_all_pairs_would():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 16, 600)).astype(np.int64) << 24
    links = simhash.bucket_links(values, 2)
    root = {int(v): int(v) for v in values}
    for a in root:
        for b in list(root):
            if (a ^ b).bit_count() <= 2 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    assert sorted(links) == sorted((r, v) for v, r in root.items() if v != r)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
