"""Document fingerprints that add: sums of wide vectors hashed from paragraphs, modulo powers of two."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of whole-paragraph hashes, each modulo 2**62: they decide equality.
EXACT = 4
MODULUS = (1 << 62) - 1
#: Counters of piece-hash bits, three 20-bit lanes to a word with a free bit above each: they decide likeness.
SEEDS, SHIFTS, LANE = 2, 21, (1 << 20) - 1
UNIT = 1 | 1 << 21 | 1 << 42
LANES = LANE * UNIT
#: While few pieces are added, 7-bit lanes do, so that a word has nine; three of them become the lanes above.
FEW, NARROW = 127, sum(1 << at for at in range(0, 63, 7))
#: A piece of a paragraph ends after a word that ends in one of these characters, about every 25 characters,
#: or after a clause in scripts without spaces. So an edit changes only the pieces it touches.
WORD_ENDS, CLAUSE_ENDS = "dly012.,;:!?", "。，、；：！？"
#: Most characters can't end a piece. Java's matcher passes over a run of them fastest if they are listed one by one.
PLAIN = re.escape("".join(c for c in map(chr, range(32, 127)) if c not in WORD_ENDS))
PIECE = rf"[^\n](?:[{PLAIN}]++|[{WORD_ENDS}](?! )|[^\n{WORD_ENDS}{CLAUSE_ENDS}])*+(?:[{WORD_ENDS}]|[{CLAUSE_ENDS}])?+"
WORDS = 1 + EXACT + SEEDS * SHIFTS


def _sum(values: Column, term, keep: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + term(x)).bitwiseAND(F.lit(keep)))


def _runs(hashes: Column) -> Column:
    """The hashes in arrays of FEW, the last one shorter."""

    def cut(every: Column) -> Column:
        last = F.size(every) - 1
        run = lambda at: F.transform(F.sequence(at, F.least(at + FEW - 1, last)), lambda i: F.get(every, i))
        return F.transform(F.sequence(F.lit(0), last, F.lit(FEW)), run)

    # As the only element of an array they are worked out once, also where a filter on the fingerprint repeats this expression.
    return F.flatten(F.transform(F.filter(F.array(hashes), lambda every: F.size(every) > 0), cut))


def _hashed_again(seed: int):
    return lambda hashes: F.transform(hashes, lambda h: F.xxhash64(F.lit(seed), h))


def _few_counts(by: int):
    """For at most FEW hashes: how many have bit ``by`` set, and each seventh bit after it."""
    return lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftright(h, by).bitwiseAND(F.lit(NARROW)))


def with_vector(docs: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with ``into``: the fingerprint of column ``text`` as an array of WORDS longs.

    A paragraph (line) adds a vector made from its hash and from the hashes of
    its pieces, so the sum does not depend on the order of paragraphs. Null counts as empty,
    which has one empty paragraph.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    pieces = F.regexp_extract_all(whole, F.lit(PIECE), F.lit(0))
    cut = docs.withColumn("_paragraphs", F.split(whole, "\n")).withColumn("_pieces", F.transform(pieces, lambda p: F.xxhash64(p)))
    cut = cut.withColumn("_runs0", _runs(F.col("_pieces")))
    for seed in range(1, SEEDS):
        cut = cut.withColumn(f"_runs{seed}", F.transform("_runs0", _hashed_again(seed)))
    # Columns of their own, as three words of wide lanes are made from each.
    few = {f"_few{seed}_{by}": F.transform(f"_runs{seed}", _few_counts(by)) for seed in range(SEEDS) for by in range(7)}
    counted = cut.withColumns(few)
    exact = [
        _sum(F.col("_paragraphs"), lambda p, seed=seed: F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(MODULUS)), MODULUS)
        for seed in range(EXACT)
    ]
    lanes = [
        _sum(F.col(f"_few{seed}_{by % 7}"), lambda few, by=by: F.shiftright(few, by - by % 7).bitwiseAND(F.lit(FEW * UNIT)), LANES)
        for seed in range(SEEDS)
        for by in range(SHIFTS)
    ]
    size = F.size("_pieces").cast("long").bitwiseAND(F.lit(LANE))
    made = counted.withColumn(into, F.array(size, *exact, *lanes))
    return made.drop("_paragraphs", "_pieces", *(f"_runs{seed}" for seed in range(SEEDS)), *few)


def _keeps() -> Column:
    return F.array(*(F.lit(k).cast("long") for k in [LANE, *[MODULUS] * EXACT, *[LANES] * (WORDS - 1 - EXACT)]))


def inserted(vector: Column, paragraphs: Column) -> Column:
    """The vector of a document after adding the paragraphs that ``paragraphs`` is the vector of."""
    return F.zip_with(F.zip_with(vector, paragraphs, lambda a, b: a + b), _keeps(), lambda x, keep: x.bitwiseAND(keep))


def deleted(vector: Column, paragraphs: Column) -> Column:
    """The vector of a document after taking such paragraphs away."""
    # A borrowed bit above each lane keeps lanes apart.
    less = F.zip_with(paragraphs, _keeps(), lambda x, keep: keep - x)
    one = F.array(*(F.lit(u).cast("long") for u in [1, *[1] * EXACT, *[UNIT] * (WORDS - 1 - EXACT)]))
    added = F.zip_with(F.zip_with(vector, less, lambda a, b: a + b), _keeps(), lambda x, keep: x.bitwiseAND(keep))
    return F.zip_with(F.zip_with(added, one, lambda a, b: a + b), _keeps(), lambda x, keep: x.bitwiseAND(keep))


def as_text(vector: Column) -> Column:
    """The fingerprint as lowercase hex, 16 digits a word."""
    return F.concat_ws("", F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")))


def balances(vector: Column) -> Column:
    """Each counter as how many more pieces set its bit than not; near 0 for unrelated pieces."""
    wide = 1 << 20
    lanes = F.transform(
        F.slice(vector, 2 + EXACT, WORDS - 1 - EXACT),
        lambda word: F.array(*(F.shiftright(word, by).bitwiseAND(F.lit(LANE)) for by in (0, 21, 42))),
    )
    half = wide // 2
    return F.transform(F.flatten(lanes), lambda c: (F.pmod(2 * c - vector[0] + half, F.lit(wide)) - half).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two balance vectors, 0 to 1: about the share of pieces two texts have in common."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, z: total + z)
    norms = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    alike = F.when(norms > 0, dot(a, b) / norms).otherwise(F.when(dot(a, a) == dot(b, b), 1.0).otherwise(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), alike))
