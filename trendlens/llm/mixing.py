"""Mixing sources to target weights: iterative proportional fitting, then sampling by calibrated probabilities."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored

#: Topics by the first pattern a text holds; "prose" if it holds none.
TOPICS = {"tables": r" \| ", "licences": r"(?i)licen[sc]e|copyright", "contacts": r"[\w.]@\w", "code": r"[{};]"}
#: Targets go by each value's share of tokens to this power: below 1 they favour the small.
TEMPER = {"source": 0.7, "lang": 0.7, "topic": 1.0}


def with_cells(docs: DataFrame, topics: dict[str, str] = TOPICS) -> DataFrame:
    """``docs`` with _source, _lang, _topic and _tokens (a quarter of the characters, 1 at least); nulls count as empty."""
    text = F.coalesce("text", F.lit(""))
    topic = F.lit(None).cast("string")
    for name, pattern in reversed(topics.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return (
        docs.withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
        .withColumn("_lang", F.coalesce(F.col("lang").cast("string"), F.lit("")))
        .withColumn("_topic", F.coalesce(topic, F.lit("prose")))
        .withColumn("_tokens", F.greatest(F.lit(1.0), F.char_length(text) / 4))
    )


def _totals(cells: DataFrame, names: Iterable[str], *columns: str) -> DataFrame:
    """The sums of ``columns`` for each source, language and topic: kind and value say for which."""
    places = F.array(*(F.struct(F.lit(name).alias("kind"), F.col(f"_{name}").alias("value")) for name in names))
    return cells.select(F.explode(places).alias("_at"), *columns).groupBy("_at.kind", "_at.value").agg(*(F.sum(c).alias(c) for c in columns))


def _by_kind(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(x) for name, value in values.items() for x in (name, float(value))))[F.col("kind")]


def _targets(cells: DataFrame, keep: float, temper: dict[str, float]) -> DataFrame:
    """kind, value and target of each source, language and topic.

    Targets of a kind add up to ``keep`` of all tokens. None is above the tokens
    there are: what a small value lacks is shared out among the others.
    """
    sums = stored(_totals(cells, temper, "tokens").withColumn("part", F.pow("tokens", _by_kind(temper))), "mix_totals")
    rates, used_up = dict.fromkeys(temper, 0.0), None
    while True:
        fair = F.col("part") * _by_kind(rates)
        full = fair >= F.col("tokens")
        found = sums.groupBy("kind").agg(
            F.sum("tokens").alias("all"),
            F.sum(F.when(full, F.col("tokens")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(~full, F.col("part")).otherwise(0.0)).alias("open"),
            F.count_if(full).alias("full"),
        ).collect()
        if used_up == (used_up := {r["kind"]: r["full"] for r in found}):
            return stored(sums.select("kind", "value", F.least("tokens", fair).alias("target")), "mix_targets")
        for r in found:
            if r["open"]:
                rates[r["kind"]] = max(rates[r["kind"]], (keep * r["all"] - r["taken"]) / r["open"])


def raked(cells: DataFrame, keep: float, temper: dict[str, float], near: float = 0.002) -> DataFrame:
    """``cells`` (_source, _lang, _topic, tokens) with ``weight``: tokens to keep, at most those there are.

    Weights are scaled to the target of each source, then language, then topic,
    over and over until every one of these totals is within ``near`` of its
    target, as a share of the target. Targets can contradict each other, as when
    a source has one language only; then sweeps end once they no longer move any total.
    """
    # A cell's scaled tokens may exceed its tokens: it is full then, and its surplus tells when it no longer is.
    current = stored(cells.withColumn("_scaled", F.col("tokens") * keep).withColumn("weight", F.least("tokens", "_scaled")), "mix_cells")
    targets = _targets(current, keep, temper)
    while True:
        fitted = current.withColumnRenamed("weight", "_before")
        for name in temper:
            full = F.when(F.col("_scaled") >= F.col("tokens"), F.col("tokens")).otherwise(0.0)
            sums = fitted.groupBy(f"_{name}").agg(F.sum(F.least("tokens", "_scaled")).alias("_sum"), F.sum(full).alias("_full"))
            wanted = targets.where(F.col("kind") == name).select(F.col("value").alias(f"_{name}"), "target")
            free = F.col("_sum") - F.col("_full")
            # Full cells can't grow, so the others have to make up the whole difference.
            factor = F.when(
                (F.col("_sum") < F.col("target")) & (free > F.col("_sum") * 1e-6), (F.col("target") - F.col("_full")) / free
            ).otherwise(F.col("target") / F.greatest("_sum", F.lit(1e-9)))
            factors = sums.join(wanted, f"_{name}").select(f"_{name}", factor.alias("_factor"))
            scaled = F.least(F.col("_scaled") * F.col("_factor"), F.col("tokens") * 1e6)
            fitted = fitted.join(factors, f"_{name}").withColumn("_scaled", scaled).drop("_factor")
        current = stored(fitted.withColumn("weight", F.least("tokens", "_scaled")), "mix_sweep")
        off, moved = (
            _totals(current, temper, "weight", "_before")
            .join(targets, ["kind", "value"])
            .agg(*(F.max(F.abs(F.col("weight") - F.col(c)) / F.greatest(c, F.lit(1e-9))) for c in ("target", "_before")))
            .first()
        )
        current = current.drop("_before")
        if (off or 0.0) <= near or moved <= near / 50:
            return current.drop("_scaled")


def mixed_documents(docs: DataFrame, keep: float = 0.7, temper: dict[str, float] = TEMPER, seed: int = 42) -> DataFrame:
    """``docs`` with _source, _lang, _topic, _tokens, _probability and _sampled.

    A document is drawn with the probability of its source, language and topic,
    by a hash of its id and text, so repeated rows share their fate and a rerun
    draws the same documents. ``keep`` is the share of tokens aimed at.
    """
    placed = with_cells(docs)
    keys = ["_source", "_lang", "_topic"]
    cells = placed.groupBy(*keys).agg(F.sum("_tokens").alias("tokens"))
    rates = raked(cells, keep, temper).select(*keys, (F.col("weight") / F.col("tokens")).alias("_probability"))
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    # The rates have a row per combination; Spark broadcasts them only while they are small.
    return placed.join(stored(rates, "mix_rates"), keys).withColumn("_sampled", drawn < F.col("_probability"))


def mix(docs: DataFrame, keep: float = 0.7, temper: dict[str, float] = TEMPER, seed: int = 42) -> DataFrame:
    """The sampled rows of ``docs`` with their own columns, whatever these are called."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("_row"))
    return mixed_documents(rows, keep, temper, seed).where("_sampled").select("_row.*")
