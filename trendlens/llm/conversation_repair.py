"""Repair of conversation structure: the cheapest edits that make a conversation alternate, found by parsing spans of turns.

A repaired conversation is empty, or one optional system turn and then user and
assistant turns in pairs. The grammar has one symbol for each pair of places in
that pattern: symbol (p, q) stands for turns that lead from place p to place q,
and its rules split it at any place between, (p, q) -> (p, r) (r, q). A span's
table holds for each symbol the least (cost, audit) of all its derivations;
turns that may be inserted anywhere are closed over in the tables of single
turns. Spans are combined bottom-up by length. Since a derivation can be cut at
every turn, one split of a span gives the same minimum as trying them all, so a
conversation costs time in proportion to its length and its parts can be parsed
on different machines.

An audit is one letter an edit: Keep, Rerole, Delete or Insert. Audits of one
span with equal cost differ before either ends, so the ASCII-least audit of a
span is made of ASCII-least audits of its parts.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored

#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns that the pattern allows: role initial, place before and place after.
STEPS = [("s", START, SYSTEM), ("u", START, USER), ("u", SYSTEM, USER), ("u", ASSISTANT, USER), ("a", USER, ASSISTANT)]
#: Where a repaired conversation may end.
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

#: White space of the blank test.
SPACE = " \t\n\x0b\x0c\r"

Table = dict[tuple[int, int], tuple[int, str]]


def combined(left: Table, right: Table) -> Table:
    """The table of a span from those of its two halves."""
    out: Table = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                if (p, q) not in out or (cost + more, audit + rest) < out[p, q]:
                    out[p, q] = (cost + more, audit + rest)
    return out


def _insertions() -> Table:
    """The table of an empty span: turns inserted where there were none."""
    single: Table = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for role, p, q in STEPS if role in ROLES}
    return combined(single, single)


INSERTIONS = _insertions()


def turn_table(role: str, fault: str) -> Table:
    """The table of one turn by its role's initial and its fault, with insertions before and after it."""
    table: Table = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        penalty = CUT_OFF if fault == "truncated" else 0
        for initial, p, q in STEPS:
            if initial == role:
                table[p, q] = (penalty, "K")
            elif initial in ROLES:
                table[p, q] = (penalty + REROLE, "R")
    return combined(combined(INSERTIONS, table), INSERTIONS)


TURNS = {(role, fault): turn_table(role, fault) for role in "sua-" for fault in ("", "blank", "duplicate", "truncated")}


def span_table(turns: list[Table]) -> Table:
    """The table of a run of turns: neighbouring spans are joined into spans of twice the length until one is left."""
    while len(turns) > 1:
        pairs = [combined(a, b) for a, b in zip(turns[::2], turns[1::2])]
        turns = pairs + turns[2 * len(pairs) :]
    return turns[0]


def cheapest(table: Table) -> tuple[int, str]:
    return min(table[START, end] for end in ENDS if (START, end) in table)


def repaired_roles(audit: str) -> str:
    """The role initials that an audit leaves: they follow from how many turns stay."""
    n = len(audit) - audit.count("D")
    return "s" * (n % 2) + "ua" * (n // 2)


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id (as text), turn, role, text and ``at``, which rises with the order of the turns; nulls are one space.

    Turns are dealt by range, so a conversation of any length is spread over tasks.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *filled)
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    # The random number only deals out rows that are equal in everything else.
    ranged = rows.repartitionByRange(*order, F.rand(0)).sortWithinPartitions(*order)
    return stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered_turns")


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, at, turn, initial (of the role) and fault of every turn of :func:`in_order`.

    The first turn with some role and text is found by aggregation and joined
    back by its position, so no task gets all copies of a much repeated turn.
    """
    said = F.sha2(F.concat_ws(":", F.char_length("role").cast("string"), "role", "text"), 256)
    first = turns.groupBy("conv_id", said.alias("said")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    rest = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    facts = turns.select(
        "conv_id",
        "at",
        "turn",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        (rest == "").alias("blank"),
        (~F.right(rest, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return facts.join(first, "at", "left").select("conv_id", "at", "turn", "initial", F.coalesce(fault, F.lit("")).alias("fault"))


def counts(facts: DataFrame) -> DataFrame:
    """Missing turn numbers and faults of each conversation."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    return facts.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *faults)


#: A parsed run of neighbouring turns: role initials at its ends, illegal neighbours within, and its table cell by cell.
SPAN = "conv_id string, at long, opens string, closes string, illegal long, cells array<int>, costs array<long>, audits array<string>"


def illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def parsed_spans(facts: DataFrame) -> DataFrame:
    """A span for each run of a conversation's turns that lies in one batch of a task."""

    def parse(batches):
        for part in batches:
            out = []
            for conv_id, rows in part.groupby("conv_id", sort=False, dropna=False):
                roles = rows["initial"].tolist()
                table = span_table([TURNS[turn] for turn in zip(roles, rows["fault"])])
                wrong = sum(map(illegal, roles, roles[1:]))
                costs, audits = zip(*table.values())
                name = None if pd.isna(conv_id) else conv_id
                out.append((name, rows["at"].iloc[0], roles[0], roles[-1], wrong, [4 * p + q for p, q in table], costs, audits))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in SPAN.split(", ")])

    small = facts.select("conv_id", "at", "initial", "fault")
    return small.repartitionByRange("at").sortWithinPartitions("at").mapInPandas(parse, SPAN)


class _Repair:
    """One conversation as it streams by: first its spans, then its turns, each in order."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.table, self.closes, self.illegal = conv_id, None, "", 0
        self.edits = None
        self.digest, self.between = hashlib.sha256(), ""

    def add_span(self, row) -> None:
        table = {divmod(cell, 4): (cost, audit) for cell, cost, audit in zip(row.cells, row.costs, row.audits)}
        self.illegal += row.illegal + (self.table is not None and illegal(self.closes, row.opens))
        self.table, self.closes = table if self.table is None else combined(self.table, table), row.closes

    def _say(self, role: str, text: str) -> None:
        self.digest.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"

    def _start(self) -> None:
        if self.edits is None:
            self.cost, self.audit = cheapest(self.table)
            self.edits, self.roles = iter(self.audit), iter(repaired_roles(self.audit))

    def add_turn(self, role: str, text: str) -> None:
        self._start()
        while (edit := next(self.edits)) == "I":
            self._say(ROLES[next(self.roles)], "")
        if edit != "D":
            initial = next(self.roles)
            self._say(role if edit == "K" else ROLES[initial], text)

    def result(self) -> tuple:
        self._start()
        for _ in self.edits:  # turns inserted at the end
            self._say(ROLES[next(self.roles)], "")
        return self.conv_id, self.illegal, self.cost, self.audit, self.digest.hexdigest()


REPAIRED = "conv_id string, illegal long, cost long, audit string, repaired_sha256 string"


def repaired(turns: DataFrame, spans: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation and the hash of the repaired text.

    A hash has to read its text in order, so a conversation streams through one
    task here; the task holds one batch of turns and the audit, never the
    conversation.
    """

    def repair(batches):
        current = None
        for part in batches:
            done = []
            for row in part.itertuples(index=False):
                if current is None or current.conv_id != row.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = _Repair(row.conv_id)
                if row.cells is None:
                    current.add_turn(row.role, row.text)
                else:
                    current.add_span(row)
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([current.result()], columns=names)

    names = [field.split()[0] for field in REPAIRED.split(", ")]
    both = spans.unionByName(turns.select("conv_id", "at", "role", "text"), allowMissingColumns=True).fillna({"illegal": 0})
    order = ["conv_id", F.col("cells").isNull(), "at"]
    return both.repartition("conv_id").sortWithinPartitions(*order).mapInPandas(repair, REPAIRED)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and hash of the repaired text of each conversation.

    ``turns`` have conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, those without one first; equal numbers by role
    and text. A null role or text is one space. A role counts by its first
    letter; one that is none of s, u and a, the empty one included, has to be
    changed or deleted. Rows without a conv_id are one conversation.

    Returned are gaps (missing turn numbers), blank, duplicate and truncated
    turns (each turn's first fault counts), illegal neighbours, the cost, the
    audit and repaired_sha256, the hash of ``role:text`` lines. Each conv_id of
    ``conversations``, if given, gets a row; one without turns has zeros, an
    empty audit and the hash of the empty text. An empty table gives no rows.
    """
    ordered = in_order(turns)
    facts = stored(with_faults(ordered), "turn_faults")
    kind = turns.schema["conv_id"].dataType
    wanted = (turns if conversations is None else conversations).select(F.col("conv_id").cast("string").alias("wanted")).distinct()
    found = counts(facts).withColumnRenamed("conv_id", "counted")
    fixed = repaired(ordered, parsed_spans(facts)).join(found, F.col("conv_id").eqNullSafe(F.col("counted")))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return wanted.join(fixed, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").cast(kind).alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
