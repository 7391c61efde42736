"""Repairs against an alignment with every allowed sequence of roles."""

import hashlib
import random
import re
from functools import lru_cache

from trendlens.llm import conversation_repair as repair

SPACE = "[\x20\x09-\x0d]"


def plain_repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) of one conversation's (turn, role, text) rows."""
    turns = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in turns))
    numbers = [t for known, t, _, _ in turns if known]
    seen, faults = set(), []
    for _, _, role, text in turns:
        stripped = re.sub(f"{SPACE}+$", "", text)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    roles = [r for _, _, r, _ in turns]

    def align(target):
        @lru_cache(None)
        def best(i, j):
            ways = []
            if i == len(turns) and j == len(target):
                return 0, ""
            if i < len(turns):
                ways.append((2, "D", i + 1, j))
            if j < len(target) and target[j] != "s":
                ways.append((5, "I", i, j + 1))
            if i < len(turns) and j < len(target) and faults[i] in ("", "truncated"):
                late = 5 * (faults[i] == "truncated")
                if roles[i][0] == target[j]:
                    ways.append((late, "K", i + 1, j + 1))
                elif target[j] != "s":
                    ways.append((1 + late, "R", i + 1, j + 1))
            tails = [(cost + best(i, j)[0], edit + best(i, j)[1]) for cost, edit, i, j in ways if best(i, j)]
            return min(tails, default=None)

        return best(0, 0)

    targets = ["", *(s + "ua" * n for s in ("", "s") for n in range(1, len(turns) + 2))]
    cost, audit, target = min((*found, t) for t in targets if (found := align(t)))
    lines, i, j = [], 0, 0
    for edit in audit:
        if edit != "D":
            name = {"s": "system", "u": "user", "a": "assistant"}[target[j]]
            lines.append(f"{roles[i] if edit == 'K' else name}:{'' if edit == 'I' else turns[i][3]}")
            j += 1
        i += edit != "I"
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    wrong = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return gaps, *counts, wrong, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up_conversations():
    """Made-up chat turns with every fault, repeated rows, nulls, odd roles and one long conversation."""
    rng = random.Random(5)
    texts = ["Yes.", "No", "Why?", "", " \t", None, "Ünder the sea!", "Same.", "x" * 3000 + ".", "cut off", "é "]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", None, "tool", "User"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            row = (conv, None if rng.random() < 0.1 else turn + rng.choice([0, 0, 0, 4]), rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(1000, t, ("user", "assistant")[t % 2 if t % 11 else 0], f"Line {t % 40}" + ".?"[t % 2 : t % 2 + 1] * (t % 7 > 0)) for t in range(70)]
    return rows


def test_repairs_match_every_alignment(spark):
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    asked = spark.createDataFrame([(c,) for c in {r[0] for r in rows} | {5000}], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(table.repartition(5), asked).collect()}
    want = {c: plain_repair([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got.pop(5000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == want
    assert {"K", "R", "D"} == set("".join(v[6] for v in want.values()))


def test_tables_hold_insertions():
    """Deleting a turn is cheaper than inserting one, so only tables within a parse show insertions."""
    assert repair.TURNS["u", ""][repair.START, repair.ASSISTANT] == (5, "KI")
    assert repair.TURNS["a", "blank"][repair.SYSTEM, repair.ASSISTANT] == (12, "DII")


def test_spans_may_be_cut_anywhere():
    turns = [repair.TURNS[r, f] for r, f in zip("usaauu-a", ["", "", "truncated", "", "blank", "", "", "duplicate"])]
    whole = repair.span_table(turns)
    for cut in range(1, len(turns)):
        assert repair.combined(repair.span_table(turns[:cut]), repair.span_table(turns[cut:])) == whole


def test_empty_table_and_missing_conv_id(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair.repair_conversations(spark.createDataFrame([], schema)).count() == 0
    only = repair.repair_conversations(spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello.")], schema)).collect()
    assert [(r.conv_id, r.cost, r.audit) for r in only] == [(None, 0, "KK")]
