"""Conversation repair against every possible plan.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from envpulse.llm import conversations as c

FITS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _plans(turns):
    """All (price, edits, repaired turns), with up to two added turns, by brute force."""
    faults, seen = [], []
    for role, text in turns:
        kept = (text or "").strip(c.SPACE)
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated")
        seen.append((role, text))
    states = {("", "", ()): 0}  # (last role, edits, result): price
    adding = lambda states: {(r[0], e + "I", (*out, (r, ""))): p + 5 for (last, e, out), p in states.items()
                             for r in ("user", "assistant") if r[0] in FITS[last]}
    for (role, text), fault in zip(turns, faults):
        more = adding(states)
        states = states | more | adding(more)
        new = {}
        for (last, edits, out), price in states.items():
            new[last, edits + "D", out] = price + 2
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role and role[0] in FITS[last]:
                    new[role[0], edits + "K", (*out, (role, text))] = price + extra
                for r in ("user", "assistant"):
                    if r[0] in FITS[last]:
                        key = (r[0], edits + "R", (*out, (r, text)))
                        new[key] = min(new.get(key, 99), price + extra + 1)
        states = new
    states |= adding(states)
    return faults, sorted((price, edits, out) for (last, edits, out), price in states.items() if last in ("", "a") )


@pytest.mark.parametrize("seed", range(60))
def test_the_cheapest_plan_is_found(seed):
    rng = random.Random(seed)
    turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(["A.", "B!", "C?", "D", " ", "E.", "F."]))
             for _ in range(rng.randint(0, 5))]
    faults, plans = _plans(turns)
    codes = bytes(c.turn_code(role, fault) for (role, _), fault in zip(turns, faults))
    edits = c.plan_edits(codes)
    roles = c.repaired_roles(codes, edits)
    result = tuple((new or role, text) for (role, text), new, edit in zip(turns, roles, edits) if edit != "D")
    assert (edits, result) == plans[0][1:]


def test_halves_agree_with_one_pass():
    for codes in product([0, 1, 2, 3, 5, 12], repeat=5):
        codes = bytes(codes)
        whole = {"": (0, c.NOTHING)}  # every plan: cost and state
        for code in codes:
            whole = {plan + edit: (cost + price, after) for plan, (cost, state) in whole.items() for price, edit, after in c.MOVES[code][state]}
        assert c.plan_edits(codes) == min((cost, plan) for plan, (cost, state) in whole.items() if state in c.ENDS)[1]


SCHEMA = "conv_id bigint, turn bigint, role string, text string, Edit string, note string"


def _expected(rows):
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        by_conversation[conv_id].append((turn, role, text))
    found = {}
    for conv_id, turns in by_conversation.items():
        turns.sort(key=lambda t: tuple((x is not None, x) for x in t))
        faults, plans = _plans([t[1:] for t in turns])
        numbers = {t[0] for t in turns} - {None}
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(turns, turns[1:])]
        lines = "\n".join(f"{role}:{text}" for role, text in plans[0][2])
        found[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                          sum(p not in ("su", "ua", "au") for p in pairs), plans[0][0], plans[0][1], hashlib.sha256(lines.encode()).hexdigest())
    return found


def test_report_of_awkward_conversations(spark, monkeypatch):
    rows = [(1, 0, "system", "Be kind.", "x", "n"), (1, 1, "user", "Hello?", "x", "n"), (1, 3, "assistant", "Hi.", "x", None),
            (2, None, None, "No role.", "x", "n"), (2, 4, "user", None, "x", "n"), (2, 4, "user", "cut of", "x", "n"), (2, 5, "assistant", "Yes!", "x", "n"),
            (3, 1, "user", "Same.", "x", "n"), (3, 1, "user", "Same.", "x", "n"), (3, 2, "user", "Same.", "x", "n"), (3, 9, "", "É.", "x", "n"),
            (4, None, "user", " \n", "x", "n"), (None, 1, "user", "Whose?", "x", "n"), (None, 2, "user", "Ours.", "x", "n")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in c.repair_report(turns.repartition(3)).collect()} == _expected(rows)
    repaired = c.repair_conversations(turns)
    assert repaired.columns == ["conv_id", "turn", "role", "text", "note", "fault", "edit", "repaired_role"]
    assert repaired.count() == len(rows)
    nothing = spark.createDataFrame([], SCHEMA)
    assert c.repair_report(nothing).count() == c.repair_conversations(nothing).count() == 0


def test_a_long_conversation_spans_batches(spark):
    turns = spark.range(30_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    row = c.repair_report(turns).first()
    lines = "\n".join(f"{'assistant' if k % 2 else 'user'}:Turn {k}." for k in range(30_000))
    assert (row.cost, row.audit, row.repaired_sha256) == (0, "K" * 30_000, hashlib.sha256(lines.encode()).hexdigest())
