"""Repairs of conversations against brute force.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

from retention.llm.conversation_repair import cheapest_edits, conversation_digests, plan_repairs, repaired_turns

RIGHT = re.compile("(s?(ua)+)?")


def _all_edits(codes: str, inserts: int):
    """Every (cost, initials, roles) with few insertions."""
    if inserts:
        for role in "ua":
            for cost, edits, roles in _all_edits(codes, inserts - 1):
                yield cost + 5, "I" + edits, role + roles
    if not codes:
        yield 0, "", ""
        return
    code, rest = codes[0], list(_all_edits(codes[1:], inserts))
    for cost, edits, roles in rest:
        yield cost + 2, "D" + edits, roles
        if code != "-":
            stay = cost + 5 * code.isupper()
            yield stay, "K" + edits, code.lower() + roles
            for role in "ua":
                yield stay + 1, "R" + edits, role + roles


@lru_cache(None)
def _best(codes: str) -> tuple[int, str]:
    return min((cost, edits) for cost, edits, roles in _all_edits(codes, 2) if RIGHT.fullmatch(roles))


def test_edits_are_cheapest_and_first():
    draw = random.Random(1)
    for length in range(6):
        for _ in range(80):
            codes = "".join(draw.choices("suaxSUAX-", [2, 6, 6, 1, 1, 3, 3, 1, 2], k=length))
            assert cheapest_edits(codes) == _best(codes), codes


def test_long_conversations():
    assert cheapest_edits("s" + "ua" * 5000) == (0, "K" * 10_001)
    cost, edits = cheapest_edits("ua" * 3000 + "-" + "ua" * 3000 + "u")
    assert (cost, edits) == (4, "K" * 6000 + "D" + "K" * 6000 + "D")


def _expected(turns: list[tuple]) -> tuple:
    """Everything that `plan_repairs` and the digest say about one conversation, turn by turn."""
    turns = sorted(((n, r or " " if r is None else r, " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0))
    codes, seen, faults = "", set(), defaultdict(int)
    for _, role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        codes += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, edits = cheapest_edits(codes)
    lines, left, due = [], iter(turns), "user"
    for edit in edits:
        role, text = (due, "") if edit == "I" else next(left)[1:]
        if edit == "D":
            continue
        lines.append((role if edit == "K" else due, text))
        due = "assistant" if lines[-1][0][0] == "u" else "user"
    known = {n for n, _, _ in turns if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    first = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest() if lines else None
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, digest


def test_tables(spark):
    draw = random.Random(2)
    talks = {}
    for conv in [*range(60), None]:
        numbers = sorted(draw.sample(range(-3, 12), draw.randint(1, 9)))
        talks[conv] = [
            (n, draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice(["Yes.", "No", "Why? ", " ", "", None, f"{n}!"]))
            for n in numbers
        ]
        talks[conv] += [talks[conv][0]] * draw.randint(0, 1)  # a repeated row
    talks[61] = [(None, "user", "Hi."), (5, "assistant", "a" * 200_000 + ".")]
    talks[62] = [(n, ("assistant", "user")[n % 2], f"{n}.") for n in range(1, 5001)]
    rows = [(c, *t, "x") for c, turns in talks.items() for t in turns]
    draw.shuffle(rows)
    # The extra column has a name that the operator uses itself.
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(7)
    plans = plan_repairs(turns)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired_turns(turns, plans)).collect()}
    found = {r["conv_id"]: (*list(r)[1:], digests.get(r["conv_id"])) for r in plans.collect()}
    assert found == {c: _expected(t) for c, t in talks.items()}
    empty = turns.limit(0)
    assert plan_repairs(empty).collect() == [] and repaired_turns(empty, plan_repairs(empty)).collect() == []


def test_turns_come_back_in_order(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "B."), (1, 0, "user", "A."), (1, 2, "user", "C.")], "conv_id int, turn int, role string, text string")
    back = repaired_turns(turns, plan_repairs(turns)).collect()
    assert [tuple(r) for r in back] == [(1, 1, "user", "A."), (1, 2, "assistant", "B.")]
