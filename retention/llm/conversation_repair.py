"""Faults of conversations, and the cheapest edits that put them right.

A repaired conversation may open with a system turn; then user and assistant take turns, and the assistant has the
last word.  An empty conversation is right too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
#: What edits cost; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
DUE = ("user", "user", "assistant", "user")
AFTER_DUE = (2, 2, 3, 2)
NEVER = float("inf")
#: Costs of ending in each state.
END = (0, 2 * INSERT, INSERT, 0)
ADJACENT = {"su", "ua", "au"}
#: Rows or letters that leave a task at once.
ROWS_AT_ONCE, LETTERS_AT_ONCE = 2000, 1 << 20


def _kept(code: str, state: int) -> int | None:
    """The state after a turn that stays with its role, if it may."""
    role = code.lower()
    if role == "s":
        return 1 if state == 0 else None
    return AFTER_DUE[state] if role == DUE[state][0] else None


def _before(code: str, later: tuple) -> tuple:
    """Least costs by state before a turn, from those after it."""
    costs = [cost + DELETE for cost in later]
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        for state in range(4):
            kept = _kept(code, state)
            stay = NEVER if kept is None else later[kept]
            costs[state] = min(costs[state], extra + min(stay, REROLE + later[AFTER_DUE[state]]))
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation; of several, the first in ASCII order.

    `codes` has a letter for each turn: the initial of its role (x for any role but system, user and assistant), in
    upper case if the turn is truncated, or - if it must go.  Costs are found from the end on and kept only at every
    sqrt(n)-th turn.  The walk from the start recomputes one block of them at a time and takes, of the edits that lie on a
    cheapest way, the one that sorts first.
    """
    width, costs, saved = isqrt(len(codes)) + 1, END, {len(codes): END}
    for at in range(len(codes) - 1, -1, -1):
        costs = _before(codes[at], costs)
        if at % width == 0:
            saved[at] = costs
    state, edits = 0, []
    for start in range(0, len(codes), width):
        stop = min(start + width, len(codes))
        block = [saved[stop]]
        for at in range(stop - 1, start - 1, -1):
            block.append(_before(codes[at], block[-1]))
        for code in codes[start:stop]:
            here, later = block.pop(), block[-1]
            while here[state] != later[state] + DELETE and here[state] == INSERT + here[AFTER_DUE[state]]:
                edits.append("I")
                state = AFTER_DUE[state]
            if here[state] == later[state] + DELETE:
                edits.append("D")
                continue
            kept, extra = _kept(code, state), TRUNCATED if code.isupper() else 0
            stays = kept is not None and here[state] == extra + later[kept]
            edits.append("K" if stays else "R")
            state = kept if stays else AFTER_DUE[state]
    return costs[0], "".join(edits) + "I" * (END[state] // INSERT)


@lru_cache(100_000)
def _remembered(codes: str) -> tuple[int, str]:
    return cheapest_edits(codes)


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].tolist() for name in batch.columns))


def _numbered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with the conversation as text (`key`) and a digest that puts turns of one number in order."""
    named = turns.select(
        F.col(conversation).cast("string").alias("key"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    return named.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _code() -> Column:
    """The letter of a turn for `cheapest_edits`, 0 for a blank one."""
    visible, initial = F.rtrim(F.col("text"), F.lit(WHITE)), F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        F.when(visible == "", "0")
        .when(F.right(visible, F.lit(1)).isin(".", "!", "?"), letter).otherwise(F.upper(letter))
    )


def plan_repairs(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults and cheapest edits, a row per conversation: (conversation, gaps, blank, duplicate, truncated, illegal, cost, audit).

    Turns are taken by number, nulls first.  The first fault of a turn counts: blank, duplicate (its role and text stand
    earlier in the conversation) or truncated (the last visible character is none of . ! ?).  `gaps` counts numbers missing
    between the first and last, `illegal` neighbours whose roles may not follow each other.  `audit` has the
    initials of the edits: Keep, Rerole, Delete, Insert.

    A null role or text counts as one space, so such a text is blank.  Turns that share a number follow each other in a
    fixed order.  Rows without a conversation form one of their own.  An empty table gives no rows, and other columns are
    not read.  Texts are not shuffled, and a task keeps one letter per turn of one conversation, as `audit` does.
    """
    rows = _numbered(turns, conversation, turn, role, text)
    # Copies are numbered by text, not within the conversation, so that long conversations spread over tasks.
    copy = F.row_number().over(Window.partitionBy("key", "digest").orderBy("turn"))
    compact = rows.select("key", "turn", "digest", F.substring("role", 1, 1).alias("initial"), _code().alias("code"))
    marked = compact.withColumn("code", F.when((F.col("code") != "0") & (copy > 1), "1").otherwise(F.col("code")))
    ordered = marked.repartition("key").sortWithinPartitions("key", "turn", "digest").select(
        "key", F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), "initial", "code"
    )

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, letters = [], 0
        for key, group in groupby(_rows(batches), itemgetter(0)):
            codes, first, last, numbers, illegal, before = bytearray(), 0, 0, 0, 0, ""
            for _, known, number, initial, code in group:
                if known and (numbers == 0 or number != last):
                    first, last, numbers = first if numbers else number, number, numbers + 1
                illegal += before != "" and before + initial not in ADJACENT
                before = initial or " "
                codes += code.encode()
            blank, copies = codes.count(b"0"), codes.count(b"1")
            plain = codes.translate(bytes.maketrans(b"01", b"--")).decode()
            cost, audit = (_remembered if len(plain) <= 64 else cheapest_edits)(plain)
            gaps = last - first + 1 - numbers if numbers else 0
            out.append((key, gaps, blank, copies, sum(map(plain.count, "SUAX")), illegal, cost, audit))
            letters += len(audit)
            if len(out) >= ROWS_AT_ONCE or letters >= LETTERS_AT_ONCE:
                yield pd.DataFrame(out, columns=names)
                out, letters = [], 0
        yield pd.DataFrame(out, columns=names)

    names = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    plans = ordered.mapInPandas(plan, "key string, " + "".join(f"{x} long, " for x in names[1:-1]) + "audit string")
    return plans.select(F.col("key").cast(turns.schema[conversation].dataType).alias(conversation), *names[1:])


def repaired_turns(
    turns: DataFrame, plans: DataFrame,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """The turns after the edits of `plan_repairs`: (conversation, position, role, text), positions from 1.

    The rows of a conversation lie together and in order in one partition.  Inserted turns have an empty text.  Each
    text is shuffled once and streamed, behind the edits of its conversation, so no conversation is held in memory.
    """
    rows = _numbered(turns, conversation, turn, role, text).withColumn("edits", F.lit(None).cast("string"))
    edits = plans.select(F.col(conversation).cast("string").alias("key"), F.col("audit").alias("edits"))
    both = rows.unionByName(edits, allowMissingColumns=True)
    ordered = both.repartition("key").sortWithinPartitions("key", F.col("edits").isNull(), "turn", "digest")

    def edited(group: Iterator[tuple]) -> Iterator[tuple]:
        key, _, _, letters = next(group)
        state, position, letters = 0, 0, iter(letters)
        for _, role, text, _ in group:
            while (edit := next(letters)) == "I":
                position += 1
                yield key, position, DUE[state], ""
                state = AFTER_DUE[state]
            if edit == "D":
                continue
            position += 1
            yield key, position, role if edit == "K" else DUE[state], text
            state = 1 if edit == "K" and role[0] == "s" else AFTER_DUE[state]
        for _ in letters:
            position += 1
            yield key, position, DUE[state], ""
            state = AFTER_DUE[state]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, letters = [], 0
        for _, group in groupby(_rows(batches), itemgetter(0)):
            for row in edited(group):
                out.append(row)
                letters += len(row[3])
                if len(out) >= ROWS_AT_ONCE or letters >= LETTERS_AT_ONCE:
                    yield pd.DataFrame(out, columns=["key", "position", "role", "text"])
                    out, letters = [], 0
        yield pd.DataFrame(out, columns=["key", "position", "role", "text"])

    repaired = ordered.select("key", "role", "text", "edits").mapInPandas(repair, "key string, position long, role string, text string")
    return repaired.select(
        F.col("key").cast(turns.schema[conversation].dataType).alias(conversation), "position", "role", "text"
    )


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation as lines `role:text`: (conversation, sha256).

    Takes the rows of `repaired_turns` as they lie, and hashes them one after the other.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for key, group in groupby(_rows(batches), itemgetter(0)):
            total = hashlib.sha256()
            for n, (_, role, text) in enumerate(group):
                total.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            out.append((key, total.hexdigest()))
            if len(out) >= ROWS_AT_ONCE:
                yield pd.DataFrame(out, columns=["key", "sha256"])
                out = []
        yield pd.DataFrame(out, columns=["key", "sha256"])

    rows = repaired.select(F.col(conversation).cast("string").alias("key"), "role", "text")
    digests = rows.mapInPandas(digest, "key string, sha256 string")
    return digests.select(F.col("key").cast(repaired.schema[conversation].dataType).alias(conversation), "sha256")
