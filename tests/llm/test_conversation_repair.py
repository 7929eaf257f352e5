"""Conversation repair against an exhaustive search, on invented chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from swapflow.llm import turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string, audit int"


def cheapest(rows: list[tuple[str, str, int]]) -> tuple[int, str, str]:
    """Cost, letters and text of the best repair, found by trying all edits in the order of cost and letters."""
    heap = [(0, "", 0, "", "")]
    while True:
        cost, letters, k, roles, text = heapq.heappop(heap)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, text

        def push(extra: int, letter: str, after: int, role: str = "", line: str | None = None) -> None:
            if re.fullmatch("s?(ua)*u?", roles + role):
                joined = text if line is None else f"{text}\n{line}" if roles else line
                heapq.heappush(heap, (cost + extra, letters + letter, after, roles + role, joined))

        for role in ("user", "assistant"):
            push(3, "I", k, role[0], f"{role}:")
        if k < len(rows):
            role, line, fault = rows[k]
            push(4, "D", k + 1)
            if fault in (turns.SOUND, turns.TRUNCATED):
                extra = 3 if fault == turns.TRUNCATED else 0
                if role[:1] in ("s", "u", "a"):
                    push(extra, "K", k + 1, role[0], f"{role}:{line}")
                for other in ("user", "assistant"):
                    push(3 + extra, "R", k + 1, other[0], f"{other}:{line}")


def faults(rows: list[tuple]) -> list[tuple[str, str, int]]:
    """Role, text and first fault of the turns of one conversation, in order."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, found = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        fault = turns.BLANK if not end else turns.DUPLICATE if (role, text) in seen else turns.TRUNCATED if end[-1] not in ".!?" else turns.SOUND
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(5)
    texts = ["Made up. ", "Why?", "Cut off", "", " \n", None, "é 日本!", "Yes.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "", None, "tool"]
    found = {i: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for i in range(150)}
    return found | {None: [(0, "user", "No id.")], 900: [(1, "user", "Same.")] * 5}


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(i, *turn, "f", 1) for i, found in conversations.items() for turn in found]
    got = {r["conv_id"]: r for r in turns.repair(spark.createDataFrame(rows, SCHEMA).repartition(4), transcripts=True).collect()}
    assert got.keys() == conversations.keys()
    for key, found in conversations.items():
        marked, row = faults(found), got[key]
        cost, letters, text = cheapest(marked)
        assert (row["cost"], row["audit"], row["repaired"]) == (cost, letters, text)
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [row["blank"], row["duplicate"], row["truncated"]] == [sum(f == k for *_, f in marked) for k in (1, 2, 3)]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        numbers = {t for t, *_ in found if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversation_is_repaired_piece_by_piece(spark):
    """Thousands of turns, of which every seventh is missing its answer."""
    line = lambda role: F.concat(F.lit("Made up "), F.col("id").cast("string"), F.lit(role))
    rows = spark.range(7001).where("id % 14 <> 1").select(F.lit(1).cast("bigint").alias("conv_id"), F.col("id").alias("turn"),
                                                            F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), line(".").alias("text"))
    found = turns.repair(rows).collect()[0]
    # An answer is inserted after a lonely question; deleting the question costs more.
    assert found["audit"].count("I") == 501 and found["cost"] == 3 * 501 and found["gaps"] == 500
    assert found["audit"].startswith("KIK")


def test_no_conversations(spark):
    assert turns.repair(spark.createDataFrame([], SCHEMA)).count() == 0
