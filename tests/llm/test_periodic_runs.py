"""Periodic runs against a brute-force search of all periods."""

from __future__ import annotations

import hashlib
import random

from swapflow.llm import periodic

SCHEMA = "doc_id bigint, text string, runs int, collapsed string"


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for k in range(len(words) - period + 1):
            equal = k + period < len(words) and words[k] == words[k + period]
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                length = k - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_text(rng: random.Random) -> str:
    words: list[str] = []
    while len(words) < 120:
        unit = [rng.choice(["ab", "b", "É", "日"][:rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))]
        words += (unit * rng.choice([1, 2, 3, 6, 12]))[:rng.randint(1, 90)]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "same " * 24, "same " * 23, "a b c " * 8, " a b c" * 7, *[looping_text(rng) for _ in range(300)]]
    rows = [(i, t, 1, "c") for i, t in enumerate(texts)] + [(None, "x " * 30, 1, "c"), (4, "same " * 24, 1, "c")]
    got = periodic.find_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows)
    wanted = dict((i, t) for i, t, *_ in rows)
    for row in got:
        words = (wanted[row["doc_id"]] or "").split()
        runs = brute_force(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert row["collapsed"] == collapsed
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()


def test_long_text_and_empty_table(spark):
    text = "start " + "a b c d e " * 60_000 + "end"
    row = periodic.find_runs(spark.createDataFrame([(1, text, 1, "c")], SCHEMA)).collect()[0]
    assert [tuple(r) for r in row["runs"]] == [(1, 300_000, 5)] and row["collapsed"] == "start a b c d e end"
    assert periodic.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
