"""Removal of strings that earlier documents hold, against a brute-force search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from swapflow.llm import suffixes

SCHEMA = "doc_id bigint, text string, block string, start int"


def brute_force(rows: list[tuple[int | None, str | None]]) -> dict[tuple, tuple[list, bytes]]:
    first: dict[bytes, float] = {}
    order = lambda i: float("inf") if i is None else i
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(order(i), first.get(data[k:k + 50], float("inf")))
    found = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < order(i):
                gone[k:k + 50] = b"\1" * 50
        edges = [k for k in range(len(data) + 1) if (k > 0 and gone[k - 1]) != (k < len(data) and gone[k])]
        found[i, text] = [tuple(edges[k:k + 2]) for k in range(0, len(edges), 2)], bytes(c for c, g in zip(data, gone) if not g)
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Invented texts cut and joined from common passages, with loops, copies, blanks and a row without an id."""
    rng = random.Random(4)
    passage = lambda n: "".join(rng.choice("abcdé 日\n") for _ in range(n))
    shared = [passage(n) for n in (30, 49, 50, 51, 80, 200, 900)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(shared) if rng.random() < 0.6 else passage(rng.randint(0, 120))
            a = rng.randint(0, 20)
            parts.append(part[a:len(part) - rng.choice([0, 0, rng.randint(1, 30)])])
        texts.append("".join(parts))
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 3000, "ab" * 300, "ab" * 100 + "x" * 70, texts[0], texts[1]]
    order = rng.sample(range(1000), len(texts))
    return [*zip(order, texts), (None, texts[2]), (order[3], texts[3])]


@pytest.mark.parametrize("cells", [suffixes.Cells(), suffixes.Cells(digests=200, crowd=1, buckets=3)])
def test_removed_strings_match_brute_force(spark, rows, cells):
    got = suffixes.remove_repeated(spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA).repartition(5), cells=cells).collect()
    wanted = brute_force(rows)
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        spans, kept = wanted[row["doc_id"], texts[row["doc_id"]]]
        assert [tuple(s) for s in row["spans"]] == spans
        assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["n_bytes"] == len((texts[row["doc_id"]] or "").encode())


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for text in (b"banana", b"a" * 40, b"abracadabra" * 3, rng.integers(97, 100, 400, np.uint8).tobytes()):
        data = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_order(data, suffixes._words(data)).tolist()
        assert sorted(order) == list(range(len(text)))
        begun = [text[k:k + 50] for k in order]
        assert begun == sorted(begun)


def test_crowded_windows_are_compared_in_parts(monkeypatch):
    """One window of many documents, then fragments of two other anchors, read with little memory."""
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 500)
    long = b"0123456789" * 6
    rows = [(1, 100 + k, k, 0, b"w" * 50) for k in range(60)] + [(2, 5, 90, 0, long), (2, 7, 91, 3, b"?" + long[:55]), (3, 9, 92, 0, b"z" * 50)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("anchor", "doc", "block", "start", "fragment"), r)) for r in rows[k:k + 7]]) for k in range(0, len(rows), 7)]
    answers = {(r["block"], r["start"]): r["windows"] for batch in suffixes._compared(batches) for r in batch.to_pylist()}
    assert answers == {(k, 0): 1 for k in range(1, 60)} | {(91, 3): 0b1111110}


def test_empty_table(spark):
    assert suffixes.remove_repeated(spark.createDataFrame([], SCHEMA)).count() == 0
