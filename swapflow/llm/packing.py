"""Packing of tokenized documents into fixed windows by minimum bin slack.

Documents longer than a window fill whole windows first. What remains of each
document is shorter than a window, so all remainders are described by how many
there are of each length. Windows are planned on these counts alone: a subset-sum
dynamic program over bitsets finds the lengths that fill a window closest to its
capacity, and the same filling is used as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.llm.common import numbered, staged
from swapflow.llm.tokens import encoder

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def padding(length: int, window: int) -> int:
    """Padding of a sequence: up to the window, but none at a power of two."""
    return 0 if length & (length - 1) == 0 else window - length


def fill(counts: dict[int, int], room: int, taken: int, window: int) -> dict[int, int]:
    """Lengths, with how many of each, that go best with the ``taken`` tokens of a sequence.

    Bit ``s`` of a reached set says that some of the lengths add up to ``s``. Long
    lengths are tried first, and the search ends once the room can be filled.
    """
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, batch = min(counts[length], room // length), 1
        while left:
            batch = min(batch, left)
            steps.append((length, batch, reached))
            reached |= (reached << (length * batch)) & mask
            left, batch = left - batch, batch * 2
        if reached >> room & 1:
            break
    sums = [s for s in range(room + 1) if reached >> s & 1] if not reached >> room & 1 else [room]
    total, used = min(sums, key=lambda s: (padding(taken + s, window), -s)), {}
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + batch
            total -= length * batch
    return used


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for ``counts`` pieces of each length up to ``window``.

    Returns rows ``length, first, last, each, sequence, offset``: the pieces of
    ``length`` numbered from ``first`` to before ``last`` go, ``each`` at a time, into
    consecutive sequences from ``sequence`` on, beginning at ``offset``. Every
    filling uses up a length or all but a few of it, so the plan is bounded by
    the window, whatever the corpus.
    """
    left, done, sequence, rows = {x: n for x, n in counts.items() if n}, dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        rest = {x: n - (x == longest) for x, n in left.items() if n > (x == longest)}
        used = fill(rest, window - longest, longest, window)
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in used.items()), 0
        for length, each in sorted(used.items(), reverse=True):
            rows.append((length, done[length], done[length] + each * times, each, sequence, offset))
            done[length] += each * times
            left[length] -= each * times
            offset += length * each
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into windows and a remainder."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"])):
                ids += end
                total = len(ids) // 4
                rows += [(doc_id, k, min(window, total - k), zlib.crc32(ids[4 * k:4 * (k + window)]), total) for k in range(0, total, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048, rows_per_task: int = 50_000) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Every token, and the ``end_id`` after each document, lies in exactly one piece.
    A null text counts as empty and is packed as its end token alone; rows with
    null or repeated ids are packed like any other.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.
    """
    pieces = staged(cut_documents(docs, tokenizer, end_id, window).withColumn("row_id", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # a window's worth of rows at most
    plan = docs.sparkSession.createDataFrame(plan_windows(counts, window), "length bigint, first bigint, last bigint, each bigint, sequence bigint, begin bigint")
    rows = numbered(pieces, "length", max(1, max(counts.values(), default=1) // rows_per_task))
    here = F.col("slot") - F.col("first")
    return (rows.join(F.broadcast(plan), "length").where("slot >= first AND slot < last")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.floor(here / F.col("each"))).cast("bigint").alias("sequence_id"),
                    (F.col("begin") + here % F.col("each") * F.col("length")).cast("bigint").alias("offset")))
