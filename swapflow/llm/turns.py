"""Repair of conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Every turn can be kept, given another role or
deleted, and empty turns can be inserted. The possible edits form a graph without
cycles, and the best repair is its lightest path. A weight is one integer: its high
digits are the cost, and each turn has its own low digits for the letters of its
edits, padded with zeros at the end. So the smallest integer is the cheapest repair,
and among equally cheap ones that whose letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Octal digits of the letters, in the order of the alphabet.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = str.maketrans("1234", "DIKR")
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = {"u": "user", "a": "assistant"}
# The initial of the last role so far, after which each initial may follow; "" is the beginning.
AFTER = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
INSERTED = {"": "u", "s": "u", "a": "u", "u": "a"}

# Digits of one turn: an insertion before it, or none, and its own edit.
TURN_BITS = 6
# After so many turns the letters are set aside, and the paths keep only their order.
PIECE = 64
RANK_AT = TURN_BITS * PIECE
COST_AT = RANK_AT + 3

REPAIRS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
           "repaired_sha256 string, repaired string")


class Edge(NamedTuple):
    """A way from one last role to another by the edits around one turn."""

    source: str
    target: str
    cost: int
    digits: int
    inserted: str | None
    role: str | None  # None: the turn is deleted; "": it keeps its own role


class Path(NamedTuple):
    weight: int
    letters: tuple | None  # what was set aside: (earlier letters, digits of a piece)
    digest: hashlib._hashlib.HASH
    text: tuple | None  # with transcripts: (earlier text, a turn)


def _edge(source: str, inserted: bool, edit: int, target: str, extra: int, role: str | None) -> Edge:
    letters = INSERT * 8 + edit if inserted else edit * 8
    return Edge(source, target, COSTS[edit] + extra + COSTS[INSERT] * inserted, letters, ROLES[INSERTED[source]] if inserted else None, role)


@lru_cache(maxsize=None)
def edges(initial: str, fault: int) -> tuple[Edge, ...]:
    """The lightest edge between each two last roles, for a turn whose role has this initial.

    One insertion before a turn is enough: two in a row could be left out, which costs less.
    """
    found = []
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for source, next_role in INSERTED.items():
        for inserted, last in ((False, source), (True, next_role)):
            found.append(_edge(source, inserted, DELETE, last, 0, None))
            if fault in (BLANK, DUPLICATE):
                continue
            if last in AFTER.get(initial, ()):
                found.append(_edge(source, inserted, KEEP, initial, extra, ""))
            found += [_edge(source, inserted, REROLE, role, extra, ROLES[role]) for role in ROLES if last in AFTER[role]]
    best: dict[tuple[str, str], Edge] = {}
    for edge in sorted(found, key=lambda e: (e.cost, e.digits)):
        best.setdefault((edge.source, edge.target), edge)
    return tuple(best.values())


class Conversation:
    """The lightest paths through the turns seen so far, one for each last role."""

    def __init__(self, transcripts: bool):
        self.transcripts = transcripts
        self.paths = {"": Path(0, None, hashlib.sha256(), None)}
        self.n = 0
        self.counts = [0, 0, 0, 0]
        self.illegal = self.distinct = 0
        self.first = self.turn = self.initial = None

    def _observe(self, turn: int | None, initial: str, fault: int) -> None:
        self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.distinct += 1

    def _extended(self, path: Path, weight: int, source: str, turns: list[str]) -> Path:
        if not turns:
            return path._replace(weight=weight)
        text = ("\n" if source else "") + "\n".join(turns)
        digest = path.digest.copy()
        digest.update(text.encode())
        return Path(weight, path.letters, digest, (path.text, text) if self.transcripts else None)

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self._observe(turn, role[:1], fault)
        shift = RANK_AT - TURN_BITS * (self.n % PIECE + 1)
        best: dict[str, tuple[int, Edge]] = {}
        for edge in edges(role[:1], fault):
            if edge.source in self.paths:
                weight = self.paths[edge.source].weight + (edge.cost << COST_AT) + (edge.digits << shift)
                if edge.target not in best or weight < best[edge.target][0]:
                    best[edge.target] = weight, edge
        paths = {}
        for target, (weight, edge) in best.items():
            turns = [f"{edge.inserted}:"] if edge.inserted else []
            if edge.role is not None:
                turns.append(f"{edge.role or role}:{text}")
            paths[target] = self._extended(self.paths[edge.source], weight, edge.source, turns)
        self.paths = paths
        self.n += 1
        if self.n % PIECE == 0:
            self._set_letters_aside()

    def _set_letters_aside(self) -> None:
        order = sorted({p.weight % (1 << COST_AT) for p in self.paths.values()})
        for last, path in self.paths.items():
            low = path.weight % (1 << COST_AT)
            weight = (path.weight >> COST_AT << COST_AT) + (order.index(low) << RANK_AT)
            self.paths[last] = path._replace(weight=weight, letters=(path.letters, low % (1 << RANK_AT)))

    def repaired(self) -> tuple:
        ends = [self.paths[last] for last in ("", "a") if last in self.paths]
        if "u" in self.paths:
            path = self.paths["u"]
            digits = INSERT * 8 << RANK_AT - TURN_BITS * (self.n % PIECE + 1)
            ends.append(self._extended(path, path.weight + (COSTS[INSERT] << COST_AT) + digits, "u", ["assistant:"]))
        best = min(ends, key=lambda p: p.weight)
        pieces, link = [best.weight % (1 << RANK_AT)], best.letters
        while link:
            link, digits = link
            pieces.append(digits)
        audit = "".join(f"{d:0{2 * PIECE}o}" for d in reversed(pieces)).replace("0", "").translate(LETTERS)
        texts, link = [], best.text
        while link:
            link, text = link
            texts.append(text)
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return (gaps, *self.counts[1:], self.illegal, best.weight >> COST_AT, audit, best.digest.hexdigest(),
                "".join(reversed(texts)) if self.transcripts else None)


def _repaired(batches: Iterable[pa.RecordBatch], schema: pa.Schema, transcripts: bool) -> Iterator[pa.RecordBatch]:
    key, current, rows = None, None, []
    for batch in batches:
        for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or conv_id != key:
                if current is not None:
                    rows.append((key, *current.repaired()))
                key, current = conv_id, Conversation(transcripts)
            current.add(*turn)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((key, *current.repaired()), schema)], schema=schema)


def repair(turns: DataFrame, transcripts: bool = False) -> DataFrame:
    """The cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken in the order of ``turn``, null first; ties are ordered by role and
    text. A null role or text counts as one space, and rows without ``conv_id`` form
    one conversation. Each turn's first fault counts: blank, duplicate (role and text
    stood in an earlier turn) or truncated (no final ``.``, ``!`` or ``?``). Blank and
    duplicate turns are always deleted. Other columns play no part, and an empty table
    has no conversations.

    Returns one row a conversation: how many turn numbers are missing (``gaps``), how
    many turns have each fault, how many neighbours have roles that can't follow each
    other (``illegal``), the repair's ``cost``, its edits by their initials (``audit``)
    and the digest of its turns, each as ``role:text`` on a line of its own. With
    ``transcripts`` that text itself is in ``repaired``; one conversation must then
    fit in memory. Otherwise a conversation of any length is read as a stream.
    """
    kind = turns.schema["conv_id"].dataType
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text")).repartition("conv_id")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(earlier, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", *order)
    out = f"conv_id {kind.simpleString()}, {REPAIRS}"
    arrow = pa.schema([("conv_id", pa.string() if kind.simpleString() == "string" else pa.int64()), *[
        (c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPAIRS.split(", ")]])
    found = rows.mapInArrow(lambda batches: _repaired(batches, arrow, transcripts), out)
    return found if transcripts else found.drop("repaired")
