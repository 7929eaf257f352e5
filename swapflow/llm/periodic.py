"""Stretches of text that repeat themselves, such as loops of a generator or copied rows of a table.

The words of each text are sorted by their suffixes. Neighbouring suffixes with common
beginnings form a tree of intervals, which is built bottom-up. Every interval keeps the
places of its suffixes, each with the class of the word before it. Two places of different
classes that meet in an interval are a maximal pair: their common words can be extended
neither to the left nor to the right. A pair whose words are at least twice as long as its
distance is exactly one run, so no run has to be extended or searched for in the text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.llm.common import full_text

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Both places of a run's pair are followed by this many equal words: 24 less a period under 8, or two periods.
LEAST_COMMON = LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS
SLICE_WORDS = 400_000

RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, ``size`` being a power of two."""
    total = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(29)
    step = 1
    while step < size:
        total = total[:-step] * np.uint64(0xD6E8FEB86659FD93) + (total[step:] ^ (total[step:] >> np.uint64(31)))
        step *= 2
    return total


def _repetitive(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts may hold the same 16 words twice. The words of different texts have different numbers."""
    found = np.zeros(len(bounds) - 1, bool)
    if len(words) < LEAST_COMMON:
        return found
    marks = _fingerprints(words, LEAST_COMMON)
    order = np.argsort(marks)
    again = order[1:][marks[order[1:]] == marks[order[:-1]]]
    found[np.searchsorted(bounds, again, "right") - 1] = True
    return found


def sorted_suffixes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of numbered words in order, and how many words each shares with the one before it.

    ``ends`` holds for each word where its text ends; no suffix goes beyond that.
    """
    n = len(words)
    places = np.arange(n)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1]
    step = 1
    while True:
        behind = np.zeros(n, np.int64)
        inside = places + step < ends
        behind[inside] = ranks[-1][places[inside] + step]
        if not behind.any():
            break
        values, rank = np.unique(ranks[-1] * (n + 1) + behind, return_inverse=True)
        ranks.append(rank.astype(np.int64) + 1)
        step *= 2
        if len(values) == n:
            break
    order = np.argsort(ranks[-1], kind="stable")
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        live = np.flatnonzero((left < ends[order[:-1]]) & (right < ends[order[1:]]))
        equal = live[ranks[k][left[live]] == ranks[k][right[live]]]
        # Equal ranks may stand for fewer words where both texts end.
        reach = np.minimum(1 << k, np.minimum(ends[order[:-1]][equal] - left[equal], ends[order[1:]][equal] - right[equal]))
        common[equal + 1] += reach
        left[equal] += reach
        right[equal] += reach
    return order, common


def runs_of(words: np.ndarray, bounds: np.ndarray) -> list[Run]:
    """All runs of the texts whose numbered words lie between ``bounds``, with starts counted over all words."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    order, common = sorted_suffixes(words, ends)
    deep = common >= LEAST_COMMON
    kept = np.flatnonzero(deep | np.append(deep[1:], False))
    before = np.append(-1, words[:-1])
    before[bounds[:-1][bounds[:-1] < len(words)]] = -1
    before = before.tolist()
    found: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, shared: int) -> None:
        period = b - a
        if before[a] != before[b] or before[a] == -1:
            length = shared + period
            if length >= LEAST_WORDS and length >= LEAST_PERIODS * period and period < found.get((a, length), period + 1):
                found[a, length] = period

    def merged(ours: list[int], theirs: list[int], shared: int) -> list[int]:
        # A run's smallest period lies between neighbouring places, since a place in between would give a smaller one.
        if len(ours) < len(theirs):
            ours, theirs = theirs, ours
        for place in theirs:
            k = bisect_left(ours, place)
            if k:
                pair(ours[k - 1], place, shared)
            if k < len(ours):
                pair(place, ours[k], shared)
            ours.insert(k, place)
        return ours

    stack: list[tuple[int, list[int]]] = []
    current: list[int] = []
    for place, shared in zip(order[kept].tolist(), common[kept].tolist()):
        while stack and stack[-1][0] > shared:
            depth, places = stack.pop()
            current = merged(places, current, depth)
        if shared < LEAST_COMMON:
            stack.clear()
        elif stack and stack[-1][0] == shared:
            stack[-1] = shared, merged(stack[-1][1], current, shared)
        else:
            stack.append((shared, current))
        current = [place]
    while stack:
        depth, places = stack.pop()
        current = merged(places, current, depth)
    return sorted(Run(start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, each run being cut to its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept).tolist()])


def _slice(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each of these texts."""
    numbers, sizes = [], []
    for words in texts:
        known = dict.fromkeys(words)
        known = dict(zip(known, range(len(numbers), len(numbers) + len(known))))
        numbers.extend(map(known.__getitem__, words))
        sizes.append(len(words))
    numbers, bounds = np.array(numbers, np.int64), np.concatenate(([0], np.cumsum(sizes)))
    runs: list[list[Run]] = [[] for _ in texts]
    texts_found = np.flatnonzero(_repetitive(numbers, bounds))
    if len(texts_found):
        parts = [numbers[bounds[k]:bounds[k + 1]] for k in texts_found]
        own = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        for run in runs_of(np.concatenate(parts), own):
            k = int(np.searchsorted(own, run.start, "right")) - 1
            runs[texts_found[k]].append(run._replace(start=run.start - int(own[k])))
    return runs


def _searched(batches: Iterable[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def answer(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _slice(texts)
        clean = [_collapsed(words, found) for words, found in zip(texts, runs)]
        columns = [ids, pa.array([[r._asdict() for r in found] for found in runs], run_type),
                   pa.array([hashlib.sha256(c).hexdigest() for c in clean])]
        names = ["doc_id", "runs", "collapsed_sha256"]
        if with_text:
            columns.append(pa.array(clean).cast(pa.string()))
            names.append("collapsed")
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        held, first, n = [], 0, 0
        for k, text in enumerate(batch.column(1)):
            held.append(text.as_buffer().to_pybytes().split())
            n += len(held[-1])
            if n >= SLICE_WORDS:
                yield answer(batch.column(0)[first:k + 1], held)
                held, first, n = [], k + 1, 0
        if held:
            yield answer(batch.column(0)[first:], held)


def find_runs(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """The periodic runs of every text in ``docs``, and the text without its repetitions.

    Words lie between ASCII white space. A run is a stretch of 24 words or more in which
    words one period apart are equal, with at least three periods, its smallest period
    counting, and which no neighbouring word extends. A null or blank text has no words
    and no runs. Rows that repeat an id are searched one by one; null ids stay.

    Returns ``doc_id, runs, collapsed_sha256, collapsed``, one row per input row. Runs are
    sorted by start, then period, and count words from 0. ``collapsed`` holds the words but
    for those that any run contains after its first period, joined by single spaces; leave
    it out by ``with_text``. A text is searched in memory, which takes about 200 bytes a word.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {kind}, runs array<{RUN}>, collapsed_sha256 string" + (", collapsed string" if with_text else "")
    return docs.select("doc_id", full_text().cast("binary").alias("text")).mapInArrow(lambda batches: _searched(batches, with_text), out)
