"""Near-duplicate passages inside documents, by compact windows.

A text falls into compact windows: stretches in which one short phrase has the
smallest hash value, so that every part that holds this phrase has it as its
min-hash. They are the nodes of the Cartesian tree over the hash values. Two alike
passages always hold an equal run of some length, and its smallest phrase is a window
of both texts. So windows of equal min-hash are joined where their ranges, laid over
each other at that phrase, leave room for such a run. The texts of these pairs are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapflow.llm.common import staged
from swapflow.llm.shingles import mixed, shingled, text_bytes, word_hasher

SHINGLE = 5
PHRASE = 8
SEED = 16
NEAR = 64
PLACE_BITS = 24


def smallest_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each value and the ``size - 1`` after it, as far as there are any."""
    step = 1
    while step < size:
        shift = min(step, size - step)
        values = np.concatenate((np.minimum(values[:-shift], values[shift:]), values[-shift:]))
        step += shift
    return values


def compact_windows(values: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of ``least`` values or more in the Cartesian tree over ``values``.

    ``starts`` are the places, in order, from which ``least`` values of one text
    follow. Returns the place of each node's smallest value, and how far the node
    reaches before and after it, up to ``least - 1``. Neighbouring nodes of one
    repeated value count as one that reaches as far as any.
    """
    places, mask = np.arange(len(values), dtype=np.uint64), np.uint64((1 << PLACE_BITS) - 1)
    smallest = smallest_ahead((values & ~mask) | (places & mask), least)[starts]
    # A node is a run of neighbouring starts with one smallest value.
    new = np.ones(len(starts), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    low = starts[first] + ((smallest[first] - starts[first].astype(np.uint64)) & mask).astype(np.int64)
    before, after = low - starts[first], starts[last] + least - 1 - low
    again = np.zeros(len(low), bool)
    again[1:] = (values[low[1:]] == values[low[:-1]]) & (starts[first[1:]] == starts[last[:-1]] + 1)
    repeated = again | np.append(again[1:], False)
    before[repeated] = after[repeated] = least - 1
    return low[~again], before[~again], after[~again]


def least_run(least: int, similarity: float) -> int:
    """The equal run, in shingles, that any two alike passages of ``least`` shingles or more have in common.

    Where equal runs end, each text has at least ``SHINGLE - 1`` shingles that the other
    lacks. So ``common`` shingles allow only so many breaks before the passages are too unlike.
    """
    runs = []
    for common in range(math.ceil(least * similarity), 8 * least):
        breaks = 0
        while True:
            size = common + (breaks + 1) * (SHINGLE - 1)
            if similarity * (max(least, size) + max(least * similarity, size)) > common * (1 + similarity):
                break
            breaks += 1
        runs.append(-(-common // (breaks + 1)))
    return min(runs)


def windows(docs: DataFrame, least_words: int, run: int) -> DataFrame:
    """``key, doc_id, n, at, before, after``: the compact windows of each text of ``least_words`` words or more.

    The key is the window's min-hash over phrases of ``PHRASE`` neighbouring shingles. Two
    texts with an equal run of ``run`` shingles share a key inside it. ``n`` is the number
    of words of the text, ``at`` the place of the phrase in it.
    """
    least = run - PHRASE + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch in batches:
            row = 0
            for data, bounds in text_bytes(batch["text"]):
                words, begins = hasher.hash(data, bounds)
                values, sizes = joined(shingled(words, SHINGLE), PHRASE), np.diff(begins)
                text = np.repeat(np.arange(len(sizes)), sizes)
                starts = np.flatnonzero((np.arange(len(words)) + run + SHINGLE - 1 <= begins[1:][text]) & (sizes[text] >= least_words))
                if len(starts):
                    at, before, after = compact_windows(values, starts, least)
                    owner = text[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[at].view(np.int64)), batch["doc_id"].take(pa.array(row + owner)), pa.array(sizes[owner].astype(np.int32)),
                         pa.array((at - begins[owner]).astype(np.int32)), pa.array(before.astype(np.int16)), pa.array(after.astype(np.int16))],
                        ["key", "doc_id", "n", "at", "before", "after"])
                row += len(sizes)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"key bigint, doc_id {kind}, n int, at int, before smallint, after smallint")


def equal_run(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two sequences have in common from their beginning on."""
    size, done, step = min(len(one), len(other)), 0, 64
    while done < size:
        differ = one[done:min(size, done + step)] != other[done:min(size, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 4 * step
    return size


def equal_around(one: np.ndarray, at: int, other: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many values around ``at`` equal those around each of ``places`` without a gap, up to ``NEAR`` on each side."""
    steps = np.arange(NEAR)
    found = np.zeros(len(places), np.int64)
    for mine, theirs in ((at + steps, places[:, None] + steps), (at - 1 - steps, places[:, None] - 1 - steps)):
        inside = (mine >= 0) & (mine < len(one)) & (theirs >= 0) & (theirs < len(other))
        same = inside & (other[np.clip(theirs, 0, len(other) - 1)] == one[np.clip(mine, 0, len(one) - 1)])
        found += np.where(same.all(axis=1), NEAR, same.argmin(axis=1))
    return found


def runs_ahead(one: np.ndarray, other: np.ndarray, gap: int) -> list[tuple[int, int, int]]:
    """Equal runs from the beginning of both sequences on, as place in both and length, with gaps of less than ``gap`` between them."""
    found, a, b = [], 0, 0
    while True:
        n = equal_run(one[a:], other[b:])
        if n:
            found.append((a, b, n))
        a, b = a + n, b + n
        x, y = np.nonzero(one[a:a + gap, None] == other[None, b:b + gap])
        if not len(x):
            return found
        near = int(np.maximum(x, y).argmin())
        a, b = a + int(x[near]), b + int(y[near])


def runs_around(one: np.ndarray, at: int, other: np.ndarray, to: int, gap: int) -> list[tuple[int, int, int]]:
    """Equal runs in both directions from ``at`` in one sequence and ``to`` in the other, over small gaps."""
    behind = [(at - a - n, to - b - n, n) for a, b, n in runs_ahead(one[:at][::-1], other[:to][::-1], gap)]
    return behind[::-1] + [(at + a, to + b, n) for a, b, n in runs_ahead(one[at:], other[to:], gap)]


def widened(start: int, end: int, size: int, least: int) -> tuple[int, int]:
    """The stretch with as many neighbours as it takes to be ``least`` long, as far as the text goes."""
    end = min(size, max(end, start + least))
    return min(start, max(0, end - least)), end


def places_in(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Where each value of ``one`` stands in ``other``, -1 for nowhere; empty if either repeats a value."""
    order, mine = np.argsort(other), np.sort(one)
    ranked = other[order]
    if (mine[1:] == mine[:-1]).any() or (ranked[1:] == ranked[:-1]).any():
        return order[:0]
    at = np.minimum(np.searchsorted(ranked, one), len(ranked) - 1)
    return np.where(ranked[at] == one, order[at], -1)


def alike_parts(one: np.ndarray, other: np.ndarray, runs: list[tuple[int, int, int]], least: int, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """The passage that ``runs`` span, or its parts: where the whole isn't alike enough, it is parted at its widest gap.

    A passage may begin or end with words that differ, so one that is short by a few words takes in its neighbours.
    """
    open_, place = [runs] if runs else [], None
    while open_:
        runs = open_.pop()
        if sum(n for _, _, n in runs) < least * similarity:
            continue
        (a, c, _), (b, d, n) = runs[0], runs[-1]
        b, d = b + n, d + n
        alike, short = 1.0, b - a < least
        if short:
            (a, b), (c, d) = widened(a, b, len(one), least), widened(c, d, len(other), least)
        if short or len(runs) > 1:
            place = places_in(one, other) if place is None else place
            if len(place):
                held = place[a:b]
                common, x, y = np.count_nonzero((held >= c) & (held < d)), b - a, d - c
            else:
                mine, theirs = set(one[a:b].tolist()), set(other[c:d].tolist())
                common, x, y = len(mine & theirs), len(mine), len(theirs)
            alike = common / (x + y - common)
        if alike >= similarity and b - a >= least:
            yield a, b, c, d, alike
        elif len(runs) > 1:
            gaps = [max(q[0] - p[0], q[1] - p[1]) - p[2] for p, q in zip(runs, runs[1:])]
            cut = gaps.index(max(gaps)) + 1
            open_ += [runs[:cut], runs[cut:]]


def widest_gap(least: int, similarity: float) -> int:
    """How far apart two stretches that are too short by themselves can be in one passage."""
    return math.ceil(2 * least * (1 - similarity) / similarity)


def alike_at(one: np.ndarray, at: int, other: np.ndarray, to: int, least: int, similarity: float) -> bool:
    """Whether both sequences share a passage that goes through ``at`` in one and ``to`` in the other."""
    return any(alike_parts(one, other, runs_around(one, at, other, to, widest_gap(least, similarity)), least, similarity))


def joined(shingles: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring shingles, a power of two."""
    step = 1
    while step < size and len(shingles) > step:
        shingles = mixed(shingles[:-step] * np.uint64(3) + shingles[step:])
        step *= 2
    return shingles if step == size else shingles[:0]


def shared_parts(one: np.ndarray, other: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages that two sequences of shingles share: start and end in both, and their Jaccard similarity.

    Only stretches of ``one`` with enough shingles in common with ``other`` are looked
    at. One changed word costs each text four shingles or more, so a passage of 46
    shingles that is alike by 0.8 holds an equal run of 20. From runs of ``SEED`` the
    passage is followed in both directions, over gaps that two stretches too short by
    themselves can have between them. Of the places where a run
    stands in ``other``, those with the longest equal surroundings come first, so a
    phrase that also stands elsewhere doesn't break a passage.
    """
    if len(one) < least or len(other) < least * similarity:
        return []
    ranked = np.sort(other)
    common = ranked[np.minimum(np.searchsorted(ranked, one), len(ranked) - 1)] == one
    counts = np.concatenate(([0], np.cumsum(common)))
    dense = np.flatnonzero(counts[least:] - counts[:-least] >= least * similarity - SHINGLE)
    if not len(dense):
        return []
    mine, theirs = joined(one, SEED), joined(other, SEED)
    gap = widest_gap(least, similarity)
    order = np.argsort(theirs, kind="stable")
    theirs = theirs[order]
    # Seeds that begin in a dense stretch: its starts are at most ``least - 1`` before them.
    at = np.arange(len(mine))
    near = dense[np.maximum(np.searchsorted(dense, at, "right") - 1, 0)]
    at = at[(near <= at) & (at < near + least)]
    first, last = (np.searchsorted(theirs, mine[at], side) for side in ("left", "right"))
    hit = first < last
    found, followed, done = set(), {}, 0  # by the distance of both places: how far runs were followed
    for at, low, high in zip(at[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
        if at < done:
            continue
        places = order[low:high]
        if len(places) > 1:
            places = places[np.argsort(-equal_around(one, at, other, places), kind="stable")]
        for k, to in enumerate(places.tolist()):
            if followed.get(to - at, 0) > at:
                continue
            runs = runs_around(one, at, other, to, gap)
            if not k:
                done = max(a + n for a, _, n in runs if a <= at) - SEED + 1
            for a, c, n in runs:
                followed[c - a] = max(followed.get(c - a, 0), a + n)
            parts = list(alike_parts(one, other, runs, least, similarity))
            found.update(parts)
            held = [b for a, b, *_ in parts if a <= at < b]
            if held:
                done = max(done, max(held) - SEED + 1)
                break
    return sorted(found)


def surroundings(docs: DataFrame, members: DataFrame, reach: int) -> DataFrame:
    """``key, doc_id, n, class, before, near`` for ``members``: ``before`` shingles ahead of ``at`` and those from there on, up to ``reach`` on each side, 32 bits of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = word_hasher()
        for batch in batches:
            row = 0
            for data, bounds in text_bytes(batch["text"]):
                words, begins = hasher.hash(data, bounds)
                for a, b in zip(begins, begins[1:]):
                    shingles, places = shingled(words[a:b], SHINGLE).astype(np.uint32), batch["places"][row].as_py()
                    near = [shingles[max(0, p["at"] - reach):p["at"] + reach + 1].tobytes() for p in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([p["key"] for p in places], pa.int64()), pa.array([batch["doc_id"][row].as_py()] * len(places), batch["doc_id"].type),
                         pa.array([b - a] * len(places), pa.int32()), pa.array([p["class"] for p in places], batch["doc_id"].type),
                         pa.array([min(p["at"], reach) for p in places], pa.int32()), pa.array(near, pa.binary())], ["key", "doc_id", "n", "class", "before", "near"])
                    row += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = members.groupBy("doc_id").agg(F.collect_list(F.struct("key", "at", "class")).alias("places"))
    return docs.select("doc_id", "text").join(places, "doc_id").mapInArrow(read, f"key bigint, doc_id {kind}, n int, class {kind}, before int, near binary")


def numbered_shingles(near: list[np.ndarray]) -> np.ndarray:
    """A row of shingle numbers from 1 for each of ``near``, filled up with 0."""
    sizes = np.array([len(x) for x in near])
    found = np.zeros((len(near), sizes.max()), np.int32)
    found[np.arange(sizes.max()) < sizes[:, None]] = np.unique(np.concatenate(near), return_inverse=True)[1] + 1
    return found


def close_by(near: list[np.ndarray], before: list[int], run: int) -> np.ndarray:
    """The ``run`` shingles on each side of the middle of each row; places beyond a text equal none of another row."""
    found = np.repeat(np.arange(len(near), dtype=np.uint64)[:, None] + np.uint64(1 << 32), 2 * run, axis=1)
    for k, (shingles, at) in enumerate(zip(near, before)):
        part = shingles[max(0, at - run):at + run]
        skipped = max(0, run - at)
        found[k, skipped:skipped + len(part)] = part
    return found


def equal_beside(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Length of the equal run across the middle of a row of :func:`close_by` and each of ``others``."""
    differ, half = others != one, len(one) // 2
    reach = lambda side: np.where(side.any(axis=1), side.argmax(axis=1), half)
    return reach(differ[:, half:]) + reach(differ[:, :half][:, ::-1])


def densest(marks: np.ndarray, size: int) -> np.ndarray:
    """The most marks that any ``size`` neighbours in each row have."""
    counts = np.cumsum(marks, axis=1, dtype=np.int32)
    counts[:, size:] -= counts[:, :-size].copy()
    return counts.max(axis=1)


def known_links(ids: list, classes: list) -> np.ndarray:
    """A number for each row, the same for rows of one class and for the document that the class is named after."""
    numbers = {c: k for k, c in enumerate(dict.fromkeys(classes))}
    linked, times = np.arange(len(numbers)), Counter(ids)
    for doc, own in zip(ids, classes):
        if doc != own and doc in numbers and times[doc] == 1:  # which place of several the class means is not known
            linked[linked == linked[numbers[doc]]] = linked[numbers[own]]
    return linked[[numbers[c] for c in classes]]


def further_sources(members: DataFrame, least: int, similarity: float, part_rows: int) -> DataFrame:
    """``doc_id, source_id`` for members of a key that share a passage around it.

    Members of one ``class`` are known to be linked. In the order of their length every
    member is compared with the later ones that it isn't linked with, by itself or through
    others, so all members that share a passage end up linked. Frequent keys are dealt into
    parts of about ``part_rows``, and each two parts are compared by themselves. Only members
    with an equal run around the key and enough shingles in common are followed further.
    """
    sizes = members.groupBy("key").agg(F.count_distinct("class").alias("classes"), F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    dealt = members.join(sizes.where("classes > 1"), "key").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell, run = ["key", "low", "high"], least_run(least, similarity)
    dealt = dealt.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "n", "doc_id", "class", "before", "near")

    def compare(rows: pa.Table) -> Iterator[tuple[int, int]]:
        """Rows of one cell and the rows of their sources."""
        ids, part = rows["doc_id"].to_pylist(), rows["part"].to_numpy()
        across = rows["low"][0] != rows["high"][0]
        near = [np.frombuffer(x, np.uint32).astype(np.uint64) for x in rows["near"].to_pylist()]
        before, later = rows["before"].to_pylist(), np.arange(len(near))
        linked, beside, shingles = known_links(ids, rows["class"].to_pylist()), close_by(near, before, run), numbered_shingles(near)
        here = np.zeros(shingles.max() + 1, bool)
        for k in range(len(near) - 1):
            others = later[k + 1:][linked[k + 1:] != linked[k]]
            if across:
                others = others[part[others] != part[k]]
            # Alike passages have an equal run of this length somewhere, and its key compares them.
            others = others[equal_beside(beside[k], beside[others]) >= run]
            if not len(others):
                continue
            here[shingles[k]] = True
            here[0] = False
            others = others[densest(here[shingles[others]], least) >= least * similarity - SHINGLE]
            here[shingles[k]] = False
            for j in others.tolist():
                if ids[j] != ids[k] and linked[j] != linked[k] and alike_at(near[j], before[j], near[k], before[k], least, similarity):
                    linked[linked == linked[j]] = linked[k]
                    yield j, k

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is None and held is None:  # a task without rows
                return
            rows = pa.Table.from_batches([b for b in (batch,) if b is not None], held and held.schema)
            rows = (pa.concat_tables([held, rows]) if held else rows).combine_chunks()
            columns = [rows[c].to_numpy() for c in cell]
            starts = [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist()]
            ends = [*starts[1:], len(rows)]
            if batch is not None:  # the last cell may go on in the next batch
                held = rows.slice(starts.pop())
                ends.pop()
            pairs = [(a + j, a + k) for a, b in zip(starts, ends) if b - a > 1 for j, k in compare(rows.slice(a, b - a))]
            if pairs:
                doc, source = (rows["doc_id"].take(pa.array(x)).combine_chunks() for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([doc, source], ["doc_id", "source_id"])

    kind = members.schema["doc_id"].dataType.simpleString()
    # Comparing takes long for its few bytes, so the number of tasks must not follow from their size.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(tasks, *cell).sortWithinPartitions(*cell, "n", "doc_id")
            .mapInArrow(read, f"doc_id {kind}, source_id {kind}").distinct())


def verified(docs: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """The passages that the documents of ``pairs`` share with their sources.

    Each text is sent to the documents that need it, its own first, and their sources
    are compared one after another, so no task holds more than one document and a batch.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = pairs.select(F.col("doc_id").alias("id"), "doc_id", F.lit(None).cast(kind).alias("source_id")).distinct()
    needed = pairs.select(F.col("source_id").alias("id"), "doc_id", "source_id").unionByName(own)
    sent = docs.select(F.col("doc_id").alias("id"), "text").join(needed, "id").drop("id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, document, texts = word_hasher(), None, []
        for batch in batches:
            ids, sources, row, rows, spans = batch["doc_id"].to_pylist(), batch["source_id"].to_pylist(), 0, [], []
            for data, bounds in text_bytes(batch["text"]):
                words, begins = hasher.hash(data, bounds)
                shingles, begins = shingled(words, SHINGLE), begins.tolist()
                for a, b in zip(begins, begins[1:]):
                    text = shingles[a:max(a, b - SHINGLE + 1)]
                    if sources[row] is None:
                        texts = [*texts, text.copy()] if ids[row] == document else [text.copy()]
                        document = ids[row]
                    else:
                        for one in texts:
                            for c, d, e, f, alike in shared_parts(one, text, least, similarity):
                                rows.append(row)
                                spans.append((c, d + SHINGLE - 1, e, f + SHINGLE - 1, alike))
                    row += 1
            if rows:
                columns, rows = list(zip(*spans)), pa.array(rows, pa.int64())
                numbers = [pa.array(c, pa.int64()) for c in columns[:4]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), *numbers[:2], batch["source_id"].take(rows), *numbers[2:], pa.array(columns[4], pa.float64())],
                    ["doc_id", "start", "end", "source_id", "source_start", "source_end", "similarity"])

    dealt = sent.repartition("doc_id").sortWithinPartitions("doc_id", F.col("source_id").isNotNull())
    return staged(dealt.select("doc_id", "source_id", "text").mapInArrow(
        read, f"doc_id {kind}, start bigint, end bigint, source_id {kind}, source_start bigint, source_end bigint, similarity double"), "passages")


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8, part_rows: int = 2000) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with another one.

    Of all documents with a passage, the one with the fewest words, then the
    smallest id, is its source; every other one gives a row, so a passage in ``m``
    documents costs ``m - 1`` rows. Where the shortest document with a window's key
    doesn't hold the passage, the others are compared with each other, in parts of
    about ``part_rows``. Passages are alike if the Jaccard similarity of
    their five-word shingles is ``similarity`` or more. No alike passage is left to
    chance: it always holds an equal run that gives both texts a common window.

    Returns ``doc_id, start, end, source_id, source_start, source_end, similarity`` in
    words from 0. Null texts have no words; rows without an id take no part; rows
    that repeat an id are compared with other ids only.
    """
    docs, least = docs.where("doc_id IS NOT NULL"), least_words - SHINGLE + 1
    run, same_key = least_run(least, similarity), Window.partitionBy("key")
    found = windows(docs, least_words, run).withColumn("source", F.min(F.struct("n", "doc_id", "at", "before", "after")).over(same_key))
    # Laid over each other at the common phrase, both windows must have room for the equal run.
    room = F.least("before", "source.before") + F.least("after", "source.after") + PHRASE >= run
    members = staged(found.where("doc_id <> source.doc_id").select(
        "key", "doc_id", "at", F.col("source.doc_id").alias("source_id"), room.alias("room")), "window-members")
    pairs = staged(members.where("room").select("doc_id", "source_id").distinct(), "window-pairs")
    first = verified(docs, pairs, least, similarity)

    # Members whose passage has the same source are linked already.
    held = first.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "source_id")).alias("held"))
    around = F.filter("held", lambda x: (x["start"] <= F.col("at")) & (F.col("at") < x["end"]))
    linked = F.coalesce(F.array_min(F.transform(around, lambda x: x["source_id"])), F.col("doc_id"))
    left = members.join(held, "doc_id", "left").select("key", "doc_id", "at", linked.alias("class"))
    several = left.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a <> b").select("key")
    near = staged(surroundings(docs, left.join(several, "key", "left_semi"), 2 * least), "window-surroundings")
    more = staged(further_sources(near, least, similarity, part_rows).join(pairs, ["doc_id", "source_id"], "left_anti"), "further-pairs")
    return first.unionByName(verified(docs, more, least, similarity))
