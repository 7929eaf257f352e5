"""Removal of strings that an earlier document holds too, by suffix sorting.

Texts are packed into blocks. Every window of 50 bytes belongs to the smallest hash of
16 bytes within it, its anchor; equal windows have equal anchors, wherever they stand.
Neighbouring windows with one anchor form a fragment. Digests of the fragments meet in
cells of bounded size, where most are settled: a fragment that an earlier document holds
as a whole is removed, and one whose anchor stands nowhere else is kept. The rest share an
anchor but differ around it. Their text is sent to where all fragments of the anchor meet,
and sorted by suffixes in two stages: only suffixes smaller than their successors are sorted
directly, and scans over the buckets of first bytes put the others in place. Neighbours with
50 bytes in common then show which windows an earlier document holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.llm.common import full_text, staged
from swapflow.llm.shingles import rolling_hash
from swapflow.session import fresh_path

LEAST = 50
GRAM = 16
BLOCK_BYTES = 2_000_000
SLICE_BYTES = 500_000
SORTED_BYTES = 2_000_000
# A fragment has at most so many windows, one bit of an answer each.
FRAGMENT_WINDOWS = 48
# Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max

KEPT, REMOVED, ASK, ASK_WINDOWS = range(4)
BLOCK = "ids binary, sizes binary, data binary"
KEPT_PARTS = "n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept_sha256 string"


@dataclass(frozen=True)
class Cells:
    """How work is divided: digests a cell, fragments of one anchor sorted together, and buckets of the blocks."""

    digests: int = 400_000
    crowd: int = 50_000
    buckets: int = 64


class Fragments(NamedTuple):
    """Neighbouring windows with one anchor: where the first begins, how many there are, and what they hold."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    context: np.ndarray
    text: np.ndarray  # the number of the text


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    found, reach = values, 1
    while reach * 2 <= width:
        found = np.minimum(found[:-reach], found[reach:])
        reach *= 2
    return np.minimum(found[:len(values) - width + 1], found[width - reach:]) if reach < width else found


def _fragments(data: np.ndarray, bounds: np.ndarray) -> Fragments:
    """All windows of the texts between ``bounds``, as fragments."""
    if len(data) < LEAST:
        return Fragments(*[np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint32, np.int64)])
    grams = rolling_hash(data, GRAM)
    least = _smallest(grams, LEAST - GRAM + 1)
    # Windows that reach into the next text belong to none.
    whole = np.ones(len(least), bool)
    for end in bounds[1:-1].tolist():
        whole[max(0, end - LEAST + 1):end] = False
    change = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=change[1:-1])
    change[1:-1] |= whole[1:] != whole[:-1]
    edges = bounds[1:-1]
    change[edges[edges < len(least)]] = True
    change = np.flatnonzero(change)
    start, windows = change[:-1], np.diff(change)
    start, windows = start[whole[start]], windows[whole[start]]
    # A long loop has one anchor throughout; its windows are dealt to several fragments.
    pieces = -(-windows // FRAGMENT_WINDOWS)
    if len(pieces) and pieces.max() > 1:
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        rest = np.repeat(windows, pieces) - piece * FRAGMENT_WINDOWS
        start, windows = np.repeat(start, pieces) + piece * FRAGMENT_WINDOWS, np.minimum(rest, FRAGMENT_WINDOWS)
    last = windows + LEAST - 1 - GRAM
    context = windows.astype(np.uint64)
    for offset in range(0, FRAGMENT_WINDOWS + LEAST, GRAM):
        context = context * np.uint64(0x9E3779B97F4A7C15) + grams[start + np.minimum(offset, last)]
    return Fragments(start, windows, least[start], (context >> np.uint64(32)).astype(np.uint32), np.searchsorted(bounds, start, "right") - 1)


def _block_fragments(data: np.ndarray, bounds: np.ndarray) -> Fragments:
    """The fragments of a whole block, found a few texts at a time."""
    found, first = [], 0
    while first < len(bounds) - 1:
        last = max(first + 1, min(len(bounds) - 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1))
        part = _fragments(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        found.append(part._replace(start=part.start + bounds[first], text=part.text + first))
        first = last
    return Fragments(*map(np.concatenate, zip(*found)))


class Distinct(NamedTuple):
    """The distinct fragments of a block in the order of their anchors, each with the first document that holds it."""

    anchor: np.ndarray
    context: np.ndarray
    doc: np.ndarray
    member: np.ndarray  # for each fragment, its place among the distinct ones


def _distinct(anchor: np.ndarray, context: np.ndarray, doc: np.ndarray) -> Distinct:
    order = np.lexsort((doc, context, anchor))
    a, c = anchor[order], context[order]
    first = np.ones(len(order), bool)
    first[1:] = (a[1:] != a[:-1]) | (c[1:] != c[:-1])
    member = np.empty(len(order), np.int64)
    member[order] = np.cumsum(first) - 1
    return Distinct(a[first], c[first], doc[order][first], member)


def _packed(values: np.ndarray) -> bytes:
    """Integers with their equal high bytes side by side, so that they compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _blocked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (id, text) as blocks of some megabytes."""
    ids, sizes, texts, n = [], [], [], 0

    def block() -> pa.RecordBatch:
        row = np.array(ids, np.int64).tobytes(), np.array(sizes, np.int64).tobytes(), b"".join(texts)
        return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in row], ["ids", "sizes", "data"])

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer().to_pybytes()
            ids.append(NO_ID if doc is None else doc)
            sizes.append(len(text))
            texts.append(text)
            n += len(text)
            if n >= BLOCK_BYTES:
                yield block()
                ids, sizes, texts, n = [], [], [], 0
    if ids:
        yield block()


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids, bytes and bounds of texts."""
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["data"], np.uint8), np.concatenate(([0], np.cumsum(np.frombuffer(row["sizes"], np.int64))))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _sent(batches: Iterable[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Digests of the distinct fragments of each block, dealt to cells by anchor."""
    for row in _rows(batches):
        ids, data, bounds = _opened(row)
        found = _block_fragments(data, bounds)
        distinct = _distinct(found.anchor, found.context, ids[found.text])
        cuts = np.searchsorted(distinct.anchor, np.array([(k << 64) // cells for k in range(1, cells)], np.uint64))
        cuts = np.concatenate(([0], cuts, [len(distinct.anchor)])).tolist()
        live = [k for k in range(cells) if cuts[k] < cuts[k + 1]]
        part = lambda values: pa.array([_packed(values[cuts[k]:cuts[k + 1]]) for k in live], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(live, pa.int32()), pa.array([row["block"]] * len(live), pa.int64()), part(distinct.anchor),
                                          part(distinct.context), part(distinct.doc)], ["cell", "block", "anchors", "contexts", "docs"])


def _settled(table: pa.Table, crowd: int) -> pa.Table:
    """What becomes of the fragments that met in a cell, for the first document of each block."""
    read = lambda name, kind: [_unpacked(v.as_buffer(), kind) for v in table.column(name)]
    anchors, contexts, docs = read("anchors", np.uint64), read("contexts", np.uint32), read("docs", np.int64)
    distinct = _distinct(np.concatenate(anchors), np.concatenate(contexts), np.concatenate(docs))
    edges = np.flatnonzero(np.append(True, distinct.anchor[1:] != distinct.anchor[:-1]))
    variants = np.diff(np.append(edges, len(distinct.anchor)))
    fate = np.repeat(np.where(variants > crowd, ASK_WINDOWS, np.where(variants > 1, ASK, KEPT)), variants).astype(np.uint8)
    fates = np.where(np.concatenate(docs) > distinct.doc[distinct.member], REMOVED, fate[distinct.member]).astype(np.uint8)
    parts = np.split(fates, np.cumsum([len(a) for a in anchors])[:-1])
    return pa.table([table.column("cell"), table.column("block"), pa.array([p.tobytes() for p in parts], pa.binary())], ["cell", "block", "fates"])


def _windows_of(start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some fragments: the fragment's number, and where the window begins."""
    member = np.repeat(np.arange(len(start)), windows)
    return member, np.repeat(start, windows) + np.arange(len(member)) - np.repeat(np.cumsum(windows) - windows, windows)


def _asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows known to be removed (one row a block), and the text of fragments still to be compared."""
    for row in _rows(batches):
        ids, data, bounds = _opened(row)
        found = _block_fragments(data, bounds)
        doc = ids[found.text]
        distinct = _distinct(found.anchor, found.context, doc)
        fate = np.frombuffer(b"".join(row["fates"] or []), np.uint8)[distinct.member]
        later = doc > distinct.doc[distinct.member]
        gone = later | (fate == REMOVED)
        known = np.stack([found.start[gone], found.windows[gone]]).astype(np.int32).tobytes()
        whole = np.flatnonzero(~later & (fate == ASK))
        crowded = np.flatnonzero(~later & (fate == ASK_WINDOWS))
        member, single = _windows_of(found.start[crowded], found.windows[crowded])
        own = rolling_hash(data, LEAST)[single] if len(single) else np.empty(0, np.uint64)
        start = np.concatenate((found.start[whole], single))
        stop = start + np.concatenate((found.windows[whole] + LEAST - 1, np.full(len(single), LEAST)))
        key = np.concatenate((found.anchor[whole], own)).view(np.int64)
        owner = np.concatenate((doc[whole], doc[crowded][member]))
        raw = row["data"]
        texts = [None, *[raw[a:b] for a, b in zip(start.tolist(), stop.tolist())]]
        n = len(texts)
        blank = np.zeros(n, bool)
        blank[0] = True
        lead = lambda values: pa.array(np.concatenate(([0], values)).astype(np.int64), mask=blank)
        yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * n, pa.int64()), pa.array([known] + [None] * (n - 1), pa.binary()), lead(key), lead(owner),
                                          lead(start), pa.array(texts, pa.binary())], ["block", "known", "anchor", "doc", "start", "fragment"])


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer, with zeros behind the end."""
    found = np.concatenate((data, np.zeros(LEAST + 8, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        found = (found[:-step] << np.uint64(8 * step)) | found[step:]
    return found


def suffix_order(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All suffixes of ``data``, sorted by at least their first 50 bytes, in two stages."""
    n = len(data)
    # Whether a suffix is smaller than its successor depends on the next different byte.
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    rises = np.append(data[change[:-1]] < data[change[:-1] + 1], False)
    rising = np.repeat(rises, np.diff(np.concatenate(([-1], change))))
    direct = np.flatnonzero(rising)
    direct = direct[np.lexsort([words[direct + k] for k in range(LEAST - 2, -1, -8)])]
    firsts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)).tolist():
        bucket = []
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[data[wave] == byte]
        bucket.append(direct[firsts[byte]:firsts[byte + 1]])
        bucket = np.concatenate(bucket)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        values = data[before]
        before = before[np.argsort(values, kind="stable")]
        counts = np.bincount(values, minlength=256)
        ends = np.cumsum(counts)
        for k in np.flatnonzero(counts).tolist():
            waiting[k].append(before[ends[k] - counts[k]:ends[k]])
    return np.concatenate(order)


def _removed_windows(texts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For each fragment, a bit for each of its windows that a fragment of an earlier document holds."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    member, place = _windows_of(starts, sizes - LEAST + 1)
    owner = np.full(len(data), -1)
    owner[place] = member
    words = _words(data)
    order = suffix_order(data, words)
    order = order[owner[order] >= 0]
    # The common beginning of neighbours has 50 bytes when these overlapping words are equal.
    edge = np.zeros(len(order), bool)
    edge[:1] = True
    for k in (*range(0, LEAST - 8, 8), LEAST - 8):
        column = words[order + k]
        edge[1:] |= column[1:] != column[:-1]
    edges = np.flatnonzero(edge)
    doc = docs[owner[order]]
    first = np.repeat(np.minimum.reduceat(doc, edges), np.diff(np.append(edges, len(order))))
    gone = order[doc > first]
    bits = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(bits, owner[gone], np.int64(1) << (gone - starts[owner[gone]]))
    return bits


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers for fragments that arrive sorted by anchor and document."""
    names = ["block", "start", "windows"]

    def answer(rows: pa.Table) -> pa.RecordBatch:
        bits = _removed_windows(rows.column("fragment").to_pylist(), rows.column("doc").to_numpy())
        some = np.flatnonzero(bits)
        return pa.RecordBatch.from_arrays([pa.array(rows.column("block").to_numpy()[some]), pa.array(rows.column("start").to_numpy()[some]), pa.array(bits[some])], names)

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.column("fragment").nbytes < SORTED_BYTES:
            continue
        anchors = held.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors == anchors[-1], True))
        lone = max(len(t) for t in held.column("fragment")[cut:].to_pylist()) == LEAST
        if cut:
            yield answer(held.slice(0, cut))
            held = held.slice(cut)
        elif lone:
            # All hold the same single window, and the first document comes first.
            yield answer(held)
            held = held.slice(0, 1)
    if held is not None and len(held):
        yield answer(held)


def _cut(batches: Iterable[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Each document without its removed bytes."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for row in _rows(batches):
        ids, data, bounds = _opened(row)
        start, windows = np.frombuffer(row["known"], np.int32).reshape(2, -1).astype(np.int64)
        steps = np.zeros(len(data) + 1, np.int64)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + windows + LEAST - 1, -1)
        if row["answers"]:
            place, bits = (np.array([x[k] for x in row["answers"]], np.int64) for k in ("start", "windows"))
            part, offset = np.nonzero(bits[:, None] >> np.arange(FRAGMENT_WINDOWS) & 1)
            np.add.at(steps, place[part] + offset, 1)
            np.add.at(steps, place[part] + offset + LEAST, -1)
        gone = np.cumsum(steps[:-1]) > 0
        out = []
        for doc, a, b in zip(ids.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))).reshape(-1, 2).tolist()
            kept = data[a:b][~own].tobytes() if edges else row["data"][a:b]
            out.append((None if doc == NO_ID else doc, b - a, [{"start": s, "end": e} for s, e in edges], hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out))
        kinds = [pa.int64(), pa.int64(), span, pa.string(), pa.binary()][:5 if with_text else 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "spans", "kept_sha256", "kept"][:len(kinds)])


def _bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """``blocks`` as a table bucketed by ``block``, so that answers come to the texts and not the other way round."""
    path = fresh_path(blocks.sparkSession, "text-blocks")
    name = "text_blocks_" + path.rsplit("-", 1)[1]
    blocks.write.option("path", path).option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(name)
    return blocks.sparkSession.table(name)


def remove_repeated(docs: DataFrame, with_text: bool = True, cells: Cells = Cells()) -> DataFrame:
    """``docs`` without the bytes of every string of 50 bytes that also begins in a document with a smaller ``doc_id``.

    Texts are taken as UTF-8, a null text as empty, and ids as integers. Strings are judged
    on the texts as given, so it doesn't matter what else is removed; overlapping strings
    are removed together. Rows with equal ids don't affect each other, and rows without an
    id come after all others. Nothing is compared across the end of a text.

    Returns one row per input row: ``doc_id, n_bytes, spans`` (the removed stretches as
    byte offsets, the end exclusive), ``kept_sha256`` and, unless ``with_text`` is off,
    the ``kept`` bytes, in which a character may be cut apart. Fragments are told apart
    by digests of 96 bits; where only anchors agree, the texts themselves are compared.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), full_text().cast("binary").alias("text"))
    blocks = _bucketed(rows.mapInArrow(_blocked, BLOCK).withColumn("block", F.monotonically_increasing_id()), cells.buckets)
    n_bytes = blocks.select(F.sum(F.octet_length("data")).alias("n")).first()["n"] or 0
    n_cells = 1 + n_bytes // (GRAM * cells.digests)
    sent = blocks.mapInArrow(lambda batches: _sent(batches, n_cells), "cell int, block bigint, anchors binary, contexts binary, docs binary")
    fates = sent.groupBy("cell").applyInArrow(lambda table: _settled(table, cells.crowd), "cell int, block bigint, fates binary")
    fates = fates.groupBy("block").agg(F.transform(F.sort_array(F.collect_list(F.struct("cell", "fates"))), lambda x: x["fates"]).alias("fates"))
    asked = staged(blocks.join(fates.hint("shuffle_hash"), "block", "left").mapInArrow(
        _asked, "block bigint, known binary, anchor bigint, doc bigint, start bigint, fragment binary"), "fragments")
    fragments = asked.where("fragment IS NOT NULL").select("anchor", "doc", "block", "start", "fragment")
    answers = fragments.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(_compared, "block bigint, start bigint, windows bigint")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("start", "windows")).alias("answers"))
    known = asked.where("known IS NOT NULL").select("block", "known")
    out = f"doc_id bigint, {KEPT_PARTS}" + (", kept binary" if with_text else "")
    return (blocks.join(known.join(answers, "block", "left").hint("shuffle_hash"), "block")
            .mapInArrow(lambda batches: _cut(batches, with_text), out))
