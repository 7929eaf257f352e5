"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Documents whose signatures agree on a whole band are candidates. Their signatures
are compared batch by batch; a pair is dropped as soon as the posterior chance
that it is similar enough falls below a chosen miss probability. What survives
is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.llm.common import staged
from swapflow.llm.components import components
from swapflow.llm.shingles import mixed, shingle_sets


@dataclass(frozen=True)
class Likeness:
    """When documents are near duplicates, and how they are searched.

    ``percent`` is the least Jaccard similarity of their sets of ``words``-word
    shingles. With 32 bands of 5 hashes a pair at 80 percent is missed as a
    candidate with a chance of 3 in a million; ``miss`` bounds the chance that
    its signatures rule it out.
    """

    words: int = 2
    percent: int = 80
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss: float = 1e-6

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def least_matches(self) -> list[int]:
        """For each batch end, the fewest matching hashes that keep a pair, under a uniform prior."""
        grid = (np.arange(20_000) + 0.5) / 20_000
        bounds = []
        for n in range(self.batch, self.hashes + 1, self.batch):
            for m in range(n + 1):
                log = m * np.log(grid) + (n - m) * np.log1p(-grid)
                density = np.exp(log - log.max())
                if density[grid >= self.percent / 100].sum() >= self.miss * density.sum():
                    bounds.append(m)
                    break
        return bounds


class Signer:
    """MinHash signatures of shingle sets."""

    def __init__(self, hashes: int):
        rng = np.random.default_rng(11)
        self.factors = rng.integers(0, 1 << 32, hashes, dtype=np.uint32) | np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, hashes, dtype=np.uint32)

    def sign(self, found: np.ndarray) -> np.ndarray:
        high, least = (found >> np.uint64(32)).astype(np.uint32)[:, None], np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for k in range(0, len(high), 2048):
            np.minimum(least, (high[k:k + 2048] * self.factors + self.shifts).min(axis=0), out=least)
        return least


def set_key(found: np.ndarray) -> int:
    """A 64-bit digest that stands for a shingle set."""
    place = mixed(found + np.uint64(len(found)))
    return int(mixed(np.array([place.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(found)]))[0].astype(np.int64))


def sketch(docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id, n_shingles, node, bands, bits``: equal sets share a node; documents without words have none.

    ``bits`` holds the lowest bit of 64 hashes, which tells at a glance if two sets have much in common.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer, salts = Signer(like.hashes), mixed(np.arange(1, like.bands + 1, dtype=np.uint64))
        for batch in batches:
            sizes, nodes, bands, bits = [], [], [], []
            for found in shingle_sets(batch["text"], like.words):
                sizes.append(len(found))
                if not len(found):
                    nodes.append(None), bands.append(None), bits.append(None)
                    continue
                signature = signer.sign(found)
                key = salts.copy()
                for part in signature.reshape(like.bands, like.rows).T:
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + part)
                nodes.append(set_key(found))
                bands.append(key.view(np.int64))
                bits.append(int(np.packbits((signature[:64] >> np.uint32(7) & np.uint32(1)).astype(bool)).view(np.int64)[0]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.int64())],
                ["doc_id", "n_shingles", "node", "bands", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n_shingles bigint, node bigint, bands array<bigint>, bits bigint")


def candidates(sketches: DataFrame) -> DataFrame:
    """Edges ``a, b`` between sets that share a band: each member to the first and the last set of its band.

    Edges whose 64 bits agree no more than chance explains are left out, so that
    unrelated sets don't chain groups together.
    """
    rows = sketches.where("node IS NOT NULL").select(F.explode("bands").alias("band"), F.struct("node", "bits").alias("set"))
    shared = staged(rows.groupBy("band").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first.node < last.node"), "shared-bands")
    edges = rows.join(shared, "band").select("set", F.explode(F.array("first", "last")).alias("hub"))
    alike = F.bit_count(F.col("set.bits").bitwiseXOR(F.col("hub.bits"))) <= 22
    return edges.where(alike & (F.col("set.node") != F.col("hub.node"))).select(F.col("set.node").alias("a"), F.col("hub.node").alias("b")).distinct()


def confirm(members: DataFrame, like: Likeness, across: bool) -> DataFrame:
    """Links ``a, b`` that join the sets of each cell, as few as needed to connect what is similar.

    ``members`` has ``cell, part, node, component, signature, shingles``. Sets that are
    in one component already aren't compared, nor are sets of one part if only
    links ``across`` parts are wanted.
    """
    bounds = like.least_matches()

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        nodes, component, part = (cell[c].to_numpy() for c in ("node", "component", "part"))
        component = component.copy()
        signatures = np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in cell["signature"]])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell["shingles"]]
        sizes = np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.cumsum(sizes)
        own = [ids[e - n:e] for e, n in zip(ends, sizes)]
        marked, links = np.zeros(len(ids), bool), []
        for k in range(len(nodes) - 1):
            rest = np.arange(k + 1, len(nodes))
            rest = rest[(component[rest] != component[k]) & ((part[rest] != part[k]) | (not across))
                        & (100 * np.minimum(sizes[rest], sizes[k]) >= like.percent * np.maximum(sizes[rest], sizes[k]))]
            matches = np.zeros(len(rest), np.int64)
            for step, bound in enumerate(bounds):
                if not len(rest):
                    break
                here = slice(step * like.batch, (step + 1) * like.batch)
                matches += (signatures[rest, here] == signatures[k, here]).sum(axis=1)
                rest, matches = rest[matches >= bound], matches[matches >= bound]
            if not len(rest):
                continue
            marked[own[k]] = True
            common = np.array([np.count_nonzero(marked[own[j]]) for j in rest])
            marked[own[k]] = False
            for j in rest[100 * common >= like.percent * (sizes[rest] + sizes[k] - common)]:
                if component[j] != component[k]:
                    links.append((nodes[k], nodes[j]))
                    component[component == component[j]] = component[k]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return members.groupBy("cell").applyInArrow(compare, "a bigint, b bigint")


def link(docs: DataFrame, like: Likeness = Likeness(), cell_shingles: int = 200_000) -> DataFrame:
    """Group the documents that are near duplicates, directly or through others.

    Candidate groups are cut into parts of about ``cell_shingles``. First every part
    is compared with itself and with the group's first part; only groups that
    aren't joined by then have their other parts compared with each other.

    Returns ``doc_id, n_shingles, component_id``, one row for each row of ``docs``;
    ``component_id`` is the smallest id reachable. A null text counts as empty and
    has no links. Rows with a null id get the smallest id of their group, if any.
    """
    sketches = staged(sketch(docs, like), "sketches")
    edges = staged(candidates(sketches), "candidates")
    groups = staged(components(edges), "groups")

    wanted = (sketches.join(groups, "node").groupBy("node").agg(F.min("doc_id").alias("holder")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(like.hashes)
        for batch in batches:
            found = [s for s in shingle_sets(batch["text"], like.words) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int64()),
                 pa.array([signer.sign(s).tobytes() for s in found], pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["node", "n", "signature", "shingles"])

    texts = docs.select(F.col("doc_id").alias("holder"), "text")
    held = wanted.select(F.col("holder").alias("id")).distinct()
    sets = staged(texts.join(held, F.col("holder").eqNullSafe(F.col("id")), "left_semi").select("text")
                  .mapInArrow(read, "node bigint, n bigint, signature binary, shingles binary"), "shingle-sets")

    sizes = sets.select("node", "n").distinct().join(groups, "node")
    parts = sizes.groupBy("component").agg(F.ceil(F.sum("n") / cell_shingles).alias("parts"))
    placed = staged(sizes.join(parts, "component").select(
        "node", F.col("component").alias("group"), "parts", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")), "group-parts")
    sets = sets.dropDuplicates(["node"])

    def cells(rows: DataFrame, others: F.Column, across: bool) -> DataFrame:
        """Each part meets the parts ``others``."""
        other = rows.withColumn("other", F.explode(others))
        cell = F.struct("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        members = other.select(cell.alias("cell"), "part", "node", "component").join(sets.drop("n"), "node")
        return staged(confirm(members, like, across), "links")

    first_part = F.when(F.col("parts") == 1, F.array(F.lit(0))).when(F.col("part") == 0, F.sequence(F.lit(1), F.col("parts") - 1)).otherwise(F.array(F.lit(0)))
    links = cells(placed.withColumn("component", F.col("node")), first_part.cast("array<bigint>"), False)
    joined = components(links)
    large = placed.where("parts > 2").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = large.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("group")
    large = staged(large.join(apart, "group", "left_semi"), "parts-apart")
    if not large.isEmpty():
        others = F.filter(F.sequence(F.lit(1), F.col("parts") - 1), lambda x: x != F.col("part"))
        joined = components(links.unionByName(cells(large.where("part > 0"), others.cast("array<bigint>"), True)))

    # Equal sets share a node, so the smallest id of a component is found over nodes.
    nodes = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = staged(nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "nodes")
    firsts = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(firsts, "component").select("node", "component_id")
    return sketches.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns: of each group the one with the smallest id.

    Rows without an id stay, as do all rows that repeat the id that stays.
    """
    dropped = link(docs, like).where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(staged(dropped, "near-copies"), docs["doc_id"] == F.col("dropped_id"), "left_anti")
