"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is centred, rotated into more dimensions and kept as one sign bit for
each. The bits and two scalars estimate inner products without bias and with a
known error, so only vectors whose distance may be among the smallest are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapflow.llm.common import staged


@dataclass(frozen=True)
class Codes:
    """The rotation and centre shared by all codes. ``error`` is the bound in standard errors."""

    centre: np.ndarray
    bits_per_dimension: int = 4
    error: float = 3.0
    seed: int = 5

    @property
    def bits(self) -> int:
        return -(-len(self.centre) * self.bits_per_dimension // 8) * 8

    def rotation(self) -> np.ndarray:
        """A random matrix that turns vectors into ``bits`` dimensions and keeps their lengths."""
        drawn = np.random.default_rng(self.seed).standard_normal((self.bits, len(self.centre)))
        return np.linalg.qr(drawn)[0].T

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed sign bits, lengths, and inner products of each direction with its code."""
        offset = vectors - self.centre
        length = np.linalg.norm(offset, axis=1)
        turned = (offset / np.maximum(length, 1e-300)[:, None]) @ self.rotation()
        fit = np.abs(turned).sum(axis=1) / np.sqrt(self.bits)
        return np.packbits(turned > 0, axis=1), length, np.maximum(fit, 1e-9)

    def bounds(self, queries: np.ndarray, codes: np.ndarray, length: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of every query (rows) to every code (columns)."""
        offset = queries - self.centre
        signs = np.unpackbits(codes, axis=1, count=self.bits).astype(np.float32) * np.float32(2) - np.float32(1)
        inner = ((offset @ self.rotation()).astype(np.float32) @ signs.T) / (np.sqrt(self.bits) * fit) * length
        own = np.linalg.norm(offset, axis=1)[:, None]
        slack = self.error * own * length * np.sqrt(np.maximum(1 - fit**2, 0) / (self.bits - 1)) / fit + 1e-5 * own * length
        middle = own**2 + length**2 - 2 * inner
        return middle - 2 * slack, middle + 2 * slack


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it isn't null or zero and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def centre(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The mean of the ``vector`` column, from one sum for each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(dimensions), 0
        for batch in batches:
            total += batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).sum(axis=0)
            n += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int64()), pa.array(total), pa.array([n] * dimensions, pa.int64())], ["at", "total", "n"])

    sums = vectors.select("vector").mapInArrow(add, "at bigint, total double, n bigint")
    return np.array([r["mean"] for r in sums.groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("at").collect()])


def nearest(table: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
            rows_per_cell: int = 20_000, queries_per_cell: int = 2_000) -> DataFrame:
    """The ``k`` rows of ``table`` with the smallest Euclidean distance to each query row.

    Query rows are those where ``is_query`` holds; every other row is a candidate. All
    rows are indexed and searched in cells of bounded size. Vectors that aren't
    ``usable``, or differ in length from most, take no part. Equal distances go to the
    smaller id, null ids last. An empty table gives an empty result.

    Returns ``query_id, rank, vec_id, score``, the score being the exact distance.
    """
    rows = staged(table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                               F.coalesce(is_query, F.lit(False)).alias("is_query")).where(usable(F.col("vector")))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    id_type = table.schema[id_column].dataType.simpleString()
    common = rows.groupBy(F.size("vector").alias("dimensions")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).orderBy(F.desc("n"), "dimensions").first()
    if common is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == common["dimensions"])
    codes = Codes(centre(rows, common["dimensions"]))
    matrix = lambda column: column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(codes.centre))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, length, fit = codes.encode(matrix(pa.chunked_array([batch["vector"]])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(fit)],
                                             [*batch.schema.names, "bits", "length", "fit"])

    index = rows.where("vector IS NOT NULL").mapInArrow(encode, f"id {id_type}, vector array<double>, is_query boolean, row bigint, bits binary, length double, fit double")

    def search(cell: pa.Table) -> pa.Table:
        asked, cell = cell.filter(cell["asks"]), cell.filter(pc.invert(cell["asks"]))
        empty = pa.table({"query_id": cell["id"][:0], "query_row": cell["row"][:0], "vec_id": cell["id"][:0], "score": pa.array([], pa.float64())})
        if not len(asked) or not len(cell):
            return empty
        queries, vectors, numbers, own = matrix(asked["vector"]), matrix(cell["vector"]), cell["row"].to_numpy(), asked["row"].to_numpy()
        packed = np.stack([np.frombuffer(b.as_buffer(), np.uint8) for b in cell["bits"]])
        order = pc.sort_indices(cell["id"]).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        found = []
        for first in range(0, len(queries), 64):
            least, most = codes.bounds(queries[first:first + 64], packed, cell["length"].to_numpy(), cell["fit"].to_numpy())
            for k_query in range(len(least)):
                at = first + k_query
                others = numbers != own[at]
                enough = np.partition(most[k_query][others], k - 1)[k - 1] if others.sum() > k else np.inf
                kept = np.flatnonzero(others & (least[k_query] <= enough))
                distance = np.sqrt(((vectors[kept] - queries[at]) ** 2).sum(axis=1))
                best = np.lexsort((place[kept], distance))[:k]
                found.append((np.full(len(best), at), kept[best], distance[best]))
        of, to, distance = map(np.concatenate, zip(*found))
        return pa.table({"query_id": asked["id"].take(pa.array(of)), "query_row": asked["row"].take(pa.array(of)), "vec_id": cell["id"].take(pa.array(to)), "score": pa.array(distance)})

    parts, query_parts = -(-common["n"] // rows_per_cell), max(1, -(-common["queries"] // queries_per_cell))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    cells = (index.withColumns({"asks": F.lit(False), "part": dealt(parts)}).withColumn("query_part", all_of(query_parts))
             .unionByName(index.where("is_query").withColumns({"asks": F.lit(True), "query_part": dealt(query_parts)}).withColumn("part", all_of(parts))))
    near = cells.groupBy("part", "query_part").applyInArrow(search, f"query_id {id_type}, query_row bigint, vec_id {id_type}, score double")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", F.asc_nulls_last("vec_id")))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
