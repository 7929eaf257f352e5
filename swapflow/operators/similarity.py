"""Exact top-k cosine similarity between embedding vectors, computed block by block.

Vectors are split into blocks of bounded size; every (query block, candidate block) pair is
one cogrouped task. It scores its vectors in single precision, which tells all but a few
candidates of a query apart, and settles those few in double precision. A final per-query
ranking merges the blocks. No row-level pairs are ever materialized, and no task holds more
than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VALUES = 2_097_152  # elements of all vectors in a block: 32,768 vectors of 64
MIN_BLOCKS = 6  # so that smaller inputs still keep 36 cores busy
TILE_SCORES = 4_194_304  # single-precision scores held at once
EXACT_PAIRS = 65_536  # pairs scored at once in double precision


def valid_vectors(df: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Vectors that are non-NULL, non-empty, free of NULL/NaN elements and of non-zero length."""
    v = F.col(vec_col)
    ok = (v.isNotNull() & (F.size(v) > 0)
          & ~F.exists(v, lambda x: x.isNull() | F.isnan(x))
          & (F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")) > 0))
    return df.where(ok).select(F.col(id_col).alias("vec_id"), v.alias("vec"))


def _unit_vectors(df: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of length one; vectors with an infinite element have no direction and are left out."""
    v = np.stack(df["vec"].to_numpy()).astype(np.float64)
    with np.errstate(invalid="ignore", over="ignore"):
        v /= np.linalg.norm(v, axis=1, keepdims=True)
    ok = np.isfinite(v).all(axis=1)
    return df["vec_id"].to_numpy()[ok], v[ok]


def _least_of_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row a score that at least ``k`` columns reach: the k-th largest of the maxima of column groups."""
    width = max(1, scores.shape[1] // max(64, 4 * k))
    groups = scores.shape[1] // width
    best = scores[:, :groups * width].reshape(len(scores), groups, width).max(axis=2)
    return -np.partition(-best, k - 1, axis=1)[:, k - 1:k]


def _best_pairs(qid: np.ndarray, q: np.ndarray, cid: np.ndarray, c: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` most similar candidates with another id for each query; ties take the smaller id."""
    by_id = np.argsort(cid, kind="stable")
    first, last = (np.searchsorted(cid[by_id], qid, side) for side in ("left", "right"))
    q32, c32 = q.astype(np.float32), np.ascontiguousarray(c.astype(np.float32).T)
    error = np.float32(2 * (q.shape[1] + 4) * np.finfo(np.float32).eps)  # twice what rounding can change a score by
    step, out = max(1, TILE_SCORES // len(cid)), []
    for start in range(0, len(qid), step):
        rows = slice(start, start + step)
        scores = q32[rows] @ c32
        own, end = first[rows].copy(), last[rows]
        while (left := np.flatnonzero(own < end)).size:
            scores[left, by_id[own[left]]] = -np.inf
            own[left] += 1
        near = scores > -np.inf if len(cid) <= k else scores >= np.maximum(_least_of_best(scores, k) - error, np.float32(-2))
        at, to = np.nonzero(near)
        at += start
        exact = np.concatenate([np.einsum("ij,ij->i", q[at[i:i + EXACT_PAIRS]], c[to[i:i + EXACT_PAIRS]])
                                for i in range(0, len(at), EXACT_PAIRS)] or [np.empty(0)])
        order = np.lexsort((cid[to], -exact, at))
        at, to, exact = at[order], to[order], exact[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at, "left")
        best = rank < k
        out.append(pd.DataFrame({"query_id": qid[at[best]], "candidate_id": cid[to[best]], "similarity": exact[best]}))
    return pd.concat(out, ignore_index=True)


def _block_topk(k: int):
    def score(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "candidate_id": pd.Series([], dtype="int64"),
                             "similarity": pd.Series([], dtype="float64")})]
        if not queries.empty and not cands.empty:
            sizes = cands["vec"].map(len)
            for dim, same_size in queries.groupby(queries["vec"].map(len)):
                if (sizes == dim).any():
                    (qid, q), (cid, c) = _unit_vectors(same_size), _unit_vectors(cands[sizes == dim])
                    if len(qid) and len(cid):
                        out.append(_best_pairs(qid, q, cid, c, k))
        return pd.concat(out[1:] or out, ignore_index=True)
    return score


def _n_blocks(vectors: DataFrame, block_values: int) -> int:
    """How many blocks hold all vectors with at most about ``block_values`` elements each."""
    n, values = vectors.agg(F.count(F.lit(1)), F.sum(F.size("vec"))).first()
    return max(1, math.ceil((values or 0) / block_values), min(MIN_BLOCKS, n // 1024))


def topk_similar(queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = BLOCK_VALUES) -> DataFrame:
    """For each query vector, the k most similar candidates by cosine; ties rank the smaller id first."""
    q_blocks = _n_blocks(queries, block_values)
    c_blocks = q_blocks if candidates is queries else _n_blocks(candidates, block_values)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    q2 = queries.withColumn("_qb", block(q_blocks)).withColumn("_cb", every(c_blocks))
    c2 = candidates.withColumn("_cb", block(c_blocks)).withColumn("_qb", every(q_blocks))
    # A partition for each pair of blocks, as a pair takes long whatever its size in bytes.
    pairs = lambda df: df.repartition(q_blocks * c_blocks, "_qb", "_cb").groupBy("_qb", "_cb")
    scored = (pairs(q2).cogroup(pairs(c2))
              .applyInPandas(lambda a, b: _block_topk(k)(a[["vec_id", "vec"]], b[["vec_id", "vec"]]),
                             "query_id bigint, candidate_id bigint, similarity double"))
    w = Window.partitionBy("query_id").orderBy(F.desc("similarity"), F.asc("candidate_id"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "candidate_id", "similarity"))
