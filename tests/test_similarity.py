"""The most similar vectors against brute force, and into how many blocks vectors are copied."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from swapflow.operators import similarity


def test_most_similar_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 4))
    vectors[100:140] = vectors[100]  # copies, which tie
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, [float("inf"), 1.0, 0.0, 0.0]), (901, [1.0, 2.0]), (902, [2.0, 4.0]), (903, [0.0, 0.0])]
    valid = similarity.valid_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = {}
    for r in similarity.topk_similar(valid, valid, k=5, block_values=500).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["candidate_id"], round(r["similarity"], 9)))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {901: [(902, 1.0)], 902: [(901, 1.0)]}
    for q in range(300):
        scores = [(-round(float(np.dot(unit[q], unit[c])), 9), c) for c in range(300) if c != q]
        expected[q] = [(c, -s) for s, c in sorted(scores)[:5]]
    assert found == expected


def test_short_vectors_are_not_copied_into_many_blocks(spark):
    ids = spark.range(60_000).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7 + 1.0, F.lit(1.0)).alias("vec"))
    plan = similarity.topk_similar(ids, ids)._jdf.queryExecution().optimizedPlan().toString()
    assert "pmod(xxhash64(id#" in plan and "[0,1,2,3,4,5]" in plan
