"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``, both bigint) can reach.

    Each round hooks every node to its smallest neighbour, follows these hooks
    twice and merges the nodes that meet, so the rounds grow with the logarithm
    of the longest path. Returns ``node, component``; nodes without edges are absent.
    """
    ordered = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    edges = staged(ordered(edges), "edges")
    labels = None
    while not edges.isEmpty():
        hooks = edges.groupBy("node").agg(F.min("near").alias("root"))
        for _ in range(2):
            hooks = staged(hooks, "hooks")
            above = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            hooks = hooks.join(above, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        hooks = staged(hooks, "hooks")
        to = lambda name: hooks.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        merged = edges.join(to("node"), "node").join(to("near"), "near", "left")
        joined = hooks if labels is None else labels.withColumnRenamed("root", "near").join(to("near"), "near", "left").select(
            "node", F.coalesce("near_root", "near").alias("root")).unionByName(hooks.join(labels, "node", "left_anti"))
        labels = staged(joined, "labels")
        edges = staged(ordered(merged.select(F.col("node_root").alias("a"), F.coalesce("near_root", "near").alias("b"))), "edges")
    if labels is None:
        return edges.select("node", F.col("near").alias("component"))
    roots = labels.select(F.col("root").alias("node"), "root").distinct()
    return labels.unionByName(roots).distinct().select("node", F.col("root").alias("component"))
