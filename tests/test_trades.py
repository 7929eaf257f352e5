"""Deriving trades moves swaps and logs no more often than it needs to."""

from __future__ import annotations

import re

from swapflow import schemas
from swapflow.operators import trades
from swapflow.plans.pipeline import Pipeline
from swapflow.sinks import tables as sink


def test_swaps_are_told_apart_by_callee_before_they_are_moved(spark):
    swaps = spark.range(3).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.DEX_POOL_SWAPS.fields])
    events = spark.range(3).selectExpr("string(id) AS tx_hash")
    protocols = spark.range(3).selectExpr("string(id) AS address", "'router' AS role", "'p' AS project")
    for found, filtered in ((trades.trades_from_router(swaps, protocols, events), "LeftSemi, (tx_to"),
                            (trades.trades_from_direct(swaps, protocols, events), "LeftAnti, (tx_to")):
        plan = found._jdf.queryExecution().analyzed().toString().replace("#", " ")
        assert plan.index("LeftAnti, (tx_hash") < plan.index(filtered)  # the lower line of a plan comes first


def test_aggregator_events_are_decoded_once(spark, data_root):
    p = Pipeline(spark, data_root)
    assert p.agg_events.count() > 0
    assert "Aggregate" not in p.agg_events._jdf.queryExecution().optimizedPlan().toString()


def test_priced_swaps_reach_the_upsert_without_another_move(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins shuffle as on large tables
    try:
        merged = sink.upsert_versioned(None, Pipeline(spark, data_root).pool_swaps(), schemas.POOL_SWAP_KEY, [])
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(tx_hash" in plan
    assert not re.search(r"hashpartitioning\([^)]*log_index", plan)
