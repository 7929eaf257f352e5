"""Selective scans of the landed raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.functions.times import ts, to_datetime
from swapflow.operators.decode import LOG_COLUMNS, SWAP_FAMILIES, layouts_of


def scan_swap_logs(logs: DataFrame, layouts: DataFrame, day) -> DataFrame:
    """Swap-event logs of one UTC date, emitter renamed pool_address; repeats kept, nothing validated.

    The date filter is a plain range on block_time, so it reaches the Parquet
    scan (and prunes dt partitions of landed data).
    """
    start = to_datetime(day)
    lay = F.broadcast(layouts_of(layouts, SWAP_FAMILIES).select("layout_topic0"))
    sel = logs.where((F.col("block_time") >= ts(start)) & (F.col("block_time") < ts(start) + F.expr("INTERVAL 1 DAY")))
    return (sel.join(lay, F.lower(F.col("topic0")) == F.col("layout_topic0"), "left_semi")
            .select("block_number", "block_time", "tx_hash", "log_index",
                    F.col("contract_address").alias("pool_address"), "topic0", "topic1", "topic2", "data"))


def scan_aggregator_logs(logs: DataFrame, protocols: DataFrame, t1=None, t2=None) -> DataFrame:
    """Logs of any topic emitted by known aggregator contracts in [t1, t2); repeats kept."""
    aggs = protocols.where(F.col("role") == "aggregator").select(
        F.lower("address").alias("_agg"), F.col("project").alias("aggregator_project"))
    sel = logs
    if t1 is not None:
        sel = sel.where(F.col("block_time") >= ts(t1))
    if t2 is not None:
        sel = sel.where(F.col("block_time") < ts(t2))
    return (sel.select(*LOG_COLUMNS)
            .join(aggs, F.lower(F.col("contract_address")) == F.col("_agg"), "inner")
            .drop("_agg"))
