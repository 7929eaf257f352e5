"""The semantic layer: one named measure over its own fact table.

A request names a measure, optional grouping columns and a time window. Each
measure reads exactly one fact table, so trade flow and pool turnover can
never be mixed; the bare name 'volume_usd' is refused as ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.operators import metrics

MEASURES = {
    "net_flow_usd": "dex_user_trades",
    "user_volume_usd": "dex_user_trades",
    "pool_volume_usd": "dex_pool_swaps",
    "liquidity_adjusted_flow": "dex_user_trades",
}

# Grouping columns per fact table, as expressions over its rows.
_BY = {
    "dex_user_trades": {
        "hour": lambda: F.date_trunc("hour", "block_time"),
        "day": lambda: F.date_trunc("day", "block_time"),
        "asset_pair": lambda: F.concat_ws("/", "token_sold_asset_id", "token_bought_asset_id"),
    },
    "dex_pool_swaps": {
        "hour": lambda: F.date_trunc("hour", "block_time"),
        "day": lambda: F.date_trunc("day", "block_time"),
        "asset_pair": lambda: F.concat_ws("/", "token_sold_asset_id", "token_bought_asset_id"),
        "project": lambda: F.col("project"),
        "pool": lambda: F.col("pool_address"),
    },
}


class MetricRequestError(ValueError):
    """A request that names no single unambiguous measure over one fact table."""


def resolve(metric: str, by) -> str:
    if metric == "volume_usd":
        raise MetricRequestError("'volume_usd' is ambiguous: ask for user_volume_usd or pool_volume_usd")
    if metric not in MEASURES:
        raise MetricRequestError(f"unknown metric {metric!r}")
    table = MEASURES[metric]
    for b in by:
        if b not in _BY[table]:
            raise MetricRequestError(f"{b!r} is not a column of {table}, the fact table of {metric}")
    return table


def query_metric(trades: DataFrame, swaps: DataFrame, lineage_tvl: DataFrame | None, metric: str = "user_volume_usd",
                 by=("day",), t1=None, t2=None) -> DataFrame:
    """Rows (metric, source_table, <by columns>, value) of one measure in [t1, t2)."""
    by = list(by)
    table = resolve(metric, by)
    keys = [_BY[table][b]().alias(b) for b in by]
    if metric == "pool_volume_usd":
        rows = metrics.in_window(swaps, t1, t2).where(~F.col("is_aggregator_internal"))
        value = F.sum("amount_usd")
    elif metric == "user_volume_usd":
        rows = metrics.in_window(trades, t1, t2)
        value = F.sum("amount_usd")
    elif metric == "net_flow_usd":
        # Net flow per ordered pair is antisymmetric; each trade adds its USD to (a, b) and removes it from (b, a).
        t = metrics.in_window(trades, t1, t2).where(
            F.col("token_sold_asset_id").isNotNull() & F.col("token_bought_asset_id").isNotNull()
            & (F.col("token_sold_asset_id") != F.col("token_bought_asset_id")))
        fwd = t.select("*", F.coalesce("amount_usd", F.lit(0.0)).alias("_v"))
        rev = t.select(*[c for c in t.columns if c not in ("token_sold_asset_id", "token_bought_asset_id")],
                       F.col("token_bought_asset_id").alias("token_sold_asset_id"),
                       F.col("token_sold_asset_id").alias("token_bought_asset_id"),
                       (-F.coalesce("amount_usd", F.lit(0.0))).alias("_v"))
        rows = fwd.unionByName(rev)
        value = F.sum("_v")
    else:
        min_tvl = lineage_tvl.groupBy("tx_hash", "trade_index").agg(F.min("tvl_usd").alias("_min_tvl"))
        rows = (metrics.in_window(trades, t1, t2).join(min_tvl, ["tx_hash", "trade_index"], "inner")
                .where(F.col("_min_tvl").isNotNull() & (F.col("_min_tvl") != 0) & F.col("amount_usd").isNotNull()))
        value = F.sum(F.col("amount_usd") / F.col("_min_tvl"))
    agg = rows.groupBy(*keys).agg(value.alias("value"))
    return agg.select(F.lit(metric).alias("metric"), F.lit(table).alias("source_table"), *by, "value")
