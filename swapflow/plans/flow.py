"""Flow metric and mart queries, each taking (spark, data folder).

Metrics over user trades read only dex_user_trades; pool turnover reads only
dex_pool_swaps - the two are never added together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow.operators import enrich, metrics, trades
from swapflow.plans.pipeline import AS_OF, SPAN_START, Pipeline
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink

MAJOR_ASSETS = ["NAT", "USDA", "USDB", "WBTK", "WETK", "DEXG", "BTK"]


def gross_volume(spark: SparkSession, root: str, a: str = "NAT", b: str = "USDA",
                 t1="2025-11-03", t2="2025-12-01") -> DataFrame:
    """Flagship: units and USD of asset a sold for asset b in [t1, t2), from user trades."""
    return metrics.gross_volume(Pipeline(spark, root).user_trades, a, b, t1, t2)


def token_inflow_outflow(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    return metrics.token_inflow_outflow(Pipeline(spark, root).user_trades, t1, t2)


def net_flow(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    return metrics.net_flow(Pipeline(spark, root).user_trades, t1, t2)


def _with_cohorts(p: Pipeline) -> DataFrame:
    return metrics.attach_cohorts(p.user_trades, p.t.wallet_labels)


def attach_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return _with_cohorts(Pipeline(spark, root)).select("tx_hash", "trade_index", "taker", "taker_cohort")


def cohort_flow(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    return metrics.cohort_flow(_with_cohorts(Pipeline(spark, root)), t1, t2)


def pool_volume_usd(spark: SparkSession, root: str, include_internal: bool = True, t1=None, t2=None) -> DataFrame:
    return metrics.pool_volume_usd(Pipeline(spark, root).swaps, ("project", "pool_address"), include_internal, t1, t2)


def user_flow_usd(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    return metrics.user_flow_usd(Pipeline(spark, root).user_trades, ("venue", "derivation_method"), t1, t2)


def stored_mart(spark: SparkSession, rows: DataFrame, name: str, hour_col: str = "hour") -> DataFrame:
    """Write an hourly mart (partitioned by UTC date, whole hours replaced) and return the stored rows."""
    path = fresh_path(spark, name)
    sink.replace_hours(spark, path, rows, hour_col)
    return spark.read.parquet(path).select(*rows.columns)


def mart_capital_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    rows = metrics.mart_capital_flow_hourly(_with_cohorts(Pipeline(spark, root)))
    return stored_mart(spark, rows, "mart_capital_flow_hourly")


def mart_capital_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    return metrics.mart_capital_flow_daily(metrics.mart_capital_flow_hourly(_with_cohorts(Pipeline(spark, root))))


def mart_pool_turnover_hourly(spark: SparkSession, root: str) -> DataFrame:
    rows = metrics.mart_pool_turnover_hourly(Pipeline(spark, root).swaps)
    return stored_mart(spark, rows, "mart_pool_turnover_hourly")


def project_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.project_summary(Pipeline(spark, root).swaps)


def market_share(spark: SparkSession, root: str, fact: str = "swaps", grain: str = "day") -> DataFrame:
    p = Pipeline(spark, root)
    if fact == "swaps":
        return metrics.market_share(p.swaps, "project", grain)
    if fact == "trades":
        return metrics.market_share(p.user_trades, "venue", grain)
    raise ValueError(f"fact must be 'swaps' or 'trades', not {fact!r}")


def lineage_with_tvl(p: Pipeline) -> DataFrame:
    """Lineage rows of every trade with the TVL of the swap's pool at the swap."""
    swaps_tvl = enrich.attach_pool_tvl(p.swaps.select("tx_hash", "log_index", "pool_address", "block_time"),
                                       p.t.pool_tvl)
    lin = trades.trade_lineage(p.user_trades, p.swaps).select("tx_hash", "trade_index", "log_index")
    return lin.join(swaps_tvl.select("tx_hash", "log_index", "tvl_usd"), ["tx_hash", "log_index"], "left")


def liquidity_adjusted_flow(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    p = Pipeline(spark, root)
    return metrics.liquidity_adjusted_flow(p.user_trades, lineage_with_tvl(p), t1, t2)


def net_flow_matrix(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7, assets=None) -> DataFrame:
    return metrics.net_flow_matrix(Pipeline(spark, root).user_trades, assets or MAJOR_ASSETS, as_of, days)


def pool_utilization(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    from swapflow.operators.liquidity import pool_utilization as util
    p = Pipeline(spark, root)
    return util(p.swaps, p.t.pool_tvl, grain)
