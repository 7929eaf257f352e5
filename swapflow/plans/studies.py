"""Studies over the fact tables: arbitrage, liquidity providers' returns, regimes of capital flow and its lead over prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapflow.operators import arbitrage, leads, liquidity, metrics, regimes
from swapflow.plans.pipeline import AS_OF, SPAN_START, Pipeline


def detect_arbitrage(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose swaps lead back to their first token, and what the searcher kept after gas."""
    p = Pipeline(spark, root)
    return arbitrage.detect_arbitrage(p.swaps, p.t.tx_receipts, p.t.dim_tokens, p.t.token_prices, p.ticks)


def lp_returns(spark: SparkSession, root: str) -> DataFrame:
    """Weekly fees of constant-product pools against the loss from diverging prices."""
    p = Pipeline(spark, root)
    key = ["tx_hash", "log_index"]
    swaps = p.swaps.join(p.matched_logs.where("family = 'v2'").select(*key), key, "left_semi")
    return liquidity.lp_returns(swaps, p.t.dim_pools, p.t.pool_tvl, p.t.token_prices, p.ticks)


def flow_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady activity in each asset pair's hourly flow."""
    p = Pipeline(spark, root)
    mart = metrics.mart_capital_flow_hourly(metrics.attach_cohorts(p.user_trades, p.t.wallet_labels))
    return regimes.flow_regimes(mart, SPAN_START, AS_OF)


def flow_price_lead(spark: SparkSession, root: str) -> DataFrame:
    """Does each token's capital flow come before or after its price changes?"""
    p = Pipeline(spark, root)
    return leads.flow_price_lead(p.user_trades, p.ticks, SPAN_START, AS_OF)
