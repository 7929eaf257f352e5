"""Closed loops of swaps: transactions that end in the token they began with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.operators import economics, pricing


def closed_loops(swaps: DataFrame) -> DataFrame:
    """Transactions of two swaps or more in which each swap sells what the one before bought, and the last buys what the first sold.

    A transaction's swaps are few, as a block's gas limits them, so they fit in one row.
    """
    legs = F.sort_array(F.collect_list(F.struct("log_index", F.col("token_sold_address").alias("sold"), F.col("token_bought_address").alias("bought"),
                                                F.col("token_sold_amount").alias("amount_in"), F.col("token_bought_amount").alias("amount_out"))))
    paths = swaps.groupBy("tx_hash").agg(F.min("block_time").alias("block_time"), legs.alias("legs")).where(F.size("legs") >= 2)
    # Moving the last swap to the front puts each swap beside the one it must follow.
    before = F.concat(F.slice("legs", -1, 1), F.slice("legs", F.lit(1), F.size("legs") - 1))
    closed = F.forall(F.zip_with("legs", before, lambda leg, previous: leg["sold"] == previous["bought"]), lambda follows: follows)
    first, last = F.col("legs")[0], F.element_at("legs", -1)
    return paths.where(closed).select("tx_hash", "block_time", first["sold"].alias("start_token"), F.size("legs").alias("n_swaps"),
                                      first["amount_in"].alias("amount_in"), last["amount_out"].alias("amount_out"))


def detect_arbitrage(swaps: DataFrame, receipts: DataFrame, tokens: DataFrame, prices: DataFrame, ticks: DataFrame | None = None) -> DataFrame:
    """Closed loops with the searcher's profit in USD before and after gas; loops that lose money count too."""
    if ticks is None:
        ticks = pricing.best_tick_per_time(pricing.valid_ticks(prices))
    loops = closed_loops(swaps).withColumn("gain", F.col("amount_out") - F.col("amount_in"))
    loops = pricing.enrich_usd_asof(loops, prices, token_col="start_token", amount_col="gain", ticks=ticks)
    loops = economics.gas_cost(loops, receipts.select("tx_hash", "gas_used", "gas_price", F.col("tx_from").alias("searcher")), tokens, ticks)
    return loops.select("tx_hash", "block_time", "searcher", "start_token", "n_swaps", "amount_in", "amount_out", F.col("amount_usd").alias("profit_usd"),
                        "gas_fee_usd", (F.col("amount_usd") - F.col("gas_fee_usd")).alias("net_profit_usd"))
