"""Pool depth metrics: utilization, LP risk, liquidity lookups per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.operators import enrich, pricing

_PERIOD_LENGTH = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS"}


def pool_utilization(swaps: DataFrame, tvl: DataFrame, grain: str = "day") -> DataFrame:
    """Per pool and period: USD volume over the pool's latest TVL at or before the period end."""
    vol = (swaps.groupBy(F.date_trunc(grain, "block_time").alias("period"), "pool_address")
           .agg(F.sum("amount_usd").alias("volume_usd")))
    # The period end is exclusive; 'at or before the end' includes a snapshot exactly at it.
    probes = vol.select(F.col("pool_address").alias("token"),
                        (F.col("period") + F.expr(_PERIOD_LENGTH[grain])).alias("time"))
    depth = (pricing.asof_prices(probes, enrich.latest_tvl(tvl), tolerance_s=None)
             .select(F.col("token").alias("_pool"), F.col("time").alias("_end"), F.col("price_usd").alias("tvl_usd")))
    out = vol.join(depth, (F.col("pool_address") == F.col("_pool"))
                   & ((F.col("period") + F.expr(_PERIOD_LENGTH[grain])) == F.col("_end")), "left")
    return out.select("period", "pool_address", "volume_usd", "tvl_usd",
                      F.when(F.col("tvl_usd") != 0, F.col("volume_usd") / F.col("tvl_usd")).alias("utilization"))


def lp_returns(swaps: DataFrame, pools: DataFrame, tvl: DataFrame, prices: DataFrame, ticks: DataFrame | None = None) -> DataFrame:
    """Weekly result of liquidity providers per constant-product pool: fees earned against holding both tokens.

    When one token's price changes by the factor k against the other's, such a pool is
    worth 2 sqrt(k) / (1 + k) of what its tokens would be worth unpooled. ``swaps`` are
    the swaps of these pools. A figure that rests on a missing price or depth is NULL.
    """
    if ticks is None:
        ticks = pricing.best_tick_per_time(pricing.valid_ticks(prices))
    end = F.col("week") + F.expr(_PERIOD_LENGTH["week"])
    fee = F.col("amount_usd") * F.col("fee_bps") / F.lit(10_000.0)
    weeks = swaps.groupBy(F.date_trunc("week", "block_time").alias("week"), "pool_address").agg(F.sum(fee).alias("fee_usd"))
    weeks = enrich.attach_pool_tvl(weeks.withColumn("week_end", end), tvl, "week_end")

    pair = pools.select(F.lower("pool_address").alias("pool_address"), F.posexplode("tokens").alias("side", "token"))
    sides = weeks.select("week", "week_end", "pool_address").join(pair.where("side < 2"), "pool_address").withColumn("token", F.lower("token"))
    instants = sides.select("week", "pool_address", "side", "token", F.explode(F.array("week", "week_end")).alias("time"))
    found = pricing.asof_prices(instants.select("token", "time"), ticks, tolerance_s=None)
    priced = instants.join(found, ["token", "time"], "left")
    at = lambda side, edge: F.max(F.when((F.col("side") == side) & (F.col("time") == (F.col("week") if edge == "start" else end)), F.col("price_usd")))
    ratio = F.try_divide(F.try_divide(at(0, "end"), at(0, "start")), F.try_divide(at(1, "end"), at(1, "start")))
    ratios = priced.groupBy("week", "pool_address").agg(ratio.alias("price_ratio"))
    k, fees = F.col("price_ratio"), F.try_divide("fee_usd", "tvl_usd")
    value = F.lit(2.0) * F.sqrt(k) / (F.lit(1.0) + k)
    return weeks.join(ratios, ["week", "pool_address"], "left").select(
        "week", "pool_address", "fee_usd", "tvl_usd", fees.alias("fee_return"), "price_ratio", value.alias("value_vs_holding"), (value + fees).alias("net_vs_holding"))
