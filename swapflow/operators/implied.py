"""DEX-implied prices for long-tail tokens and tiered USD pricing.

A long-tail token's price comes from its swaps against quote tokens (NAT,
USDA, USDB by default) in 5-minute buckets: quote amount x quote price over
token units. The price is stamped at the bucket end, so it never looks ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapflow.operators import enrich, pricing

QUOTE_ASSETS = ("NAT", "USDA", "USDB")
BUCKET_S = 300


def quote_legs(swaps: DataFrame, pools: DataFrame, tokens: DataFrame, prices: DataFrame,
               quote_assets=QUOTE_ASSETS, ticks: DataFrame | None = None) -> DataFrame:
    """Swaps in two-token pools between one quote and one non-quote token, with the quote side in USD.

    Swaps whose quote side has no price are skipped.
    """
    quotes = tokens.where(F.col("asset_id").isin(list(quote_assets))).select(F.lower("token_address").alias("_q")).distinct()
    two = pools.where(F.size("tokens") == 2).select(F.lower("pool_address").alias("_pool"))
    s = swaps.join(two, F.col("pool_address") == F.col("_pool"), "left_semi")
    s = (s.join(quotes.withColumnRenamed("_q", "_qs"), F.col("token_sold_address") == F.col("_qs"), "left")
          .join(quotes.withColumnRenamed("_q", "_qb"), F.col("token_bought_address") == F.col("_qb"), "left"))
    sold_is_quote = F.col("_qs").isNotNull() & F.col("_qb").isNull()
    bought_is_quote = F.col("_qb").isNotNull() & F.col("_qs").isNull()
    legs = s.where(sold_is_quote | bought_is_quote).select(
        "pool_address", "block_time",
        F.when(sold_is_quote, F.col("token_bought_address")).otherwise(F.col("token_sold_address")).alias("token_address"),
        F.when(sold_is_quote, F.col("token_bought_amount")).otherwise(F.col("token_sold_amount")).alias("units"),
        F.when(sold_is_quote, F.col("token_sold_address")).otherwise(F.col("token_bought_address")).alias("quote_token"),
        F.when(sold_is_quote, F.col("token_sold_amount")).otherwise(F.col("token_bought_amount")).alias("quote_amount"),
    )
    priced = pricing.enrich_usd_asof(legs, prices, token_col="quote_token", amount_col="quote_amount", ticks=ticks)
    return (priced.where(F.col("amount_usd").isNotNull())
            .withColumn("bucket_start", F.timestamp_seconds(F.floor(F.unix_seconds("block_time") / BUCKET_S) * BUCKET_S)))


def pool_bucket_prices(legs: DataFrame, tvl: DataFrame) -> DataFrame:
    """Per (token, bucket, pool): quote USD, units, swaps, price and the pool's TVL at the bucket end."""
    per_pool = (legs.groupBy("token_address", "bucket_start", "pool_address")
                .agg(F.sum("amount_usd").alias("quote_usd"), F.sum("units").alias("units"),
                     F.count(F.lit(1)).alias("n_swaps"))
                .withColumn("price_time", F.col("bucket_start") + F.expr("INTERVAL 5 MINUTES")))
    probes = per_pool.select(F.col("pool_address").alias("token"), F.col("price_time").alias("time"))
    depth = (pricing.asof_prices(probes, enrich.latest_tvl(tvl), tolerance_s=None)
             .select(F.col("token").alias("_p"), F.col("time").alias("_t"), F.col("price_usd").alias("tvl_usd")))
    return (per_pool.join(depth, (F.col("pool_address") == F.col("_p")) & (F.col("price_time") == F.col("_t")), "left")
            .drop("_p", "_t")
            .withColumn("pool_price", F.col("quote_usd") / F.col("units")))


def dex_implied_price(swaps, pools, tokens, prices, tvl, quote_assets=QUOTE_ASSETS, ticks=None) -> DataFrame:
    """Long-tail token price per 5 minutes from the deepest candidate pool against a quote token."""
    pp = pool_bucket_prices(quote_legs(swaps, pools, tokens, prices, quote_assets, ticks), tvl)
    w = Window.partitionBy("token_address", "price_time").orderBy(F.desc_nulls_last("tvl_usd"), F.asc("pool_address"))
    best = pp.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return best.select("token_address", "price_time", F.col("pool_price").alias("price_usd"), "pool_address",
                       F.col("n_swaps").cast("bigint").alias("n_swaps"))


def dex_vwap_price(swaps, pools, tokens, prices, tvl, min_tvl: float = 50_000.0, k: int = 3,
                   quote_assets=QUOTE_ASSETS, ticks=None) -> DataFrame:
    """Volume-weighted price over the k deepest pools with TVL >= min_tvl, with a low/high band."""
    pp = pool_bucket_prices(quote_legs(swaps, pools, tokens, prices, quote_assets, ticks), tvl)
    pp = pp.where(F.col("tvl_usd") >= F.lit(min_tvl))
    w = Window.partitionBy("token_address", "price_time").orderBy(F.desc("tvl_usd"), F.asc("pool_address"))
    top = pp.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return (top.groupBy("token_address", "price_time")
            .agg((F.sum("quote_usd") / F.sum("units")).alias("price_usd"), F.min("pool_price").alias("band_low"),
                 F.max("pool_price").alias("band_high"), F.count(F.lit(1)).cast("int").alias("n_pools")))


def enrich_usd_tiered(swaps: DataFrame, prices: DataFrame, implied: DataFrame, tokens: DataFrame,
                      feed_sources=("oracle_a", "vendor_b"), tolerance_s: int = 900) -> DataFrame:
    """Price from the first fresh tier: external feeds, then DEX-implied prices of the sold asset."""
    feed_ticks = pricing.best_tick_per_time(pricing.valid_ticks(prices.where(F.col("source").isin(list(feed_sources)))))
    tier1 = pricing.enrich_usd_asof(swaps, prices, tolerance_s, ticks=feed_ticks)
    assets = tokens.select(F.lower("token_address").alias("_addr"), "asset_id")
    implied_ticks = (implied.join(assets, F.col("token_address") == F.col("_addr"), "inner")
                     .select(F.col("asset_id").alias("contract_address"), F.col("price_time").alias("timestamp"),
                             "price_usd", F.lit("dex_implied").alias("source")))
    implied_ticks = pricing.best_tick_per_time(implied_ticks)
    t1 = tier1.select(*[F.col(c) for c in tier1.columns if c not in ("price_usd", "amount_usd", "price_source",
                                                                     "price_staleness_seconds")],
                      F.struct("price_usd", "price_source", "price_staleness_seconds").alias("_tier1"))
    tier2 = pricing.enrich_usd_asof(t1, prices, tolerance_s, token_col="token_sold_asset_id", ticks=implied_ticks)
    pick = F.when(F.col("_tier1.price_usd").isNotNull(), F.col("_tier1")).otherwise(
        F.struct("price_usd", "price_source", "price_staleness_seconds"))
    out = tier2.withColumn("_pick", pick).drop("price_usd", "price_source", "price_staleness_seconds", "_tier1")
    return (out.withColumn("price_usd", F.col("_pick.price_usd"))
            .withColumn("price_source", F.col("_pick.price_source"))
            .withColumn("price_staleness_seconds", F.col("_pick.price_staleness_seconds"))
            .withColumn("amount_usd", F.col("token_sold_amount") * F.col("price_usd"))
            .drop("_pick"))
