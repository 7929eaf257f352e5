"""Joins that attach dimensions and transaction context to pool swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.operators import pricing
from swapflow.schemas import CHAIN_ID


def receipts_view(receipts: DataFrame) -> DataFrame:
    """Receipt columns used by swaps, addresses lower-cased."""
    return receipts.select(
        "tx_hash", F.col("chain_id").alias("receipt_chain_id"), "success",
        F.lower("tx_from").alias("tx_from"), F.lower("tx_to").alias("tx_to"),
        "gas_used", "gas_price")


def attribute_parties(swaps: DataFrame, receipts: DataFrame) -> DataFrame:
    """Taker as decoded (the recipient), maker = the pool, and the transaction's sender and callee."""
    r = receipts.select("tx_hash", F.lower("tx_from").alias("tx_from"), F.lower("tx_to").alias("tx_to"))
    return (swaps.drop("tx_from", "tx_to").join(r, "tx_hash", "left")
            .withColumn("maker", F.col("pool_address")))


def filter_scope(swaps: DataFrame, receipts: DataFrame, chain_id: int = CHAIN_ID) -> DataFrame:
    """Swaps of one chain whose transaction succeeded; swaps without a receipt are dropped."""
    ok = receipts.where((F.col("chain_id") == chain_id) & F.col("success")).select("tx_hash")
    return swaps.join(ok, "tx_hash", "left_semi")


def drop_failed_or_foreign(swaps: DataFrame, receipts: DataFrame, chain_id: int = CHAIN_ID) -> DataFrame:
    """Drop swaps whose receipt is failed or of another chain; a missing receipt keeps the swap."""
    bad = receipts.where((F.col("chain_id") != chain_id) | ~F.col("success")).select("tx_hash")
    return swaps.join(bad, "tx_hash", "left_anti")


def canonicalize_assets(swaps: DataFrame, tokens: DataFrame, merge_wrapped: bool = False) -> DataFrame:
    """Asset ids of both sides from dim_tokens; optionally merge wrapped forms into their base asset."""
    asset = F.coalesce(F.col("wrapped_of"), F.col("asset_id")) if merge_wrapped else F.col("asset_id")
    dim = tokens.select(F.lower("token_address").alias("_addr"), asset.alias("_asset"))
    sold = dim.withColumnRenamed("_addr", "_s_addr").withColumnRenamed("_asset", "token_sold_asset_id")
    bought = dim.withColumnRenamed("_addr", "_b_addr").withColumnRenamed("_asset", "token_bought_asset_id")
    base = swaps.drop("token_sold_asset_id", "token_bought_asset_id")
    return (base.join(sold, F.lower(F.col("token_sold_address")) == F.col("_s_addr"), "left")
            .join(bought, F.lower(F.col("token_bought_address")) == F.col("_b_addr"), "left")
            .drop("_s_addr", "_b_addr"))


def aggregator_flags(agg_events: DataFrame) -> DataFrame:
    """Per transaction with aggregator events: the project of its lowest-log_index event."""
    return (agg_events.groupBy("tx_hash")
            .agg(F.min_by("aggregator_project", "log_index").alias("_agg_project")))


def flag_aggregator_internal(swaps: DataFrame, agg_events: DataFrame) -> DataFrame:
    """Mark every swap of a transaction that has an aggregator event, with that aggregator's project."""
    flags = aggregator_flags(agg_events)
    return (swaps.drop("is_aggregator_internal", "aggregator_project")
            .join(flags, "tx_hash", "left")
            .withColumn("is_aggregator_internal", F.col("_agg_project").isNotNull())
            .withColumnRenamed("_agg_project", "aggregator_project"))


def attach_protocols(swaps: DataFrame, pools: DataFrame, protocols: DataFrame,
                     receipts: DataFrame) -> DataFrame:
    """Pool project, version and factory, plus the role and project of the transaction's callee."""
    p = pools.select(F.lower("pool_address").alias("_pool"),
                                       F.col("project").alias("_p_project"),
                                       F.col("version").alias("_p_version"), F.col("factory_address").alias("_p_factory"))
    callee_pool = pools.select(F.lower("pool_address").alias("_callee_pool"))
    proto = protocols.select(F.lower("address").alias("_proto"),
                                               F.col("role").alias("_role"), F.col("project").alias("tx_to_project"))
    r = receipts.select("tx_hash", F.lower("tx_to").alias("tx_to"))
    out = (swaps.drop("tx_to")
           .join(p, F.col("pool_address") == F.col("_pool"), "left")
           .join(r, "tx_hash", "left")
           .join(proto, F.col("tx_to") == F.col("_proto"), "left")
           .join(callee_pool, F.col("tx_to") == F.col("_callee_pool"), "left")
           .withColumn("tx_to_role", F.coalesce(F.col("_role"),
                                                F.when(F.col("_callee_pool").isNotNull(), F.lit("pool"))))
           .withColumn("project", F.col("_p_project"))
           .withColumn("version", F.col("_p_version"))
           .withColumn("factory_address", F.col("_p_factory")))
    return out.drop("_pool", "_p_project", "_p_version", "_p_factory", "_proto", "_role", "_callee_pool")


def filter_factory_allowlist(swaps: DataFrame, pools: DataFrame, protocols: DataFrame) -> DataFrame:
    """Keep swaps of pools whose factory is an onboarded factory in dim_protocols."""
    allow = protocols.where(F.col("role") == "factory").select(F.lower("address").alias("_factory"))
    pool_factory = pools.select(F.lower("pool_address").alias("_pool"), F.lower("factory_address").alias("_factory"))
    allowed_pools = pool_factory.join(allow, "_factory", "left_semi").select("_pool")
    return swaps.join(allowed_pools, F.col("pool_address") == F.col("_pool"), "left_semi")


def latest_tvl(tvl: DataFrame) -> DataFrame:
    """Snapshots with a value, one per (pool, time): the highest value at a repeated time."""
    return (tvl.where(F.col("tvl_usd").isNotNull())
            .groupBy(F.lower("pool_address").alias("contract_address"), F.col("snapshot_time").alias("timestamp"))
            .agg(F.max("tvl_usd").alias("price_usd"))
            .withColumn("source", F.lit("tvl")))


def attach_pool_tvl(df: DataFrame, tvl: DataFrame, time_col: str = "block_time",
                    pool_col: str = "pool_address") -> DataFrame:
    """Attach the pool's latest liquidity snapshot at or before each row (no staleness limit)."""
    probes = df.select(F.lower(F.col(pool_col)).alias("token"), F.col(time_col).alias("time"))
    found = (pricing.asof_prices(probes, latest_tvl(tvl), tolerance_s=None)
             .select(F.col("token").alias("_tvl_pool"), F.col("time").alias("_tvl_t"),
                     F.col("price_usd").alias("tvl_usd"), F.col("tick_time").alias("tvl_time")))
    return (df.drop("tvl_usd", "tvl_time")
            .join(found, (F.lower(F.col(pool_col)) == F.col("_tvl_pool")) & (F.col(time_col) == F.col("_tvl_t")), "left")
            .drop("_tvl_pool", "_tvl_t"))
