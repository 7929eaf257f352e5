"""Collapsing pool swaps into the trades users intended.

Each transaction takes exactly one path, in priority order:

1. it has aggregator events: every event is a trade and owns the swaps of its route;
2. its callee is a known router: swaps merge by (sold, bought, taker), and
   consecutive groups chain into one trade when one buys what the next sells;
3. otherwise every swap is its own trade.

All windows and groupings are keyed by transaction, whose size is bounded by the
block gas limit, so no hot token or pool can skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapflow.operators import pricing
from swapflow.schemas import CHAIN_ID

TRADE_PATH_COLUMNS = [
    "tx_hash", "order_key", "block_number", "block_time", "venue", "is_aggregator",
    "aggregator_project", "router_address", "n_hops", "taker", "token_sold_address",
    "token_bought_address", "token_sold_amount", "token_bought_amount", "amount_usd",
    "source_log_indexes", "derivation_method", "derivation_confidence",
]

USER_TRADE_COLUMNS = [
    "chain_id", "tx_hash", "trade_index", "block_number", "block_time", "venue", "is_aggregator",
    "aggregator_project", "router_address", "n_hops", "taker", "token_sold_address",
    "token_bought_address", "token_sold_asset_id", "token_bought_asset_id", "token_sold_amount",
    "token_bought_amount", "amount_usd", "derivation_method", "source_log_indexes",
    "derivation_confidence", "decoder_version",
]


def router_addresses(protocols: DataFrame) -> DataFrame:
    """Known routers: lower-cased address and project."""
    return protocols.where(F.col("role") == "router").select(
        F.lower("address").alias("_router"), F.col("project").alias("_router_project"))


def trades_from_aggregator(swaps: DataFrame, agg_events: DataFrame) -> DataFrame:
    """One trade per aggregator event; each swap belongs to the next event after it, else the last event."""
    ev = agg_events.select("tx_hash", F.col("log_index").alias("event_log_index"), "block_number",
                           "block_time", "aggregator_project", "router_address", "taker",
                           "token_in_address", "token_out_address", "amount_in", "amount_out")
    tx_with_events = ev.select("tx_hash").distinct()
    sw = swaps.join(tx_with_events, "tx_hash", "left_semi").select(
        "tx_hash", "log_index", F.lit(None).cast("int").alias("_event"))
    marks = ev.select("tx_hash", F.col("event_log_index").alias("log_index"),
                      F.col("event_log_index").alias("_event"))
    w_after = Window.partitionBy("tx_hash").orderBy("log_index").rowsBetween(1, Window.unboundedFollowing)
    w_all = Window.partitionBy("tx_hash")
    owned = (sw.unionByName(marks)
             .withColumn("_next_event", F.first("_event", ignorenulls=True).over(w_after))
             .withColumn("_last_event", F.max("_event").over(w_all))
             .where(F.col("_event").isNull())
             .select("tx_hash", "log_index",
                     F.coalesce("_next_event", "_last_event").alias("event_log_index")))
    lineage = (owned.groupBy("tx_hash", "event_log_index")
               .agg(F.sort_array(F.collect_list("log_index")).alias("source_log_indexes")))
    out = ev.join(lineage, ["tx_hash", "event_log_index"], "left").withColumn(
        "source_log_indexes", F.coalesce("source_log_indexes", F.array().cast("array<int>")))
    return out.select(
        "tx_hash", "event_log_index", "block_number", "block_time",
        F.col("aggregator_project").alias("venue"), F.lit(True).alias("is_aggregator"),
        "aggregator_project", "router_address",
        F.size("source_log_indexes").alias("n_hops"), "taker",
        F.col("token_in_address").alias("token_sold_address"),
        F.col("token_out_address").alias("token_bought_address"),
        F.col("amount_in").alias("token_sold_amount"), F.col("amount_out").alias("token_bought_amount"),
        F.lit(None).cast("double").alias("amount_usd"),
        "source_log_indexes",
        F.lit("aggregator_event").alias("derivation_method"),
        F.lit("high").alias("derivation_confidence"),
        F.coalesce(F.try_element_at("source_log_indexes", F.lit(1)), F.col("event_log_index")).alias("order_key"),
    )


def trades_from_router(swaps: DataFrame, protocols: DataFrame, agg_events: DataFrame | None = None,
                       chain_hops: bool = True) -> DataFrame:
    """Routed transactions: merge swaps by (sold, bought, taker), chaining hops when enabled."""
    routers = router_addresses(protocols)
    sw = swaps.join(routers.select("_router"), F.col("tx_to") == F.col("_router"), "left_semi")  # first, so that only these are moved
    if agg_events is not None:
        sw = sw.join(agg_events.select("tx_hash"), "tx_hash", "left_anti")
    sw = sw.join(routers, F.col("tx_to") == F.col("_router"), "inner")
    groups = (sw.groupBy("tx_hash", "token_sold_address", "token_bought_address", "taker")
              .agg(F.sum("token_sold_amount").alias("sold_amount"),
                   F.sum("token_bought_amount").alias("bought_amount"),
                   F.min("log_index").alias("first_li"),
                   F.collect_list("log_index").alias("lis"),
                   F.count(F.lit(1)).alias("n_swaps"),
                   F.first("block_number").alias("block_number"),
                   F.first("block_time").alias("block_time"),
                   F.first("tx_to").alias("router_address"),
                   F.first("_router_project").alias("venue")))
    w = Window.partitionBy("tx_hash").orderBy("first_li")
    if chain_hops:
        starts = (F.lag("token_bought_address").over(w).isNull()
                  | (F.col("token_sold_address") != F.lag("token_bought_address").over(w)))
    else:
        starts = F.lit(True)
    numbered = (groups.withColumn("_start", starts.cast("int"))
                .withColumn("_trade_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    trades = (numbered.groupBy("tx_hash", "_trade_no")
              .agg(F.min_by(F.struct("token_sold_address", "sold_amount"), "first_li").alias("_first"),
                   F.max_by(F.struct("token_bought_address", "bought_amount", "taker"), "first_li").alias("_last"),
                   F.sum("n_swaps").cast("int").alias("n_hops"),
                   F.sort_array(F.flatten(F.collect_list("lis"))).alias("source_log_indexes"),
                   F.min("first_li").alias("first_log_index"),
                   F.first("block_number").alias("block_number"),
                   F.first("block_time").alias("block_time"),
                   F.first("router_address").alias("router_address"),
                   F.first("venue").alias("venue")))
    return trades.select(
        "tx_hash", "first_log_index", "block_number", "block_time", "venue",
        F.lit(False).alias("is_aggregator"), F.lit(None).cast("string").alias("aggregator_project"),
        "router_address", "n_hops", F.col("_last.taker").alias("taker"),
        F.col("_first.token_sold_address").alias("token_sold_address"),
        F.col("_last.token_bought_address").alias("token_bought_address"),
        F.col("_first.sold_amount").alias("token_sold_amount"),
        F.col("_last.bought_amount").alias("token_bought_amount"),
        F.lit(None).cast("double").alias("amount_usd"),
        "source_log_indexes",
        F.lit("pool_swap_collapse").alias("derivation_method"),
        F.lit("medium").alias("derivation_confidence"),
        F.col("first_log_index").alias("order_key"),
    )


def trades_from_direct(swaps: DataFrame, protocols: DataFrame, agg_events: DataFrame | None = None) -> DataFrame:
    """Every remaining swap (no aggregator event, callee not a router) is its own trade."""
    routers = router_addresses(protocols).select("_router")
    sw = swaps.join(routers, F.col("tx_to") == F.col("_router"), "left_anti")
    if agg_events is not None:
        sw = sw.join(agg_events.select("tx_hash"), "tx_hash", "left_anti")
    return sw.select(
        "tx_hash", "log_index", "block_number", "block_time", F.col("project").alias("venue"),
        F.lit(False).alias("is_aggregator"), F.lit(None).cast("string").alias("aggregator_project"),
        F.col("pool_address").alias("router_address"), F.lit(1).alias("n_hops"), "taker",
        "token_sold_address", "token_bought_address", "token_sold_amount", "token_bought_amount",
        "amount_usd", F.array(F.col("log_index")).alias("source_log_indexes"),
        F.lit("direct_pool").alias("derivation_method"), F.lit("high").alias("derivation_confidence"),
        F.col("log_index").alias("order_key"),
    )


def derive_user_trades(swaps: DataFrame, agg_events: DataFrame, protocols: DataFrame,
                       tokens: DataFrame, prices: DataFrame, decoder_version: str = "0.1.0",
                       chain_hops: bool = True, ticks: DataFrame | None = None) -> DataFrame:
    """All three paths with zero-based trade_index, asset ids, USD and lineage.

    ``swaps`` are dex_pool_swaps rows (priced, with tx_to); ``agg_events`` are
    decoded aggregator events already scoped like the swaps. Direct trades keep
    their swap's USD; aggregator and router trades are priced by their own sold
    token with the as-of rule.
    """
    agg = trades_from_aggregator(swaps, agg_events).drop("event_log_index")
    routed = trades_from_router(swaps, protocols, agg_events, chain_hops).drop("first_log_index")
    direct = trades_from_direct(swaps, protocols, agg_events).drop("log_index")
    composite = pricing.enrich_usd_asof(agg.unionByName(routed), prices, ticks=ticks).select(*TRADE_PATH_COLUMNS)
    trades = composite.unionByName(direct.select(*TRADE_PATH_COLUMNS))
    w = Window.partitionBy("tx_hash").orderBy("order_key")
    tok = tokens.select(F.lower("token_address").alias("_addr"), F.col("asset_id").alias("_asset"))
    sold = tok.withColumnRenamed("_addr", "_s").withColumnRenamed("_asset", "token_sold_asset_id")
    bought = tok.withColumnRenamed("_addr", "_b").withColumnRenamed("_asset", "token_bought_asset_id")
    out = (trades.withColumn("trade_index", (F.row_number().over(w) - 1).cast("int"))
           .join(sold, F.col("token_sold_address") == F.col("_s"), "left")
           .join(bought, F.col("token_bought_address") == F.col("_b"), "left")
           .withColumn("chain_id", F.lit(CHAIN_ID))
           .withColumn("decoder_version", F.lit(decoder_version))
           .withColumn("n_hops", F.col("n_hops").cast("int")))
    return out.select(*USER_TRADE_COLUMNS)


def reconstruct_routes(swaps: DataFrame) -> DataFrame:
    """Ordered route per transaction: pools, tokens and fees of its swaps by log index."""
    legs = F.sort_array(F.collect_list(F.struct("log_index", "pool_address", "token_sold_address",
                                                "token_bought_address", "fee_bps")))
    r = swaps.groupBy("tx_hash").agg(legs.alias("legs"))
    sold = F.col("legs.token_sold_address")
    bought = F.col("legs.token_bought_address")
    n = F.size("legs")
    chained = F.aggregate(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))), F.lit(True),
        lambda acc, i: acc & F.when(i <= n, F.try_element_at(sold, i) == F.try_element_at(bought, i - 1)).otherwise(F.lit(True)))
    return r.select(
        "tx_hash", n.cast("int").alias("n_swaps"),
        F.col("legs.log_index").alias("log_indexes"),
        F.col("legs.pool_address").alias("pools"),
        sold.alias("sold_tokens"), bought.alias("bought_tokens"),
        F.col("legs.fee_bps").alias("fees_bps"),
        F.concat(F.array(F.try_element_at(sold, F.lit(1))), bought).alias("token_path"),
        chained.alias("is_chained"),
    )


def trade_lineage(trades: DataFrame, swaps: DataFrame) -> DataFrame:
    """One row per (trade, source log index), joined to its pool swap."""
    exploded = trades.select("tx_hash", "trade_index", F.explode("source_log_indexes").alias("log_index"))
    sw = swaps.select("tx_hash", "log_index", "pool_address", "token_sold_address", "token_bought_address",
                      F.col("amount_usd").alias("swap_amount_usd"))
    return exploded.join(sw, ["tx_hash", "log_index"], "inner")
