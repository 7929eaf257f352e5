"""Flow metrics and marts over user trades and pool swaps.

Rule: pool swaps and user trades are never added together - a routed trade
would be counted once per hop. Measures over trades read only dex_user_trades;
pool turnover reads only dex_pool_swaps. A missing price stays NULL: USD sums
skip it and report ``n_unpriced`` beside the total.

Aggregations run partial-then-final, so a hot pair or pool is reduced on the
map side before any shuffle. Mirrored (b, a) rows are produced from the small
per-pair result, never from the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapflow.functions.times import ts

COHORTS = ("cex_deposit", "smart_money", "retail", "mev_bot", "contract")


def in_window(df: DataFrame, t1=None, t2=None, col: str = "block_time") -> DataFrame:
    """Rows with ``t1 <= col < t2``; either bound may be None."""
    if t1 is not None:
        df = df.where(F.col(col) >= ts(t1))
    if t2 is not None:
        df = df.where(F.col(col) < ts(t2))
    return df


def usd_sum(col: str = "amount_usd") -> F.Column:
    return F.sum(col)


def n_unpriced(col: str = "amount_usd") -> F.Column:
    return F.count_if(F.col(col).isNull()).cast("bigint")


def gross_volume(trades: DataFrame, a: str, b: str, t1=None, t2=None) -> DataFrame:
    """Units and USD of asset ``a`` sold for asset ``b`` in [t1, t2); exactly one row."""
    sel = in_window(trades, t1, t2).where(
        (F.col("token_sold_asset_id") == F.lit(a)) & (F.col("token_bought_asset_id") == F.lit(b)))
    agg = sel.agg(
        F.coalesce(F.sum("token_sold_amount"), F.lit(0.0)).alias("units_sold"),
        F.coalesce(F.sum("token_bought_amount"), F.lit(0.0)).alias("units_bought"),
        usd_sum().alias("volume_usd"),
        F.count(F.lit(1)).alias("n_trades"),
        n_unpriced().alias("n_unpriced"))
    return agg.select(F.lit(a).alias("token_a_asset_id"), F.lit(b).alias("token_b_asset_id"), "*")


def token_inflow_outflow(trades: DataFrame, t1=None, t2=None) -> DataFrame:
    """Per asset: units, USD and count of trades selling it and of trades buying it."""
    sel = in_window(trades, t1, t2)
    sold = (sel.where(F.col("token_sold_asset_id").isNotNull())
            .groupBy(F.col("token_sold_asset_id").alias("asset_id"))
            .agg(F.sum("token_sold_amount").alias("units_sold"), F.sum("amount_usd").alias("sold_usd"),
                 F.count(F.lit(1)).alias("n_sold")))
    bought = (sel.where(F.col("token_bought_asset_id").isNotNull())
              .groupBy(F.col("token_bought_asset_id").alias("asset_id"))
              .agg(F.sum("token_bought_amount").alias("units_bought"), F.sum("amount_usd").alias("bought_usd"),
                   F.count(F.lit(1)).alias("n_bought")))
    out = sold.join(bought, "asset_id", "full_outer")
    return out.select(
        "asset_id",
        F.coalesce("units_sold", F.lit(0.0)).alias("units_sold"),
        F.coalesce("units_bought", F.lit(0.0)).alias("units_bought"),
        "sold_usd", "bought_usd",
        F.coalesce("n_sold", F.lit(0)).cast("bigint").alias("n_sold"),
        F.coalesce("n_bought", F.lit(0)).cast("bigint").alias("n_bought"))


def _directed_pairs(trades: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Priced USD and count per (extra keys, sold asset, bought asset) of distinct, non-NULL assets."""
    sel = trades.where(F.col("token_sold_asset_id").isNotNull() & F.col("token_bought_asset_id").isNotNull()
                       & (F.col("token_sold_asset_id") != F.col("token_bought_asset_id")))
    return (sel.groupBy(*extra_keys, F.col("token_sold_asset_id").alias("a"),
                        F.col("token_bought_asset_id").alias("b"))
            .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("g"), F.count(F.lit(1)).alias("n")))


def pair_flows(trades: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Both directions of every traded unordered pair: gross_ab, gross_ba, net and n_ab."""
    d = _directed_pairs(trades, extra_keys)
    fwd = d.select(*extra_keys, "a", "b", F.col("g").alias("g_ab"), F.lit(0.0).alias("g_ba"),
                   F.col("n").alias("n_ab"))
    mirror = d.select(*extra_keys, F.col("b").alias("a"), F.col("a").alias("b"), F.lit(0.0).alias("g_ab"),
                      F.col("g").alias("g_ba"), F.lit(0).cast("bigint").alias("n_ab"))
    return (fwd.unionByName(mirror).groupBy(*extra_keys, "a", "b")
            .agg(F.sum("g_ab").alias("g_ab"), F.sum("g_ba").alias("g_ba"), F.sum("n_ab").alias("n_ab"))
            .withColumn("net", F.col("g_ab") - F.col("g_ba")))


def net_flow(trades: DataFrame, t1=None, t2=None) -> DataFrame:
    """Net USD per ordered asset pair: a sold for b minus b sold for a; net(a,b) = -net(b,a)."""
    p = pair_flows(in_window(trades, t1, t2), [])
    return p.select(F.col("a").alias("token_a_asset_id"), F.col("b").alias("token_b_asset_id"),
                    F.col("g_ab").alias("gross_ab_usd"), F.col("g_ba").alias("gross_ba_usd"),
                    F.col("net").alias("net_flow_usd"), F.col("n_ab").cast("bigint").alias("n_ab"))


def clean_labels(labels: DataFrame) -> DataFrame:
    """One cohort per address: known cohorts only; highest confidence, latest label, smallest cohort."""
    l = labels.select(F.lower(F.trim("address")).alias("address"), F.lower(F.trim("cohort")).alias("cohort"),
                      "confidence", "labelled_at", "label_source")
    l = l.where(F.col("cohort").isin(list(COHORTS)))
    order = F.struct(F.coalesce(-F.col("confidence"), F.lit(float("inf"))), -F.unix_micros("labelled_at"),
                     F.col("cohort"))
    return (l.groupBy("address")
            .agg(F.min_by(F.struct("cohort", "label_source"), order).alias("w"))
            .select("address", F.col("w.cohort").alias("cohort"), F.col("w.label_source").alias("label_source")))


def attach_cohorts(trades: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the taker's cohort; unlabelled takers are retail."""
    lab = clean_labels(labels).select(F.col("address").alias("_addr"), F.col("cohort").alias("_cohort"))
    return (trades.drop("taker_cohort").join(lab, F.lower(F.col("taker")) == F.col("_addr"), "left")
            .withColumn("taker_cohort", F.coalesce("_cohort", F.lit("retail")))
            .drop("_addr", "_cohort"))


def cohort_flow(trades_with_cohort: DataFrame, t1=None, t2=None) -> DataFrame:
    """Gross and net USD per taker cohort and ordered asset pair."""
    p = pair_flows(in_window(trades_with_cohort, t1, t2), ["taker_cohort"])
    return p.select("taker_cohort", F.col("a").alias("token_a_asset_id"), F.col("b").alias("token_b_asset_id"),
                    F.col("g_ab").alias("gross_volume_usd"), F.col("net").alias("net_flow_usd"),
                    F.col("n_ab").cast("bigint").alias("n_trades"))


def mart_capital_flow_hourly(trades_with_cohort: DataFrame, grain: str = "hour") -> DataFrame:
    """Gross, net and count per time bucket, directed asset pair and taker cohort, both directions."""
    t = trades_with_cohort.withColumn("bucket", F.date_trunc(grain, "block_time"))
    p = pair_flows(t, ["bucket", "taker_cohort"])
    return p.select(F.col("bucket").alias(grain), F.col("a").alias("token_a_asset_id"),
                    F.col("b").alias("token_b_asset_id"), "taker_cohort",
                    F.col("g_ab").alias("gross_volume_usd"), F.col("net").alias("net_flow_usd"),
                    F.col("n_ab").cast("bigint").alias("n_trades"),
                    F.lit("dex_user_trades").alias("source_table"))


def mart_capital_flow_daily(hourly: DataFrame) -> DataFrame:
    """The hourly capital-flow mart summed to UTC days."""
    return (hourly.groupBy(F.date_trunc("day", "hour").alias("day"), "token_a_asset_id", "token_b_asset_id",
                           "taker_cohort")
            .agg(F.sum("gross_volume_usd").alias("gross_volume_usd"), F.sum("net_flow_usd").alias("net_flow_usd"),
                 F.sum("n_trades").cast("bigint").alias("n_trades"))
            .withColumn("source_table", F.lit("dex_user_trades")))


def mart_pool_turnover_hourly(swaps: DataFrame) -> DataFrame:
    """Swap count, USD volume and fees per pool-hour, aggregator hops included."""
    fee = F.col("amount_usd") * F.col("fee_bps") / F.lit(10_000.0)
    return (swaps.groupBy(F.date_trunc("hour", "block_time").alias("hour"), "pool_address")
            .agg(F.count(F.lit(1)).alias("swap_count"), F.sum("amount_usd").alias("volume_usd"),
                 F.sum(fee).alias("fee_usd")))


def pool_volume_usd(swaps: DataFrame, by=("project", "pool_address"), include_internal: bool = True,
                    t1=None, t2=None) -> DataFrame:
    """Pool turnover in USD from pool swaps only."""
    s = in_window(swaps, t1, t2)
    if not include_internal:
        s = s.where(~F.col("is_aggregator_internal"))
    return s.groupBy(*by).agg(F.sum("amount_usd").alias("volume_usd"),
                              F.count(F.lit(1)).alias("n_swaps"), n_unpriced().alias("n_unpriced"))


def user_flow_usd(trades: DataFrame, by=("venue", "derivation_method"), t1=None, t2=None) -> DataFrame:
    """Capital moved by users in USD, from user trades only."""
    return (in_window(trades, t1, t2).groupBy(*by)
            .agg(F.sum("amount_usd").alias("user_volume_usd"), F.count(F.lit(1)).alias("n_trades"),
                 n_unpriced().alias("n_unpriced")))


def project_summary(swaps: DataFrame) -> DataFrame:
    """Per project: swaps, USD, first and last swap, distinct pools and distinct sold assets."""
    return (swaps.groupBy("project")
            .agg(F.count(F.lit(1)).alias("n_swaps"), F.sum("amount_usd").alias("total_usd"),
                 F.min("block_time").alias("first_swap"), F.max("block_time").alias("last_swap"),
                 F.countDistinct("pool_address").alias("n_pools"),
                 F.countDistinct("token_sold_asset_id").alias("n_sold_assets"))
            .orderBy("project"))


def market_share(fact: DataFrame, name_col: str, grain: str = "day") -> DataFrame:
    """Share of priced USD volume per period and name, ranked within the period."""
    v = (fact.where(F.col("amount_usd").isNotNull())
         .groupBy(F.date_trunc(grain, "block_time").alias("period"), F.col(name_col).alias("name"))
         .agg(F.sum("amount_usd").alias("volume_usd")))
    w = Window.partitionBy("period")
    return (v.withColumn("share", F.col("volume_usd") / F.sum("volume_usd").over(w))
            .withColumn("rank", F.row_number().over(w.orderBy(F.desc("volume_usd"), F.asc("name"))).cast("int")))


def liquidity_adjusted_flow(trades: DataFrame, lineage_tvl: DataFrame, t1=None, t2=None) -> DataFrame:
    """Per ordered asset pair: sum of each trade's USD over the smallest pool TVL on its route.

    ``lineage_tvl`` has one row per (tx_hash, trade_index, log_index) with the
    swap's tvl_usd (from the pool's latest snapshot at or before the swap).
    """
    min_tvl = (lineage_tvl.groupBy("tx_hash", "trade_index").agg(F.min("tvl_usd").alias("min_tvl")))
    t = (in_window(trades, t1, t2).join(min_tvl, ["tx_hash", "trade_index"], "inner")
         .where(F.col("min_tvl").isNotNull() & (F.col("min_tvl") != 0) & F.col("amount_usd").isNotNull()))
    return (t.groupBy("token_sold_asset_id", "token_bought_asset_id")
            .agg(F.sum(F.col("amount_usd") / F.col("min_tvl")).alias("adjusted_flow"),
                 F.sum("amount_usd").alias("volume_usd"), F.count(F.lit(1)).alias("n_trades")))


def net_flow_matrix(trades: DataFrame, assets, as_of, days: int = 7) -> DataFrame:
    """Asset-by-asset net USD flow over the last ``days`` days, one column per asset."""
    assets = list(assets)
    sel = trades.where((F.col("block_time") >= ts(as_of) - F.make_interval(days=F.lit(days)))
                       & (F.col("block_time") < ts(as_of))
                       & F.col("token_sold_asset_id").isin(assets) & F.col("token_bought_asset_id").isin(assets))
    flows = pair_flows(sel, [])
    spark = trades.sparkSession
    rows = spark.createDataFrame([(a,) for a in assets], "asset string")
    pivoted = (flows.groupBy(F.col("a").alias("asset")).pivot("b", assets).agg(F.first("net")))
    out = rows.join(pivoted, "asset", "left")
    return out.select("asset", *[F.coalesce(F.col(f"`{b}`"), F.lit(0.0)).alias(b) for b in assets])
