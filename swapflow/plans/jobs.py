"""Batch jobs that write tables, and their (spark, data folder) query forms.

A job takes explicit output paths. The query form runs the job into fresh
folders under the shared folder (``spark.checkpoint.dir``) and returns the rows
read back, so what is returned is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow import schemas
from swapflow.functions import hexwords as hx
from swapflow.operators import metrics, pricing, quality
from swapflow.plans.pipeline import AS_OF, Pipeline
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink
from swapflow.sources.tables import read_table

POOL_SWAP_COLUMNS = [f.name for f in schemas.DEX_POOL_SWAPS.fields]
USER_TRADE_COLUMNS = [f.name for f in schemas.DEX_USER_TRADES.fields]
# Columns an equal-or-newer decoder version may rewrite on an existing key.
POOL_SWAP_UPDATE_COLUMNS = ["token_sold_amount", "token_bought_amount", "amount_usd", "price_source",
                            "price_staleness_seconds", "decoder_version"]


def run_load_pool_swaps(spark: SparkSession, root: str, table_path: str, quarantine_path: str,
                        decoder_version: str = "0.1.0", raw_logs: DataFrame | None = None) -> None:
    """Hourly batch job: raw logs -> quarantine + version-guarded upsert of dex_pool_swaps by date."""
    p = Pipeline(spark, root, decoder_version, raw_logs)
    sink.write_keyed(p.quarantine, quarantine_path, ["tx_hash", "log_index"])
    sink.write_upsert(spark, table_path, p.pool_swaps(), schemas.POOL_SWAP_KEY, POOL_SWAP_UPDATE_COLUMNS,
                      POOL_SWAP_COLUMNS)


def run_derive_user_trades(spark: SparkSession, root: str, swaps_path: str, trades_path: str,
                           decoder_version: str = "0.1.0") -> None:
    """Derive trades from the stored pool swaps; every touched transaction's trades are replaced whole."""
    from swapflow.operators import trades as tr
    p = Pipeline(spark, root, decoder_version)
    swaps = spark.read.parquet(swaps_path).select(*POOL_SWAP_COLUMNS)
    derived = tr.derive_user_trades(swaps, p.scoped_events, p.t.dim_protocols, p.t.dim_tokens, p.t.token_prices,
                                    decoder_version, ticks=p.ticks)
    replace_transactions(spark, trades_path, derived)


def replace_transactions(spark: SparkSession, trades_path: str, derived: DataFrame) -> None:
    """Replace all stored trades of every transaction in ``derived`` with its rows (by date partition)."""
    new = sink.with_date_partition(derived.select(*USER_TRADE_COLUMNS))
    if sink.path_exists(spark, trades_path):
        touched_days = new.select(sink.DATE_PARTITION).distinct()
        stored = spark.read.parquet(trades_path).join(F.broadcast(touched_days), sink.DATE_PARTITION, "left_semi")
        keep = stored.join(new.select("tx_hash").distinct(), "tx_hash", "left_anti").select(*USER_TRADE_COLUMNS, sink.DATE_PARTITION)
        new = keep.unionByName(new)
    sink.overwrite_partitions(new, trades_path, [sink.DATE_PARTITION])  # removes old files only after the new ones are written


def load_pool_swaps(spark: SparkSession, root: str, decoder_version: str = "0.1.0") -> DataFrame:
    """Run the pool-swap load into a fresh table and return the stored rows."""
    table, quarantine = fresh_path(spark, "dex_pool_swaps"), fresh_path(spark, "raw_logs_quarantine")
    run_load_pool_swaps(spark, root, table, quarantine, decoder_version)
    return spark.read.parquet(table).select(*POOL_SWAP_COLUMNS)


def derive_user_trades(spark: SparkSession, root: str, decoder_version: str = "0.1.0") -> DataFrame:
    """Load pool swaps, derive trades into a fresh dex_user_trades table and return its rows."""
    swaps, trades_path = fresh_path(spark, "dex_pool_swaps"), fresh_path(spark, "dex_user_trades")
    run_load_pool_swaps(spark, root, swaps, fresh_path(spark, "raw_logs_quarantine"), decoder_version)
    run_derive_user_trades(spark, root, swaps, trades_path, decoder_version)
    return spark.read.parquet(trades_path).select(*USER_TRADE_COLUMNS)


def land_raw_logs(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    logs = read_table(spark, root, "raw_logs")
    return sink.land_raw_logs(logs, fresh_path(spark, "raw_logs_landed"), t1, t2)


def write_clustered_swaps(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_path(spark, "dex_pool_swaps_clustered")
    sink.write_clustered(Pipeline(spark, root).swaps, path)
    return spark.read.parquet(path).select("chain_id", "tx_hash", "log_index", "block_time", "token_sold_asset_id",
                                           "token_bought_asset_id", "amount_usd")


def export_flow_snapshot(spark: SparkSession, root: str, t1="2025-11-10", t2="2025-11-17") -> DataFrame:
    p = Pipeline(spark, root)
    mart = metrics.mart_capital_flow_hourly(metrics.attach_cohorts(p.user_trades, p.t.wallet_labels))
    return sink.export_snapshot(mart, fresh_path(spark, "flow_snapshot_parquet"), fresh_path(spark, "flow_snapshot_csv"),
                                t1, t2)


def apply_retention(spark: SparkSession, root: str, as_of=AS_OF, expire_days: int | None = None) -> DataFrame:
    path = fresh_path(spark, "dex_pool_swaps_tiers")
    tiered = sink.retention_tiers(Pipeline(spark, root).swaps, as_of, expire_days)
    sink.write_tiers(tiered, path)
    return spark.read.parquet(path).select("chain_id", "tx_hash", "log_index", "block_time", "tier")


def repair_decimals(stored: DataFrame, tokens: DataFrame, corrected: DataFrame, prices: DataFrame,
                    ticks: DataFrame | None = None) -> DataFrame:
    """Rescale stored swaps whose sold or bought token's decimals changed, and price them again."""
    old = tokens.select(F.lower("token_address").alias("_a"), F.col("decimals").alias("_old"))
    new = corrected.select(F.lower("token_address").alias("_a"), F.col("decimals").alias("_new"))
    changed = old.join(new, "_a").where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_a", "_new")
    s = (stored.join(changed.withColumnRenamed("_a", "_sa").withColumnRenamed("_new", "_sd"),
                     F.col("token_sold_address") == F.col("_sa"), "left")
         .join(changed.withColumnRenamed("_a", "_ba").withColumnRenamed("_new", "_bd"),
               F.col("token_bought_address") == F.col("_ba"), "left")
         .where(F.col("_sa").isNotNull() | F.col("_ba").isNotNull()))
    s = (s.withColumn("token_sold_amount", F.when(F.col("_sa").isNotNull(), hx.scale_amount(F.col("token_sold_amount_raw"), F.col("_sd")))
                      .otherwise(F.col("token_sold_amount")))
         .withColumn("token_bought_amount", F.when(F.col("_ba").isNotNull(), hx.scale_amount(F.col("token_bought_amount_raw"), F.col("_bd")))
                     .otherwise(F.col("token_bought_amount"))))
    return pricing.enrich_usd_asof(s, prices, ticks=ticks).select(
        "tx_hash", "log_index", "token_sold_amount", "token_bought_amount", "amount_usd")


def corrected_decimals(tokens: DataFrame, flagged: DataFrame, decimals: int = 18) -> DataFrame:
    """dim_tokens with ``decimals`` applied to every flagged token address."""
    f = flagged.select(F.lower("token_sold_address").alias("_f")).distinct()
    return (tokens.join(f, F.lower("token_address") == F.col("_f"), "left")
            .withColumn("decimals", F.when(F.col("_f").isNotNull(), F.lit(decimals)).otherwise(F.col("decimals")))
            .drop("_f"))


def repair_decimals_query(spark: SparkSession, root: str, as_of=AS_OF, decimals: int = 18) -> DataFrame:
    p = Pipeline(spark, root)
    flagged = quality.dq_wrong_decimals(p.swaps, as_of)
    return repair_decimals(p.swaps, p.t.dim_tokens, corrected_decimals(p.t.dim_tokens, flagged, decimals),
                           p.t.token_prices, ticks=p.ticks)
