"""Queries over the decode, pricing and derivation stages, each taking (spark, data folder).

Every function reads the input tables of ``root`` and returns a DataFrame with
the documented columns; defaults are the parameters of the standard report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow.operators import decode, enrich, pricing, trades
from swapflow.operators.decode import DECODED_COLUMNS
from swapflow.plans.pipeline import Pipeline
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink
from swapflow.sources import scans

SWAP_KEY_COLS = ["tx_hash", "log_index"]


# Reference SQL (DuckDB, tables as views under their names) for the default day.
SWAP_LOGS_OF_DAY_SQL = """
SELECT l.block_number, l.block_time, l.tx_hash, l.log_index, l.contract_address AS pool_address,
       l.topic0, l.topic1, l.topic2, l.data
FROM raw_logs l
WHERE CAST(timezone('UTC', l.block_time) AS DATE) = DATE '2025-11-17'
  AND lower(l.topic0) IN (SELECT lower(topic0) FROM event_layouts
                          WHERE family IN ('v2', 'signed', 'indexed', 'vault'))
"""


def scan_swap_logs(spark: SparkSession, root: str, day: str = "2025-11-17") -> DataFrame:
    p = Pipeline(spark, root)
    return scans.scan_swap_logs(p.raw_logs, p.t.event_layouts, day)


# Reference SQL (DuckDB) over the whole span.
AGGREGATOR_LOGS_SQL = """
SELECT l.block_number, l.block_time, l.tx_hash, l.log_index, l.contract_address, l.topic0, l.topic1, l.topic2,
       l.data, p.project AS aggregator_project
FROM raw_logs l
JOIN dim_protocols p ON lower(l.contract_address) = lower(p.address)
WHERE p.role = 'aggregator'
"""


def scan_aggregator_logs(spark: SparkSession, root: str, t1=None, t2=None) -> DataFrame:
    p = Pipeline(spark, root)
    return scans.scan_aggregator_logs(p.raw_logs, p.t.dim_protocols, t1, t2)


def _family(spark, root, family) -> DataFrame:
    p = Pipeline(spark, root)
    return decode.decode_family(p.raw_logs, p.t.event_layouts, p.t.dim_pools, p.t.dim_tokens, family)


def decode_v2_swaps(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "v2")


def decode_signed_swaps(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "signed")


def decode_indexed_swaps(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "indexed")


def decode_vault_swaps(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, "vault")


def decode_pool_swaps(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).decoded.drop("factory_address")


def quarantine_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantined logs to their own table (by UTC date) and return the stored rows."""
    rows = Pipeline(spark, root).quarantine
    path = fresh_path(spark, "raw_logs_quarantine")
    sink.write_keyed(rows, path, ["tx_hash", "log_index"])
    return spark.read.parquet(path).select(*rows.columns)


def decode_aggregator_events(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).agg_events


# Reference SQL (DuckDB): the latest valid tick per address, source and minute, highest price on ties.
STAGED_PRICES_SQL = """
WITH v AS (
  SELECT lower(contract_address) AS contract_address, source,
         date_trunc('minute', timezone('UTC', "timestamp")) AS minute, price_usd, "timestamp" AS tick_time
  FROM token_prices
  WHERE price_usd > 0
)
SELECT contract_address, source, minute, price_usd, tick_time, n_ticks
FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY contract_address, source, minute) AS n_ticks
  FROM v
  WINDOW w AS (PARTITION BY contract_address, source, minute ORDER BY tick_time DESC, price_usd DESC)
)
WHERE rn = 1
"""


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing.stage_prices(Pipeline(spark, root).t.token_prices)


def enrich_usd_asof(spark: SparkSession, root: str, tolerance_s: int = 900) -> DataFrame:
    p = Pipeline(spark, root)
    out = pricing.enrich_usd_asof(p.decoded, p.t.token_prices, tolerance_s=tolerance_s)
    return out.select("tx_hash", "log_index", "block_time", "token_sold_address", "token_sold_amount",
                      "price_usd", "amount_usd", "price_source", "price_staleness_seconds")


def enrich_usd_minute(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    out = pricing.enrich_usd_minute(p.decoded, p.t.token_prices)
    return out.select("tx_hash", "log_index", "block_time", "token_sold_address", "token_sold_amount",
                      "amount_usd", "price_source")


def attribute_parties(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.attribute_parties(p.decoded, p.t.tx_receipts).select(
        "tx_hash", "log_index", "taker", "maker", "tx_from", "tx_to")


def canonicalize_assets(spark: SparkSession, root: str, merge_wrapped: bool = False) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.canonicalize_assets(p.decoded, p.t.dim_tokens, merge_wrapped).select(
        "tx_hash", "log_index", "token_sold_asset_id", "token_bought_asset_id")


def filter_scope(spark: SparkSession, root: str, chain_id: int = 43114) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.filter_scope(p.decoded, p.t.tx_receipts, chain_id).select("tx_hash", "log_index", "block_time")


def attach_protocols(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.attach_protocols(p.decoded, p.t.dim_pools, p.t.dim_protocols, p.t.tx_receipts).select(
        "tx_hash", "log_index", "project", "version", "factory_address", "tx_to", "tx_to_role", "tx_to_project")


def flag_aggregator_internal(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.flag_aggregator_internal(p.decoded, p.agg_events).select(
        "tx_hash", "log_index", "is_aggregator_internal", "aggregator_project")


def filter_factory_allowlist(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.filter_factory_allowlist(p.decoded, p.t.dim_pools, p.t.dim_protocols).select(
        "tx_hash", "log_index", "pool_address", "project", "factory_address")


def attach_pool_tvl(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return enrich.attach_pool_tvl(p.decoded, p.t.pool_tvl).select(
        "tx_hash", "log_index", "pool_address", "block_time", "tvl_usd", "tvl_time")


def reconstruct_routes(spark: SparkSession, root: str) -> DataFrame:
    return trades.reconstruct_routes(Pipeline(spark, root).decoded)


def pool_swaps(spark: SparkSession, root: str) -> DataFrame:
    """dex_pool_swaps rows computed from the raw tables (the fact table's content)."""
    return Pipeline(spark, root).swaps


def user_trades(spark: SparkSession, root: str) -> DataFrame:
    """dex_user_trades rows computed from the raw tables (the fact table's content)."""
    return Pipeline(spark, root).user_trades


def trades_from_aggregator(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    out = pricing.enrich_usd_asof(trades.trades_from_aggregator(p.swaps, p.scoped_events), p.t.token_prices,
                                  ticks=p.ticks)
    return out.select("tx_hash", "event_log_index", "venue", "router_address", "n_hops", "taker",
                      "token_sold_address", "token_bought_address", "token_sold_amount", "token_bought_amount",
                      "amount_usd", "source_log_indexes", "derivation_method", "derivation_confidence")


def trades_from_router(spark: SparkSession, root: str, chain_hops: bool = True) -> DataFrame:
    p = Pipeline(spark, root)
    out = pricing.enrich_usd_asof(trades.trades_from_router(p.swaps, p.t.dim_protocols, p.scoped_events, chain_hops),
                                  p.t.token_prices, ticks=p.ticks)
    return out.select("tx_hash", "first_log_index", "venue", "router_address", "n_hops", "taker",
                      "token_sold_address", "token_bought_address", "token_sold_amount", "token_bought_amount",
                      "amount_usd", "source_log_indexes", "derivation_method", "derivation_confidence")


def trades_from_direct(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    out = trades.trades_from_direct(p.swaps, p.t.dim_protocols, p.scoped_events)
    return out.select("tx_hash", "log_index", "venue", "router_address", "n_hops", "taker",
                      "token_sold_address", "token_bought_address", "token_sold_amount", "token_bought_amount",
                      "amount_usd", "source_log_indexes", "derivation_method", "derivation_confidence")


def trade_lineage(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return trades.trade_lineage(p.user_trades, p.swaps)


def filter_confidence(spark: SparkSession, root: str, min_confidence: str = "high") -> DataFrame:
    from swapflow.operators.filters import filter_confidence as keep
    return keep(Pipeline(spark, root).user_trades, min_confidence).select(
        "chain_id", "tx_hash", "trade_index", "derivation_method", "derivation_confidence", "amount_usd")
