"""Declared schemas of the input tables and of the two fact tables.

Inputs are always read with these schemas, so a file whose columns drift is
caught at read time instead of being silently inferred.
"""

from pyspark.sql import types as T

RAW_LOGS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("topic0", T.StringType()),
    T.StructField("topic1", T.StringType()),
    T.StructField("topic2", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])

TX_RECEIPTS = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("chain_id", T.IntegerType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_time", T.TimestampType()),
    T.StructField("tx_from", T.StringType()),
    T.StructField("tx_to", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("gas_price", T.LongType()),
])

TOKEN_PRICES = T.StructType([
    T.StructField("contract_address", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

POOL_TVL = T.StructType([
    T.StructField("pool_address", T.StringType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("tvl_usd", T.DoubleType()),
])

WALLET_LABELS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("label_source", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("confidence", T.DoubleType()),
])

EXTERNAL_VOLUME = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("token_pair", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("volume_usd", T.DoubleType()),
])

VALIDATOR_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("member_id", T.StringType()),
])

VALIDATOR_CHURN_HOURLY = T.StructType([
    T.StructField("block_time_hour", T.TimestampType()),
    T.StructField("previous_hour", T.TimestampType()),
    T.StructField("validators_added", T.LongType()),
    T.StructField("validators_departed", T.LongType()),
    T.StructField("net_validator_change", T.LongType()),
    T.StructField("active_validators", T.LongType()),
])

DIM_TOKENS = T.StructType([
    T.StructField("token_address", T.StringType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("wrapped_of", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
])

DIM_POOLS = T.StructType([
    T.StructField("pool_address", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("factory_address", T.StringType()),
    T.StructField("fee_bps", T.IntegerType()),
])

DIM_PROTOCOLS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("factory_address", T.StringType()),
    T.StructField("onboarded_at", T.TimestampType()),
])

EVENT_LAYOUTS = T.StructType([
    T.StructField("topic0", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("n_words", T.IntegerType()),
    T.StructField("slot_names", T.ArrayType(T.StringType())),
])

DECODER_DEPLOYMENTS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("decoder_version", T.StringType()),
    T.StructField("deployed_at", T.TimestampType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

TABLE_SCHEMAS = {
    "raw_logs": RAW_LOGS,
    "tx_receipts": TX_RECEIPTS,
    "token_prices": TOKEN_PRICES,
    "pool_tvl": POOL_TVL,
    "wallet_labels": WALLET_LABELS,
    "external_volume": EXTERNAL_VOLUME,
    "validator_snapshots": VALIDATOR_SNAPSHOTS,
    "dim_tokens": DIM_TOKENS,
    "dim_pools": DIM_POOLS,
    "dim_protocols": DIM_PROTOCOLS,
    "event_layouts": EVENT_LAYOUTS,
    "decoder_deployments": DECODER_DEPLOYMENTS,
}

# The dex_pool_swaps fact: one row per pool event, key (chain_id, tx_hash, log_index).
DEX_POOL_SWAPS = T.StructType([
    T.StructField("chain_id", T.IntegerType(), False),
    T.StructField("block_number", T.LongType(), False),
    T.StructField("block_time", T.TimestampType(), False),
    T.StructField("tx_hash", T.StringType(), False),
    T.StructField("log_index", T.IntegerType(), False),
    T.StructField("project", T.StringType(), False),
    T.StructField("version", T.StringType()),
    T.StructField("pool_address", T.StringType(), False),
    T.StructField("factory_address", T.StringType()),
    T.StructField("fee_bps", T.IntegerType()),
    T.StructField("token_sold_address", T.StringType(), False),
    T.StructField("token_bought_address", T.StringType(), False),
    T.StructField("token_sold_asset_id", T.StringType()),
    T.StructField("token_bought_asset_id", T.StringType()),
    T.StructField("token_sold_amount_raw", T.StringType()),
    T.StructField("token_bought_amount_raw", T.StringType()),
    T.StructField("token_sold_amount", T.DoubleType()),
    T.StructField("token_bought_amount", T.DoubleType()),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("taker", T.StringType()),
    T.StructField("maker", T.StringType()),
    T.StructField("tx_from", T.StringType()),
    T.StructField("tx_to", T.StringType()),
    T.StructField("is_aggregator_internal", T.BooleanType(), False),
    T.StructField("aggregator_project", T.StringType()),
    T.StructField("price_source", T.StringType()),
    T.StructField("price_staleness_seconds", T.IntegerType()),
    T.StructField("inserted_at", T.TimestampType(), False),
    T.StructField("decoder_version", T.StringType(), False),
])

POOL_SWAP_KEY = ["chain_id", "tx_hash", "log_index"]

# The dex_user_trades fact: one row per trade as the user meant it,
# key (chain_id, tx_hash, trade_index).
DEX_USER_TRADES = T.StructType([
    T.StructField("chain_id", T.IntegerType(), False),
    T.StructField("tx_hash", T.StringType(), False),
    T.StructField("trade_index", T.IntegerType(), False),
    T.StructField("block_number", T.LongType(), False),
    T.StructField("block_time", T.TimestampType(), False),
    T.StructField("venue", T.StringType(), False),
    T.StructField("is_aggregator", T.BooleanType(), False),
    T.StructField("aggregator_project", T.StringType()),
    T.StructField("router_address", T.StringType(), False),
    T.StructField("n_hops", T.IntegerType(), False),
    T.StructField("taker", T.StringType()),
    T.StructField("token_sold_address", T.StringType(), False),
    T.StructField("token_bought_address", T.StringType(), False),
    T.StructField("token_sold_asset_id", T.StringType()),
    T.StructField("token_bought_asset_id", T.StringType()),
    T.StructField("token_sold_amount", T.DoubleType()),
    T.StructField("token_bought_amount", T.DoubleType()),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("derivation_method", T.StringType(), False),
    T.StructField("source_log_indexes", T.ArrayType(T.IntegerType()), False),
    T.StructField("derivation_confidence", T.StringType(), False),
    T.StructField("decoder_version", T.StringType(), False),
])

USER_TRADE_KEY = ["chain_id", "tx_hash", "trade_index"]

# Columns of dex_pool_swaps that may never be NULL.
POOL_SWAP_NOT_NULL = [
    "chain_id", "block_number", "block_time", "tx_hash", "log_index", "project",
    "pool_address", "token_sold_address", "token_bought_address",
    "is_aggregator_internal", "inserted_at", "decoder_version",
]

CHAIN_ID = 43114
