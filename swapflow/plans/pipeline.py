"""The batch pipeline as lazily built DataFrames over one folder of input tables.

raw logs -> decode (+ quarantine) -> scope, parties, pricing, aggregator flag
-> dex_pool_swaps -> derive -> dex_user_trades

Frames that several consumers read are written as Parquet to the shared folder named
by ``spark.checkpoint.dir``, which cuts lineage and survives executor loss. Each
consumer then reads only the columns it needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow import schemas
from swapflow.functions.times import ts
from swapflow.operators import decode, enrich, pricing, trades
from swapflow.session import apply_defaults
from swapflow.sinks.tables import stage
from swapflow.sources.tables import Tables

AS_OF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
SPAN_START = dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc)
DEFAULT_DECODER_VERSION = "0.1.0"

POOL_SWAP_COLUMNS = [f.name for f in schemas.DEX_POOL_SWAPS.fields]


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    return stage(df, "checkpoint")


def build_pool_swaps(decoded: DataFrame, receipts: DataFrame, agg_events: DataFrame,
                     prices: DataFrame, decoder_version: str = DEFAULT_DECODER_VERSION,
                     pricing_rule: str = "asof", inserted_at=None,
                     ticks: DataFrame | None = None) -> DataFrame:
    """dex_pool_swaps rows from decoded swaps: scope, parties, aggregator flag, USD, version.

    Swaps whose receipt is failed or of another chain are dropped; a missing
    receipt keeps the swap.
    """
    r = enrich.receipts_view(receipts)
    s = (decoded.join(r, "tx_hash", "left")
         .where(F.col("receipt_chain_id").isNull()
                | ((F.col("receipt_chain_id") == schemas.CHAIN_ID) & F.col("success")))
         .withColumn("maker", F.col("pool_address")))
    s = enrich.flag_aggregator_internal(s, agg_events)
    if pricing_rule == "asof":
        found = pricing.best_tick_per_time(pricing.valid_ticks(prices)) if ticks is None else ticks
        s = pricing.enrich_transactions_asof(s, found, legs=decoded)
    elif pricing_rule == "minute":
        s = pricing.enrich_usd_minute(s, prices)
    else:
        raise ValueError(f"unknown pricing rule {pricing_rule!r}")
    inserted = F.current_timestamp() if inserted_at is None else ts(inserted_at)
    s = (s.withColumn("chain_id", F.lit(schemas.CHAIN_ID))
         .withColumn("inserted_at", inserted)
         .withColumn("decoder_version", F.lit(decoder_version)))
    return s.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DEX_POOL_SWAPS.fields])


def scope_events(agg_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregator events of transactions kept by the swap scope (not failed, this chain)."""
    return enrich.drop_failed_or_foreign(agg_events, receipts)


class Pipeline:
    """Lazy batch pipeline over the tables in one folder."""

    def __init__(self, spark: SparkSession, root: str, decoder_version: str = DEFAULT_DECODER_VERSION,
                 raw_logs: DataFrame | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self.t = Tables(spark, root)
        self.decoder_version = decoder_version
        self._raw = raw_logs

    @property
    def raw_logs(self) -> DataFrame:
        return self._raw if self._raw is not None else self.t.raw_logs

    @cached_property
    def matched_logs(self) -> DataFrame:
        return decode.event_logs(self.raw_logs, self.t.event_layouts)

    @cached_property
    def candidates(self) -> DataFrame:
        return decode.decode_swap_candidates(self.raw_logs, self.t.event_layouts, self.t.dim_pools,
                                             self.t.dim_tokens, matched=self.matched_logs)

    @cached_property
    def decoded(self) -> DataFrame:
        return decode.valid_swaps(self.candidates)

    @cached_property
    def quarantine(self) -> DataFrame:
        return decode.quarantined(self.candidates)

    @cached_property
    def agg_events(self) -> DataFrame:
        """Aggregator events, materialized once: swaps and each kind of trade look them up, and they are few beside the logs."""
        return checkpointed(decode.decode_aggregator_events(self.raw_logs, self.t.event_layouts, self.t.dim_protocols,
                                                            self.t.dim_tokens))

    @cached_property
    def scoped_events(self) -> DataFrame:
        return scope_events(self.agg_events, self.t.tx_receipts)

    @cached_property
    def ticks(self) -> DataFrame:
        return pricing.best_tick_per_time(pricing.valid_ticks(self.t.token_prices))

    def pool_swaps(self, pricing_rule: str = "asof") -> DataFrame:
        return build_pool_swaps(self.decoded, self.t.tx_receipts, self.agg_events, self.t.token_prices,
                                self.decoder_version, pricing_rule,
                                ticks=self.ticks if pricing_rule == "asof" else None)

    @cached_property
    def swaps(self) -> DataFrame:
        """dex_pool_swaps rows, materialized once for their many consumers."""
        return checkpointed(self.pool_swaps())

    @cached_property
    def user_trades(self) -> DataFrame:
        """dex_user_trades rows, materialized once for their many consumers."""
        return checkpointed(trades.derive_user_trades(
            self.swaps, self.scoped_events, self.t.dim_protocols, self.t.dim_tokens, self.t.token_prices,
            self.decoder_version, ticks=self.ticks))
