"""Arrival-order access to the raw log table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_unprocessed(raw: DataFrame, limit: int = 5000) -> DataFrame:
    """The ``limit`` unprocessed rows with the smallest ingest_seq, whatever their block.

    Ordering by arrival (not block height) means replayed older blocks are never
    skipped. The top-k keeps at most ``limit`` rows per partition before merging.
    """
    return (raw.where(F.col("processed_at").isNull())
            .orderBy("ingest_seq").limit(limit)
            .select("ingest_seq", "tx_hash", "log_index", "block_number", "block_time", "topic0"))
