"""Row filters applied before USD sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIDENCE_LEVELS = ("low", "medium", "high")


def filter_confidence(trades: DataFrame, min_confidence: str = "high", price_sources=None) -> DataFrame:
    """Keep trades whose derivation confidence is at or above ``min_confidence``.

    Unknown or NULL levels are dropped. ``price_sources``, when given, also
    restricts rows to those price sources.
    """
    if min_confidence not in CONFIDENCE_LEVELS:
        raise ValueError(f"unknown confidence level {min_confidence!r}")
    keep = list(CONFIDENCE_LEVELS[CONFIDENCE_LEVELS.index(min_confidence):])
    out = trades.where(F.col("derivation_confidence").isin(keep))
    if price_sources is not None:
        out = out.where(F.col("price_source").isin(list(price_sources)))
    return out
