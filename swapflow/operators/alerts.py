"""Alert severities for failed checks and drift: 0 is the most urgent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_COLUMNS = ["alert", "subject", "value", "severity"]


def _rows(df: DataFrame, alert: str, subject, value, severity) -> DataFrame:
    sev = severity if isinstance(severity, F.Column) else F.lit(severity)
    return df.select(F.lit(alert).alias("alert"), subject.cast("string").alias("subject"),
                     value.cast("double").alias("value"), sev.cast("int").alias("severity"))


def classify_alerts(duplicates: DataFrame, drift: DataFrame, lag: DataFrame, null_prices: DataFrame,
                    quarantine: DataFrame, drift_page: float = 0.05, drift_warn: float = 0.005,
                    quarantine_limit: float = 0.005) -> DataFrame:
    """One row per firing finding.

    Severity 0: duplicate keys, drift above 5%. Severity 1: drift above 0.5% up
    to 5%, ingestion lag over its limit, NULL-price cells. Severity 2:
    quarantine rate over 0.5% for the whole input.
    """
    key_text = F.concat_ws(":", *[F.col(c).cast("string") for c in duplicates.columns if c != "n_copies"])
    parts = [_rows(duplicates, "duplicate_keys", key_text, F.col("n_copies"), 0)]
    d = drift.where(F.col("drift") > F.lit(drift_warn))
    cell = F.concat_ws("|", "project", "token_pair", F.date_format("hour", "yyyy-MM-dd HH:mm:ss"))
    parts.append(_rows(d, "drift", cell, F.col("drift"),
                       F.when(F.col("drift") > F.lit(drift_page), 0).otherwise(1)))
    parts.append(_rows(lag.where(F.col("alert")), "ingestion_lag", F.lit("raw_logs"),
                       F.col("lag_seconds"), 1))
    np_cell = F.concat_ws("|", F.date_format("hour", "yyyy-MM-dd HH:mm:ss"), "project")
    parts.append(_rows(null_prices, "null_price_rate", np_cell, F.col("null_rate"), 1))
    q = quarantine.where(F.col("hour").isNull() & (F.col("rate") > F.lit(quarantine_limit)))
    parts.append(_rows(q, "quarantine_rate", F.lit("all"), F.col("rate"), 2))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
