"""Quality-check, reconciliation and churn queries, each taking (spark, data folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow import schemas
from swapflow.operators import audit, churn, decode, quality
from swapflow.functions.times import ts
from swapflow.plans.pipeline import AS_OF, Pipeline
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink

PRICE_SOURCES = ["oracle_a", "vendor_b", "dex_twap", "dex_implied"]
CHURN_RUN = dt.datetime(2025, 11, 30, 23, 5, tzinfo=dt.timezone.utc)
RESULT_KEY = ["check_name", "target", "checked_at"]


# Reference SQL (DuckDB) at the default as_of, 2025-12-01 00:00 UTC, and the batch limit of 4 hours.
INGESTION_LAG_SQL = """
WITH a AS (
  SELECT max(block_time) AS latest, count(*) AS n_rows,
         floor((epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(max(block_time))) / 1e6)::BIGINT AS lag_s
  FROM raw_logs
)
SELECT latest, lag_s AS lag_seconds, n_rows, 14400::BIGINT AS max_lag_s, coalesce(lag_s > 14400, true) AS alert
FROM a
"""


def dq_ingestion_lag(spark: SparkSession, root: str, as_of=AS_OF, max_lag_s: int = 14_400) -> DataFrame:
    return quality.dq_ingestion_lag(Pipeline(spark, root).raw_logs, "block_time", as_of, max_lag_s)


def dq_null_price_rate(spark: SparkSession, root: str, since=None) -> DataFrame:
    return quality.dq_null_price_rate(Pipeline(spark, root).swaps, since).select(
        "hour", "project", "n_swaps", "n_null_usd", "null_rate")


# Reference SQL (DuckDB, tables as views under their names) for two of the checks below.
DUPLICATE_LOG_KEYS_SQL = """
SELECT tx_hash, log_index, count(*) AS n_copies
FROM raw_logs
GROUP BY tx_hash, log_index
HAVING count(*) > 1
"""

DAILY_MEMBERSHIP_CHURN_SQL = """
WITH r AS (
  SELECT date_trunc('day', timezone('UTC', snapshot_time)) AS d, member_id FROM validator_snapshots
), s AS (
  SELECT DISTINCT d, member_id FROM r WHERE member_id IS NOT NULL
), days AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM r)
)
SELECT days.d AS period_start,
  (SELECT count(*) FROM s a WHERE a.d = days.d
     AND a.member_id NOT IN (SELECT b.member_id FROM s b WHERE b.d = days.prev)) AS added,
  (SELECT count(*) FROM s b WHERE b.d = days.prev
     AND b.member_id NOT IN (SELECT a.member_id FROM s a WHERE a.d = days.d)) AS departed,
  (SELECT count(*) FROM s a WHERE a.d = days.d)
    - (SELECT count(*) FROM s b WHERE b.d = days.prev) AS net,
  (SELECT count(*) FROM s a WHERE a.d = days.d) AS active
FROM days
WHERE days.prev IS NOT NULL
"""


HOURLY_VALIDATOR_CHURN_SQL = """
WITH r AS (
  SELECT date_trunc('hour', timezone('UTC', snapshot_time)) AS h, member_id FROM validator_snapshots
), s AS (
  SELECT DISTINCT h, member_id FROM r WHERE member_id IS NOT NULL
), hours AS (
  SELECT h, lag(h) OVER (ORDER BY h) AS prev FROM (SELECT DISTINCT h FROM r)
), c AS (
  SELECT hours.h, hours.prev,
    (SELECT count(*) FROM s a WHERE a.h = hours.h
       AND a.member_id NOT IN (SELECT b.member_id FROM s b WHERE b.h = hours.prev)) AS added,
    (SELECT count(*) FROM s b WHERE b.h = hours.prev
       AND b.member_id NOT IN (SELECT a.member_id FROM s a WHERE a.h = hours.h)) AS departed,
    (SELECT count(*) FROM s a WHERE a.h = hours.h) AS active
  FROM hours
  WHERE hours.prev IS NOT NULL
)
SELECT h AS block_time_hour, prev AS previous_hour, added AS validators_added, departed AS validators_departed,
       added - departed AS net_validator_change, active AS active_validators
FROM c
"""


# The hourly churn with its publication gate, for a run at 2025-11-30 23:05.
PUBLISHED_VALIDATOR_CHURN_SQL = f"""
WITH c AS ({HOURLY_VALIDATOR_CHURN_SQL})
SELECT c.*, (
  SELECT coalesce(max(block_time_hour) >= TIMESTAMP '2025-11-30 21:05:00', false)
     AND count(*) FILTER (WHERE block_time_hour > TIMESTAMP '2025-11-29 23:05:00'
                            AND block_time_hour <= TIMESTAMP '2025-11-30 23:05:00') >= 24
  FROM c) AS published
FROM c
"""


# Reference SQL (DuckDB) for the two trailing-window checks on hourly churn, at the default as_of.
CHURN_ROW_COUNT_SQL = f"""
SELECT count(*) AS n_rows, 24::BIGINT AS min_rows, count(*) < 24 AS alert
FROM ({HOURLY_VALIDATOR_CHURN_SQL}) c
WHERE c.block_time_hour > TIMESTAMP '2025-11-30 00:00:00' AND c.block_time_hour <= TIMESTAMP '2025-12-01 00:00:00'
"""

CHURN_NUMERIC_RANGE_SQL = f"""
SELECT count(net_validator_change) AS n_checked,
       count(*) FILTER (WHERE net_validator_change < -50 OR net_validator_change > 50) AS n_out,
       count(*) FILTER (WHERE net_validator_change < -50 OR net_validator_change > 50) > 0 AS alert,
       'warn' AS severity
FROM ({HOURLY_VALIDATOR_CHURN_SQL}) c
WHERE c.block_time_hour > TIMESTAMP '2025-11-30 00:00:00'
"""


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicate_keys(Pipeline(spark, root).raw_logs, ["tx_hash", "log_index"])


def dq_wrong_decimals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return quality.dq_wrong_decimals(Pipeline(spark, root).swaps, as_of)


def dq_double_count(spark: SparkSession, root: str, as_of=AS_OF, mode: str = "lineage") -> DataFrame:
    p = Pipeline(spark, root)
    return quality.dq_double_count(p.user_trades, p.swaps, as_of, mode)


def dq_protocol_disappearance(spark: SparkSession, root: str, as_of=AS_OF, min_median_usd: float = 1e6) -> DataFrame:
    return quality.dq_protocol_disappearance(Pipeline(spark, root).swaps, as_of, min_median_usd)


def dq_usd_unit_divergence(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_usd_unit_divergence(Pipeline(spark, root).swaps)


def reconcile_hourly(spark: SparkSession, root: str, tolerance: float = 0.005) -> DataFrame:
    p = Pipeline(spark, root)
    return quality.reconcile_hourly(p.swaps, p.t.external_volume, tolerance)


def reconcile_protocol_totals(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    p = Pipeline(spark, root)
    return quality.reconcile_protocol_totals(p.swaps, p.t.external_volume, grain)


def dq_new_factories(spark: SparkSession, root: str, min_daily_usd: float = 1e6) -> DataFrame:
    p = Pipeline(spark, root)
    return quality.dq_new_factories(p.swaps, p.t.dim_pools, p.t.dim_protocols, min_daily_usd)


def dq_unknown_projects(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    swap_logs = p.matched_logs.where(F.col("family").isin(list(decode.SWAP_FAMILIES)))
    return quality.dq_unknown_projects(swap_logs, p.t.dim_pools, p.t.dim_protocols)


def dq_quarantine_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_quarantine_rate(Pipeline(spark, root).candidates)


def hourly_churn(spark: SparkSession, root: str) -> DataFrame:
    return churn.validator_churn_hourly(Pipeline(spark, root).t.validator_snapshots)


def membership_churn(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    c = churn.membership_churn(Pipeline(spark, root).t.validator_snapshots, grain)
    return c.select(F.col("period").alias("period_start"), "added", "departed", "net", "active")


def dq_row_count_min(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return quality.dq_row_count_min(hourly_churn(spark, root), "block_time_hour", as_of, 86_400, 24)


def dq_numeric_range(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return quality.dq_numeric_range(hourly_churn(spark, root), "net_validator_change", -50, 50,
                                    "block_time_hour", as_of)


def pool_swap_domains() -> dict:
    return {
        "price_source": lambda c: c.isin(PRICE_SOURCES),
        "fee_bps": lambda c: c.between(0, 10_000),
    }


def dq_schema_match(spark: SparkSession, root: str) -> DataFrame:
    swaps = Pipeline(spark, root).swaps
    return quality.dq_schema_match(swaps, schemas.DEX_POOL_SWAPS, schemas.POOL_SWAP_NOT_NULL, pool_swap_domains())


def churn_rules(churn_hourly: DataFrame, as_of) -> DataFrame:
    """Rules on hourly validator churn: it is recent, has no missing hours and no implausible change."""
    fresh = quality.dq_ingestion_lag(churn_hourly, "block_time_hour", as_of, 7_200)
    count = quality.dq_row_count_min(churn_hourly, "block_time_hour", as_of, 86_400, 24)
    values = quality.dq_numeric_range(churn_hourly, "net_validator_change", -50, 50, "block_time_hour", as_of)
    return (fresh.select(*quality.check_row("freshness", "validator_churn_hourly", F.col("lag_seconds"), 7_200, ~F.col("alert"), "page", as_of))
            .unionByName(count.select(*quality.check_row("row_count_min", "validator_churn_hourly", F.col("n_rows"), 24, ~F.col("alert"), "page", as_of)))
            .unionByName(values.select(*quality.check_row("numeric_range", "validator_churn_hourly.net_validator_change", F.col("n_out"), 0,
                                                          ~F.col("alert"), "warn", as_of))))


def schema_rule(df: DataFrame, target: str, expected, not_null, domains, as_of) -> DataFrame:
    """The rule that all expected columns are there, of their type and without forbidden NULLs."""
    found = quality.dq_schema_match(df, expected, not_null, domains).where(F.col("expected_type").isNotNull())
    bad = found.agg(F.count_if(~F.col("present") | ~F.col("type_ok") | (F.col("n_null_breaches") > 0)).alias("n_bad"))
    return bad.select(*quality.check_row("schema_match", target, F.col("n_bad"), 0, F.col("n_bad") == 0, "page", as_of))


def rule_results(swaps: DataFrame, churn_hourly: DataFrame, as_of) -> DataFrame:
    """The default rule set, one row per rule, with the publication gate applied."""
    copies = quality.dq_duplicate_keys(swaps, schemas.POOL_SWAP_KEY).agg(F.count(F.lit(1)).alias("n"))
    unpriced = quality.dq_null_price_rate(swaps).agg(F.count(F.lit(1)).alias("n"))
    return quality.gate_publication(
        churn_rules(churn_hourly, as_of)
        .unionByName(schema_rule(swaps, "dex_pool_swaps", schemas.DEX_POOL_SWAPS, schemas.POOL_SWAP_NOT_NULL, pool_swap_domains(), as_of))
        .unionByName(copies.select(*quality.check_row("duplicate_keys", "dex_pool_swaps", F.col("n"), 0, F.col("n") == 0, "page", as_of)))
        .unionByName(unpriced.select(*quality.check_row("null_price_rate", "dex_pool_swaps", F.col("n"), 0, F.col("n") == 0, "warn", as_of))))


def publish_validator_churn(snapshots: DataFrame, table: str, results_table: str, as_of=CHURN_RUN, keep_days: int = 365) -> DataFrame:
    """Job: compute hourly validator churn, check it, and upsert it by hour only if no page rule failed.

    The results of the four rules are stored either way. The table keeps ``keep_days``
    days before ``as_of``, and running again changes neither table. Returns the checked
    rows; ``published`` says whether they were stored.
    """
    spark = snapshots.sparkSession
    hourly = sink.stage(churn.validator_churn_hourly(snapshots), "churn-hourly")
    declared = schema_rule(hourly, "validator_churn_hourly", schemas.VALIDATOR_CHURN_HOURLY, ("block_time_hour",), {}, as_of)
    results = sink.stage(quality.gate_publication(churn_rules(hourly, as_of).unionByName(declared)), "churn-checks")
    sink.write_keyed(results, results_table, RESULT_KEY, "checked_at")
    published = results.first()["publish"]
    if published:
        keep_from = ts(as_of) - F.make_interval(days=F.lit(keep_days))
        sink.upsert_in_window(spark, table, hourly, "block_time_hour", "block_time_hour", keep_from)
    return hourly.withColumn("published", F.lit(published))


def validator_churn_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly validator churn with the verdict of its publication."""
    return publish_validator_churn(Pipeline(spark, root).t.validator_snapshots, fresh_path(spark, "validator_churn_hourly"),
                                   fresh_path(spark, "dq_check_results"))


def record_checks(results: DataFrame, table: str, as_of, keep_days: int = 7) -> DataFrame:
    """Store rule results in the standing table of all runs, and return those of the last ``keep_days`` days.

    A run that is repeated replaces its own results.
    """
    sink.write_keyed(results, table, RESULT_KEY, "checked_at")
    stored = results.sparkSession.read.parquet(table).select(*results.columns)
    return stored.where(F.col("checked_at") >= ts(as_of) - F.make_interval(days=F.lit(keep_days)))


def run_checks(spark: SparkSession, root: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Run the rule set, store its rows in dq_check_results at ``table`` and return this run's stored rows."""
    p = Pipeline(spark, root)
    rows = rule_results(p.swaps, churn.validator_churn_hourly(p.t.validator_snapshots), as_of)
    return record_checks(rows, table or fresh_path(spark, "dq_check_results"), as_of).where(F.col("checked_at") == ts(as_of))


def classify_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    from swapflow.operators.alerts import classify_alerts as classify
    p = Pipeline(spark, root)
    return classify(
        duplicates=quality.dq_duplicate_keys(p.swaps, schemas.POOL_SWAP_KEY),
        drift=quality.reconcile_hourly(p.swaps, p.t.external_volume),
        lag=quality.dq_ingestion_lag(p.raw_logs, "block_time", as_of, 300),
        null_prices=quality.dq_null_price_rate(p.swaps),
        quarantine=quality.dq_quarantine_rate(p.candidates),
    )


def reconcile_block_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose logs differ in number from the block explorer's figure."""
    return audit.reconcile_block_counts(Pipeline(spark, root).raw_logs, spark.read.parquet(f"{root}/explorer_block_counts.parquet"))
