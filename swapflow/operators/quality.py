"""Data-quality checks and reconciliation against outside figures.

Each check is one aggregation (``count_if``, conditional sums, exact
percentiles) that returns its findings as rows; a quiet check returns no rows
or a row with ``alert`` false. Comparisons are strict as documented, and
"the last 24 hours" means ``block_time > as_of - 24h``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapflow.functions.times import seconds_ago, ts

DAY_S = 86_400


def _lag_seconds(latest, as_of) -> F.Column:
    return F.floor((F.unix_micros(ts(as_of)) - F.unix_micros(latest)) / F.lit(1_000_000)).cast("bigint")


def dq_ingestion_lag(df: DataFrame, time_col: str, as_of, max_lag_s: int = 14_400) -> DataFrame:
    """Latest time, lag behind as_of in whole seconds, row count and alert; an empty table alerts."""
    agg = df.agg(F.max(time_col).alias("latest"), F.count(F.lit(1)).alias("n_rows"))
    lag = _lag_seconds(F.col("latest"), as_of)
    return agg.select("latest", lag.alias("lag_seconds"), "n_rows", F.lit(max_lag_s).cast("bigint").alias("max_lag_s"),
                      F.when(F.col("latest").isNull(), F.lit(True)).otherwise(lag > F.lit(max_lag_s)).alias("alert"))


def dq_null_price_rate(swaps: DataFrame, since=None, limit: float = 0.2) -> DataFrame:
    """Hour-project cells where more than ``limit`` of USD amounts are NULL (exactly the limit is quiet)."""
    s = swaps if since is None else swaps.where(F.col("block_time") > ts(since))
    cells = (s.groupBy(F.date_trunc("hour", "block_time").alias("hour"), "project")
             .agg(F.count(F.lit(1)).alias("n_swaps"), F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("n_null_usd")))
    return (cells.where(F.col("n_null_usd") / F.col("n_swaps") > F.lit(limit))
            .withColumn("null_rate", F.round(F.col("n_null_usd") / F.col("n_swaps"), 4))
            .orderBy("hour", "project"))


def dq_duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values occurring in more than one row, with their number of copies."""
    keys = list(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def dq_wrong_decimals(swaps: DataFrame, as_of, hi: float = 1e9, lo: float = 1e-9) -> DataFrame:
    """Sold tokens whose mean sold amount in the last 24 h is above ``hi`` or below ``lo``."""
    recent = swaps.where(F.col("block_time") > seconds_ago(as_of, DAY_S))
    means = recent.groupBy("token_sold_address").agg(F.avg("token_sold_amount").alias("mean_amount"),
                                                     F.count(F.lit(1)).alias("n_swaps"))
    return means.where((F.col("mean_amount") > F.lit(hi)) | (F.col("mean_amount") < F.lit(lo)))


def dq_double_count(trades: DataFrame, swaps: DataFrame, as_of, mode: str = "lineage",
                    limit: float = 0.01) -> DataFrame:
    """Gap between user-trade USD and non-internal pool-swap USD in the last 24 hours.

    ``literal`` compares all trades with all non-internal swaps (it fires on
    correct data, since aggregator hops are internal); ``lineage`` compares
    non-aggregator trades with the non-internal swaps that are their first legs.
    """
    since = seconds_ago(as_of, DAY_S)
    t = trades.where(F.col("block_time") > since)
    s = swaps.where((F.col("block_time") > since) & ~F.col("is_aggregator_internal"))
    if mode == "literal":
        user = t.agg(F.sum("amount_usd").alias("user_usd"))
        pool = s.agg(F.sum("amount_usd").alias("pool_usd"))
    elif mode == "lineage":
        t = t.where(~F.col("is_aggregator"))
        user = t.agg(F.sum("amount_usd").alias("user_usd"))
        first_legs = t.select("tx_hash", F.try_element_at("source_log_indexes", F.lit(1)).alias("log_index"))
        pool = s.join(first_legs, ["tx_hash", "log_index"], "left_semi").agg(F.sum("amount_usd").alias("pool_usd"))
    else:
        raise ValueError(f"mode must be 'lineage' or 'literal', not {mode!r}")
    rel = F.when((F.col("user_usd").isNotNull()) & (F.col("user_usd") != 0),
                 F.abs(F.col("user_usd") - F.col("pool_usd")) / F.col("user_usd"))
    return (user.withColumn("pool_usd", pool.scalar())
            .select(F.lit(mode).alias("mode"), "user_usd", "pool_usd", rel.alias("rel_diff"))
            .withColumn("alert", F.coalesce(F.col("rel_diff") > F.lit(limit), F.lit(False))))


def dq_protocol_disappearance(swaps: DataFrame, as_of, min_median_usd: float = 1e6) -> DataFrame:
    """Projects whose usual daily USD (median of the 8 to 1 days before) is large but whose last 24 h fell under 10%."""
    s = swaps.where(~F.col("is_aggregator_internal"))
    first_day = F.to_date(ts(as_of) - F.expr("INTERVAL 8 DAYS"))
    last_day = F.to_date(ts(as_of) - F.expr("INTERVAL 1 DAY"))
    daily = (s.withColumn("day", F.to_date("block_time"))
             .where((F.col("day") >= first_day) & (F.col("day") <= last_day))
             .groupBy("project", "day").agg(F.sum("amount_usd").alias("usd")))
    med = daily.groupBy("project").agg(F.percentile("usd", 0.5).alias("median_daily_usd"))
    last = (s.where(F.col("block_time") > seconds_ago(as_of, DAY_S))
            .groupBy("project").agg(F.sum("amount_usd").alias("last_24h_usd")))
    out = med.join(last, "project", "left").withColumn("last_24h_usd", F.coalesce("last_24h_usd", F.lit(0.0)))
    return out.where((F.col("median_daily_usd") > F.lit(min_median_usd))
                     & (F.col("last_24h_usd") < F.lit(0.1) * F.col("median_daily_usd")))


def dq_usd_unit_divergence(swaps: DataFrame, usd_limit: float = 0.3, unit_limit: float = 0.05) -> DataFrame:
    """Sold tokens whose daily USD moved over 30% against the calendar day before while units moved under 5%."""
    daily = (swaps.groupBy("token_sold_address", F.to_date("block_time").alias("day"))
             .agg(F.sum("token_sold_amount").alias("units"), F.sum("amount_usd").alias("usd")))
    usable = daily.where(F.col("units").isNotNull() & (F.col("units") != 0)
                         & F.col("usd").isNotNull() & (F.col("usd") != 0))
    prev = usable.select("token_sold_address", F.date_add("day", 1).alias("day"),
                         F.col("units").alias("prev_units"), F.col("usd").alias("prev_usd"))
    j = usable.join(prev, ["token_sold_address", "day"], "inner")
    out = j.select("token_sold_address", "day",
                   F.abs(F.col("usd") / F.col("prev_usd") - 1).alias("usd_change"),
                   F.abs(F.col("units") / F.col("prev_units") - 1).alias("unit_change"))
    return out.where((F.col("usd_change") > F.lit(usd_limit)) & (F.col("unit_change") < F.lit(unit_limit)))


def sorted_pair(a: F.Column, b: F.Column) -> F.Column:
    """Two asset ids sorted and joined by '/'."""
    return F.concat_ws("/", F.least(a, b), F.greatest(a, b))


def normalize_pair(text: F.Column) -> F.Column:
    """A 'X/Y' pair with both parts trimmed and sorted."""
    parts = F.transform(F.split(text, "/"), lambda x: F.trim(x))
    return F.array_join(F.array_sort(parts), "/")


def _drift_status(ours: DataFrame, theirs: DataFrame, keys, tolerance: float) -> DataFrame:
    o = ours.withColumn("_ours", F.lit(True))
    t = theirs.withColumn("_theirs", F.lit(True))
    j = o.join(t, list(keys), "full_outer")
    drift = F.when(F.col("_ours").isNotNull() & F.col("_theirs").isNotNull() & (F.col("their_usd") != 0),
                   F.abs(F.col("our_usd") - F.col("their_usd")) / F.col("their_usd"))
    status = (F.when(F.col("_ours").isNull(), F.lit("missing_ours"))
              .when(F.col("_theirs").isNull(), F.lit("missing_theirs"))
              .when(F.col("drift") <= F.lit(tolerance), F.lit("ok"))
              .otherwise(F.lit("drift")))
    return j.withColumn("drift", drift).withColumn("status", status).drop("_ours", "_theirs")


def reconcile_hourly(swaps: DataFrame, external: DataFrame, tolerance: float = 0.005,
                     source: str = "explorer_a") -> DataFrame:
    """USD drift per project, sorted asset pair and hour against an hourly outside source."""
    ours = (swaps.groupBy("project",
                          sorted_pair(F.col("token_sold_asset_id"), F.col("token_bought_asset_id")).alias("token_pair"),
                          F.date_trunc("hour", "block_time").alias("hour"))
            .agg(F.sum("amount_usd").alias("our_usd")))
    theirs = (external.where(F.col("source") == source)
              .groupBy("project", normalize_pair(F.col("token_pair")).alias("token_pair"),
                       F.date_trunc("hour", "period").alias("hour"))
              .agg(F.sum("volume_usd").alias("their_usd")))
    out = _drift_status(ours, theirs, ["project", "token_pair", "hour"], tolerance)
    return out.select("project", "token_pair", "hour", "our_usd", "their_usd", "drift", "status")


def reconcile_protocol_totals(swaps: DataFrame, external: DataFrame, grain: str = "day",
                              tolerance: float = 0.01, source: str = "explorer_b") -> DataFrame:
    """USD per project and day (or ISO week) against a per-project outside source."""
    if grain not in ("day", "week"):
        raise ValueError("grain must be 'day' or 'week'")
    ours = (swaps.groupBy("project", F.date_trunc(grain, "block_time").alias("period"))
            .agg(F.sum("amount_usd").alias("our_usd")))
    theirs = (external.where(F.col("source") == source)
              .groupBy("project", F.date_trunc(grain, "period").alias("period"))
              .agg(F.sum("volume_usd").alias("their_usd")))
    out = _drift_status(ours, theirs, ["project", "period"], tolerance)
    return out.select("project", "period", "our_usd", "their_usd", "drift", "status")


def dq_new_factories(swaps: DataFrame, pools: DataFrame, protocols: DataFrame,
                     min_daily_usd: float = 1e6) -> DataFrame:
    """Per unlisted factory and day: pools and daily USD above ``min_daily_usd``."""
    allow = protocols.where(F.col("role") == "factory").select(F.lower("address").alias("factory_address"))
    pf = pools.select(F.lower("pool_address").alias("_pool"), F.lower("factory_address").alias("factory_address"))
    unlisted = pf.join(allow, "factory_address", "left_anti")
    s = swaps.select("pool_address", "block_time", "amount_usd").join(
        unlisted, F.col("pool_address") == F.col("_pool"), "inner")
    daily = (s.groupBy("factory_address", F.to_date("block_time").alias("day"))
             .agg(F.countDistinct("pool_address").alias("n_pools"), F.sum("amount_usd").alias("daily_usd")))
    return daily.where(F.col("daily_usd") > F.lit(min_daily_usd))


def dq_implied_price_share(swaps_tiered: DataFrame, limit: float = 0.3) -> DataFrame:
    """Per day: share of priced USD that came from DEX-implied prices, alerting above ``limit``."""
    d = (swaps_tiered.groupBy(F.to_date("block_time").alias("day"))
         .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("priced_usd"),
              F.coalesce(F.sum(F.when(F.col("price_source") == "dex_implied", F.col("amount_usd"))), F.lit(0.0))
              .alias("implied_usd")))
    share = F.when(F.col("priced_usd") != 0, F.col("implied_usd") / F.col("priced_usd"))
    return d.withColumn("share", share).withColumn("alert", F.coalesce(F.col("share") > F.lit(limit), F.lit(False)))


def dq_unknown_projects(swap_logs: DataFrame, pools: DataFrame, protocols: DataFrame) -> DataFrame:
    """Emitters of distinct swap logs that are neither a known pool nor a known protocol address."""
    known = (pools.select(F.lower("pool_address").alias("contract_address"))
             .unionByName(protocols.select(F.lower("address").alias("contract_address"))).distinct())
    s = swap_logs.select(F.lower("contract_address").alias("contract_address"), "block_time")
    return (s.join(known, "contract_address", "left_anti")
            .groupBy("contract_address")
            .agg(F.count(F.lit(1)).alias("n_logs"), F.min("block_time").alias("first_seen"),
                 F.max("block_time").alias("last_seen")))


def dq_quarantine_rate(candidates: DataFrame, limit: float = 0.005) -> DataFrame:
    """Rejected share of distinct swap logs per hour, plus one whole-input row with hour NULL."""
    c = candidates.select(F.date_trunc("hour", "block_time").alias("hour"), "error_reason")
    r = (c.rollup("hour").agg(F.count(F.lit(1)).alias("n_logs"),
                              F.count_if(F.col("error_reason").isNotNull()).cast("bigint").alias("n_rejected")))
    return (r.withColumn("rate", F.col("n_rejected") / F.col("n_logs"))
            .withColumn("alert", F.col("rate") > F.lit(limit)))


def dq_row_count_min(df: DataFrame, time_col: str, as_of, window_s: int = DAY_S, min_rows: int = 24) -> DataFrame:
    """Rows with time in (as_of - window, as_of]; alert when fewer than ``min_rows``."""
    n = df.where((F.col(time_col) > seconds_ago(as_of, window_s)) & (F.col(time_col) <= ts(as_of))).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return n.select("n_rows", F.lit(min_rows).cast("bigint").alias("min_rows"),
                    (F.col("n_rows") < F.lit(min_rows)).alias("alert"))


def dq_numeric_range(df: DataFrame, column: str, lo: float, hi: float, time_col: str, as_of,
                     window_s: int = DAY_S, severity: str = "warn") -> DataFrame:
    """Non-NULL values of ``column`` in the trailing window and how many lie outside [lo, hi]."""
    w = df.where(F.col(time_col) > seconds_ago(as_of, window_s))
    v = F.col(column)
    agg = w.agg(F.count(v).alias("n_checked"), F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).cast("bigint").alias("n_out"))
    return agg.select("n_checked", "n_out", (F.col("n_out") > 0).alias("alert"), F.lit(severity).alias("severity"))


def dq_schema_match(df: DataFrame, expected: T.StructType, not_null=(), domains: dict | None = None) -> DataFrame:
    """One row per expected column: presence, type, NOT NULL and domain breaches; extra columns listed too.

    ``domains`` maps a column to a Column predicate that valid (non-NULL)
    values satisfy. All counts come from one aggregation pass.
    """
    domains = domains or {}
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    exprs = [F.lit(0).cast("bigint").alias("_zero")]
    for f in expected.fields:
        if f.name in actual and f.name in not_null:
            exprs.append(F.count_if(F.col(f.name).isNull()).cast("bigint").alias(f"_null_{f.name}"))
        if f.name in actual and f.name in domains:
            exprs.append(F.count_if(F.col(f.name).isNotNull() & ~domains[f.name](F.col(f.name))).cast("bigint")
                         .alias(f"_dom_{f.name}"))
    counts = df.agg(*exprs)
    rows = []
    for f in expected.fields:
        present = f.name in actual
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("expected_type"),
            F.lit(present).alias("present"), F.lit(actual.get(f.name)).cast("string").alias("actual_type"),
            F.lit(present and actual.get(f.name) == f.dataType.simpleString()).alias("type_ok"),
            (F.col(f"_null_{f.name}") if present and f.name in not_null else F.lit(0).cast("bigint")).alias("n_null_breaches"),
            (F.col(f"_dom_{f.name}") if present and f.name in domains else F.lit(0).cast("bigint")).alias("n_domain_breaches"),
        ))
    expected_names = {f.name for f in expected.fields}
    for name, typ in actual.items():
        if name not in expected_names:
            rows.append(F.struct(
                F.lit(name).alias("column_name"), F.lit(None).cast("string").alias("expected_type"),
                F.lit(True).alias("present"), F.lit(typ).alias("actual_type"),
                F.lit(None).cast("boolean").alias("type_ok"),
                F.lit(0).cast("bigint").alias("n_null_breaches"), F.lit(0).cast("bigint").alias("n_domain_breaches")))
    return counts.select(F.inline(F.array(*rows)))


def check_row(name: str, target: str, value: F.Column, threshold: float, passed: F.Column,
              severity: str, checked_at) -> list[F.Column]:
    return [F.lit(name).alias("check_name"), F.lit(target).alias("target"), value.cast("double").alias("value"),
            F.lit(float(threshold)).alias("threshold"), passed.alias("passed"), F.lit(severity).alias("severity"),
            ts(checked_at).alias("checked_at")]


def gate_publication(results: DataFrame) -> DataFrame:
    """Add ``publish``: false on every row when any 'page' rule failed."""
    failed_page = F.max(F.when((F.col("severity") == "page") & ~F.col("passed"), 1).otherwise(0)).over(Window.partitionBy())
    return results.withColumn("publish", failed_page == 0)
