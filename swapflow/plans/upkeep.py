"""Keep swaps, user trades and the hourly flow mart current while logs arrive.

All tables are partitioned by UTC date, and every read and write is limited to the
dates that new logs fall on. A transaction that gets a new log is derived again from
all its stored logs, and its hours of the mart are computed again. So late logs repair
what they touch, repeated deliveries change nothing, and any run can be repeated.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapflow import schemas
from swapflow.functions.times import ts
from swapflow.functions.versions import version_key
from swapflow.operators import decode, enrich, metrics, pricing, quality
from swapflow.operators import trades as tr
from swapflow.plans import jobs
from swapflow.plans.pipeline import Pipeline, build_pool_swaps
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink

SWAP_UPDATE_COLUMNS = [*jobs.POOL_SWAP_UPDATE_COLUMNS, "is_aggregator_internal", "aggregator_project"]
MART_KEY = ["hour", "token_a_asset_id", "token_b_asset_id", "taker_cohort"]
MART_COLUMNS = [*MART_KEY, "gross_volume_usd", "net_flow_usd", "n_trades"]
LANDED_FOLDERS = "dt date, hour int, run string"
TASK_SCHEMA = "run_id string, task string, status string, error string, started_at timestamp, ended_at timestamp"


@dataclass(frozen=True)
class FlowTables:
    """Where one deployment keeps its tables, all on shared storage."""

    base: str

    @property
    def logs(self) -> str:
        return os.path.join(self.base, "raw_logs")

    @property
    def swaps(self) -> str:
        return os.path.join(self.base, "dex_pool_swaps")

    @property
    def trades(self) -> str:
        return os.path.join(self.base, "dex_user_trades")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.base, "quarantined_logs")

    @property
    def mart(self) -> str:
        return os.path.join(self.base, "mart_capital_flow_hourly")

    @property
    def runs(self) -> str:
        return os.path.join(self.base, "pipeline_runs")

    @property
    def checks(self) -> str:
        return os.path.join(self.base, "dq_check_results")

    @property
    def drift(self) -> str:
        return os.path.join(self.base, "reconciliation_drift")

    @property
    def backfills(self) -> str:
        return os.path.join(self.base, "backfill_state")


class RunHalted(RuntimeError):
    """A task or a page rule of a run failed, so its later tasks were left out."""


class RunLog:
    """Records each task of a run in ``pipeline_runs``; a task that fails halts the run."""

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark, self.path, self.run_id, self.rows = spark, path, run_id, []

    @contextmanager
    def task(self, name: str) -> Iterator[None]:
        started, error = dt.datetime.now(dt.timezone.utc), None
        try:
            yield
        except Exception as caught:
            error = f"{type(caught).__name__}: {caught}"[:1000]
            raise RunHalted(f"{name} failed in run {self.run_id}") from caught
        finally:
            self.rows.append((self.run_id, name, "failed" if error else "succeeded", error, started, dt.datetime.now(dt.timezone.utc)))

    def save(self) -> None:
        sink.append_by_date(self.spark.createDataFrame(self.rows, TASK_SCHEMA).coalesce(1), self.path, "started_at")


def on_dates(column: str, dates: list[dt.date], before_s: int = 0) -> Column:
    """Whether a time falls on one of ``dates`` or up to ``before_s`` seconds earlier; Parquet scans can skip the rest."""
    day = dt.timedelta(days=1)
    spans = [(F.col(column) >= ts(d) - F.make_interval(secs=F.lit(before_s))) & (F.col(column) < ts(d + day)) for d in dates]
    return reduce(Column.__or__, spans, F.lit(False))


def limited_pipeline(spark: SparkSession, root: str, events: DataFrame, dates: list[dt.date], decoder_version: str) -> Pipeline:
    """The batch pipeline over stored distinct event logs, reading receipts and prices of their dates only."""
    p = Pipeline(spark, root, decoder_version, raw_logs=events)
    p.t.tx_receipts = p.t.tx_receipts.where(on_dates("block_time", dates))
    p.t.token_prices = p.t.token_prices.where(on_dates("timestamp", dates, pricing.DEFAULT_TOLERANCE_S))
    p.matched_logs = events
    return p


def land(logs: DataFrame, path: str, run_id: str, folders: tuple[str, ...] = ("dt", "hour")) -> None:
    """Store the logs of one run by date and hour, or by date alone; the run can be repeated."""
    rows = logs.withColumn("dt", F.to_date("block_time")).withColumn("hour", F.hour("block_time")).withColumn("run", F.lit(run_id))
    rows = rows.select(*[f.name for f in schemas.RAW_LOGS.fields], *folders, "run")
    if "hour" in folders:  # so many folders that each needs its rows brought together first
        sink.overwrite_partitions(rows, path, [*folders, "run"])
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "run").parquet(path)


def landed(spark: SparkSession, path: str, run_id: str, folders: str = LANDED_FOLDERS) -> tuple[DataFrame | None, list[dt.date]]:
    """The stored logs of one run, None if it brought none, and their dates."""
    schema = T.StructType.fromDDL(folders)
    found = sink.find_folders(spark, os.path.join(path, *(f"{name}=*" for name in schema.names[:-1]), f"run={run_id}"))
    if not found:
        return None, []
    dates = {dt.date.fromisoformat(part[3:]) for folder in found for part in folder.split("/") if part.startswith("dt=")}
    reader = spark.read.schema(T.StructType(schemas.RAW_LOGS.fields + schema.fields)).option("basePath", path)
    return reader.parquet(*found).drop(*schema.names), sorted(dates)


@dataclass
class Arrivals:
    """What one run brought: its dates, and the distinct event logs of all transactions with a new one (``is_new``)."""

    dates: list[dt.date]
    logs: DataFrame

    @property
    def transactions(self) -> DataFrame:
        return self.logs.select("tx_hash").distinct()


def find_arrivals(spark: SparkSession, path: str, run_id: str, layouts: DataFrame, dates: list[dt.date],
                  folders: str = LANDED_FOLDERS) -> Arrivals:
    """The event logs that this run delivered first, with everything stored about their transactions."""
    stored = sink.read_dates(spark, path, dates, folders, schemas.RAW_LOGS).where(F.col("tx_hash").isNotNull())
    events = decode.event_logs(stored.withColumn("is_new", F.col("run") == run_id), layouts)
    touched = events.withColumn("_touched", F.bool_or("is_new").over(Window.partitionBy("tx_hash"))).where("_touched").drop("_touched")
    return Arrivals(dates, sink.stage(touched, "touched-logs"))


def load_swaps(spark: SparkSession, tables: FlowTables, p: Pipeline, arrivals: Arrivals) -> DataFrame:
    """Upsert the swaps of the touched transactions and set rejected logs aside; returns their stored swaps."""
    sink.replace_on_dates(spark, tables.quarantine, sink.with_date_partition(p.quarantine), arrivals.dates, arrivals.transactions)
    swaps = build_pool_swaps(p.decoded, p.t.tx_receipts, p.agg_events, p.t.token_prices, p.decoder_version, ticks=p.ticks)
    stored = sink.read_dates(spark, tables.swaps, arrivals.dates, "dt date", schemas.DEX_POOL_SWAPS)
    stored = stored.join(arrivals.transactions, "tx_hash", "left_semi").drop("dt")
    merged = sink.stage(sink.upsert_versioned(stored, swaps, schemas.POOL_SWAP_KEY, SWAP_UPDATE_COLUMNS), "touched-swaps")
    sink.replace_on_dates(spark, tables.swaps, sink.with_date_partition(merged), arrivals.dates, arrivals.transactions)
    return merged


def load_trades(spark: SparkSession, tables: FlowTables, p: Pipeline, swaps: DataFrame, transactions: DataFrame, dates: list[dt.date],
                reprice: Callable[[DataFrame], DataFrame] = lambda trades: trades) -> None:
    """Replace all trades of the given transactions, derived from all their stored swaps."""
    events = enrich.drop_failed_or_foreign(p.agg_events, p.t.tx_receipts).join(transactions, "tx_hash", "left_semi")
    trades = tr.derive_user_trades(swaps, events, p.t.dim_protocols, p.t.dim_tokens, p.t.token_prices, p.decoder_version, ticks=p.ticks)
    sink.replace_on_dates(spark, tables.trades, sink.with_date_partition(reprice(trades)), dates, transactions)


def flow_mart(trades: DataFrame, labels: DataFrame) -> DataFrame:
    return metrics.mart_capital_flow_hourly(metrics.attach_cohorts(trades, labels)).select(*MART_COLUMNS)


def refresh_hours(spark: SparkSession, trades_path: str, mart_path: str, hours: DataFrame, dates: list[dt.date],
                  summarize: Callable[[DataFrame], DataFrame]) -> None:
    """Compute the given ``hours`` of an hourly mart again from the stored trades."""
    trades = sink.read_dates(spark, trades_path, dates)
    touched = trades.withColumn("hour", F.date_trunc("hour", "block_time")).join(hours, "hour", "left_semi").drop("hour", "dt")
    sink.replace_on_dates(spark, mart_path, sink.with_date_partition(summarize(touched), "hour"), dates, hours)


def load_whole(tables: FlowTables, p: Pipeline) -> None:
    """Fill the empty tables of a deployment from all logs of ``p`` at once."""
    land(p.raw_logs, tables.logs, "load")
    for rows, path, time in ((p.quarantine, tables.quarantine, "block_time"), (p.swaps, tables.swaps, "block_time"),
                             (p.user_trades, tables.trades, "block_time"), (flow_mart(p.user_trades, p.t.wallet_labels), tables.mart, "hour")):
        sink.overwrite_partitions(sink.with_date_partition(rows, time), path, [sink.DATE_PARTITION])


def touched_hours(p: Pipeline, arrivals: Arrivals, swaps: DataFrame) -> DataFrame:
    """Hours with a new swap or a new aggregator event."""
    key = ["tx_hash", "log_index"]
    found = swaps.select(*key, "block_time").unionByName(p.agg_events.select(*key, "block_time"))
    return hours_of(found.join(arrivals.logs.where("is_new").select(*key), key, "left_semi"))


def check_tables(spark: SparkSession, tables: FlowTables, dates: list[dt.date], as_of) -> DataFrame:
    """The quality rules over the given dates, one row each."""
    swaps = sink.read_dates(spark, tables.swaps, dates)
    mart = sink.read_dates(spark, tables.mart, dates)
    rule = lambda found, name, table, level: found.agg(F.count(F.lit(1)).alias("n")).select(
        *quality.check_row(name, table, F.col("n"), 0, F.col("n") == 0, level, as_of))
    lopsided = mart.groupBy("hour", F.least("token_a_asset_id", "token_b_asset_id"), F.greatest("token_a_asset_id", "token_b_asset_id")).agg(
        F.abs(F.sum("net_flow_usd")).alias("gap"), F.sum("gross_volume_usd").alias("gross")).where("gap > 1e-6 * (1 + gross)")
    rules = [rule(quality.dq_duplicate_keys(swaps, schemas.POOL_SWAP_KEY), "duplicate_keys", "dex_pool_swaps", "page"),
             rule(lopsided, "net_flow_balance", "mart_capital_flow_hourly", "page"),
             rule(quality.dq_null_price_rate(swaps), "null_price_rate", "dex_pool_swaps", "warn")]
    return quality.gate_publication(reduce(DataFrame.unionByName, rules))


def run_hour(spark: SparkSession, root: str, tables: FlowTables, logs: DataFrame, run_id: str, as_of, decoder_version: str = "0.1.0") -> DataFrame | None:
    """One batch run over newly arrived ``logs``, from landing to reconciliation.

    Every task is recorded in ``pipeline_runs``. A task that fails, or a page rule, halts
    the run with :class:`RunHalted`; running it again repairs what was left undone.
    Returns the hours of the mart that were computed again, or None without new logs.
    """
    log = RunLog(spark, tables.runs, run_id)
    try:
        with log.task("land"):
            land(logs, tables.logs, run_id)
            _, dates = landed(spark, tables.logs, run_id)
            if not dates:
                return None
        with log.task("load_swaps"):
            arrivals = find_arrivals(spark, tables.logs, run_id, Pipeline(spark, root).t.event_layouts, dates)
            p = limited_pipeline(spark, root, arrivals.logs, dates, decoder_version)
            swaps = load_swaps(spark, tables, p, arrivals)
        with log.task("load_trades"):
            load_trades(spark, tables, p, swaps, arrivals.transactions, dates)
        with log.task("refresh_mart"):
            hours = sink.stage(touched_hours(p, arrivals, swaps), "touched-hours")
            refresh_hours(spark, tables.trades, tables.mart, hours, dates, lambda trades: flow_mart(trades, p.t.wallet_labels))
        with log.task("quality_checks"):
            results = sink.stage(check_tables(spark, tables, dates, as_of), "check-results")
            sink.append_by_date(results.withColumn("run_id", F.lit(run_id)), tables.checks, "checked_at")
            failed = [r["check_name"] for r in results.where("severity = 'page' AND NOT passed").collect()]
            if failed:
                raise ValueError(f"page rules failed: {sorted(failed)}")
        with log.task("reconcile"):
            external = p.t.external_volume.where(on_dates("period", dates))
            drift = quality.reconcile_hourly(sink.read_dates(spark, tables.swaps, dates), external)
            sink.write_dates(sink.with_date_partition(drift, "hour"), tables.drift, dates)
        return hours
    finally:
        log.save()


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows whose trades or volume differ by more than rounding; an absent row counts as no trades and 0 USD."""
    side = lambda mart, name: mart.select(*MART_KEY, F.struct(F.col("gross_volume_usd").alias("usd"), F.col("n_trades").alias("n")).alias(name))
    rows = side(before, "before").join(side(after, "after"), MART_KEY, "full_outer")
    value = lambda name, field: F.when(F.col(name).isNull(), 0).otherwise(F.col(f"{name}.{field}"))
    rows = rows.select(*MART_KEY, value("before", "usd").cast("double").alias("before_volume_usd"), value("after", "usd").cast("double").alias("after_volume_usd"),
                       value("before", "n").cast("bigint").alias("before_trades"), value("after", "n").cast("bigint").alias("after_trades"))
    a, b = F.col("before_volume_usd"), F.col("after_volume_usd")
    moved = F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)), ~a.eqNullSafe(b))
    return rows.where(moved | (F.col("before_trades") != F.col("after_trades")))


NO_FIGURES = "hour timestamp, token_a_asset_id string, token_b_asset_id string, taker_cohort string, gross_volume_usd double, net_flow_usd double, n_trades bigint"


def decode_again(spark: SparkSession, root: str, tables: FlowTables, faulty: Column, corrected_version: str, run_id: str) -> DataFrame:
    """Repair everything that follows from the stored swaps that meet ``faulty``, and return the corrected mart figures.

    Only these swaps are decoded again, from the stored logs. Then the trades of their
    transactions and the hours of the mart are replaced, on the touched dates alone, and
    the run is noted in ``backfill_state``. A second run finds no faulty swap and changes nothing.
    """
    started = dt.datetime.now(dt.timezone.utc)
    key = ["tx_hash", "log_index"]
    found = sink.stage(spark.read.parquet(tables.swaps).where(faulty).select(*key, "block_time", "dt"), "faulty-swaps")
    dates = [r[0] for r in found.select("dt").distinct().collect()]
    if not dates:
        nothing = spark.createDataFrame([], NO_FIGURES)
        return changed_figures(nothing, nothing)
    transactions = found.select("tx_hash").distinct()
    logs = sink.read_dates(spark, tables.logs, dates).join(transactions, "tx_hash", "left_semi").drop("dt", "hour", "run")
    events = sink.stage(decode.event_logs(logs, Pipeline(spark, root).t.event_layouts), "logs-to-decode-again")
    p = limited_pipeline(spark, root, events, dates, corrected_version)
    again = p.decoded.join(found.select(*key), key, "left_semi")
    swaps = build_pool_swaps(again, p.t.tx_receipts, p.agg_events, p.t.token_prices, corrected_version, ticks=p.ticks)
    rejected = p.quarantine.join(found.select(*key), key, "left_semi")
    sink.replace_on_dates(spark, tables.quarantine, sink.with_date_partition(rejected), dates, found.select(*key))
    sink.replace_on_dates(spark, tables.swaps, sink.with_date_partition(swaps), dates, found.select(*key))
    before = correct_trades(spark, tables, p, transactions, found, dates)
    state = found.agg(F.min("block_time").alias("t1"), F.max("block_time").alias("t2"), F.count(F.lit(1)).alias("n_rewritten")).select(
        F.lit(run_id).alias("run_id"), "t1", "t2", "n_rewritten", F.lit(started).alias("started_at"), F.current_timestamp().alias("finished_at"))
    sink.append_by_date(state, tables.backfills, "started_at")
    after = sink.read_dates(spark, tables.mart, dates).join(hours_of(found), "hour", "left_semi")
    return sink.stage(changed_figures(before, after), "corrected-figures")


def hours_of(rows: DataFrame) -> DataFrame:
    return rows.select(F.date_trunc("hour", "block_time").alias("hour")).distinct()


def correct_trades(spark: SparkSession, tables: FlowTables, p: Pipeline, transactions: DataFrame, swaps: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Derive the trades of ``transactions`` from their stored swaps again, and the mart's hours that hold ``swaps``.

    Returns these hours as the mart showed them before.
    """
    stored = sink.read_dates(spark, tables.swaps, dates).drop("dt").join(transactions, "tx_hash", "left_semi")
    load_trades(spark, tables, p, stored, transactions, dates)
    hours = sink.stage(hours_of(swaps), "hours-to-correct")
    before = sink.stage(sink.read_dates(spark, tables.mart, dates).join(hours, "hour", "left_semi"), "figures-before")
    refresh_hours(spark, tables.trades, tables.mart, hours, dates, lambda trades: flow_mart(trades, p.t.wallet_labels))
    return before


def recover_release(spark: SparkSession, root: str, tables: FlowTables, faulty_version: str, corrected_version: str) -> DataFrame:
    """Repair what a faulty decoder release produced, and all that follows from it."""
    return decode_again(spark, root, tables, F.col("decoder_version") == faulty_version, corrected_version, f"decoder {faulty_version} to {corrected_version}")


def rederive_stale(spark: SparkSession, root: str, tables: FlowTables, project: str, version: str) -> DataFrame:
    """Bring the swaps of one project that an older decoder produced up to ``version``, and all that follows from them."""
    older = (F.col("project") == project) & (version_key(F.col("decoder_version")) < version_key(F.lit(version)))
    return decode_again(spark, root, tables, older, version, f"{project} to {version}")


def onboard_pools(spark: SparkSession, root: str, tables: FlowTables, decoder_version: str = "0.1.0") -> DataFrame:
    """Release the quarantined logs of pools that are known by now, and correct what follows from them.

    Only logs set aside as 'unknown_pool' are decoded again. Those that are now valid become
    swaps and leave the quarantine; the others get the reason that holds now. Then the trades
    of the released swaps' transactions and their hours of the mart are replaced. A second run
    changes nothing. Returns the trades of these transactions, with ``trades_before``, the number they had.
    """
    key = ["tx_hash", "log_index"]
    waiting = spark.read.parquet(tables.quarantine).where("error_reason = 'unknown_pool'").select(*key, "dt")
    waiting = sink.stage(waiting, "waiting-logs")
    dates = [r[0] for r in waiting.select("dt").distinct().collect()]
    stored = sink.read_dates(spark, tables.logs, dates, LANDED_FOLDERS, schemas.RAW_LOGS).drop("dt", "hour", "run")
    events = decode.event_logs(stored.join(waiting.select(*key), key, "left_semi"), Pipeline(spark, root).t.event_layouts)
    p = limited_pipeline(spark, root, sink.stage(events, "logs-to-decode-again"), dates, decoder_version)
    settled = sink.stage(p.candidates.where("NOT error_reason <=> 'unknown_pool'").select(*key, "block_time"), "settled-logs")
    dates = [r[0] for r in settled.select(F.to_date("block_time")).distinct().collect()]
    # Aggregator events were never set aside, so they are read from all logs of the transactions.
    logs = stored.join(settled.select("tx_hash").distinct(), "tx_hash", "left_semi")
    p.agg_events = Pipeline(spark, root, raw_logs=logs).agg_events
    swaps = build_pool_swaps(p.decoded, p.t.tx_receipts, p.agg_events, p.t.token_prices, decoder_version, ticks=p.ticks)
    swaps = sink.stage(sink.with_date_partition(swaps), "released-swaps")
    transactions = sink.stage(swaps.select("tx_hash").distinct(), "corrected-transactions")
    trades = lambda: sink.read_dates(spark, tables.trades, dates, columns=schemas.DEX_USER_TRADES).join(transactions, "tx_hash", "left_semi")
    before = sink.stage(trades().groupBy("tx_hash").agg(F.count(F.lit(1)).alias("trades_before")), "trades-before")
    if dates:
        rejected = p.quarantine.join(settled.select(*key), key, "left_semi")
        sink.replace_on_dates(spark, tables.swaps, swaps, dates, swaps.select(*schemas.POOL_SWAP_KEY))
        correct_trades(spark, tables, p, transactions, swaps, dates)
        sink.replace_on_dates(spark, tables.quarantine, sink.with_date_partition(rejected), dates, settled.select(*key))
    return trades().join(before, "tx_hash", "left").fillna(0, ["trades_before"]).drop("dt")


def replace_recent(spark: SparkSession, tables: FlowTables, batch: Pipeline, as_of: dt.datetime, hours: int = 48) -> None:
    """Nightly: replace the last ``hours`` of both fact tables with the rows of the batch load.

    Stored rows that the batch lacks go, whatever their decoder version. The drift of the
    stored swaps against the outside source is measured first and kept in ``reconciliation_drift``.
    """
    since = as_of - dt.timedelta(hours=hours)
    recent = spark.read.parquet(tables.swaps).where((F.col("dt") >= F.to_date(ts(since))) & (F.col("block_time") >= ts(since)))
    drift = quality.reconcile_hourly(recent, batch.t.external_volume.where(F.col("period") >= ts(since)))
    sink.replace_window(spark, tables.drift, drift, drift.columns, since, time_col="hour")
    sink.replace_window(spark, tables.swaps, batch.swaps, jobs.POOL_SWAP_COLUMNS, since)
    sink.replace_window(spark, tables.trades, batch.user_trades, jobs.USER_TRADE_COLUMNS, since)


def replay_hours(spark: SparkSession, root: str, tables: FlowTables, since: dt.datetime, n_hours: int = 24) -> DataFrame:
    """Load all logs that arrived before ``since`` at once, then run each following hour of arrivals by itself.

    Returns the hours of the mart that the hourly runs computed again.
    """
    logs = Pipeline(spark, root).t.raw_logs
    run_hour(spark, root, tables, logs.where(F.col("ingested_at") < ts(since)), "backlog", since)
    found = []
    for k in range(n_hours):
        start, end = since + dt.timedelta(hours=k), since + dt.timedelta(hours=k + 1)
        arrived = logs.where((F.col("ingested_at") >= ts(start)) & (F.col("ingested_at") < ts(end)))
        hours = run_hour(spark, root, tables, arrived, f"{start:%Y%m%dT%H}", end)
        if hours is not None:
            found.append(hours)
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], "hour timestamp")).distinct()


def hourly_flow_run(spark: SparkSession, root: str, since=dt.datetime(2025, 11, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The mart rows that a day of hourly runs touched, late logs of earlier days included."""
    tables = FlowTables(fresh_path(spark, "hourly-flow"))
    hours = replay_hours(spark, root, tables, since)
    return spark.read.parquet(tables.mart).join(hours, "hour", "left_semi").select(*MART_COLUMNS)
