"""Hourly runs over arriving logs must leave the tables that one load of all logs would build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swapflow.functions.times import ts
from swapflow.plans import upkeep
from swapflow.plans.pipeline import Pipeline
from swapflow.session import fresh_path

SINCE = dt.datetime(2025, 11, 30, 9, tzinfo=dt.timezone.utc)
HOURS = 3


def rows(df, *columns):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    return upkeep.FlowTables(fresh_path(spark, "upkeep-test"))


def test_hourly_runs_equal_one_load(spark, data_root, tables):
    upkeep.replay_hours(spark, data_root, tables, SINCE, HOURS)
    logs = Pipeline(spark, data_root).t.raw_logs
    p = Pipeline(spark, data_root, raw_logs=logs.where(F.col("ingested_at") < ts(SINCE + dt.timedelta(hours=HOURS))))
    swap = ["tx_hash", "log_index", "token_sold_amount", "amount_usd", "is_aggregator_internal"]
    trade = ["tx_hash", "trade_index", "amount_usd", "source_log_indexes"]
    stored = lambda: [rows(spark.read.parquet(path), *columns) for path, columns in
                      ((tables.swaps, swap), (tables.trades, trade), (tables.mart, upkeep.MART_COLUMNS), (tables.quarantine, ["tx_hash", "log_index", "error_reason"]))]
    before = stored()
    assert before == [rows(p.swaps, *swap), rows(p.user_trades, *trade), rows(upkeep.flow_mart(p.user_trades, p.t.wallet_labels), *upkeep.MART_COLUMNS),
                      rows(p.quarantine, "tx_hash", "log_index", "error_reason")]

    # Deliver the last hours' logs once more.
    again = logs.where((F.col("ingested_at") >= ts(SINCE)) & (F.col("ingested_at") < ts(SINCE + dt.timedelta(hours=HOURS))))
    upkeep.run_hour(spark, data_root, tables, again, "again", SINCE)
    assert stored() == before
    runs = spark.read.parquet(tables.runs)
    assert runs.where("status <> 'succeeded'").count() == 0
    assert [r["task"] for r in runs.where("run_id = 'again'").orderBy("started_at").collect()] == \
        ["land", "load_swaps", "load_trades", "refresh_mart", "quality_checks", "reconcile"]


def test_failed_task_halts_the_run(spark, data_root, tables):
    broken = Pipeline(spark, data_root).t.raw_logs.withColumn("data", F.raise_error(F.lit("feed is unreadable")).cast("string"))
    with pytest.raises(upkeep.RunHalted):
        upkeep.run_hour(spark, data_root, tables, broken, "broken", SINCE)
    run = spark.read.parquet(tables.runs).where("run_id = 'broken'").collect()
    assert [(r["task"], r["status"]) for r in run] == [("land", "failed")] and "unreadable" in run[0]["error"]
