"""Windowed upsert by key and the gated publication of hourly validator churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from swapflow.functions.times import ts
from swapflow.plans import quality as qplans
from swapflow.plans.analytics import load_stages, record_stages
from swapflow.plans.pipeline import Pipeline
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink

H = dt.datetime(2025, 11, 30, 10, 0, 0)
SCHEMA = "block_time_hour timestamp, validators_added bigint"


def read(spark, path):
    return sorted((r.block_time_hour, r.validators_added) for r in spark.read.parquet(path).collect())


def test_upsert_in_window_replaces_keys_keeps_others_and_drops_expired(spark):
    path = fresh_path(spark, "churn-table")
    keep_from = ts(H) - F.make_interval(days=F.lit(2))
    first = spark.createDataFrame([(H, 1), (H + dt.timedelta(hours=1), 2), (H - dt.timedelta(days=5), 9)], SCHEMA)
    sink.upsert_in_window(spark, path, first, "block_time_hour", "block_time_hour", keep_from)
    assert read(spark, path) == [(H, 1), (H + dt.timedelta(hours=1), 2)]
    sink.upsert_in_window(spark, path, first, "block_time_hour", "block_time_hour", keep_from)
    assert read(spark, path) == [(H, 1), (H + dt.timedelta(hours=1), 2)]
    second = spark.createDataFrame([(H, 5), (H + dt.timedelta(days=1), 3)], SCHEMA)
    sink.upsert_in_window(spark, path, second, "block_time_hour", "block_time_hour", keep_from)
    assert read(spark, path) == [(H, 5), (H + dt.timedelta(hours=1), 2), (H + dt.timedelta(days=1), 3)]


def test_a_failed_page_rule_keeps_the_published_churn(spark):
    table, results = fresh_path(spark, "validator_churn_hourly"), fresh_path(spark, "dq_check_results")
    run = dt.datetime(2025, 11, 30, 23, 5)
    snapshots = lambda hours: spark.createDataFrame([(run - dt.timedelta(hours=h), f"v{h % 2}") for h in hours], "snapshot_time timestamp, member_id string")
    publish = lambda hours, at=run: qplans.publish_validator_churn(snapshots(hours), table, results, at.replace(tzinfo=dt.timezone.utc))
    stored = lambda: sorted(spark.read.parquet(table).drop("dt").collect())

    assert {r.published for r in publish(range(26)).collect()} == {True}
    first = stored()
    assert len(first) == 25
    publish(range(26))
    assert stored() == first and spark.read.parquet(results).count() == 4
    # One hour is missing, so there are too few rows for the day.
    assert {r.published for r in publish([h for h in range(26) if h != 3], run + dt.timedelta(minutes=5)).collect()} == {False}
    assert stored() == first and spark.read.parquet(results).where("NOT passed").select("check_name").collect() == [("row_count_min",)]


def test_replace_hours_keeps_other_hours_of_the_same_date(spark):
    path = fresh_path(spark, "mart")
    schema = "hour timestamp, pair string, volume_usd double"
    sink.replace_hours(spark, path, spark.createDataFrame(
        [(H, "A/B", 1.0), (H, "A/C", 2.0), (H + dt.timedelta(hours=1), "A/B", 3.0)], schema))
    sink.replace_hours(spark, path, spark.createDataFrame([(H, "A/B", 5.0)], schema))
    got = sorted((r.hour, r.pair, r.volume_usd) for r in spark.read.parquet(path).collect())
    assert got == [(H, "A/B", 5.0), (H + dt.timedelta(hours=1), "A/B", 3.0)]


def test_failed_stage_is_recorded_and_stops_the_run(spark):
    def broken():
        return spark.range(1).select(F.raise_error(F.lit("no such column"))).collect()

    path = fresh_path(spark, "pipeline_runs")
    assert not record_stages(spark, "r1", [("land", lambda: (3, 3, 0, None)), ("decode", broken), ("price", lambda: (2, 2, 0, 0.5))], path)
    got = sorted((r.stage, r.status, r.rows_in) for r in spark.read.parquet(path).collect())
    assert got == [("decode", "failed", None), ("land", "succeeded", 3)]
    assert "no such column" in spark.read.parquet(path).where("status = 'failed'").first()["error"]


def test_a_load_that_breaks_leaves_a_failed_stage(spark, data_root):
    p, path = Pipeline(spark, data_root), fresh_path(spark, "pipeline_runs")
    p.t.dim_pools = p.t.dim_pools.withColumn("fee_bps", F.raise_error(F.lit("broken pools")).cast("int"))
    assert not record_stages(spark, "r2", load_stages(p), path)
    assert {r.stage: r.status for r in spark.read.parquet(path).collect()} == {"land": "succeeded", "dedupe": "succeeded", "decode": "failed"}
