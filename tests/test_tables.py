"""Writers keep the right rows: reruns, windows inside an hour, and dates that become empty."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from swapflow.operators import decode
from swapflow.session import fresh_path, shared_dir
from swapflow.sinks import tables

SCHEMA = "tx_hash string, log_index int, block_time timestamp"


def rows(spark, *found):
    return spark.createDataFrame([(tx, 0, datetime(2025, 11, day, hour, minute)) for tx, day, hour, minute in found], SCHEMA)


def hashes(spark, path):
    return sorted(r["tx_hash"] for r in spark.read.parquet(path).collect())


def test_keyed_rows_of_one_date_add_up(spark):
    path = fresh_path(spark, "keyed")
    for batch in ([("a", 3, 1, 0)], [("b", 3, 2, 0)], [("b", 3, 2, 0)]):
        tables.write_keyed(rows(spark, *batch), path, ["tx_hash", "log_index"])
    assert hashes(spark, path) == ["a", "b"]


def test_landing_from_half_past_keeps_the_first_half(spark):
    path = fresh_path(spark, "landed")
    tables.land_raw_logs(rows(spark, ("early", 3, 10, 10), ("old", 3, 10, 40), ("later", 3, 12, 0)), path)
    landed = tables.land_raw_logs(rows(spark, ("new", 3, 10, 50)), path, "2025-11-03 10:30:00", "2025-11-03 12:00:00")
    assert [r["tx_hash"] for r in landed.collect()] == ["new"]
    assert hashes(spark, path) == ["early", "later", "new"]


def test_a_window_without_rows_empties_its_dates(spark):
    path, columns = fresh_path(spark, "window"), ["tx_hash", "log_index", "block_time"]
    tables.write_keyed(rows(spark, ("a", 3, 1, 0), ("b", 4, 1, 0), ("c", 5, 1, 0)), path, ["tx_hash"])
    for _ in range(2):
        tables.replace_window(spark, path, rows(spark), columns, "2025-11-04 00:00:00", "2025-11-05 00:00:00")
        assert hashes(spark, path) == ["a", "c"]


def test_dates_are_rewritten_from_their_own_rows(spark):
    path, dates = fresh_path(spark, "own-rows"), [date(2025, 11, 1), date(2025, 11, 2)]
    found = spark.createDataFrame([(1, dates[0]), (2, dates[0]), (3, dates[1])], "k int, dt date")
    tables.write_dates(found, path, dates)
    stored = tables.read_dates(spark, path, dates)
    tables.write_dates(stored.where("k <> 3").withColumn("k", F.col("k") * 10).select("k", "dt"), path, dates)
    assert sorted(r["k"] for r in spark.read.schema("k int, dt date").parquet(path).collect()) == [10, 20]


def test_distinct_logs_stay_with_their_transaction(spark):
    """Receipts are joined where the logs already are: one exchange for each side, none in between."""
    logs = spark.createDataFrame([("a", 1, 5, "late"), ("a", 1, 2, "first"), ("b", 1, 3, "only")], "tx_hash string, log_index int, ingest_seq int, data string")
    receipts = spark.createDataFrame([("a", True)], "tx_hash string, success boolean")
    joined = decode.distinct_logs(logs).join(receipts.hint("merge"), "tx_hash", "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r["tx_hash"], r["data"], r["success"]) for r in joined.collect()) == [("a", "first", True), ("b", "only", None)]


def test_an_upsert_writes_its_rows_only_once(spark):
    path, columns = fresh_path(spark, "upserted"), ["tx_hash", "log_index", "block_time", "decoder_version"]
    folders = lambda: set(tables.find_folders(spark, f"{shared_dir(spark)}/*"))
    before = folders()
    for version, found in (("1.0.0", [("a", 3, 1, 0), ("b", 4, 1, 0)]), ("1.1.0", [("b", 4, 1, 0), ("c", 4, 2, 0)])):
        tables.write_upsert(spark, path, rows(spark, *found).withColumn("decoder_version", F.lit(version)), ["tx_hash", "log_index"], ["decoder_version"], columns)
    assert sorted((r["tx_hash"], r["decoder_version"]) for r in spark.read.parquet(path).collect()) == [("a", "1.0.0"), ("b", "1.1.0"), ("c", "1.1.0")]
    assert len(folders() - before) == 1
