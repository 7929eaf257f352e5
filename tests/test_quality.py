"""Data-quality checks over small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from swapflow.operators import churn, quality

T0 = dt.datetime(2025, 11, 3, 0, 0, 0)


def test_duplicate_keys_count_exact_copies_and_ignore_case_differences(spark):
    df = spark.createDataFrame([
        Row(tx_hash="0xA", log_index=1), Row(tx_hash="0xA", log_index=1), Row(tx_hash="0xa", log_index=1),
        Row(tx_hash="0xB", log_index=None), Row(tx_hash="0xB", log_index=None), Row(tx_hash="0xC", log_index=2),
    ], "tx_hash string, log_index int")
    got = {(r.tx_hash, r.log_index): r.n_copies for r in quality.dq_duplicate_keys(df, ["tx_hash", "log_index"]).collect()}
    assert got == {("0xA", 1): 2, ("0xB", None): 2}


def test_membership_churn_skips_empty_periods_and_counts_sets(spark):
    def s(hours, member):
        return Row(snapshot_time=T0 + dt.timedelta(hours=hours), member_id=member)
    snaps = spark.createDataFrame([
        s(0, "v1"), s(0, "v2"), s(0, "v2"),
        s(1, "v2"), s(1, "v3"), s(1, None),
        # hour 2 has no rows; hour 3 is compared with hour 1
        s(3, "v3"),
        s(4, None),
    ], "snapshot_time timestamp, member_id string")
    rows = {r.period: r for r in churn.membership_churn(snaps, "hour").collect()}
    h = lambda n: T0 + dt.timedelta(hours=n)
    assert sorted(rows) == [h(1), h(3), h(4)]
    assert (rows[h(1)].added, rows[h(1)].departed, rows[h(1)].net, rows[h(1)].active) == (1, 1, 0, 2)
    assert rows[h(3)].previous == h(1)
    assert (rows[h(3)].added, rows[h(3)].departed, rows[h(3)].active) == (0, 1, 1)
    assert (rows[h(4)].added, rows[h(4)].departed, rows[h(4)].active) == (0, 1, 0)
