"""As-of USD pricing against a brute-force search over the ticks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Row

from swapflow.operators.pricing import asof_prices, best_tick_per_time, enrich_transactions_asof, enrich_usd_asof, valid_ticks

T0 = dt.datetime(2025, 11, 3, 0, 0, 0)


def brute_force(probes, ticks, tolerance_s):
    """Latest tick at or before each probe within the tolerance; ties: highest price, then lowest source."""
    out = {}
    for token, time in probes:
        best = None
        for tok, ts, price, source in ticks:
            if tok != token or price is None or price <= 0 or ts > time:
                continue
            if (time - ts).total_seconds() > tolerance_s:
                continue
            key = (ts, price, [-ord(c) for c in source])
            if best is None or key > best[0]:
                best = (key, price, source)
        out[(token, time)] = (best[1], best[2]) if best else (None, None)
    return out


def test_asof_matches_brute_force_across_bucket_edges(spark):
    rng = random.Random(7)
    tokens = ["0xaa", "0xbb", "0xcc"]
    ticks = []
    for _ in range(300):
        ticks.append((rng.choice(tokens), T0 + dt.timedelta(seconds=rng.randrange(0, 4 * 3600)),
                      rng.choice([None, -1.0, 0.0, 1.0, 2.5, 3.0]), rng.choice(["oracle_a", "oracle_b", "dex"])))
    # a tick just before an hour edge serving a probe just after it
    ticks.append(("0xaa", T0 + dt.timedelta(seconds=3599), 9.0, "oracle_a"))
    probes = sorted({(rng.choice(tokens), T0 + dt.timedelta(seconds=rng.randrange(0, 5 * 3600)))
                     for _ in range(400)} | {("0xaa", T0 + dt.timedelta(seconds=3601)), ("0xdd", T0)})
    tdf = spark.createDataFrame([Row(contract_address=a, timestamp=b, price_usd=c, source=d) for a, b, c, d in ticks])
    pdf = spark.createDataFrame([Row(token=a, time=b) for a, b in probes])
    got = {(r.token, r.time): (r.price_usd, r.price_source)
           for r in asof_prices(pdf, best_tick_per_time(valid_ticks(tdf)), 900).collect()}
    assert got == brute_force(probes, ticks, 900)


def test_enrich_keeps_every_row_and_leaves_missing_prices_null(spark):
    ticks = spark.createDataFrame([
        Row(contract_address="0xAA", timestamp=T0, price_usd=2.0, source="oracle_a"),
        Row(contract_address="0xaa", timestamp=T0, price_usd=3.0, source="oracle_b"),
    ])
    events = spark.createDataFrame([
        Row(tx_hash="t1", token_sold_address="0xaa", block_time=T0 + dt.timedelta(seconds=60), token_sold_amount=5.0),
        Row(tx_hash="t1", token_sold_address="0xaa", block_time=T0 + dt.timedelta(seconds=60), token_sold_amount=5.0),
        Row(tx_hash="t2", token_sold_address="0xaa", block_time=T0 + dt.timedelta(seconds=901), token_sold_amount=1.0),
        Row(tx_hash="t3", token_sold_address="0xee", block_time=T0, token_sold_amount=1.0),
    ])
    rows = sorted(enrich_usd_asof(events, ticks).collect(), key=lambda r: r.tx_hash)
    assert len(rows) == 4
    assert [r.amount_usd for r in rows] == [15.0, 15.0, None, None]
    assert rows[0].price_source == "oracle_b" and rows[0].price_staleness_seconds == 60


def test_prices_brought_to_transactions_are_those_of_each_swap(spark):
    ticks = best_tick_per_time(valid_ticks(spark.createDataFrame([
        Row(contract_address=token, timestamp=T0 + dt.timedelta(seconds=at), price_usd=price, source="oracle_a")
        for token, at, price in (("0xaa", 0, 2.0), ("0xaa", 30, 3.0), ("0xbb", 10, 7.0))])))
    swaps = spark.createDataFrame([
        Row(tx_hash=tx, log_index=i, token_sold_address=token, block_time=T0 + dt.timedelta(seconds=at), token_sold_amount=5.0)
        for tx, i, token, at in (("t1", 0, "0xaa", 20), ("t1", 1, "0xbb", 20), ("t1", 2, "0xaa", 20), ("t1", 3, "0xaa", 40),
                                 ("t2", 0, "0xaa", 931), ("t3", 0, "0xee", 20), ("t4", 0, None, 20))])
    columns = ["tx_hash", "log_index", "price_usd", "amount_usd", "price_source", "price_staleness_seconds"]
    rows = enrich_transactions_asof(swaps, ticks).select(*columns).orderBy("tx_hash", "log_index").collect()
    assert rows == enrich_usd_asof(swaps, None, ticks=ticks).select(*columns).orderBy("tx_hash", "log_index").collect()
    assert [r.amount_usd for r in rows] == [10.0, 35.0, 10.0, 15.0, None, None, None]
