"""Arbitrage loops, providers' returns, regimes, flow against prices and long as-of gaps, on small rows made for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from swapflow.operators import arbitrage, leads, liquidity, pricing, regimes

T0 = dt.datetime(2025, 11, 3)
TICKS = "contract_address string, timestamp timestamp, price_usd double, source string"


def test_loops_are_told_from_chains(spark):
    legs = {"gain": ["ab 10 5", "bc 5 7", "ca 7 11"], "loss": ["ab 10 5", "ba 5 9"], "open": ["ab 10 5", "bc 5 7"], "broken": ["ab 10 5", "ca 5 12"],
            "one": ["aa 10 11"], "no receipt": ["xy 1 2", "yx 2 3"]}
    swaps = [(tx, 7 * k, T0, leg[0], leg[1], *map(float, leg.split()[1:])) for tx, path in legs.items() for k, leg in enumerate(path)]
    random.Random(1).shuffle(swaps)
    swaps = spark.createDataFrame(swaps, "tx_hash string, log_index int, block_time timestamp, token_sold_address string, token_bought_address string, "
                                         "token_sold_amount double, token_bought_amount double")
    receipts = spark.createDataFrame([(tx, f"from {tx}", 1000, 10**15) for tx in legs if tx != "no receipt"], "tx_hash string, tx_from string, gas_used bigint, gas_price bigint")
    tokens = spark.createDataFrame([("N", "NAT")], "token_address string, asset_id string")
    ticks = spark.createDataFrame([("a", T0, 2.0, "s"), ("n", T0, 0.5, "s")], TICKS)
    found = {r["tx_hash"]: r for r in arbitrage.detect_arbitrage(swaps, receipts, tokens, ticks, ticks).collect()}
    assert found.keys() == {"gain", "loss", "no receipt"}
    assert (found["gain"]["n_swaps"], found["gain"]["profit_usd"], found["gain"]["gas_fee_usd"], found["gain"]["net_profit_usd"]) == (3, 2.0, 0.5, 1.5)
    assert found["loss"]["net_profit_usd"] == -2.5 and found["loss"]["searcher"] == "from loss"
    assert found["no receipt"]["searcher"] is None and found["no receipt"]["net_profit_usd"] is None


def test_provider_returns_do_not_depend_on_token_order(spark):
    swaps = spark.createDataFrame([(p, T0 + dt.timedelta(days=d), usd, 30) for p in ("p", "q") for d, usd in ((1, 1000.0), (6, None), (6, 3000.0))],
                                  "pool_address string, block_time timestamp, amount_usd double, fee_bps int")
    pools = spark.createDataFrame([("P", ["A", "b"]), ("q", ["b", "a"])], "pool_address string, tokens array<string>")
    tvl = spark.createDataFrame([("p", T0 - dt.timedelta(days=60), 1200.0)], "pool_address string, snapshot_time timestamp, tvl_usd double")
    ticks = spark.createDataFrame([("a", T0 - dt.timedelta(days=40), 1.0, "s"), ("b", T0, 1.0, "s"), ("a", T0 + dt.timedelta(days=3), 4.0, "s")], TICKS)
    rows = {r["pool_address"]: r for r in liquidity.lp_returns(swaps, pools, tvl, ticks, ticks).collect()}
    assert rows["p"]["price_ratio"] == 4.0 and rows["q"]["price_ratio"] == 0.25
    assert rows["p"]["value_vs_holding"] == pytest.approx(0.8) == rows["q"]["value_vs_holding"]
    assert rows["p"]["net_vs_holding"] == pytest.approx(0.81) and rows["q"]["net_vs_holding"] is None


def cut_by_trying(values: list[float], least: int) -> list[int]:
    """Lengths of the regimes, with every cut's deviation computed anew."""
    spread = lambda part: sum((x - math.fsum(part) / len(part)) ** 2 for x in part)
    n, total = len(values), spread(values)
    tries = [(round(spread(values[:k]) + spread(values[k:]), 9), k) for k in range(least, n - least + 1)]
    if tries and total > 1e-9:
        left, k = min(tries)
        if left == 0 or n * math.log(total / left) > 2 * math.log(n):
            return cut_by_trying(values[:k], least) + cut_by_trying(values[k:], least)
    return [n]


def test_regimes_match_trying_every_cut():
    rng = random.Random(7)
    for _ in range(60):
        values = [v for _ in range(rng.randint(1, 5)) for level in [rng.choice([0, 0, 3, 8])] for v in
                  [level + (rng.random() if level else 0) for _ in range(rng.randint(3, 40))]]
        assert [b - a for a, b in regimes.regimes(np.array(values, float), 5)] == cut_by_trying(values, 5)


def test_regimes_cover_the_window(spark):
    rows = [(T0 + dt.timedelta(hours=h), a, b, 100.0 if a == "x" else 40.0) for h in range(48, 96) for a, b in (("x", "y"), ("y", "x"))]
    mart = spark.createDataFrame(rows, "hour timestamp, token_a_asset_id string, token_b_asset_id string, gross_volume_usd double")
    found = regimes.flow_regimes(mart, "2025-11-03", "2025-11-10").orderBy("start_hour").collect()
    assert [(r["end_hour"] - r["start_hour"]).total_seconds() / 3600 for r in found] == [48, 48, 72]
    assert [(r["token_a_asset_id"], r["volume_usd"], r["net_flow_usd"]) for r in found] == [("x", 0, 0), ("x", 48 * 140, 48 * 60), ("x", 0, 0)]


def test_last_value_before_a_long_gap(spark):
    rng = random.Random(3)
    at = lambda: T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 60))
    ticks = sorted({(rng.choice("abc"), at()) for _ in range(40)})
    probes = [(rng.choice("abcd"), at()) for _ in range(300)] + ticks[:5]
    frame = spark.createDataFrame([(t, when, float(k), "s") for k, (t, when) in enumerate(ticks)], TICKS)
    found = pricing.asof_prices(spark.createDataFrame(probes, "token string, time timestamp"), frame, tolerance_s=None).collect()
    assert len(found) == len(set(probes))
    for row in found:
        known = [float(k) for k, (t, when) in enumerate(ticks) if t == row["token"] and when <= row["time"]]
        assert row["price_usd"] == (known[-1] if known else None)


def test_flow_that_comes_first_is_found_at_its_lag(spark):
    rng, n = random.Random(4), 60
    hour = lambda h: T0 + dt.timedelta(hours=h)
    flow = [rng.choice([-3.0, -1.0, 0.0, 1.0, 2.0, 5.0]) for _ in range(n)]
    prices = [1.0]
    for h in range(n):  # the price follows the flow of two hours before
        prices.append(prices[-1] * (1 + 0.01 * flow[h - 2] if h >= 2 else 1))
    sides = lambda usd: ("t", "u", usd) if usd > 0 else ("u", "t", -usd)
    trades = spark.createDataFrame([(hour(h), *sides(x)) for h, x in enumerate(flow) if x] + [(hour(1), "t", "u", None)],
                                   "block_time timestamp, token_bought_address string, token_sold_address string, amount_usd double")
    ticks = spark.createDataFrame([("t", hour(h), x, "s") for h, x in enumerate(prices)] + [("u", T0, 1.0, "s")], TICKS)
    found = {(r["token_address"], r["lag_hours"]): r for r in leads.flow_price_lead(trades, ticks, T0, hour(n), reach=3).collect()}
    assert len(found) == 14 and found["u", 0]["n_hours"] == n and found["u", 0]["correlation"] is None
    changes = [b / a for a, b in zip(prices, prices[1:])]
    for lag in range(-3, 4):
        pairs = [(flow[h], changes[h + lag]) for h in range(n) if 0 <= h + lag < n]
        ranks = [[sum(y < x for y in side) + (sum(y == x for y in side) + 1) / 2 for x in side] for side in zip(*pairs)]
        assert found["t", lag]["n_hours"] == len(pairs)
        assert found["t", lag]["correlation"] == pytest.approx(np.corrcoef(ranks)[0, 1], abs=2e-6)
    assert found["t", 2]["correlation"] > 0.9
