"""Flow metrics over small hand-built user trades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from swapflow.operators import metrics

T0 = dt.datetime(2025, 11, 3, 10, 0, 0)


def trades(spark):
    def t(sold, bought, units_sold, units_bought, usd, minutes=0):
        return Row(token_sold_asset_id=sold, token_bought_asset_id=bought, token_sold_amount=units_sold,
                   token_bought_amount=units_bought, amount_usd=usd, block_time=T0 + dt.timedelta(minutes=minutes))
    return spark.createDataFrame([
        t("NAT", "USDA", 1.0, 3000.0, 3000.0),
        t("NAT", "USDA", 2.0, 6000.0, None),
        t("USDA", "NAT", 1500.0, 0.5, 1500.0, 90),
        t("USDA", "NAT", 1500.0, 0.5, 1500.0, 90),
        t("BTC", "USDA", 0.1, 9000.0, 9000.0),
        t("NAT", "NAT", 1.0, 1.0, 3000.0),
        t(None, "USDA", 1.0, 1.0, 7.0),
    ], "token_sold_asset_id string, token_bought_asset_id string, token_sold_amount double, "
       "token_bought_amount double, amount_usd double, block_time timestamp")


def test_gross_volume_counts_unpriced_and_returns_one_row_when_empty(spark):
    df = trades(spark)
    r = metrics.gross_volume(df, "NAT", "USDA").collect()
    assert len(r) == 1
    assert (r[0].units_sold, r[0].volume_usd, r[0].n_trades, r[0].n_unpriced) == (3.0, 3000.0, 2, 1)
    empty = metrics.gross_volume(df, "ETH", "USDA").collect()
    assert len(empty) == 1 and empty[0].n_trades == 0 and empty[0].volume_usd is None


def test_net_flow_is_antisymmetric(spark):
    rows = {(r.token_a_asset_id, r.token_b_asset_id): r for r in metrics.net_flow(trades(spark)).collect()}
    assert rows[("NAT", "USDA")].net_flow_usd == 3000.0 - 3000.0
    assert rows[("BTC", "USDA")].net_flow_usd == 9000.0
    assert rows[("USDA", "BTC")].net_flow_usd == -9000.0
    for (a, b), r in rows.items():
        assert rows[(b, a)].net_flow_usd == -r.net_flow_usd
    assert ("NAT", "NAT") not in rows


def test_time_window_is_half_open(spark):
    r = metrics.gross_volume(trades(spark), "USDA", "NAT", T0, T0 + dt.timedelta(minutes=90)).collect()[0]
    assert r.n_trades == 0
