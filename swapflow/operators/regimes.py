"""Regimes of capital flow: periods in which an asset pair trades at a steady level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapflow.functions.times import to_datetime

LEAST_HOURS = 24
REGIME_SCHEMA = ("token_a_asset_id string, token_b_asset_id string, start_hour timestamp, end_hour timestamp, "
                 "volume_usd double, net_flow_usd double")


def _spread(values: np.ndarray) -> float:
    """Sum of squared deviations from the mean; exactly 0 for a constant series."""
    return 0.0 if values.min() == values.max() else float(((values - values.mean()) ** 2).sum())


def best_cut(values: np.ndarray, least: int = LEAST_HOURS) -> tuple[int, float] | None:
    """Where to cut a series so that both parts deviate least from their means, and the deviation left.

    Prefix sums give the deviation of every cut in one pass. The earliest of equally good cuts counts.
    """
    n = len(values)
    if n < 2 * least:
        return None
    centred = values - values.mean()
    cuts = np.arange(least, n - least + 1)
    left = np.cumsum(centred)[cuts - 1]
    # The squares of all values are the same for every cut, so the means of the parts decide.
    gain = left ** 2 / cuts + (centred.sum() - left) ** 2 / (n - cuts)
    cut = int(cuts[np.flatnonzero(gain >= gain.max() - 1e-12 * max(1.0, gain.max()))[0]])
    return cut, _spread(values[:cut]) + _spread(values[cut:])


def regimes(values: np.ndarray, least: int = LEAST_HOURS) -> list[tuple[int, int]]:
    """Cut a series again and again while a cut explains more than chance would; returns the parts in order."""
    done, open_parts = [], [(0, len(values))]
    while open_parts:
        start, end = open_parts.pop()
        part = values[start:end]
        total, found = _spread(part), best_cut(part, least)
        if found and total > 0 and (found[1] == 0 or len(part) * math.log(total / found[1]) > 2 * math.log(len(part))):
            open_parts += [(start + found[0], end), (start, start + found[0])]
        else:
            done.append((start, end))
    return done


def flow_regimes(mart: DataFrame, t1, t2) -> DataFrame:
    """Cut each asset pair's hourly USD volume in [t1, t2) into regimes of steady activity.

    Hours without trades count as 0, and levels are compared on a logarithmic scale. A
    pair's series has one value an hour, so its length depends on the window alone.
    """
    begin, n_hours = to_datetime(t1), int((to_datetime(t2) - to_datetime(t1)).total_seconds() // 3600)
    first, second = F.least("token_a_asset_id", "token_b_asset_id"), F.greatest("token_a_asset_id", "token_b_asset_id")
    volume = F.coalesce("gross_volume_usd", F.lit(0.0))
    series = mart.groupBy(first.alias("token_a_asset_id"), second.alias("token_b_asset_id"),
                          ((F.unix_seconds("hour") - F.lit(int(begin.timestamp()))) / 3600).cast("int").alias("at")).agg(
        F.sum(volume).alias("volume"), F.sum(F.when(F.col("token_a_asset_id") == first, volume).otherwise(-volume)).alias("net"))

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        volume, net = np.zeros(n_hours), np.zeros(n_hours)
        inside = rows[(rows["at"] >= 0) & (rows["at"] < n_hours)].sort_values("at")
        volume[inside["at"]], net[inside["at"]] = inside["volume"], inside["net"]
        hour = lambda k: pd.Timestamp(begin) + pd.Timedelta(hours=k)
        return pd.DataFrame([(*key, hour(a), hour(b), volume[a:b].sum(), net[a:b].sum()) for a, b in regimes(np.log1p(volume))],
                            columns=["token_a_asset_id", "token_b_asset_id", "start_hour", "end_hour", "volume_usd", "net_flow_usd"])

    return series.groupBy("token_a_asset_id", "token_b_asset_id").applyInPandas(cut, REGIME_SCHEMA)
