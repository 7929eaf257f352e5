"""Whether capital flow runs ahead of prices, or follows them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapflow.functions.times import ts
from swapflow.operators import pricing


def hourly_inflow(trades: DataFrame, start, end) -> DataFrame:
    """``token, hour, inflow``: USD of trades that buy the token minus USD of those that sell it, for every hour of the span.

    Every token that any trade sold or bought has a row for each hour, 0 without trades.
    """
    legs = F.explode(F.array(F.struct(F.col("token_bought_address").alias("token"), F.col("amount_usd").alias("usd")),
                             F.struct(F.col("token_sold_address").alias("token"), (-F.col("amount_usd")).alias("usd"))))
    moved = trades.select("block_time", legs.alias("leg")).select("leg.token", F.date_trunc("hour", "block_time").alias("hour"), "leg.usd")
    sums = moved.groupBy("token", "hour").agg(F.sum("usd").alias("usd"))
    hours = F.explode(F.sequence(ts(start), ts(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    return (sums.select("token").distinct().select("token", hours.alias("hour")).join(sums, ["token", "hour"], "left")
            .select("token", "hour", F.coalesce("usd", F.lit(0.0)).alias("inflow")))


def hourly_changes(hours: DataFrame, ticks: DataFrame) -> DataFrame:
    """``token, hour, change``: the price at each hour's end over that at its start, where both are known."""
    edges = hours.select("token", F.explode(F.array("hour", F.col("hour") + F.expr("INTERVAL 1 HOUR"))).alias("time"))
    prices = pricing.asof_prices(edges, ticks, tolerance_s=None).select("token", F.col("time").alias("hour"), F.col("price_usd").alias("opening"))
    closing = prices.select("token", (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("opening").alias("closing"))
    return prices.join(closing, ["token", "hour"]).select("token", "hour", (F.col("closing") / F.col("opening")).alias("change")).where("change IS NOT NULL")


def mean_rank(value: str, group: list[str]) -> Column:
    """The rank of a value in its group; equal values share the mean of their ranks."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return F.rank().over(Window.partitionBy(*group).orderBy(value)) + (copies - 1) / 2


def flow_price_lead(trades: DataFrame, ticks: DataFrame, start, end, reach: int = 24, least: int = 24) -> DataFrame:
    """Rank correlation of each token's hourly inflow with its price change ``lag_hours`` later, from -reach to reach.

    A positive lag means that the flow came first. The correlation is NULL with fewer than
    ``least`` pairs of hours, or if one side never varies. The rows compared are bounded by
    tokens, hours and lags, however many trades there are.
    """
    group = ["token", "lag_hours"]
    inflow = hourly_inflow(trades, start, end).checkpoint()
    changes = hourly_changes(inflow.select("token", "hour"), ticks)
    lags = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    # The change k hours after an hour's flow belongs to that hour.
    shifted = changes.select("token", "hour", "change", lags.alias("lag_hours")).withColumn("hour", F.col("hour") - F.make_interval(hours=F.col("lag_hours")))
    pairs = inflow.join(shifted, ["token", "hour"])
    ranked = pairs.select(*group, mean_rank("inflow", group).alias("a"), mean_rank("change", group).alias("b"))
    n, spread = F.count(F.lit(1)), lambda x, y: F.count(F.lit(1)) * F.sum(F.col(x) * F.col(y)) - F.sum(x) * F.sum(y)
    # Ranks are halves of whole numbers, so these sums are exact and a side that never varies has a spread of 0.
    correlation = F.try_divide(spread("a", "b"), F.sqrt(spread("a", "a")) * F.sqrt(spread("b", "b")))
    found = ranked.groupBy(*group).agg(n.alias("n_hours"), F.when(n >= least, F.round(correlation, 6)).alias("correlation"))
    return (inflow.select("token").distinct().select("token", lags.alias("lag_hours")).join(found, group, "left")
            .select(F.col("token").alias("token_address"), "lag_hours", F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"), "correlation"))
