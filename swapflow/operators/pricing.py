"""USD pricing of swaps and trades from price ticks.

The as-of join (latest tick at or before an event, within a tolerance) has no
DataFrame primitive, so it is composed from built-ins in a way that stays
balanced when one token carries a large share of all swaps:

1. ticks are reduced to one per (token, timestamp) - highest price, then
   lowest source name;
2. the events' distinct (token, time) pairs become probes - their number is
   bounded by tokens x blocks, not by swap volume;
3. probes and ticks are unioned and partitioned by (token, time bucket); ticks
   are copied into the following buckets they can still serve within the
   tolerance, and ``last(tick, ignorenulls)`` over each bucket carries the
   latest tick forward;
4. the priced probes are equi-joined back to the events, which lets adaptive
   execution broadcast them or split skewed join partitions.

Swaps that are already dealt out by transaction stay where they are: their probes
carry the transaction's hash, and the prices return to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOLERANCE_S = 900
DEFAULT_BUCKET_S = 3600
DAY_S = 86_400


def valid_ticks(prices: DataFrame) -> DataFrame:
    """Ticks with a positive price and a lower-cased token address."""
    return (prices.where(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))
            .select(F.lower("contract_address").alias("contract_address"),
                    "timestamp", "price_usd", "source"))


def stage_prices(prices: DataFrame) -> DataFrame:
    """One price per (token address, source, minute): the latest tick, highest price on ties."""
    ticks = valid_ticks(prices).withColumn("minute", F.date_trunc("minute", "timestamp"))
    return (ticks.groupBy("contract_address", "source", "minute")
            .agg(F.max_by(F.struct("price_usd", "timestamp"), F.struct("timestamp", "price_usd")).alias("k"),
                 F.count(F.lit(1)).alias("n_ticks"))
            .select("contract_address", "source", "minute",
                    F.col("k.price_usd").alias("price_usd"),
                    F.col("k.timestamp").alias("tick_time"), "n_ticks"))


def best_tick_per_time(ticks: DataFrame) -> DataFrame:
    """One tick per (token, timestamp): highest price, then lowest source name."""
    return (ticks.groupBy("contract_address", "timestamp")
            .agg(F.min_by(F.struct("price_usd", "source"),
                          F.struct(-F.col("price_usd"), F.col("source"))).alias("t"))
            .select("contract_address", "timestamp",
                    F.col("t.price_usd").alias("price_usd"), F.col("t.source").alias("source")))


def _bucket(ts: Column, bucket_s: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(bucket_s))


def _opening_ticks(probe_rows: DataFrame, tick_rows: DataFrame) -> DataFrame:
    """For each token's day with probes, the token's last tick before that day."""
    closes = tick_rows.groupBy("token", "_bucket").agg(F.max("_tick").alias("_close"))
    days = probe_rows.select("token", "_bucket").distinct().join(closes, ["token", "_bucket"], "full_outer")
    earlier = Window.partitionBy("token").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumn("_tick", F.last("_close", ignorenulls=True).over(earlier)).where(F.col("_tick").isNotNull())
    return opening.select("token", F.col("_tick.ts").alias("time"), F.lit(0).alias("_kind"), "_tick", "_bucket")


def asof_prices(probes: DataFrame, ticks: DataFrame, tolerance_s: int | None = DEFAULT_TOLERANCE_S,
                bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Latest tick at or before each probe (token, time), within ``tolerance_s`` seconds.

    ``probes`` has columns (token, time) and may have more, which are kept; ``ticks``
    has (contract_address, timestamp, price_usd, source), already valid and reduced
    per timestamp. Returns the distinct probes with price_usd, price_source, tick_time
    and price_staleness_seconds, which are NULL when no tick qualifies.
    With ``tolerance_s`` None there is no staleness limit: each day with probes
    begins with the token's last tick of earlier days, so no token's whole
    history comes together in one task.
    """
    if tolerance_s is None:
        bucket_s = DAY_S
    kept = [c for c in probes.columns if c not in ("token", "time")]
    probe_rows = (probes.distinct()
                  .select("token", "time", *kept, F.lit(1).alias("_kind"),
                          F.lit(None).cast("struct<ts:timestamp,price_usd:double,source:string>").alias("_tick"),
                          _bucket(F.col("time"), bucket_s).alias("_bucket")))
    # A tick at p serves events in [p, p + tolerance]: copy it into every bucket of that span.
    if tolerance_s is not None:
        tick_bucket = F.explode(F.sequence(
            _bucket(F.col("timestamp"), bucket_s),
            _bucket(F.col("timestamp") + F.make_interval(secs=F.lit(tolerance_s)), bucket_s)))
    else:
        tick_bucket = _bucket(F.col("timestamp"), bucket_s)
    tick_rows = ticks.select(
        F.col("contract_address").alias("token"),
        F.col("timestamp").alias("time"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("timestamp").alias("ts"), "price_usd", "source").alias("_tick"),
        tick_bucket.alias("_bucket"),
    )
    if tolerance_s is None:
        tick_rows = tick_rows.unionByName(_opening_ticks(probe_rows, tick_rows))
    w = (Window.partitionBy("token", "_bucket").orderBy("time", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (probe_rows.unionByName(tick_rows, allowMissingColumns=True)
               .withColumn("_last", F.last("_tick", ignorenulls=True).over(w))
               .where(F.col("_kind") == 1))
    age_us = F.unix_micros("time") - F.unix_micros(F.col("_last.ts"))
    fresh = F.col("_last").isNotNull()
    if tolerance_s is not None:
        fresh = fresh & (age_us <= F.lit(tolerance_s * 1_000_000))
    return carried.select(
        "token", "time", *kept,
        F.when(fresh, F.col("_last.price_usd")).alias("price_usd"),
        F.when(fresh, F.col("_last.source")).alias("price_source"),
        F.when(fresh, F.col("_last.ts")).alias("tick_time"),
        F.when(fresh, F.floor(age_us / F.lit(1_000_000)).cast("int")).alias("price_staleness_seconds"),
    )


def enrich_usd_asof(events: DataFrame, prices: DataFrame, tolerance_s: int = DEFAULT_TOLERANCE_S,
                    token_col: str = "token_sold_address", time_col: str = "block_time",
                    amount_col: str = "token_sold_amount", ticks: DataFrame | None = None,
                    bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Price each event by the latest tick of its token at or before its time.

    Adds price_usd, amount_usd = amount x price, price_source and
    price_staleness_seconds; all NULL when no tick lies within ``tolerance_s``.
    The row count never changes and a missing price is NULL, never zero.
    """
    if ticks is None:
        ticks = best_tick_per_time(valid_ticks(prices))
    probes = events.select(F.col(token_col).alias("token"), F.col(time_col).alias("time"))
    priced = asof_prices(probes, ticks, tolerance_s, bucket_s).drop("tick_time")
    drop = [c for c in ("price_usd", "amount_usd", "price_source", "price_staleness_seconds")
            if c in events.columns]
    out = (events.drop(*drop).alias("e")
           .join(priced.alias("p"),
                 (F.col(f"e.{token_col}") == F.col("p.token")) & (F.col(f"e.{time_col}") == F.col("p.time")),
                 "left")
           .drop("token", "time"))
    return out.withColumn("amount_usd", F.col(amount_col) * F.col("price_usd"))


def enrich_transactions_asof(swaps: DataFrame, ticks: DataFrame, legs: DataFrame | None = None) -> DataFrame:
    """Price swaps as :func:`enrich_usd_asof` does, but bring the prices to the transactions.

    Only hashes, tokens and times are moved to the ticks, and each transaction gets
    its few prices back. So whole swaps stay dealt out by transaction, as joins with
    receipts leave them and later steps need them. ``legs`` may name a frame from before
    such joins that holds the token and time of every swap.
    """
    token, time = "token_sold_address", "block_time"
    probes = (swaps if legs is None else legs).select("tx_hash", F.col(token).alias("token"), F.col(time).alias("time"))
    figures = ["price_usd", "price_source", "price_staleness_seconds"]
    found = (asof_prices(probes, ticks).where(F.col("price_usd").isNotNull())
             .groupBy("tx_hash").agg(F.collect_list(F.struct("token", "time", *figures)).alias("_prices")))
    own = F.filter("_prices", lambda p: (p["token"] == F.col(token)) & (p["time"] == F.col(time)))
    out = (swaps.drop(*figures, "amount_usd").join(found, "tx_hash", "left")
           .withColumn("_price", F.try_element_at(own, F.lit(1))))
    return (out.select("*", *[F.col(f"_price.{c}").alias(c) for c in figures]).drop("_prices", "_price")
            .withColumn("amount_usd", F.col("token_sold_amount") * F.col("price_usd")))


def minute_prices(prices: DataFrame) -> DataFrame:
    """One price per (token, minute) across sources: latest tick, highest price, lowest source."""
    staged = stage_prices(prices)
    return (staged.groupBy("contract_address", "minute")
            .agg(F.min_by(F.struct("price_usd", "source"),
                          F.struct(-F.unix_micros("tick_time"), -F.col("price_usd"), F.col("source"))).alias("p"))
            .select(F.col("contract_address").alias("_token"), F.col("minute").alias("_minute"),
                    F.col("p.price_usd").alias("price_usd"), F.col("p.source").alias("price_source")))


def enrich_usd_minute(events: DataFrame, prices: DataFrame, token_col: str = "token_sold_address",
                      time_col: str = "block_time", amount_col: str = "token_sold_amount") -> DataFrame:
    """Price each event by its token's latest tick in the same minute (it may be after the event)."""
    drop = [c for c in ("price_usd", "amount_usd", "price_source", "price_staleness_seconds")
            if c in events.columns]
    mp = minute_prices(prices)
    out = (events.drop(*drop)
           .join(mp, (F.col(token_col) == F.col("_token"))
                 & (F.date_trunc("minute", F.col(time_col)) == F.col("_minute")), "left")
           .drop("_token", "_minute"))
    return (out.withColumn("amount_usd", F.col(amount_col) * F.col("price_usd"))
            .withColumn("price_staleness_seconds", F.lit(None).cast("int")))


def enrich_usd_live(events: DataFrame, prices: DataFrame, oracle_sources=("oracle_a",),
                    tolerance_s: int = DEFAULT_TOLERANCE_S, cache_ttl_s: int = 3600, cache_sources=None,
                    token_col: str = "token_sold_address", time_col: str = "block_time",
                    amount_col: str = "token_sold_amount") -> DataFrame:
    """Live pricing: the oracle feed's tick within ``tolerance_s``, else the cache of recent ticks.

    The cache holds the latest tick of ``cache_sources`` (default: any source) for ``cache_ttl_s`` seconds.
    ``price_tier`` records which one priced the row ('oracle' or 'cache').
    """
    oracle = best_tick_per_time(valid_ticks(prices.where(F.col("source").isin(list(oracle_sources)))))
    cached = prices if cache_sources is None else prices.where(F.col("source").isin(list(cache_sources)))
    cache = best_tick_per_time(valid_ticks(cached))
    probes = events.select(F.col(token_col).alias("token"), F.col(time_col).alias("time"))
    o = asof_prices(probes, oracle, tolerance_s).select(
        "token", "time", F.struct("price_usd", "price_source", "price_staleness_seconds").alias("_o"))
    c = asof_prices(probes, cache, cache_ttl_s).select(
        F.col("token").alias("_ct"), F.col("time").alias("_cm"),
        F.struct("price_usd", "price_source", "price_staleness_seconds").alias("_c"))
    both = o.join(c, (F.col("token") == F.col("_ct")) & (F.col("time") == F.col("_cm")), "left").drop("_ct", "_cm")
    pick = (both.withColumn("price_tier", F.when(F.col("_o.price_usd").isNotNull(), F.lit("oracle"))
                            .when(F.col("_c.price_usd").isNotNull(), F.lit("cache")))
            .withColumn("_p", F.when(F.col("_o.price_usd").isNotNull(), F.col("_o")).otherwise(F.col("_c"))))
    drop = [c for c in ("price_usd", "amount_usd", "price_source", "price_staleness_seconds", "price_tier")
            if c in events.columns]
    out = (events.drop(*drop)
           .join(pick, (F.col(token_col) == F.col("token")) & (F.col(time_col) == F.col("time")), "left")
           .drop("token", "time", "_o", "_c"))
    return (out.withColumn("price_usd", F.col("_p.price_usd"))
            .withColumn("price_source", F.col("_p.price_source"))
            .withColumn("price_staleness_seconds", F.col("_p.price_staleness_seconds"))
            .withColumn("amount_usd", F.col(amount_col) * F.col("price_usd"))
            .drop("_p"))
