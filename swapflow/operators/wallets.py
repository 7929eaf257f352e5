"""Wallet behaviour: sandwiches, wash trades, smart-money scores and cohort labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapflow.operators import metrics, pricing

LABEL_PRIORITY = ("cex_deposit", "mev_bot", "contract", "smart_money", "retail")


def detect_sandwiches(swaps: DataFrame) -> DataFrame:
    """Front-run, victim, back-run triples: three consecutive swaps of one pool and block.

    ``swaps`` need tx_from and amount_usd. The outer two share a non-NULL
    tx_from, the middle one has another (or NULL) sender and sells the same
    token as the front; the back sells what the front bought. The window is
    one pool in one block, bounded by the block size.
    """
    w = Window.partitionBy("pool_address", "block_number").orderBy("log_index")
    cols = ["tx_hash", "log_index", "tx_from", "token_sold_address", "token_bought_address", "amount_usd"]
    s = swaps.select("pool_address", "block_number", *cols)
    for c in cols:
        s = s.withColumn(f"v_{c}", F.lead(c, 1).over(w)).withColumn(f"b_{c}", F.lead(c, 2).over(w))
    hit = (F.col("tx_from").isNotNull() & (F.col("b_tx_from") == F.col("tx_from"))
           & (F.col("v_tx_from").isNull() | (F.col("v_tx_from") != F.col("tx_from")))
           & (F.col("v_token_sold_address") == F.col("token_sold_address"))
           & (F.col("b_token_sold_address") == F.col("token_bought_address")))
    return s.where(hit).select(
        "pool_address", "block_number", F.col("tx_hash").alias("front_tx"), F.col("log_index").alias("front_log_index"),
        F.col("v_tx_hash").alias("victim_tx"), F.col("v_log_index").alias("victim_log_index"),
        F.col("b_tx_hash").alias("back_tx"), F.col("b_log_index").alias("back_log_index"),
        F.col("tx_from").alias("attacker"), F.col("v_amount_usd").alias("victim_usd"))


def drop_wash_trades(swaps: DataFrame, sandwiches: DataFrame) -> DataFrame:
    """Drop self-trades (taker = maker, the pool) and sandwich attacker legs; NULL takers are kept."""
    legs = (sandwiches.select(F.col("front_tx").alias("tx_hash"), F.col("front_log_index").alias("log_index"))
            .unionByName(sandwiches.select(F.col("back_tx").alias("tx_hash"), F.col("back_log_index").alias("log_index"))))
    kept = swaps.where(F.col("taker").isNull() | (F.col("taker") != F.col("pool_address")))
    return kept.join(legs, ["tx_hash", "log_index"], "left_anti")


def score_smart_money(trades: DataFrame, prices: DataFrame, days: int = 7, horizon_s: int = 86_400,
                      min_trades: int = 5, min_win_rate: float = 0.6, ticks: DataFrame | None = None) -> DataFrame:
    """Rolling size, frequency and win rate per taker and day with a trade.

    A trade wins when its bought amount, valued at the bought token's price
    ``horizon_s`` later, exceeds its USD cost. The trailing window of day d is
    (d + 1 day - days, d + 1 day]; trades are bucketed by that half-open rule
    and summed with a range frame over at most ``days`` daily rows per taker.
    """
    t = trades.select("taker", "block_time", "amount_usd", "token_bought_address", "token_bought_amount",
                      (F.col("block_time") + F.make_interval(secs=F.lit(horizon_s))).alias("_later"))
    if ticks is None:
        ticks = pricing.best_tick_per_time(pricing.valid_ticks(prices))
    probes = t.select(F.col("token_bought_address").alias("token"), F.col("_later").alias("time"))
    later = pricing.asof_prices(probes, ticks).select(
        F.col("token").alias("_tok"), F.col("time").alias("_t"), F.col("price_usd").alias("_later_price"))
    v = (t.join(later, (F.col("token_bought_address") == F.col("_tok")) & (F.col("_later") == F.col("_t")), "left")
         .select("taker", "block_time", "amount_usd",
                 (F.col("token_bought_amount") * F.col("_later_price")).alias("_value_later")))
    judged = F.col("amount_usd").isNotNull() & F.col("_value_later").isNotNull()
    # Bucket k holds trades with time in (k, k + 1 day]: the day of (time - 1 microsecond).
    bucket = F.to_date(F.col("block_time") - F.expr("INTERVAL 0.000001 SECOND"))
    per_bucket = (v.groupBy("taker", bucket.alias("bucket"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"),
                       F.count_if(judged).alias("j"), F.count_if(judged & (F.col("_value_later") > F.col("amount_usd"))).alias("w")))
    active_days = v.select("taker", F.to_date("block_time").alias("day")).distinct()
    rows = (active_days.join(per_bucket.withColumnRenamed("bucket", "day"), ["taker", "day"], "full_outer")
            .withColumn("_d", F.datediff("day", F.lit("1970-01-01"))))
    w = Window.partitionBy("taker").orderBy("_d").rangeBetween(-(days - 1), 0)
    rolled = (rows.withColumn("n_trades", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint"))
              .withColumn("volume_usd", F.sum("usd").over(w))
              .withColumn("judged", F.coalesce(F.sum("j").over(w), F.lit(0)).cast("bigint"))
              .withColumn("wins", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("bigint")))
    out = rolled.join(active_days, ["taker", "day"], "left_semi")
    win_rate = F.when(F.col("judged") > 0, F.col("wins") / F.col("judged"))
    return (out.withColumn("win_rate", win_rate)
            .withColumn("is_smart", F.coalesce((F.col("n_trades") >= min_trades) & (F.col("win_rate") >= min_win_rate),
                                               F.lit(False)))
            .select("taker", "day", "n_trades", "volume_usd", "judged", "wins", "win_rate", "is_smart"))


def build_wallet_labels(takers: DataFrame, labels: DataFrame, attackers: DataFrame, contracts: DataFrame,
                        smart: DataFrame) -> DataFrame:
    """One cohort per address: cex_deposit, then mev_bot, contract, smart_money, retail.

    ``takers`` (address), ``attackers`` (address), ``contracts`` (address) and
    ``smart`` (address of currently smart wallets) are one-column frames.
    """
    lab = metrics.clean_labels(labels).select("address", F.col("cohort").alias("_label"))
    cand = (takers.select(F.lower("address").alias("address")).distinct()
            .join(lab, "address", "left")
            .join(attackers.select(F.lower("address").alias("address")).distinct().withColumn("_mev", F.lit(True)), "address", "left")
            .join(contracts.select(F.lower("address").alias("address")).distinct().withColumn("_contract", F.lit(True)), "address", "left")
            .join(smart.select(F.lower("address").alias("address")).distinct().withColumn("_smart", F.lit(True)), "address", "left"))
    lbl = F.col("_label")

    def pick(cohort: str, source: str) -> F.Column:
        return F.struct(F.lit(cohort).alias("c"), F.lit(source).alias("s"))

    cohort = (F.when(lbl == "cex_deposit", pick("cex_deposit", "label"))
              .when(lbl == "mev_bot", pick("mev_bot", "label"))
              .when(F.col("_mev"), pick("mev_bot", "derived"))
              .when(lbl == "contract", pick("contract", "label"))
              .when(F.col("_contract"), pick("contract", "derived"))
              .when(lbl == "smart_money", pick("smart_money", "label"))
              .when(F.col("_smart"), pick("smart_money", "derived"))
              .when(lbl == "retail", pick("retail", "label"))
              .otherwise(pick("retail", "derived")))
    return cand.select("address", cohort.alias("_w")).select(
        "address", F.col("_w.c").alias("cohort"), F.col("_w.s").alias("label_source"))
