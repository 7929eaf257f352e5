"""Pricing-tier, wallet, economics, similarity, semantic-layer and control-table queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow.operators import (audit, economics, implied, metrics, quality, semantic, similarity, trades,
                                wallets)
from swapflow.plans import flow, upkeep
from swapflow.plans.pipeline import AS_OF, SPAN_START, Pipeline
from swapflow.plans.quality import rule_results
from swapflow.session import fresh_path
from swapflow.sinks import tables as sink
from swapflow.operators.churn import validator_churn_hourly


def _implied(p: Pipeline) -> DataFrame:
    return implied.dex_implied_price(p.decoded, p.t.dim_pools, p.t.dim_tokens, p.t.token_prices, p.t.pool_tvl,
                                     ticks=p.ticks)


def dex_implied_price(spark: SparkSession, root: str) -> DataFrame:
    return _implied(Pipeline(spark, root))


def dex_vwap_price(spark: SparkSession, root: str, min_tvl: float = 50_000.0, k: int = 3) -> DataFrame:
    p = Pipeline(spark, root)
    return implied.dex_vwap_price(p.decoded, p.t.dim_pools, p.t.dim_tokens, p.t.token_prices, p.t.pool_tvl,
                                  min_tvl, k, ticks=p.ticks)


def enrich_usd_tiered(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    out = implied.enrich_usd_tiered(p.decoded, p.t.token_prices, _implied(p), p.t.dim_tokens)
    return out.select("tx_hash", "log_index", "amount_usd", "price_usd", "price_source", "price_staleness_seconds")


def dq_implied_price_share(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    tiered = implied.enrich_usd_tiered(p.swaps, p.t.token_prices, _implied(p), p.t.dim_tokens)
    return quality.dq_implied_price_share(tiered)


def detect_sandwiches(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    s = (p.decoded.join(p.t.tx_receipts.select("tx_hash", F.lower("tx_from").alias("tx_from")), "tx_hash", "left"))
    from swapflow.operators import pricing
    s = pricing.enrich_usd_asof(s, p.t.token_prices, ticks=p.ticks)
    return wallets.detect_sandwiches(s)


def drop_wash_trades(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return wallets.drop_wash_trades(p.decoded, detect_sandwiches(spark, root)).select("tx_hash", "log_index", "block_time")


def _smart(p: Pipeline) -> DataFrame:
    return wallets.score_smart_money(p.user_trades, p.t.token_prices, ticks=p.ticks)


def score_smart_money(spark: SparkSession, root: str) -> DataFrame:
    return _smart(Pipeline(spark, root))


def build_wallet_labels(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    scores = _smart(p)
    latest = scores.groupBy("taker").agg(F.max_by("is_smart", "day").alias("is_smart"))
    smart = latest.where(F.col("is_smart")).select(F.col("taker").alias("address"))
    contracts = (p.t.dim_protocols.select(F.col("address"))
                 .unionByName(p.t.dim_pools.select(F.col("pool_address").alias("address"))))
    attackers = detect_sandwiches(spark, root).select(F.col("attacker").alias("address"))
    takers = p.user_trades.where(F.col("taker").isNotNull()).select(F.col("taker").alias("address"))
    return wallets.build_wallet_labels(takers, p.t.wallet_labels, attackers, contracts, smart)


def trade_economics(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return economics.trade_economics(p.user_trades, p.t.tx_receipts, p.t.dim_tokens, p.t.token_prices, ticks=p.ticks)


def lp_risk(spark: SparkSession, root: str, limit_bps: float = 100.0) -> DataFrame:
    p = Pipeline(spark, root)
    return economics.lp_risk(p.swaps, p.t.pool_tvl, p.t.token_prices, limit_bps, SPAN_START, AS_OF, ticks=p.ticks)


def incentive_lift(spark: SparkSession, root: str, start="2025-11-17", end="2025-11-24") -> DataFrame:
    p = Pipeline(spark, root)
    groups = economics.default_program_pools(p.swaps, start)
    lineage = trades.trade_lineage(p.user_trades, p.swaps).select("tx_hash", "trade_index", "pool_address")
    return economics.incentive_lift(p.user_trades, lineage, groups, start, end)


def topk_similar(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    v = similarity.valid_vectors(Pipeline(spark, root).t.embeddings)
    return similarity.topk_similar(v, v, k)


def query_metric(spark: SparkSession, root: str, metric: str = "user_volume_usd", by=("day",),
                 t1=SPAN_START, t2=AS_OF) -> DataFrame:
    p = Pipeline(spark, root)
    lineage = flow.lineage_with_tvl(p) if metric == "liquidity_adjusted_flow" else None
    return semantic.query_metric(p.user_trades, p.swaps, lineage, metric, by, t1, t2)


def stored_control_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Overwrite a control table with ``rows`` and return what was stored."""
    path = fresh_path(spark, name)
    sink.overwrite_table(rows, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) at the default as_of, 2025-12-01 00:00 UTC.
SOURCE_FRESHNESS_SQL = """
WITH p AS (
  SELECT source, "timestamp" AS t, coalesce(price_usd > 0, false) AS good
  FROM token_prices
  WHERE "timestamp" <= TIMESTAMPTZ '2025-12-01 00:00:00+00'
)
SELECT source,
       max(CASE WHEN good THEN t END) AS last_good_at,
       (epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(max(CASE WHEN good THEN t END))) // 1000000
         AS lag_seconds,
       count(*) FILTER (WHERE t > TIMESTAMPTZ '2025-11-30 00:00:00+00') AS n_ticks_24h,
       count(*) FILTER (WHERE t > TIMESTAMPTZ '2025-11-30 00:00:00+00' AND NOT good) AS n_errors_24h
FROM p
GROUP BY source
"""


def source_freshness(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    rows = audit.source_freshness(Pipeline(spark, root).t.token_prices, as_of)
    return stored_control_table(spark, rows, "source_freshness")


def _drift(p: Pipeline) -> DataFrame:
    return audit.reconciliation_drift(quality.reconcile_hourly(p.swaps, p.t.external_volume),
                                      quality.reconcile_protocol_totals(p.swaps, p.t.external_volume, "day"))


def reconciliation_drift(spark: SparkSession, root: str) -> DataFrame:
    return stored_control_table(spark, _drift(Pipeline(spark, root)), "reconciliation_drift")


Counts = tuple[int, int, int, float | None]


def load_stages(p: Pipeline) -> list[tuple[str, Callable[[], Counts]]]:
    """The stages of one pool-swap load. Each does its part when it is called, and returns its counts:
    rows in, rows out, rows rejected and the share of rows without a price."""
    total = F.count(F.lit(1)).alias("n")
    found: dict[str, dict] = {}

    def land() -> Counts:
        copies = p.raw_logs.groupBy("tx_hash", "log_index").agg(total)
        found["logs"] = copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first().asDict()
        return found["logs"]["n"], found["logs"]["n"], 0, None

    def dedupe() -> Counts:
        return found["logs"]["n"], found["logs"]["distinct"], 0, None

    def decode() -> Counts:
        p.candidates = sink.stage(p.candidates, "decoded-logs")
        found["decoded"] = p.candidates.agg(total, F.count("error_reason").alias("rejected")).first().asDict()
        n, rejected = found["decoded"]["n"], found["decoded"]["rejected"]
        return n, n - rejected, rejected, None

    def filter_receipts() -> Counts:
        found["swaps"] = p.swaps.agg(total, F.count("amount_usd").alias("priced")).first().asDict()
        return found["decoded"]["n"] - found["decoded"]["rejected"], found["swaps"]["n"], 0, None

    def price() -> Counts:
        n, priced = found["swaps"]["n"], found["swaps"]["priced"]
        return n, n, 0, (n - priced) / n if n else None

    return [("land", land), ("dedupe", dedupe), ("decode", decode), ("filter_receipts", filter_receipts), ("price", price)]


STAGE_COLUMNS = ["run_id", "stage", "rows_in", "rows_out", "rows_rejected", "null_price_rate", "status", "started_at", "ended_at"]
STAGE_ROW_SCHEMA = ("run_id string, stage string, rows_in bigint, rows_out bigint, rows_rejected bigint, "
                    "null_price_rate double, status string, error string, started_at timestamp, ended_at timestamp")


def record_stages(spark: SparkSession, run_id: str, stages: list[tuple[str, Callable[[], Counts]]], runs_path: str) -> bool:
    """Run the stages in order and append one pipeline_runs row for each.

    A stage that raises is recorded with status 'failed', its error and NULL counts, and
    the later stages are not run. Returns True when every stage succeeded.
    """
    rows = []
    for name, run in stages:
        started = dt.datetime.now(dt.timezone.utc)
        try:
            counts, status, error = run(), "succeeded", None
        except Exception as caught:
            counts, status, error = (None, None, None, None), "failed", f"{type(caught).__name__}: {caught}"[:1000]
        rows.append((run_id, name, *counts, status, error, started, dt.datetime.now(dt.timezone.utc)))
        if error:
            break
    sink.append_by_date(spark.createDataFrame(rows, STAGE_ROW_SCHEMA).coalesce(1), runs_path, "started_at")
    return rows[-1][6] == "succeeded"


def stored_run(spark: SparkSession, runs_path: str, run_id: str) -> DataFrame:
    """The stages of one run, as pipeline_runs has them."""
    return spark.read.parquet(runs_path).where(F.col("run_id") == run_id).select(*STAGE_COLUMNS)


def run_stage_stats(spark: SparkSession, root: str, run_id: str = "run-0001") -> DataFrame:
    """Load the pool swaps stage by stage and return the run's rows of pipeline_runs."""
    path = fresh_path(spark, "pipeline_runs")
    record_stages(spark, run_id, load_stages(Pipeline(spark, root)), path)
    return stored_run(spark, path, run_id)


def metric_trust(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Trust in each day and asset pair of the flow mart, from a recorded load, its checks and its drift."""
    p, path = Pipeline(spark, root), fresh_path(spark, "pipeline_runs")
    record_stages(spark, "trust", load_stages(p), path)
    mart = metrics.mart_capital_flow_hourly(metrics.attach_cohorts(p.user_trades, p.t.wallet_labels))
    checks = rule_results(p.swaps, validator_churn_hourly(p.t.validator_snapshots), as_of)
    return audit.metric_trust(mart, stored_run(spark, path, "trust"), checks, _drift(p))


def explain_metric_change(spark: SparkSession, root: str, lag_s: int = 3600) -> DataFrame:
    """Cells of the hourly flow mart that late logs changed, with the backfills and decoder releases that cover them.

    The first published mart is built from the logs that arrived within ``lag_s`` of
    their block, the current one from all logs.
    """
    p = Pipeline(spark, root)
    on_time = Pipeline(spark, root, raw_logs=p.raw_logs.where(F.unix_seconds("ingested_at") - F.unix_seconds("block_time") <= F.lit(lag_s)))
    marts = [upkeep.flow_mart(load.user_trades, p.t.wallet_labels) for load in (on_time, p)]
    changed = sink.stage(upkeep.changed_figures(*marts), "changed-cells")
    venues = [audit.cell_projects(changed, metrics.attach_cohorts(load.user_trades, p.t.wallet_labels), load.swaps) for load in (on_time, p)]
    releases = p.t.decoder_deployments.unionByName(p.t.read("decoder_hotfixes"))
    return audit.explain_metric_change(changed, venues[0].union(venues[1]).distinct(), p.t.read("backfill_runs"), releases)
