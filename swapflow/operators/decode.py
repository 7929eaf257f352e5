"""Decoding raw contract logs into pool swaps and aggregator fills.

All swap families are decoded in one pass: logs are matched to their layout by
topic0 (a broadcast join with the small layout table), de-duplicated on
(tx_hash, log_index), joined to the pool and token dimensions, and turned into
sold/bought token and amounts by one ordered ``when`` chain per family. The
same pass yields the quarantine reason, so accepted plus quarantined always
equals the distinct swap logs and a bad log never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapflow.functions import hexwords as hx

SWAP_FAMILIES = ("v2", "signed", "indexed", "vault")
AGGREGATOR_FAMILY = "aggregator"

LOG_COLUMNS = ["block_number", "block_time", "tx_hash", "log_index", "contract_address",
               "topic0", "topic1", "topic2", "data"]

DECODED_COLUMNS = [
    "tx_hash", "log_index", "block_number", "block_time", "pool_address", "project", "version",
    "fee_bps", "token_sold_address", "token_bought_address", "token_sold_amount_raw",
    "token_bought_amount_raw", "token_sold_amount", "token_bought_amount", "taker",
]

QUARANTINE_COLUMNS = ["tx_hash", "log_index", "block_time", "contract_address", "topic0", "data",
                      "error_reason"]


def layouts_of(layouts: DataFrame, families) -> DataFrame:
    """Layouts of the given families, keyed by lower-cased topic0."""
    return (layouts.where(F.col("family").isin(list(families)))
            .select(F.lower("topic0").alias("layout_topic0"), "family", "n_words"))


def distinct_logs(logs: DataFrame) -> DataFrame:
    """One row per (tx_hash, log_index): the earliest delivery by ingest_seq.

    Redelivered logs and exact copies carry the same content, so keeping the
    first arrival makes the result independent of delivery order. A log is
    ``is_new``, where the input has this column, if all its deliveries are.
    The rows are dealt out by transaction, so that joins with receipts and
    aggregator events need not move them again.
    """
    payload = [c for c in logs.columns if c not in ("tx_hash", "log_index", "ingest_seq", "is_new")]
    if "ingest_seq" not in logs.columns:
        return logs.dropDuplicates(["tx_hash", "log_index"])
    new = [F.bool_and("is_new").alias("is_new")] if "is_new" in logs.columns else []
    return (logs.repartition("tx_hash").groupBy("tx_hash", "log_index")
            .agg(F.min_by(F.struct(*payload, "ingest_seq"), "ingest_seq").alias("_first"), *new)
            .select("tx_hash", "log_index", "_first.*", *(["is_new"] if new else [])))


def layout_logs(logs: DataFrame, layouts: DataFrame, families) -> DataFrame:
    """Distinct logs whose topic0 matches a layout of ``families``, with family and n_words."""
    lay = F.broadcast(layouts_of(layouts, families))
    cols = [c for c in LOG_COLUMNS + ["ingest_seq", "is_new"] if c in logs.columns]
    matched = (logs.select(*cols)
               .join(lay, F.lower(F.col("topic0")) == F.col("layout_topic0"), "inner")
               .drop("layout_topic0"))
    return distinct_logs(matched)


def _token_dim(tokens: DataFrame, prefix: str) -> DataFrame:
    return tokens.select(
        F.lower("token_address").alias(f"{prefix}_address"),
        F.col("decimals").alias(f"{prefix}_decimals"),
        F.col("asset_id").alias(f"{prefix}_asset_id"),
    )


ALL_FAMILIES = SWAP_FAMILIES + (AGGREGATOR_FAMILY,)


def event_logs(logs: DataFrame, layouts: DataFrame) -> DataFrame:
    """Distinct logs of every known layout (swaps and aggregator events) in one scan.

    Swap and aggregator decoders both start from this frame, so a plan that
    needs both reads and de-duplicates the raw logs once (the exchange is reused).
    """
    return layout_logs(logs, layouts, ALL_FAMILIES)


def decode_swap_candidates(logs: DataFrame, layouts: DataFrame, pools: DataFrame,
                           tokens: DataFrame, families=SWAP_FAMILIES,
                           matched: DataFrame | None = None) -> DataFrame:
    """Every distinct swap log of ``families`` with its decoded fields or its error_reason.

    Rows with ``error_reason`` NULL are valid swaps; the others are quarantined
    with the first failing test: unknown_pool, malformed_data, degenerate_swap,
    unknown_token. ``matched`` may pass the output of :func:`event_logs`.
    """
    if matched is None:
        matched = event_logs(logs, layouts)
    base = matched.where(F.col("family").isin(list(families)))
    fam = F.col("family")
    pool_key = F.when(fam == "vault", hx.address_of(F.col("topic1"))).otherwise(
        F.lower("contract_address"))
    dim_pools = pools.select(
        F.lower("pool_address").alias("pool_address"),
        F.transform("tokens", lambda t: F.lower(t)).alias("pool_tokens"),
        "project", "version", "fee_bps", "factory_address")
    df = base.withColumn("pool_address", pool_key).join(dim_pools, "pool_address", "left")

    data = F.col("data")
    w = [hx.word(data, i) for i in range(4)]
    nz = [hx.is_nonzero(x) for x in w]
    neg = [hx.is_negative(x) for x in w]
    tokens_arr = F.col("pool_tokens")
    n_tokens = F.size(tokens_arr)

    sold_id = hx.small_index(w[0])
    bought_id = hx.small_index(w[2])

    payload_ok = hx.payload_is_hex(data, F.col("n_words"))
    index_ok = F.when(
        fam == "indexed",
        sold_id.isNotNull() & bought_id.isNotNull() & (sold_id < n_tokens) & (bought_id < n_tokens),
    ).otherwise(F.lit(True))

    # Direction tests per family; the first test that holds wins.
    v2_dir0 = nz[0] & nz[3]
    v2_dir1 = nz[1] & nz[2]
    sg_dir0 = nz[0] & ~neg[0] & neg[1]
    sg_dir1 = nz[1] & ~neg[1] & neg[0]
    vault_in, vault_out = hx.address_of(w[0]), hx.address_of(w[1])
    has_direction = (
        F.when(fam == "v2", v2_dir0 | v2_dir1)
        .when(fam == "signed", sg_dir0 | sg_dir1)
        .when(fam == "indexed", (sold_id != bought_id) & nz[1] & nz[3])
        .when(fam == "vault", nz[2] & nz[3] & (vault_in != vault_out))
        .otherwise(F.lit(False))
    )

    def at(pos: Column) -> Column:
        return F.lower(F.try_element_at(tokens_arr, pos + 1))

    sold_token = (
        F.when(fam == "v2", F.when(v2_dir0, at(F.lit(0))).otherwise(at(F.lit(1))))
        .when(fam == "signed", F.when(sg_dir0, at(F.lit(0))).otherwise(at(F.lit(1))))
        .when(fam == "indexed", at(sold_id))
        .when(fam == "vault", vault_in)
    )
    bought_token = (
        F.when(fam == "v2", F.when(v2_dir0, at(F.lit(1))).otherwise(at(F.lit(0))))
        .when(fam == "signed", F.when(sg_dir0, at(F.lit(1))).otherwise(at(F.lit(0))))
        .when(fam == "indexed", at(bought_id))
        .when(fam == "vault", vault_out)
    )
    # Hex words holding the sold and bought magnitudes.
    sold_hex = (
        F.when(fam == "v2", F.when(v2_dir0, w[0]).otherwise(w[1]))
        .when(fam == "signed", F.when(sg_dir0, w[0]).otherwise(w[1]))
        .when(fam == "indexed", w[1])
        .when(fam == "vault", w[2])
    )
    bought_hex = (
        F.when(fam == "v2", F.when(v2_dir0, w[3]).otherwise(w[2]))
        .when(fam == "signed", hx.negate_hex(F.when(sg_dir0, w[1]).otherwise(w[0])))
        .when(fam == "indexed", w[3])
        .when(fam == "vault", w[3])
    )
    taker_topic = F.when(fam == "indexed", F.col("topic1")).otherwise(F.col("topic2"))

    shaped_ok = F.col("pool_tokens").isNotNull() & payload_ok & index_ok
    df = (df
          .withColumn("_shaped_ok", shaped_ok)
          .withColumn("_direction", F.when(F.col("_shaped_ok"), has_direction))
          .withColumn("token_sold_address", F.when(F.col("_direction"), sold_token))
          .withColumn("token_bought_address", F.when(F.col("_direction"), bought_token))
          .withColumn("_sold_hex", F.when(F.col("_direction"), sold_hex))
          .withColumn("_bought_hex", F.when(F.col("_direction"), bought_hex))
          .withColumn("taker", hx.address_of(taker_topic)))
    df = (df.join(_token_dim(tokens, "sold"), F.col("token_sold_address") == F.col("sold_address"), "left")
            .join(_token_dim(tokens, "bought"), F.col("token_bought_address") == F.col("bought_address"), "left"))

    error_reason = (
        F.when(F.col("pool_tokens").isNull(), F.lit("unknown_pool"))
        .when(~(payload_ok & index_ok), F.lit("malformed_data"))
        .when(~F.col("_direction"), F.lit("degenerate_swap"))
        .when(F.col("sold_decimals").isNull() | F.col("bought_decimals").isNull(), F.lit("unknown_token"))
    )
    df = df.withColumn("error_reason", error_reason)
    ok = F.col("error_reason").isNull()
    sold_raw = F.when(ok, hx.uint_text(F.col("_sold_hex")))
    bought_raw = F.when(ok, hx.uint_text(F.col("_bought_hex")))
    return (df
            .withColumn("token_sold_amount_raw", sold_raw)
            .withColumn("token_bought_amount_raw", bought_raw)
            .withColumn("token_sold_amount", hx.scale_amount(F.col("token_sold_amount_raw"), F.col("sold_decimals")))
            .withColumn("token_bought_amount", hx.scale_amount(F.col("token_bought_amount_raw"), F.col("bought_decimals")))
            .withColumnRenamed("sold_asset_id", "token_sold_asset_id")
            .withColumnRenamed("bought_asset_id", "token_bought_asset_id"))


def valid_swaps(candidates: DataFrame, with_family: bool = True) -> DataFrame:
    """The accepted rows of :func:`decode_swap_candidates` in the pool-swap layout."""
    cols = list(DECODED_COLUMNS)
    if with_family:
        cols = cols[:4] + ["family"] + cols[4:10] + ["token_sold_asset_id", "token_bought_asset_id"] + cols[10:]
        cols.append("factory_address")
    return candidates.where(F.col("error_reason").isNull()).select(*cols)


def quarantined(candidates: DataFrame) -> DataFrame:
    """The rejected rows of :func:`decode_swap_candidates`, one reason each."""
    return (candidates.where(F.col("error_reason").isNotNull())
            .select("tx_hash", "log_index", "block_time",
                    F.lower("contract_address").alias("contract_address"),
                    "topic0", "data", "error_reason"))


def decode_family(logs, layouts, pools, tokens, family: str) -> DataFrame:
    """Valid swaps of one family, in the per-family decoded layout."""
    return valid_swaps(decode_swap_candidates(logs, layouts, pools, tokens, (family,)), with_family=False)


def decode_v2_swaps(logs, layouts, pools, tokens) -> DataFrame:
    """v2 swaps: in0>0 and out1>0 sells token0; else in1>0 and out0>0 sells token1."""
    return decode_family(logs, layouts, pools, tokens, "v2")


def decode_signed_swaps(logs, layouts, pools, tokens) -> DataFrame:
    """Signed-delta swaps: the token paid into the pool (positive delta) was sold."""
    return decode_family(logs, layouts, pools, tokens, "signed")


def decode_indexed_swaps(logs, layouts, pools, tokens) -> DataFrame:
    """Indexed swaps: sold and bought tokens are positions in the pool's token list."""
    return decode_family(logs, layouts, pools, tokens, "indexed")


def decode_vault_swaps(logs, layouts, pools, tokens) -> DataFrame:
    """Vault swaps: topic1 names the pool, the payload names both tokens."""
    return decode_family(logs, layouts, pools, tokens, "vault")


def decode_pool_swaps(logs, layouts, pools, tokens) -> DataFrame:
    """All swap families in one pass, each distinct valid log once, with asset ids."""
    return valid_swaps(decode_swap_candidates(logs, layouts, pools, tokens))


def quarantine_logs(logs, layouts, pools, tokens) -> DataFrame:
    """Swap logs that cannot be decoded, with the first failing test as error_reason."""
    return quarantined(decode_swap_candidates(logs, layouts, pools, tokens))


AGGREGATOR_COLUMNS = [
    "tx_hash", "log_index", "block_number", "block_time", "aggregator_project", "router_address",
    "taker", "token_in_address", "token_out_address", "amount_in_raw", "amount_out_raw",
    "amount_in", "amount_out",
]


def decode_aggregator_events(logs: DataFrame, layouts: DataFrame, protocols: DataFrame,
                             tokens: DataFrame, matched: DataFrame | None = None) -> DataFrame:
    """Router-level fills from aggregator events emitted by known aggregator contracts.

    Invalid events (bad payload, unknown or equal tokens, zero amounts) are left out.
    Other logs are dropped before repeated deliveries are, as events are few beside them.
    """
    if matched is None:
        matched = layout_logs(logs, layouts, (AGGREGATOR_FAMILY,))
    base = matched.where(F.col("family") == AGGREGATOR_FAMILY)
    routers = protocols.where(F.col("role") == "aggregator").select(
        F.lower("address").alias("router_address"), F.col("project").alias("aggregator_project"))
    df = base.withColumn("router_address", F.lower("contract_address")).join(routers, "router_address", "inner")
    data = F.col("data")
    w = [hx.word(data, i) for i in range(4)]
    payload_ok = hx.payload_is_hex(data, F.col("n_words"))
    df = (df.withColumn("_ok", payload_ok)
            .withColumn("token_in_address", F.when(F.col("_ok"), hx.address_of(w[0])))
            .withColumn("token_out_address", F.when(F.col("_ok"), hx.address_of(w[1])))
            .withColumn("_in_hex", F.when(F.col("_ok"), w[2]))
            .withColumn("_out_hex", F.when(F.col("_ok"), w[3]))
            .join(_token_dim(tokens, "sold"), F.col("token_in_address") == F.col("sold_address"), "inner")
            .join(_token_dim(tokens, "bought"), F.col("token_out_address") == F.col("bought_address"), "inner")
            .where((F.col("token_in_address") != F.col("token_out_address"))
                   & hx.is_nonzero(F.col("_in_hex")) & hx.is_nonzero(F.col("_out_hex"))))
    return (df
            .withColumn("taker", hx.address_of(F.col("topic1")))
            .withColumn("amount_in_raw", hx.uint_text(F.col("_in_hex")))
            .withColumn("amount_out_raw", hx.uint_text(F.col("_out_hex")))
            .withColumn("amount_in", hx.scale_amount(F.col("amount_in_raw"), F.col("sold_decimals")))
            .withColumn("amount_out", hx.scale_amount(F.col("amount_out_raw"), F.col("bought_decimals")))
            .select(*AGGREGATOR_COLUMNS))
