"""Whole jobs over the tables under ``root``, one function for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow.llm import bpe, exact, licenses, neardup, packing, passages, secrets, sharding, suffixes, toxicity, vectors
from swapflow.llm.common import documents
from swapflow.llm.tokens import tokenizer_path

HELD_OUT = 2


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text that is equal but for white space."""
    return exact.find_copies(documents(spark, root), exact.new_index(spark))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with equal row counts that keep equal texts together."""
    placed = sharding.assign_shards(documents(spark, root))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "linked")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    found = secrets.scan(documents(spark, root), secrets.new_ledger(spark))
    of = lambda *kinds: F.filter("findings", lambda x: x["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    base = F.sha2(secrets.listed(of(*secrets.BASE_KINDS)).cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), secrets.listed(F.col("findings")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack(documents(spark, root), tokenizer_path("word_bpe_49k.json"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 percent alike."""
    return neardup.link(documents(spark, root)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names, by exact phrases and by notices with a few errors."""
    found = licenses.scan(documents(spark, root))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(c, lambda x: x["label"]) for c in columns]))), ",")
    first = F.transform("phrases", lambda x: x["first"])
    # The best notice counts: an exact phrase is certain, each error takes off a tenth.
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda x: 1 / (1 + x["errors"] / 10))), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"), score.cast("double").alias("score"), "notices")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return vectors.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    path = tokenizer_path("byte_bpe_50k.json")
    both = bpe.decode(bpe.encode(documents(spark, root), path), path)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents but for a held-out quarter, picked by a checksum of the id."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.fit(documents(spark, root), labels.where(_quarter() != HELD_OUT))


def _quarter() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def toxic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out quarter."""
    scored = toxicity.score_documents(documents(spark, root), toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(_quarter() == HELD_OUT, F.lit(False)).alias("held_out"), "score", "predicted", "passages")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return passages.repeated_passages(documents(spark, root))


def without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without strings of 50 bytes that earlier documents hold."""
    cut = suffixes.remove_repeated(documents(spark, root), with_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
