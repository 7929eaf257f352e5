"""Prepare a text corpus for training: filter, deduplicate, mask secrets and pack.

Every stage takes ``(spark, docs, root)``, works on all rows that the one before it
kept, and returns a DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapflow.llm import exact, neardup, packing, secrets, toxicity
from swapflow.llm.common import documents, staged
from swapflow.llm.queries import toxicity_model
from swapflow.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents with passages that the labelled ones show to be toxic."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, root))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text that is equal but for white space."""
    return exact.drop_copies(docs, exact.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80 percent alike."""
    return neardup.drop_near_copies(docs, neardup.Likeness(words=5))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return secrets.redact(docs, secrets.new_ledger(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``; each result is written before the next stage reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
