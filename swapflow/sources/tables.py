"""Readers for the input tables, always with declared schemas."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from swapflow import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy handles on every input table of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw_logs(self) -> DataFrame:
        return self.read("raw_logs")

    @cached_property
    def tx_receipts(self) -> DataFrame:
        return self.read("tx_receipts")

    @cached_property
    def token_prices(self) -> DataFrame:
        return self.read("token_prices")

    @cached_property
    def pool_tvl(self) -> DataFrame:
        return self.read("pool_tvl")

    @cached_property
    def wallet_labels(self) -> DataFrame:
        return self.read("wallet_labels")

    @cached_property
    def external_volume(self) -> DataFrame:
        return self.read("external_volume")

    @cached_property
    def validator_snapshots(self) -> DataFrame:
        return self.read("validator_snapshots")

    @cached_property
    def dim_tokens(self) -> DataFrame:
        return self.read("dim_tokens")

    @cached_property
    def dim_pools(self) -> DataFrame:
        return self.read("dim_pools")

    @cached_property
    def dim_protocols(self) -> DataFrame:
        return self.read("dim_protocols")

    @cached_property
    def event_layouts(self) -> DataFrame:
        return self.read("event_layouts")

    @cached_property
    def decoder_deployments(self) -> DataFrame:
        return self.read("decoder_deployments")

    @cached_property
    def embeddings(self) -> DataFrame:
        return self.read("embeddings")
