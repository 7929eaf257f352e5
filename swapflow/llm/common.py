"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapflow.session import fresh_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that helper columns can't clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def full_text(column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def numbered(rows: DataFrame, group: str, buckets: int, leading: tuple[str, ...] = ()) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``slot``.

    ``rows`` must be staged and hold a unique ``row_id``. Each group is numbered in
    ``buckets`` parts side by side, so a frequent group isn't one task's work. Rows
    with greater values in the ``leading`` columns come first.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row_id"), F.lit(buckets)).cast("int"))
    parts = [group, *leading, "bucket"]
    in_order = Window.partitionBy(group).orderBy(*[F.desc(c) for c in leading], "bucket")
    offsets = rows.groupBy(parts).agg(F.count("*").alias("n")).select(*parts, (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    slot = F.col("before") + F.row_number().over(Window.partitionBy(parts).orderBy("row_id")) - 1
    return rows.join(offsets, parts).withColumn("slot", slot.cast("bigint")).drop("before", "bucket")
