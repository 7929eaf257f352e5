"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical after deleting ASCII white space.
The index is a Parquet table, bucketed and sorted by digest, so a new batch is
compared with everything seen before by a sort-merge anti-join that reads the
index in place and shuffles only the digests of the batch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapflow.llm.common import boxed, full_text, staged
from swapflow.session import fresh_path

#: The same verdicts in DuckDB's SQL, for a corpus that is deduplicated by itself.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""

WHITE_SPACE = (" ", "\t", "\n", "\v", "\f", "\r")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space, as lowercase hex."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return F.sha2(text.cast("binary"), 256)


@dataclass(frozen=True)
class DigestIndex:
    """An index of the digests seen so far, kept under ``path`` on shared storage.

    ``buckets`` is fixed when the index is created; size it so that one bucket
    of the final index fits a task.
    """

    spark: SparkSession
    path: str
    buckets: int = 64
    id_type: str = "bigint"

    @property
    def table(self) -> str:
        return "digest_index_" + hashlib.sha256(self.path.encode()).hexdigest()[:16]

    def read(self) -> DataFrame:
        """The index as a bucketed table: ``digest`` and the ``keep_id`` that stands for it."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id {self.id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Add rows whose digests the index doesn't hold yet; each bucket gets one more file."""
        self.read()
        rows.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Assign every row of ``docs`` to the document that stands for its text.

    Among equal texts of one batch the row with the most code points stays, then
    the smallest ``doc_id``; a text that an earlier batch brought keeps the
    earlier document. A null text counts as empty, and a null ``doc_id`` stays
    only when all its copies lack one. The new digests are added to ``index``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row; rows that repeat both id and text share one verdict.
    """
    text = full_text()
    sketch = staged(docs.select("doc_id", text_digest(text).alias("digest"), F.length(text).alias("points")), "digests")
    first = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id")))
    groups = staged(sketch.groupBy("digest").agg(first["keep_id"].alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    new = groups.join(index.read().hint("merge"), "digest", "left_anti")
    known = groups.drop("keep_id").join(index.read().hint("merge"), "digest")
    found = staged(known.select("digest", "keep_id", "group_size", F.lit(False).alias("is_new"))
                   .unionByName(new.select("digest", "keep_id", "group_size", F.lit(True).alias("is_new"))), "digest-verdicts")
    index.append(found.where("is_new"))
    # Both sides shuffle, so adaptive execution can split the rows of one frequent text.
    return sketch.join(found, "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; each text stays once.

    Of rows that repeat both id and normalised text, the longest text stays,
    then the greatest.
    """
    kept = staged(find_copies(docs, index).where("kept").select(F.col("text_sha256").alias("digest"), F.col("doc_id").alias("id"))
                  .distinct(), "kept-digests")
    rows = docs.select(boxed(docs), text_digest(full_text()).alias("digest"), F.col("doc_id").alias("id"))
    same = (rows["digest"] == kept["digest"]) & rows["id"].eqNullSafe(kept["id"])
    matched = rows.join(kept.hint("shuffle_hash"), same, "left_semi")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return matched.groupBy("digest", "id").agg(F.max_by("row", F.struct(F.length(text), text)).alias("row")).select("row.*")


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in the shared work folder, for a corpus that is deduplicated by itself."""
    return DigestIndex(spark, fresh_path(spark, "digest-index"), buckets)
