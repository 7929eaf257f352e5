"""Set operations over table versions and feeds: unions, seeding, conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaEvolutionError(ValueError):
    """A later schema dropped or retyped a column of an earlier one."""


def union_sources(feeds: list[tuple[str, DataFrame]], keys, order_col: str = "ingest_seq") -> DataFrame:
    """Merge feeds listed by priority: per key the highest-priority feed wins, then its smallest ``order_col``."""
    parts = None
    for priority, (name, df) in enumerate(feeds):
        d = df.withColumn("feed", F.lit(name)).withColumn("_priority", F.lit(priority))
        parts = d if parts is None else parts.unionByName(d)
    others = [c for c in parts.columns if c not in keys]
    return (parts.groupBy(*keys)
            .agg(F.min_by(F.struct(*others), F.struct("_priority", order_col)).alias("_w"))
            .select(*keys, "_w.*").drop("_priority"))


def union_evolved(old: DataFrame, new: DataFrame) -> DataFrame:
    """All rows of both schema versions; columns absent from old rows are NULL.

    Only additive changes are accepted: a column of ``old`` that is missing
    from ``new`` or has another type raises SchemaEvolutionError.
    """
    new_types = {f.name: f.dataType for f in new.schema.fields}
    for f in old.schema.fields:
        if f.name not in new_types:
            raise SchemaEvolutionError(f"column {f.name!r} was dropped")
        if new_types[f.name] != f.dataType:
            raise SchemaEvolutionError(f"column {f.name!r} changed type from {f.dataType.simpleString()} "
                                       f"to {new_types[f.name].simpleString()}")
    return old.unionByName(new, allowMissingColumns=True).select(*new.columns)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Add incoming rows whose key matches no stored key (case-insensitively); stored rows always win."""
    inc = incoming.dropDuplicates([key])
    new = inc.join(target.select(F.lower(F.col(key)).alias("_k")), F.lower(F.col(key)) == F.col("_k"), "left_anti")
    return target.unionByName(new.select(*target.columns))


def conform_table(df: DataFrame, schema: T.StructType, defaults: dict, not_null) -> DataFrame:
    """Columns in schema order and type, defaults filled, absent optional columns NULL, plus sorted NOT NULL violations."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name in defaults:
            c = F.coalesce(c, defaults[f.name].cast(f.dataType))
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    missing = F.array_sort(F.filter(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in sorted(not_null)]),
                                    lambda x: x.isNotNull()))
    return out.withColumn("violations", missing)
