"""Writing fact tables and extracts: partitioned landing, versioned upserts, layouts, exports.

Parquet has no MERGE, so an upsert rewrites only the date partitions its
incoming rows touch: it reads those partitions, merges in Spark and replaces
them with a dynamic overwrite, which removes old files only after all new ones
are written. A key's block_time
never changes, so a key always lives in one date partition. Writers assume a
single writer per table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapflow.functions.times import ts
from swapflow.functions.versions import version_key
from swapflow.session import fresh_path

DATE_PARTITION = "dt"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of Parquet data files under ``path`` (a metadata listing, no data is read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    it = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            n += 1
    return n


def find_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders whose paths match ``pattern``, in which * stands for any part of a name."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return sorted(status.getPath().toString() for status in found or [])


def newest_change(spark: SparkSession, path: str) -> int:
    """When the newest data file under ``path`` was written, in milliseconds (a metadata listing)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    newest = 0
    while files.hasNext():
        newest = max(newest, files.next().getModificationTime())
    return newest


def with_date_partition(df: DataFrame, time_col: str = "block_time") -> DataFrame:
    return df.withColumn(DATE_PARTITION, F.to_date(time_col))


def overwrite_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Replace exactly the partitions present in ``df``; other partitions keep their files."""
    spread = df.hint("rebalance", *[F.col(c) for c in partition_cols])  # a busy partition is written by several tasks
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_partitions(df: DataFrame, path: str, touched: DataFrame) -> None:
    """Make the partitions listed in ``touched`` hold exactly the rows of ``df``; ``df`` must not read ``path``.

    A partition without new rows gets an empty file, as a dynamic overwrite would
    leave its old rows in place.
    """
    columns = touched.columns
    emptied = touched.join(df.select(*columns).distinct(), columns, "left_anti").distinct().collect()
    overwrite_partitions(df, path, columns)
    nothing = df.drop(*columns).where("false")
    for row in emptied:  # dates or hours, not data
        folder = "/".join([path, *(f"{c}={row[c]}" for c in columns)])
        if path_exists(df.sparkSession, folder):
            nothing.write.mode("overwrite").parquet(folder)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and read it back (cuts lineage)."""
    spark = df.sparkSession
    p = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(p)
    return spark.read.schema(df.schema).parquet(p)


def read_dates(spark: SparkSession, path: str, dates: list[dt.date], partitions: str = "dt date",
               columns: T.StructType | None = None) -> DataFrame:
    """The rows of a date-partitioned table on the given dates; only their folders are listed and read.

    ``columns`` declares the schema without the ``partitions``; it is needed where none of the dates may be stored yet.
    """
    folders = [f for f in (os.path.join(path, f"{DATE_PARTITION}={d.isoformat()}") for d in dates) if path_exists(spark, f)]
    reader = spark.read.option("basePath", path)
    if columns is not None:
        schema = T.StructType(columns.fields + T.StructType.fromDDL(partitions).fields)
        if not folders:
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(*folders)


def write_dates(df: DataFrame, path: str, dates: list[dt.date]) -> None:
    """Make the given dates of a table hold exactly the rows of ``df``, which may read these dates of ``path``.

    A dynamic overwrite removes a date's old files only after all new ones are written,
    so stored rows go straight into the new files. It leaves dates without new rows as
    they are; their files are still the old ones, and an empty file replaces them.
    """
    spark = df.sparkSession
    files = lambda date: find_folders(spark, os.path.join(path, f"{DATE_PARTITION}={date.isoformat()}", "*.parquet"))
    before = {date: files(date) for date in dates}
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_PARTITION).parquet(path)
    nothing = spark.createDataFrame([], df.drop(DATE_PARTITION).schema)
    for date, old in before.items():
        if old and files(date) == old:
            nothing.write.mode("overwrite").parquet(os.path.join(path, f"{DATE_PARTITION}={date.isoformat()}"))


def replace_on_dates(spark: SparkSession, path: str, rows: DataFrame, dates: list[dt.date], replaced: DataFrame) -> None:
    """Store ``rows`` in place of all rows of these dates whose key is in ``replaced``; its columns are the key."""
    stored = read_dates(spark, path, dates, columns=T.StructType([f for f in rows.schema.fields if f.name != DATE_PARTITION]))
    kept = stored.join(replaced, replaced.columns, "left_anti")
    write_dates(kept.select(*rows.columns).unionByName(rows), path, dates)


def land_raw_logs(logs: DataFrame, path: str, t1=None, t2=None) -> DataFrame:
    """Land raw logs by UTC date and hour of block_time; a re-run replaces only the hours it covers."""
    sel = logs
    if t1 is not None:
        sel = sel.where(F.col("block_time") >= ts(t1))
    if t2 is not None:
        sel = sel.where(F.col("block_time") < ts(t2))
    hours = lambda df: df.withColumn("dt", F.to_date("block_time")).withColumn("hour", F.hour("block_time"))
    out = rows = hours(sel)
    if path_exists(logs.sparkSession, path) and (t1 is not None or t2 is not None):
        # The first and the last hour may hold stored rows outside the window.
        stored = logs.sparkSession.read.schema(out.schema).parquet(path)
        hour = F.date_trunc("hour", "block_time")
        inside, covered = F.lit(True), F.lit(True)
        if t1 is not None:
            inside, covered = inside & (F.col("block_time") >= ts(t1)), covered & (hour >= F.date_trunc("hour", ts(t1)))
        if t2 is not None:
            inside, covered = inside & (F.col("block_time") < ts(t2)), covered & (hour < ts(t2))
        stored = stored.where(covered)
        rows = stage(rows.unionByName(stored.where(~inside)), "landed-hours")
        replace_partitions(rows, path, stored.select("dt", "hour").distinct())
    else:
        overwrite_partitions(rows, path, ["dt", "hour"])
    back = logs.sparkSession.read.schema(out.schema).parquet(path)
    if t1 is not None:
        back = back.where(F.col("block_time") >= ts(t1))
    if t2 is not None:
        back = back.where(F.col("block_time") < ts(t2))
    return back


def one_row_per_key(incoming: DataFrame, keys, version_col: str = "decoder_version",
                    arrival_col: str | None = "inserted_at") -> DataFrame:
    """Within one batch a key keeps its highest version, then latest arrival, then greatest values."""
    others = [c for c in incoming.columns if c not in keys]
    row = F.struct(*others)
    order = [version_key(F.col(version_col))]
    if arrival_col and arrival_col in incoming.columns:
        order.append(F.col(arrival_col))
    order.append(row)
    return (incoming.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias("_r"))
            .select(*keys, "_r.*"))


def upsert_versioned(target: DataFrame | None, incoming: DataFrame, keys, update_cols,
                     version_col: str = "decoder_version") -> DataFrame:
    """Merge ``incoming`` into ``target`` by key with a version guard.

    New keys are inserted whole. For a matched key whose incoming version is
    >= the stored one (numerically, part by part), ``update_cols`` take the
    incoming values, even NULL; all other columns keep the stored values.
    Older incoming rows change nothing. Upserting a batch twice equals once.
    """
    keys = list(keys)
    inc = one_row_per_key(incoming, keys, version_col)
    if target is None:
        return inc
    cols = [c for c in target.columns]
    t = target.select(*[F.col(c).alias(f"t_{c}") if c not in keys else F.col(c) for c in cols], F.lit(True).alias("_t"))
    i = inc.select(*[F.col(c).alias(f"i_{c}") if c not in keys else F.col(c) for c in cols], F.lit(True).alias("_i"))
    j = t.join(i, keys, "full_outer")
    newer = version_key(F.col(f"i_{version_col}")) >= version_key(F.col(f"t_{version_col}"))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
            continue
        stored, fresh = F.col(f"t_{c}"), F.col(f"i_{c}")
        value = (F.when(F.col("_t").isNull(), fresh)
                 .when(F.col("_i").isNull(), stored))
        value = value.when(newer, fresh).otherwise(stored) if c in update_cols else value.otherwise(stored)
        out.append(value.alias(c))
    return j.select(*out)


def write_upsert(spark: SparkSession, path: str, incoming: DataFrame, keys, update_cols,
                 schema_cols, version_col: str = "decoder_version") -> None:
    """Upsert ``incoming`` into the date-partitioned table at ``path``, rewriting touched dates only."""
    inc = with_date_partition(incoming.select(*schema_cols))
    touched = inc.select(DATE_PARTITION).distinct()
    if path_exists(spark, path):
        stored = spark.read.parquet(path).join(F.broadcast(touched), DATE_PARTITION, "left_semi")
        merged = upsert_versioned(stored.select(*schema_cols, DATE_PARTITION), inc, keys, update_cols, version_col)
    else:
        merged = upsert_versioned(None, inc, keys, update_cols, version_col)
    overwrite_partitions(merged, path, [DATE_PARTITION])  # removes old files only after the new ones are written


def replace_window(spark: SparkSession, path: str, rows: DataFrame, schema_cols, t1, t2=None,
                   time_col: str = "block_time") -> None:
    """Make the rows of [t1, t2) equal ``rows``; rows outside the window are untouched.

    Without ``t2`` the window has no end. Its date partitions are rebuilt from the stored
    rows outside the window plus the new rows inside it, then replaced by a dynamic overwrite.
    """
    inside = F.col(time_col) >= ts(t1)
    if t2 is not None:
        inside = inside & (F.col(time_col) < ts(t2))
    new = with_date_partition(rows.where(inside).select(*schema_cols), time_col)
    days = new.select(DATE_PARTITION).distinct()
    if path_exists(spark, path):
        stored = spark.read.parquet(path).where(F.col(DATE_PARTITION) >= F.to_date(ts(t1)))
        if t2 is not None:
            stored = stored.where(F.col(DATE_PARTITION) <= F.to_date(ts(t2)))
        days = stored.select(DATE_PARTITION).unionByName(days).distinct()
        new = stored.where(~inside).select(*schema_cols, DATE_PARTITION).unionByName(new)
    days = stage(days, "window-days")
    replace_partitions(stage(new, "window-stage"), path, days)


def upsert_in_window(spark: SparkSession, path: str, incoming: DataFrame, key: str, time_col: str,
                     keep_from: Column) -> None:
    """Upsert ``incoming`` by ``key`` into the date-partitioned table at ``path``, keeping rows from ``keep_from`` on.

    Only the dates the incoming rows fall on are rewritten: their stored rows
    whose key is not incoming, plus the incoming rows. Running again with the
    same input leaves the table unchanged. Readers apply the same window.
    """
    inc = with_date_partition(incoming.where(F.col(time_col) >= keep_from).dropDuplicates([key]), time_col)
    if path_exists(spark, path):
        touched = inc.select(DATE_PARTITION).distinct()
        kept = (spark.read.parquet(path).join(F.broadcast(touched), DATE_PARTITION, "left_semi")
                .join(inc.select(key), key, "left_anti"))
        inc = kept.select(*inc.columns).unionByName(inc)
    staged = stage(inc, "upsert-window-stage")
    overwrite_partitions(staged, path, [DATE_PARTITION])


def replace_hours(spark: SparkSession, path: str, rows: DataFrame, hour_col: str = "hour") -> None:
    """Write an hourly mart partitioned by UTC date, replacing whole hours.

    Every stored row of an hour present in ``rows`` is dropped and the new rows
    written; other hours of the same dates are kept, other dates are untouched.
    """
    new = with_date_partition(rows, hour_col)
    if path_exists(spark, path):
        touched = new.select(DATE_PARTITION).distinct()
        hours = new.select(hour_col).distinct()
        kept = (spark.read.parquet(path).join(F.broadcast(touched), DATE_PARTITION, "left_semi")
                .join(hours, hour_col, "left_anti"))
        new = stage(kept.select(*new.columns).unionByName(new), "mart-stage")
    overwrite_partitions(new, path, [DATE_PARTITION])


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a small control table whole."""
    df.hint("rebalance").write.mode("overwrite").parquet(path)


def append_by_date(df: DataFrame, path: str, time_col: str) -> None:
    """Append rows to a log table partitioned by the UTC date of ``time_col``.

    Retention is applied by readers (a window on ``time_col``); expired date
    folders are left to the storage lifecycle policy.
    """
    with_date_partition(df, time_col).write.mode("append").partitionBy(DATE_PARTITION).parquet(path)


def write_keyed(df: DataFrame, path: str, keys, time_col: str = "block_time") -> None:
    """Write rows partitioned by date; a stored row of the same key is replaced, all others stay.

    Running again with the same rows leaves the table unchanged.
    """
    out = with_date_partition(df.dropDuplicates(list(keys)), time_col)
    if path_exists(df.sparkSession, path):
        out = stage(out, "keyed-rows")
        stored = df.sparkSession.read.schema(out.schema).parquet(path).join(out.select(DATE_PARTITION).distinct(), DATE_PARTITION, "left_semi")
        out = stage(stored.join(out.select(*keys), list(keys), "left_anti").select(*out.columns).unionByName(out), "keyed-merge")
    overwrite_partitions(out, path, [DATE_PARTITION])


def write_clustered(df: DataFrame, path: str, cluster_cols=("token_sold_asset_id", "token_bought_asset_id"),
                    time_col: str = "block_time", max_records_per_file: int = 1_000_000) -> None:
    """One folder per UTC date; inside it rows sorted by asset pair then time, so Parquet
    row-group statistics let pair-and-time filters skip most of the data."""
    out = with_date_partition(df, time_col)
    (out.repartitionByRange(DATE_PARTITION, *cluster_cols, time_col)
     .sortWithinPartitions(DATE_PARTITION, *cluster_cols, time_col)
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(DATE_PARTITION).parquet(path))


def export_snapshot(mart: DataFrame, parquet_path: str, csv_path: str, t1, t2, time_col: str = "hour") -> DataFrame:
    """Write a window of a mart once as Parquet and once as CSV with a header; return the Parquet copy."""
    sel = mart.where((F.col(time_col) >= ts(t1)) & (F.col(time_col) < ts(t2)))
    sel.write.mode("overwrite").parquet(parquet_path)
    back = mart.sparkSession.read.parquet(parquet_path)
    (back.write.mode("overwrite").option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ssxxx")
     .option("nullValue", "").option("emptyValue", "").csv(csv_path))
    return back


def retention_tiers(df: DataFrame, as_of, expire_days: int | None = None, hot_days: int = 90,
                    warm_months: int = 18) -> DataFrame:
    """Tier rows by age: hot (90 days), warm (18 calendar months), archive; or expire after N days."""
    t = F.col("block_time")
    if expire_days is not None:
        kept = df.where(t >= ts(as_of) - F.make_interval(days=F.lit(expire_days)))
        return kept.withColumn("tier", F.lit("hot"))
    hot = t >= ts(as_of) - F.make_interval(days=F.lit(hot_days))
    warm = t >= ts(as_of) - F.make_interval(months=F.lit(warm_months))
    return df.withColumn("tier", F.when(hot, "hot").when(warm, "warm").otherwise("archive"))


def write_tiers(df: DataFrame, path: str) -> None:
    """Write each tier to its own folder under ``path`` (tier=hot, tier=warm, tier=archive)."""
    df.write.mode("overwrite").partitionBy("tier").parquet(path)
