"""Set-membership churn between consecutive captured periods (validator sets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def membership_churn(snapshots: DataFrame, grain: str = "hour") -> DataFrame:
    """Per period with a captured set, except the first: members added, departed, net and active.

    A period's set is the distinct non-NULL member_id of its rows; the previous period is
    the latest earlier period with a set. Both set differences come from one
    full outer join of (period, member) against the previous period's members
    shifted forward, so no set is ever collected into one row.
    """
    rows = snapshots.select(F.date_trunc(grain, "snapshot_time").alias("period"), "member_id")
    members = rows.where(F.col("member_id").isNotNull()).distinct()
    # A period with rows is captured even when none of its rows names a member.
    periods = rows.select("period").distinct()
    # One row per captured period - bounded by the time span, not by data volume.
    order = Window.orderBy("period")
    chain = periods.withColumn("previous", F.lag("period").over(order))
    following = chain.where(F.col("previous").isNotNull()).select(
        F.col("previous").alias("_prev"), F.col("period").alias("_next"))
    shifted = (members.join(F.broadcast(following), F.col("period") == F.col("_prev"), "inner")
               .select(F.col("_next").alias("period"), "member_id", F.lit(True).alias("_was")))
    current = members.withColumn("_is", F.lit(True))
    both = current.join(shifted, ["period", "member_id"], "full_outer")
    counts = (both.groupBy("period")
              .agg(F.count_if(F.col("_is") & F.col("_was").isNull()).cast("bigint").alias("added"),
                   F.count_if(F.col("_was") & F.col("_is").isNull()).cast("bigint").alias("departed"),
                   F.count_if(F.col("_is")).cast("bigint").alias("active")))
    out = chain.where(F.col("previous").isNotNull()).join(counts, "period", "left")
    for c in ("added", "departed", "active"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out.withColumn("net", F.col("added") - F.col("departed"))


def validator_churn_hourly(snapshots: DataFrame) -> DataFrame:
    """Hourly validator-set additions, departures, net change and active count."""
    c = membership_churn(snapshots, "hour")
    return c.select(F.col("period").alias("block_time_hour"), F.col("previous").alias("previous_hour"),
                    F.col("added").alias("validators_added"), F.col("departed").alias("validators_departed"),
                    F.col("net").alias("net_validator_change"), F.col("active").alias("active_validators"))
