"""Sharding by balanced label propagation.

Documents that share a text are linked. Every document starts in a random shard;
in each round the documents of a text move towards the shard where most of their
neighbours are, as far as that shard's quota allows. What is left over or lacking
at the end is evened out with documents that have no links, so that the shards'
row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapflow.llm.common import full_text, numbered, staged

QUOTA_STEPS = 256
CELLS = 16


def _by_shard(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("bigint") for v in values])


def _totals(df: DataFrame, amount: Column, shards: int) -> list[int]:
    """One sum for each shard."""
    found = {r[0]: r[1] for r in df.groupBy("shard").agg(amount).collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(cells: DataFrame, quotas: list[int]) -> DataFrame:
    """Move groups of linked documents towards their neighbours' shards, until no move is left that fits.

    ``cells`` has ``key, home, shard, n``: parts of a text's documents, and where these
    ``n`` documents are now. A cell moves to the shard that holds most of its text
    among those with room for it, if that is more than in its own. Large texts are
    served first; moves that don't fit take no room from later ones. Every round
    gathers texts further, so the rounds come to an end.
    """
    shards, turn = len(quotas), 0
    while True:
        held = _totals(cells, F.sum("n"), shards)
        free = [q - h for q, h in zip(quotas, held)]
        room = _by_shard(free)
        votes = cells.groupBy("key", "shard").agg(F.sum("n").alias("votes"))
        votes = votes.groupBy("key").agg(F.collect_list(F.struct("votes", (-F.col("shard")).alias("rank"))).alias("votes"), F.sum("votes").alias("size"))
        best = F.array_max(F.filter("votes", lambda v: (F.get(room, -v["rank"]) >= F.col("n")) | (v["rank"] == -F.col("shard"))))
        step = (64 - F.floor(F.log2("size"))) * QUOTA_STEPS + F.pmod(F.xxhash64("key", "home", F.lit(turn)), F.lit(QUOTA_STEPS))
        moves = staged(cells.join(votes, "key").select("key", "home", "shard", "n", step.cast("int").alias("step"), (-best["rank"]).cast("int").alias("target")), "shard-wishes")
        # At most 64 * QUOTA_STEPS steps for each shard, whatever the corpus.
        asked = moves.where("target <> shard").groupBy("target", "step").agg(F.sum("n").alias("asked"), F.min("n").alias("least")).orderBy("step", "target").collect()
        granted, crowded = [], []
        for target, step, n, least in asked:
            if n <= free[target]:
                free[target] -= n
                granted.append((target, step))
            elif least <= free[target]:
                crowded.append((target, step))
        if not granted and not crowded:
            return cells
        if not granted:  # only steps of several cells are left, of which one fits
            target, step = crowded[0]
            one = moves.where((F.col("target") == target) & (F.col("step") == step)).orderBy("n", "key", "home").first()
            chosen = (F.col("key") == one["key"]) & (F.col("home") == one["home"])
            moved = moves.withColumn("granted", chosen)
        else:
            steps = cells.sparkSession.createDataFrame(granted, "target int, step int").withColumn("granted", F.lit(True))
            moved = moves.join(F.broadcast(steps), ["target", "step"], "left")
        cells = staged(moved.select("key", "home", F.when(F.col("granted"), F.col("target")).otherwise(F.col("shard")).alias("shard"), "n"), "shard-cells")
        turn += 1


def assign_shards(docs: DataFrame, shards: int = 8, rows_per_task: int = 50_000) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards and number the rows of each.

    Equal texts stay together where the quotas allow it; a text with more copies
    than a shard holds is split. A null text counts as empty; rows with null or
    repeated ids are placed like any other.

    Returns ``doc_id, size, text_crc32, shard, slot, linked``: size in UTF-8 bytes
    plus one, and ``slot`` from 0 without gaps in each shard.
    """
    text = full_text()
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text.cast("binary"), 256).alias("key"), F.monotonically_increasing_id().alias("row_id"))
        .withColumn("home", F.pmod(F.xxhash64("doc_id", "row_id"), F.lit(shards * CELLS)).cast("int")), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]

    counts = rows.groupBy("key", "home").agg(F.count("*").alias("n"))
    linked = counts.groupBy("key").agg(F.sum("n").alias("copies")).where("copies > 1")
    cells = staged(counts.join(linked, "key").select("key", "home", (F.col("home") % shards).alias("shard"), "n", "copies"), "shard-cells")
    # Texts that fill much of a shard are placed first; the others start where these leave room.
    is_large, columns = F.col("copies") * CELLS * shards > total, ["key", "home", "shard", "n"]
    large = cells.where(is_large).select(columns)
    if not large.isEmpty():
        large = propagate(large, quotas)
        free = [max(0, q - h) for q, h in zip(quotas, _totals(large, F.sum("n"), shards))]
        ends = [sum(free[:s + 1]) for s in range(shards)]
        starts = [next((s for s in range(shards) if (k + 0.5) * ends[-1] < ends[s] * shards * CELLS), 0) for k in range(shards * CELLS)]
        small = cells.where(~is_large).withColumn("shard", F.get(_by_shard(starts), F.col("home")).cast("int"))
        cells = staged(large.unionByName(small.select(columns)), "shard-cells")
    cells = propagate(cells.select(columns), quotas).select("key", "home", "shard")

    # Linked documents come first in a shard, so that the others are moved to even out the counts.
    placed = staged(rows.join(cells, ["key", "home"], "left").select(
        "doc_id", "size", "text_crc32", "row_id", F.coalesce(F.col("shard"), F.col("home") % shards).alias("shard"), F.col("shard").isNotNull().alias("linked")), "shard-placed")
    rows = numbered(placed, "shard", max(32, total // (shards * rows_per_task)), leading=("linked",))

    held = _totals(placed, F.count("*"), shards)
    over = [max(0, h - q) for h, q in zip(held, quotas)]
    spare = F.col("slot") - F.get(_by_shard(quotas), F.col("shard")) + F.get(_by_shard([sum(over[:s]) for s in range(shards)]), F.col("shard"))
    new_shard, new_slot, begin = F.lit(None).cast("int"), F.lit(None).cast("bigint"), 0
    for s in range(shards):
        free = max(0, quotas[s] - held[s])
        here = (F.col("spare") >= begin) & (F.col("spare") < begin + free)
        new_shard = F.when(here, F.lit(s)).otherwise(new_shard)
        new_slot = F.when(here, F.col("spare") - begin + held[s]).otherwise(new_slot)
        begin += free
    moved = F.col("slot") >= F.get(_by_shard(quotas), F.col("shard"))
    return (rows.withColumn("spare", F.when(moved, spare))
            .select("doc_id", "size", "text_crc32", F.coalesce(new_shard, F.col("shard")).alias("shard"),
                    F.coalesce(new_slot, F.col("slot")).alias("slot"), "linked"))
