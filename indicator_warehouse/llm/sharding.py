"""Place rows in shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone. Going from
n to n + 1 shards moves about one key in n + 1, always into the new shard.
Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a key; a null key has a shard too.

    The hash of (key, current shard) gives the draw r in (0, 1] for the next
    jump, to floor((shard + 1) / r). Jumps only go up, so the shard at which
    they first pass ``shards`` does not depend on how many shards follow.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(2**53))
        further = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards).cast("bigint"))
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), further.alias("next"))
        )

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    # Every jump rises by one at least, so ``shards`` steps always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"].cast("int"))


def shard_documents(documents: DataFrame, shards: int, slot_groups: int = 64) -> DataFrame:
    """Shard, slot and next shard of every document.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (0, 1, ... within the shard) and grown_shard (with one shard more).
    Slots are numbered in ``slot_groups`` hash groups per shard, each started
    at the row count of the groups before it, so no task orders a whole shard.
    A null text has size 1 and the checksum of an empty one; repeated doc_ids
    share a shard and take a slot each.
    """
    placed = documents.select("doc_id", "text").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        _slot_group(slot_groups),
    )
    # Reads doc_id alone; at most shards * slot_groups rows, so it may be broadcast.
    counts = documents.select(
        jump_shard(F.col("doc_id"), shards).alias("shard"), _slot_group(slot_groups)
    ).groupBy("shard", "slot_group").count()
    before = counts.groupBy("shard").agg(F.collect_list(F.struct("slot_group", "count")).alias("groups")).select(
        "shard", F.explode("groups").alias("g"), "groups"
    ).select(
        "shard",
        F.col("g.slot_group").alias("slot_group"),
        F.aggregate(
            F.filter("groups", lambda o: o["slot_group"] < F.col("g.slot_group")),
            F.lit(0).cast("bigint"), lambda total, o: total + o["count"],
        ).alias("before"),
    )
    numbered = placed.selectExpr(
        "*", "row_number() OVER (PARTITION BY shard, slot_group ORDER BY doc_id, text_crc32) - 1 AS position"
    )
    return numbered.join(F.broadcast(before), ["shard", "slot_group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("position")).alias("slot"), "grown_shard"
    )


def _slot_group(groups: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(groups)).cast("int").alias("slot_group")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards placed by doc_id."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
