"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots, and a small map says which shard holds each
slot.  Balancing moves slots, never single records: a new version of the map changes as few
slots as it can, and a record's shard follows from its slot and the map's version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

SLOTS = 8192


def slot_of(*columns: str, slots: int = SLOTS) -> F.Column:
    """The virtual slot of a record, from the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def balance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Slot-to-shard map with nearly equal sizes.

    Slots of ``current`` stay where they are unless their shard is over the mean; then the
    slots that overfill it move, largest first, to the emptiest shards.  Without a current
    map all slots are dealt out this way.  ``shards`` may differ from the current number.
    """
    mean = sum(sizes.values()) / shards
    loads, placed, moving = [0] * shards, {}, []
    for slot, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        shard = (current or {}).get(slot, shards)
        if shard < shards and loads[shard] + size <= mean:
            loads[shard] += size
            placed[slot] = shard
        else:
            moving.append((size, slot))
    open_ = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(open_)
    for size, slot in moving:
        load, shard = heapq.heappop(open_)
        placed[slot] = shard
        heapq.heappush(open_, (load + size, shard))
    return placed


def write_map(spark: SparkSession, folder: str, placed: dict[int, int], version: int) -> None:
    """Store a version of the map; earlier versions stay readable, an existing one is refused."""
    rows = sorted(placed.items())
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def assign_shards(records: DataFrame, folder: str, *, identity: list[str], size: str, shards: int,
                  slots: int = SLOTS, version: int = 1) -> DataFrame:
    """``records`` with ``virtual_slot``, ``shard`` and ``slot``, the record's place in its shard.

    The sizes per virtual slot, at most ``slots`` rows, decide the map, which is written to
    ``folder`` as ``version`` and, from the second version on, edits the one before.  Null
    identities hash like any value; repeated rows share a virtual slot.  Places count from 0
    without gaps.  Columns of ``records`` with the added names are replaced.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot", "virtual_slot").withColumn("virtual_slot", slot_of(*identity, slots=slots))
    loads = records.groupBy("virtual_slot").agg(F.sum(size).alias("size"), F.count("*").alias("n")).collect()
    current = {r["slot"]: r["shard"] for r in read_map(spark, folder, version - 1).collect()} if version > 1 else None
    placed = balance({r["virtual_slot"]: r["size"] for r in loads}, shards, current)
    write_map(spark, folder, placed, version)
    starts, filled = [], [0] * shards
    for row in sorted(loads, key=lambda r: r["virtual_slot"]):
        shard = placed[row["virtual_slot"]]
        starts.append((row["virtual_slot"], shard, filled[shard]))
        filled[shard] += row["n"]
    table = spark.createDataFrame(starts, "virtual_slot int, shard int, first long")
    within = Window.partitionBy("virtual_slot").orderBy(*identity)
    return (records.withColumn("nth", F.row_number().over(within) - 1).join(F.broadcast(table), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("nth")).drop("first", "nth"))
