"""Sharing keys among consumers so that all get about as many records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Parts into which the keys of a topic are divided to add up their records side by side.
PARTS = 4096


def share_keys(counts: DataFrame, consumers: int, topic: str = "topic", key: str = "key", n: str = "n_records") -> DataFrame:
    """``counts`` (topic, key, records) with the ``consumer`` that gets all records of the key.

    A topic's mean is its records divided by the consumers.  A key with more has a consumer to
    itself.  The other keys stand in a row, as long as their records, that is cut into equal
    parts for the other consumers; a key goes where it begins.  So a consumer exceeds the mean by
    less than its last key.  The row is added up in `PARTS` pieces, never in one task.
    ``counts`` is read more than once and should be a saved table.
    """
    totals = counts.groupBy(topic).agg(F.sum(n).alias("_total"))
    sized = counts.join(F.broadcast(totals) if totals.limit(PARTS + 1).count() <= PARTS else totals, topic)
    heavy = F.col(n) * consumers > F.col("_total")
    # Fewer keys than consumers exceed the mean.
    alone = sized.where(heavy).withColumn("consumer", F.row_number().over(Window.partitionBy(topic).orderBy(key)) - 1)
    light = sized.where(~heavy).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(PARTS)))
    pieces = light.groupBy(topic, "_part").agg(F.sum(n).alias("_piece"))
    before = Window.partitionBy(topic).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(topic)
    taken = alone.groupBy(topic).agg(F.count(F.lit(1)).alias("_taken"))
    pieces = (pieces.withColumn("_before", F.coalesce(F.sum("_piece").over(before), F.lit(0)))
              .withColumn("_row", F.sum("_piece").over(whole)).drop("_piece").join(taken, topic, "left").fillna(0, "_taken"))
    inside = Window.partitionBy(topic, "_part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("_before") + F.coalesce(F.sum(n).over(inside), F.lit(0))
    placed = light.join(pieces, [topic, "_part"]).withColumn("_begins", begins).withColumn(
        "consumer", (F.col("_taken") + F.expr(f"_begins * ({consumers} - _taken) div _row")).cast("int"))
    columns = [topic, key, "consumer", n]
    return alone.select(*columns).unionByName(placed.select(*columns))
