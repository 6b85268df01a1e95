"""Comparing two copies of a keyed table without moving the rows that agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lading.operators.sizing import broadcast_if_small

RANGE = 1024


def _range_of(key: str, width: int) -> F.Column:
    return F.floor(F.col(key) / width).cast("bigint").alias("key_range")


def range_digests(rows: DataFrame, groups: list[str], key: str, values: list[str], width: int = RANGE) -> DataFrame:
    """Per range of ``width`` keys: its number of distinct rows ``n`` and a digest of them.

    Only a 64-bit hash per row leaves the task that reads it.  Copies of a row and the order
    of the rows change nothing.
    """
    # The null flags tell a null from an empty value.
    row = F.xxhash64(key, *values, *[F.col(v).isNull() for v in values])
    return rows.groupBy(*groups, _range_of(key, width)).agg(F.array_sort(F.collect_set(row)).alias("rows")).select(
        *groups, "key_range", F.size("rows").alias("n"), F.xxhash64("rows").alias("digest"))


def compare_ranges(left: DataFrame, right: DataFrame, groups: list[str], key: str, values: list[str], width: int = RANGE) -> DataFrame:
    """Ranges of keys found on either side, with ``n_left``, ``n_right`` and whether they are ``equal``."""
    sides = [range_digests(rows, groups, key, values, width).withColumnsRenamed({"n": f"n_{side}", "digest": f"digest_{side}"})
             for rows, side in ((left, "left"), (right, "right"))]
    return sides[0].join(sides[1], [*groups, "key_range"], "full").select(
        *groups, "key_range", "n_left", "n_right", F.col("digest_left").eqNullSafe(F.col("digest_right")).alias("equal"))


def differing_rows(left: DataFrame, right: DataFrame, ranges: DataFrame, groups: list[str], key: str, values: list[str],
                   width: int = RANGE) -> DataFrame:
    """The rows of both sides, matched by key, in ranges that both have but that aren't equal.

    ``ranges`` is a saved result of `compare_ranges`.  ``left`` and ``right`` hold each side's values
    as a struct, null where it lacks the key.  Rows of other ranges are dropped where they are read.
    """
    wanted = broadcast_if_small(ranges.where("not equal and n_left > 0 and n_right > 0").select(*groups, "key_range"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        found = rows.withColumn("key_range", _range_of(key, width)).join(wanted, [*groups, "key_range"], "left_semi")
        return found.dropDuplicates([*groups, key]).select(*groups, key, F.struct(*values).alias(name))
    return side(left, "left").join(side(right, "right"), [*groups, key], "full")
