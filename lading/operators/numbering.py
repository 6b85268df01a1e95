"""Consecutive numbering in a global or per-group order without a single-task window.

``row_number()`` over a window with no partition (or with one hot partition) sorts all
rows in one task.  Here the rows are range-partitioned on the group and order columns,
sorted within partitions and checkpointed, so the layout is fixed.  Each row then knows
its partition and its index inside it (from ``monotonically_increasing_id``).  A small
table of per-(partition, group) counts gives each slice the number of earlier rows of its
group, and a row's number is that base plus its index inside the slice.  Every step is
parallel; the only shuffle is the range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lading.operators.sizing import broadcast_if_small
from lading.session import work_root

_PID, _MID, _TIE = "_ld_pid", "_ld_mid", "_ld_tie"


def _sort_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _break_ties(df: DataFrame, named: set[str]) -> DataFrame:
    """Add a hash by which rows that agree in the ``named`` columns differ."""
    if set(df.columns) <= named:
        # Rows that tie are equal here, so their copies are counted and told apart by number.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_TIE))
        told = copies.withColumn(_TIE, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(_TIE))))
        return told.withColumn(_TIE, F.xxhash64(*told.columns))
    return df.withColumn(_TIE, F.xxhash64(*df.columns))


def number_rows(df: DataFrame, order_by: list, partition_by: list[str] | None = None,
                name: str = "row_no", start: int = 1, num_partitions: int | None = None, unique: bool = False) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order_by`` order within each group.

    ``order_by`` holds column names or sort expressions (``F.col("x").desc_nulls_last()``).
    Rows that tie on ``order_by`` get distinct numbers in an unspecified order: a hash of
    the row joins the range keys, so rows that tie still spread over partitions, and a
    retried task sends each row where it went before.  ``unique`` promises that no two rows of
    a group tie, as when ``order_by`` holds an id; rows are then shuffled once, without a hash.
    Group columns are compared null-safely, so a null group is a group.
    """
    spark = df.sparkSession
    work_root(spark)
    groups = list(partition_by or [])
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_sort_col(c) for c in order_by]
    if unique:
        tied = df
    else:
        tied = _break_ties(df, {*groups, *(c for c in order_by if isinstance(c, str))})
        keys.append(F.col(_TIE))
    ranged = tied.repartitionByRange(num_partitions, *keys) if num_partitions else tied.repartitionByRange(*keys)
    placed = (ranged.sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint())
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    number = (F.lit(start) + F.col("_ld_s__ld_base") + local - F.col("_ld_s__ld_first")).cast("bigint")
    if not groups:
        # One slice per partition: a list as long as the partition count, proven small.
        counts = sorted(placed.groupBy(_PID).agg(F.min(local).alias("first"), F.count(F.lit(1)).alias("n"))
                        .collect())
        base, rows = 0, []
        for pid, first, n in counts:
            rows.append((pid, first, base))
            base += n
        sl = F.broadcast(spark.createDataFrame(
            rows, f"_ld_s_{_PID} int, _ld_s__ld_first bigint, _ld_s__ld_base bigint"))
        return placed.join(sl, F.col(_PID) == F.col(f"_ld_s_{_PID}")).withColumn(name, number) \
            .drop(*sl.columns, _PID, _MID, _TIE)
    slices = (placed.groupBy(_PID, *groups)
              .agg(F.min(local).alias("_ld_first"), F.count(F.lit(1)).alias("_ld_n")))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_ld_base", F.coalesce(F.sum("_ld_n").over(before), F.lit(0)))
              .drop("_ld_n").checkpoint())
    sl = broadcast_if_small(slices.select(*[F.col(c).alias(f"_ld_s_{c}") for c in slices.columns]))
    cond = F.col(_PID) == F.col(f"_ld_s_{_PID}")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_ld_s_{g}"))
    return placed.join(sl, cond, "inner").withColumn(name, number).drop(*sl.columns, _PID, _MID, _TIE)


def running_max_before(df: DataFrame, value: str, order_by: list[str], partition_by: list[str],
                       name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows of the same group in
    ``order_by`` order (null for a group's first row).

    Rows are range-partitioned and checkpointed as in ``number_rows``.  Each slice's own
    maximum goes into a small table whose running maximum over earlier slices is the
    carry; within a slice a window over that slice alone finishes the job.  The window
    costs one more exchange, keyed by (slice, group), which stays balanced because a hot
    group spans many slices.
    """
    spark = df.sparkSession
    work_root(spark)
    keys = [F.col(g).asc_nulls_first() for g in partition_by] + [_sort_col(c) for c in order_by]
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id()).checkpoint())
    slices = placed.groupBy(_PID, *partition_by).agg(F.max(value).alias("_ld_slice_max"))
    earlier = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.withColumn("_ld_carry", F.max("_ld_slice_max").over(earlier)).drop("_ld_slice_max")
    carry = broadcast_if_small(carry.select(*[F.col(c).alias(f"_ld_s_{c}") for c in carry.columns]))
    cond = F.col(_PID) == F.col(f"_ld_s_{_PID}")
    for g in partition_by:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_ld_s_{g}"))
    within = Window.partitionBy(_PID, *partition_by).orderBy(*[_sort_col(c) for c in order_by]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(carry, cond, "left").withColumn("_ld_local", F.max(value).over(within))
    best = F.greatest(F.col("_ld_local"), F.col("_ld_s__ld_carry"))
    return joined.withColumn(name, best).drop(*carry.columns, "_ld_local", _PID)


def join_group_values(numbered: DataFrame, values: DataFrame, groups: list[str], number: str, count: str,
                      share: int = 100_000) -> DataFrame:
    """Give every row of ``numbered`` (1, 2, ... in ``number``) the values of its group.

    ``values`` has one row per group with its row count in ``count``.  It is repeated for
    every ``share`` rows of the group, and each row meets the copy of its share, so the
    rows of a large group are spread over as many tasks as it has shares.
    """
    def place(c: str) -> Column:
        return F.floor((F.col(c) - 1) / share).cast("bigint")

    copies = values.withColumn("_ld_share", F.explode(F.sequence(F.lit(0).cast("bigint"), place(count))))
    return numbered.withColumn("_ld_share", place(number)).join(copies, [*groups, "_ld_share"]).drop("_ld_share")
