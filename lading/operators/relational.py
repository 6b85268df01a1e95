"""Grouping, nesting, de-duplication and set differences over keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nest(df: DataFrame, keys: list[str], fields: list[str], order_by: list[str],
         name: str = "items", count_name: str | None = None) -> DataFrame:
    """One row per key with all its rows as a list of ``fields`` structs, in ``order_by`` order.

    Keys compare null-safely (a null key is one group) and duplicates are kept.  The list
    is built with ``collect_list``, which combines map-side before the shuffle; a group
    still ends up in one row, so for keys with very many rows prefer the flat form
    (``attach_group_ids``), which never builds one large value.
    """
    item = F.struct(F.struct(*[_col(c) for c in order_by]).alias("o"),
                    F.struct(*[_col(c) for c in fields]).alias("v"))
    aggs = [F.transform(F.sort_array(F.collect_list(item)), lambda x: x["v"]).alias(name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One whole row per key: the one that comes first in ``order_by`` (ties: any).

    Expressed as ``min(struct(order, row))``, an ordinary aggregate that combines
    map-side, so a hot key costs no more than a cold one.
    """
    row = F.struct(*[F.col(c) for c in df.columns]).alias("r")
    best = F.min(F.struct(*[_col(c) for c in order_by], row)).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best.r.*")


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct values of the key columns only (never whole rows)."""
    return df.select(*keys).distinct()


def subtract_rows(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Left rows with no equal right row, null equal to null; left duplicates survive.

    This is the multiset behaviour of an RDD ``subtract`` (``DataFrame.subtract`` would
    also de-duplicate the left side).  A null-safe anti-join keeps it one shuffle per side.
    """
    l = left.select(*left_cols)
    r = right.select(*[F.col(rc).alias(f"_r_{lc}") for lc, rc in zip(left_cols, right_cols)]).distinct()
    cond = None
    for lc in left_cols:
        c = F.col(lc).eqNullSafe(F.col(f"_r_{lc}"))
        cond = c if cond is None else cond & c
    return l.join(r, cond, "left_anti")


def exclude_keys(df: DataFrame, key: str, values: list) -> DataFrame:
    """Rows whose ``key`` is not in a short literal list; a null key is never in it."""
    return df.where(F.col(key).isNull() | ~F.col(key).isin(list(values)))


def count_by_key(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Occurrences per key, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
