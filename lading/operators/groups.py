"""A caller's own functions over the rows of a key: one that goes through a group in order,
and one that merges rows two at a time."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from lading.session import ship_package

# A batch of results goes back to Spark at this many rows, or characters and bytes.
BATCH_ROWS = 5_000
BATCH_SIZE = 4_000_000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as named tuples; fields whose names Python can't use go by place."""
    made = None
    for batch in batches:
        made = made or namedtuple("Record", batch.schema.names, rename=True)
        yield from map(made._make, zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Results as Arrow batches of limited size, whatever the length of single values."""
    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes, list)))
        if len(held) >= BATCH_ROWS or size >= BATCH_SIZE:
            yield made()
            held, size = [], 0
    if held:
        yield made()


def _comparable(value):
    """A key value that equals itself: Spark groups NaN with NaN, Python doesn't."""
    return "NaN" if value != value else value


def through_groups(df: DataFrame, keys: list[str], order_by: list[str | Column],
                   function: Callable[[tuple, Iterator[tuple]], Iterator[tuple]], schema: str,
               placed: bool = False) -> DataFrame:
    """Call ``function(key, rows)`` once for every group and return the rows it yields.

    ``rows`` is an iterator over the group in ``order_by`` order (nulls first unless an
    expression says otherwise), each row a named tuple of all columns.  Spark sorts the
    groups on disk where they don't fit in memory, and the function sees one row at a
    time, so a group may have any length.  It needn't read to the end.  Rows whose keys are
    null together form a group.  A group stays in one task: what can be merged in any order
    is better left to ``merge_by_key``.

    The result keeps groups together and in order within its partitions, so a further
    function can follow in the same tasks: with ``placed`` the rows are taken as they lie.
    """
    ship_package(df.sparkSession)
    target = to_arrow_schema(DataType.fromDDL(schema))
    places = [df.columns.index(k) for k in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for key, rows in groupby(_rows(batches), lambda row: tuple(_comparable(row[i]) for i in places)):
                yield from function(key, rows)
        return _batches(results(), target)

    if not placed:
        df = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order_by)
    return df.mapInArrow(run, schema)


# Distinct keys whose values a task merges before it hands them on.
KEYS_TOGETHER = 100_000
# Ways in which the partial values of a key are shared out before they meet.
SHARES = 64


def merge_by_key(df: DataFrame, keys: list[str], add: Callable, merge: Callable, kind: str, name: str = "merged") -> DataFrame:
    """Merge the rows of each key with the caller's functions; one row per key, its value in ``name``.

    ``add(value, row)`` takes a row into the value so far, which is None at first, and
    ``merge(value, value)`` joins two values.  Both return a value of the Spark type ``kind``, and
    rows and values come in any order.  Every task merges what it has read before anything
    moves; the partial values of a key then meet in two rounds, so no task gets more than a
    share of those of a frequent key.  Rows whose keys are null together are one key.
    """
    ship_package(df.sparkSession)
    fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    places = [df.columns.index(k) for k in keys]
    target = to_arrow_schema(DataType.fromDDL(f"{fields}, `{name}` {kind}"))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            held: dict[tuple, tuple] = {}
            for row in _rows(batches):
                key = tuple(row[i] for i in places)
                same = tuple(map(_comparable, key))
                held[same] = (*key, add(held[same][-1] if same in held else None, row))
                if len(held) >= KEYS_TOGETHER:
                    yield from held.values()
                    held = {}
            yield from held.values()
        return _batches(results(), target)

    def join(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        row = next(rows)
        value = row[-1]
        for other in rows:
            value = merge(value, other[-1])
        yield *row[:len(keys)], value

    partial = df.mapInArrow(first, f"{fields}, `{name}` {kind}")
    share = F.pmod(F.spark_partition_id(), F.lit(SHARES)).alias("_share")
    shared = through_groups(partial.select(*keys, share, name), [*keys, "_share"], [], join, f"{fields}, `{name}` {kind}")
    return through_groups(shared, keys, [], join, f"{fields}, `{name}` {kind}")
