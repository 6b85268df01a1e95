"""A caller's own table functions: rows in, any number of typed rows out, usable in SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from lading.session import ship_package


def register_table_function(spark: SparkSession, name: str, start: Callable[[], Callable[[Row], Iterator[tuple]]], schema: str) -> None:
    """Make a function callable as ``SELECT * FROM name(TABLE(t) PARTITION BY ... ORDER BY ...)``.

    ``start()`` is called for each partition of the table and returns the function that gets its
    rows one by one and yields tuples of ``schema``.  What it remembers between rows is
    thus its own for the partition.  Without ``PARTITION BY`` rows are taken as they lie.
    """
    ship_package(spark)
    columns = StructType.fromDDL(schema)

    class Caller:
        def __init__(self):
            self._function = start()

        @staticmethod
        def analyze(rows: AnalyzeArgument) -> AnalyzeResult:
            return AnalyzeResult(schema=columns)

        def eval(self, rows: Row) -> Iterator[tuple]:
            yield from self._function(rows)

    spark.udtf.register(name, udtf(Caller))
