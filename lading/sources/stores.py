"""Relational and wide-column stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIDE_COLUMN_FORMAT = "org.apache.spark.sql.cassandra"


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Scan a relational table; with a numeric ``partition_column`` and its bounds the scan
    runs as ``partitions`` parallel range queries.  Filters and column selections made on
    the result are pushed into the queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_wide_column(spark: SparkSession, keyspace: str, table: str, fmt: str = WIDE_COLUMN_FORMAT,
                     options: dict | None = None) -> DataFrame:
    """Scan a wide-column table through its Spark connector (``fmt``)."""
    reader = spark.read.format(fmt).option("keyspace", keyspace).option("table", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
