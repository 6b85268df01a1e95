"""Table outputs: replace, truncate, append-only-new and bounded-concurrency writes.

Tables are Parquet folders by default; ``write_jdbc`` covers relational databases.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` in one job commit."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def truncate_table(spark: SparkSession, path: str, schema) -> None:
    """Empty the table, keeping its definition (the schema stays readable)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_new(df: DataFrame, path: str, id_cols: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows whose ids the table does not hold yet.

    Rerunning a job, or replaying it after a failure, therefore adds no duplicates.
    """
    existing = read_if_exists(df.sparkSession, path, df.schema)
    fresh = df if existing is None else df.join(existing.select(*id_cols), id_cols, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bounded(df: DataFrame, path: str, writers: int) -> DataFrame:
    """Write through at most ``writers`` concurrent writers and report rows per writer.

    The rows are spread evenly over ``writers`` partitions, and each partition is one
    writer task with one output file, so the file row counts are the writers' counts.
    """
    df.repartition(writers).write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return (spark.read.parquet(path)
            .groupBy(F.col("_metadata.file_path").alias("writer"))
            .agg(F.count(F.lit(1)).alias("rows")))


def write_partitions(df: DataFrame, path: str, partitions: int, writers: int) -> DataFrame:
    """Write rows evenly into ``partitions`` parts, at most ``writers`` of them at a time, and
    report the rows found in each part (``partition_no`` from 0, ``n_rows``).

    Rows are dealt out in turn, so frequent values make no part larger.
    """
    dealt = df.repartition(partitions).withColumn("partition_no", F.spark_partition_id())
    replace_table(dealt.coalesce(writers), path, partition_by=["partition_no"])
    spark = df.sparkSession
    found = (spark.read.schema(dealt.schema).parquet(path).groupBy("partition_no").agg(F.count(F.lit(1)).alias("n")))
    return (spark.range(partitions).select(F.col("id").cast("int").alias("partition_no")).join(found, "partition_no", "left")
            .select("partition_no", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", writers: int | None = None,
               batch_size: int = 1000, truncate: bool = False, properties: dict | None = None) -> None:
    """Write to a relational table: ``writers`` bounds concurrent connections, rows go in
    batches, each partition commits once, and ``truncate=True`` with ``mode='overwrite'``
    empties the table but keeps its definition."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", truncate))
    if writers:
        writer = writer.option("numPartitions", writers)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def insert_parents_returning_ids(parents: DataFrame, url: str, table: str, keys: list[str],
                                 id_col: str = "ID", properties: dict | None = None) -> DataFrame:
    """Insert parents a database does not hold yet and return (id, keys) for all of them.

    New keys are found with an anti-join against the keys already stored, written without
    the id column (the database assigns it), and the ids are read back after the write has
    committed, so a retried task can neither insert a parent twice nor see an id that was
    rolled back.  The table needs a unique constraint on ``keys``.
    """
    spark = parents.sparkSession

    def stored() -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        return reader.load()

    distinct = parents.select(*keys).distinct()
    fresh = distinct.join(stored().select(*keys), keys, "left_anti")
    write_jdbc(fresh, url, table, mode="append", properties=properties)
    return stored().select(id_col, *keys).join(distinct, keys)
