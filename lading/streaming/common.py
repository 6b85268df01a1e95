"""Stream sources over table files, batch-idempotent sinks and draining."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.sinks.tables import read_if_exists


DEFAULT_POLL = "2 seconds"


def stream_files(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 files_per_batch: int | None = None, options: dict | None = None) -> DataFrame:
    """A file stream over a folder, or over a single file through a glob of itself."""
    reader = spark.readStream.schema(schema).format(fmt)
    if path.rstrip("/").endswith("." + fmt):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _state_settings(spark: SparkSession, state_partitions: int | None):
    """Settings a stateful query keeps for its whole life, applied while it starts.

    State is split into ``state_partitions`` parts (default: the cluster's parallelism,
    not the batch default of 200 shuffle partitions) and kept in RocksDB unless the
    session names another store.  Rows go to Python in batches of 4 MB, unless the session
    has its own limit, as a worker holds several batches at once.
    """
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    chosen = spark.conf.get(STATE_PROVIDER, None)
    default_store = not chosen or chosen.endswith("HDFSBackedStateStoreProvider")
    if default_store:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
    own_limit = spark.conf.get(BATCH_BYTES, None)
    if own_limit is None:
        spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if own_limit is None:
            spark.conf.unset(BATCH_BYTES)
        spark.conf.set("spark.sql.shuffle.partitions", old)
        if default_store and chosen:
            spark.conf.set(STATE_PROVIDER, chosen)


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """List folders in about as many tasks as run at once, instead of one task for each folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    old = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, old)


def start(writer, checkpoint: str, once: bool = True, poll: str = DEFAULT_POLL, name: str | None = None,
          state_partitions: int | None = None):
    """Start a query on ``checkpoint``: drain what is available and stop (``once``), or
    keep polling every ``poll``.  A restart on the same checkpoint keeps the state
    partitioning of the first start."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=poll)
    with _state_settings(SparkSession.getActiveSession(), state_partitions):
        return writer.start()


def drain(writer, checkpoint: str, name: str | None = None, state_partitions: int | None = None) -> None:
    """Run a query until it has processed everything available, then return."""
    with few_listing_tasks(SparkSession.getActiveSession()):
        query = start(writer, checkpoint, once=True, name=name, state_partitions=state_partitions)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_sink(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function appending each micro-batch under ``batch_id=N``.

    A batch replayed after a failure overwrites its own folder, never another one, so
    the table holds every batch exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *(partition_by or [])).parquet(path))
    return write


def kafka_sink(servers: str, options: dict | None = None):
    """A ``foreachBatch`` function publishing each micro-batch's (topic, key, value) rows
    to Kafka.  Kafka writes are at-least-once: a replayed batch may publish again."""
    from lading.sinks.topics import publish_kafka

    def write(df: DataFrame, batch_id: int) -> None:
        publish_kafka(df, servers, options)
    return write


def as_batch_sink(sink):
    """A table path becomes ``batch_sink(path)``; a function is used as it is."""
    return sink if callable(sink) else batch_sink(sink)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table a batch sink wrote; without rows when no micro-batch had any."""
    schema += ", batch_id bigint"
    found = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def latest_values(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last update of each key in a batch-partitioned changelog."""
    last = F.max(F.struct("batch_id", *values)).alias("_last")
    return updates.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
