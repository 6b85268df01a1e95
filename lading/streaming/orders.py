"""Landing JSON order events from a topic in a typed table."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.codec import utf8_text
from lading.operators.messages import MESSAGE_SCHEMA
from lading.session import run_dir, ship_package
from lading.sources.tables import table_path
from lading.streaming.common import batch_sink, drain, read_sink, stream_files
from lading.streaming.deliveries import once_per_record

ORDER_TOPIC = "ORDER_EVENT"
EVENT_SCHEMA = "order_id bigint, status string, amount decimal(18,2)"
LANDED_SCHEMA = "partition int, offset bigint, account string, " + EVENT_SCHEMA
REJECTED_SCHEMA = "partition int, offset bigint, key binary, value binary"


class _Number(str):
    """A JSON number as it is written."""


def _not_json(name: str):
    raise ValueError(name)


def parse_order(value: bytes | None) -> tuple[int, str, Decimal] | None:
    """(order id, status, amount) of a value that is exactly one JSON object with a 64-bit
    integer ``orderId``, a text ``status`` and an ``amount`` that fits decimal(18,2)
    unrounded; None for any other value.  Of a repeated field the last counts."""
    try:
        event = json.loads(bytes(value).decode("utf-8"), parse_int=_Number, parse_float=_Number, parse_constant=_not_json)
        number, status, amount = event["orderId"], event["status"], event["amount"]
        if not (isinstance(number, _Number) and isinstance(amount, _Number) and type(status) is str):
            return None
        status.encode("utf-8")
        number, amount = int(number), Decimal(amount)
        if not -2 ** 63 <= number < 2 ** 63 or abs(amount) >= 10 ** 16:
            return None
        rounded = amount.quantize(Decimal("0.01"))
        return (number, status, rounded) if rounded == amount else None
    except (ValueError, TypeError, KeyError, ArithmeticError, RecursionError):
        return None


def parse_orders(values: pd.Series) -> pd.DataFrame:
    ids, statuses, amounts = zip(*[parse_order(value) or (None, None, None) for value in [*values, None]])
    # A column of large ids and nulls must not pass through floats.
    event = pd.DataFrame({"order_id": pd.array(ids, dtype="Int64"), "status": statuses, "amount": amounts})
    return event.iloc[:-1]


def landing_query(messages: DataFrame, landed: str, rejected: str):
    """Each order event once: into the table ``landed`` when its value fits, else with key
    and value unchanged into ``rejected``.  A micro-batch that is repeated after a failure
    replaces its own rows in both tables."""
    event = F.pandas_udf(parse_orders, EVENT_SCHEMA)
    parsed = once_per_record(messages.where(F.col("topic") == ORDER_TOPIC).drop("timestamp")).select(
        "partition", "offset", "key", "value", event("value").alias("event"))
    good = F.col("event.order_id").isNotNull()

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_sink(landed)(batch.where(good).select("partition", "offset", utf8_text("key").alias("account"),
                                                        "event.*"), batch_id)
            batch_sink(rejected)(batch.where(~good).drop("event"), batch_id)
        finally:
            batch.unpersist()
    return parsed.writeStream.foreachBatch(land)


def land_order_events(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the order topic into a typed table, setting aside the values that don't fit,
    and return the table."""
    ship_package(spark)
    run = run_dir(spark, "land_order_events", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA, files_per_batch=files_per_batch)
    drain(landing_query(stream, run + "/orders", run + "/rejected"), run + "/checkpoint")
    return read_sink(spark, run + "/orders", LANDED_SCHEMA).drop("batch_id")
