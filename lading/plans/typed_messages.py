"""Message values of several topics as one table of typed columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession

from lading.operators.messages import distinct_records
from lading.operators.table_functions import register_table_function
from lading.sources.tables import read_table
from lading.streaming.orders import ORDER_TOPIC, parse_order

VALUE_SCHEMA = ("topic string, partition int, offset bigint, order_id bigint, status string, amount decimal(18,2), "
                "notice string, tick bigint, step bigint")
NOTICE_TOPIC, TICK_TOPIC = "NOTICE", "tick-feed"


def typed_values() -> Callable[[Row], Iterator[tuple]]:
    """Orders with their fields, notices as text, and ticks with the step from the tick before.

    Values that don't fit their topic give no row."""
    is_tick, last_tick = re.compile("0*[0-9a-f]{1,15}").fullmatch, None

    def read(message: Row) -> Iterator[tuple]:
        nonlocal last_tick
        place, value = (message.topic, message.partition, message.offset), bytes(message.value)
        if message.topic == ORDER_TOPIC:
            if order := parse_order(value):
                yield *place, *order, None, None, None
            return
        try:
            text = value.decode()
        except UnicodeDecodeError:
            return
        if message.topic == NOTICE_TOPIC:
            yield *place, None, None, None, text, None, None
        elif is_tick(text):
            tick = int(text, 16)
            yield *place, None, None, None, None, tick, None if last_tick is None else tick - last_tick
            last_tick = tick
    return read


def message_table_function(spark: SparkSession, root: str, start: Callable = typed_values, schema: str = VALUE_SCHEMA) -> DataFrame:
    """Turn order events, notices and ticks into typed rows with a table function, in log order
    per partition."""
    wanted = read_table(spark, root, "topic_messages", ["topic", "partition", "offset", "value"]).where(
        f"value is not null and topic in ('{ORDER_TOPIC}', '{NOTICE_TOPIC}', '{TICK_TOPIC}')")
    register_table_function(spark, "typed_messages", start, schema)
    return spark.sql("SELECT * FROM typed_messages(TABLE(SELECT * FROM {log}) PARTITION BY (topic, partition) ORDER BY offset)",
                     log=distinct_records(wanted))
