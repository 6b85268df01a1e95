"""Helpers shared by the corpus operators: saved intermediate tables, Arrow text access, fixed-size filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lading.session import run_dir, ship_package

# Bytes of text that the vectorised scans treat at once; a longer text is treated alone.
SLICE_BYTES = 500_000
# Bytes of text whose results a task holds before it hands them on; a longer text is treated alone.
PORTION_BYTES = 4_000_000
# Bytes of an Arrow batch, unless the session sets its own limit: a batch is one portion.
BATCH_BYTES = 3_500_000
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared work folder and read it back.

    It cuts the lineage, so a lost executor repeats only the steps after it.
    """
    path = run_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors.

    A task holds several batches at once, in the executor and in its Python worker, and
    10,000 long texts in one would fill the memory of both.  So the session gets a limit in
    bytes if it has none; it changes how rows are grouped on their way, not the rows.
    """
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES))
    return df.mapInArrow(fn, schema)


def shuffle_width(df: DataFrame) -> int:
    """Partitions for an explicit shuffle: the session's setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without copying, and each row's bounds (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold at most ``limit`` bytes together, or a single longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most `PORTION_BYTES` of text in ``column`` at once."""
    for batch in batches:
        for first, last in slices(text_bytes(batch[column])[1], PORTION_BYTES):
            yield batch.slice(first, last - first)


# Bits of the membership filter: 4 MB however many keys it holds.
FILTER_BITS = 1 << 25


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size over 64-bit keys.

    It never misses a key and may pass others, so an exact join has to follow; it only
    keeps most of the rows that the join would drop out of its shuffle.
    """
    bit = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
    parts = (keys.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        chunk = np.frombuffer(part["bits"], np.uint8)
        start = (part["bucket"] - 1) * len(chunk)
        out[start:start + len(chunk)] |= chunk
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the filter."""
    at = np.mod(keys.astype(np.int64), FILTER_BITS)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
