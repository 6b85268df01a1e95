"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows a dimension may hold and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Meant for configuration tables and other dimensions that are small by nature.  The row
    count is measured, not assumed; a larger table is left to the planner, which shuffles
    it (and adaptive execution may still broadcast it from its measured size).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
