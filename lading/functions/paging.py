"""Page-to-batch arithmetic for paged exports."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F


def pages_per_batch(batch_size: int, page_size: int) -> int:
    """How many whole pages make one output batch; a partial page counts as a page."""
    return max(1, math.ceil(batch_size / page_size))


def page_batch(page, per_batch: int) -> Column:
    """1-based batch number of a 1-based page number."""
    page = F.col(page) if isinstance(page, str) else page
    return (F.floor((page - 1) / per_batch) + 1).cast("bigint")
