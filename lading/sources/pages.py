"""Paged services: every page fetched once, in parallel on the executors."""

from __future__ import annotations

from typing import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lading.session import ship_package


def read_pages(spark: SparkSession, fetch: Callable[[int], Iterable[tuple]], pages: int, schema: str,
               slices: int | None = None) -> DataFrame:
    """Call ``fetch(page)`` for pages 1..``pages`` (each exactly once) and flatten the
    records.  Records come back with their ``page`` and 0-based ``position``.

    ``fetch`` runs on the executors, so it should be a plain function of the page number
    (a client call with retries, say) and safe to repeat if a task is retried.
    """
    ship_package(spark)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches):
        for pdf in batches:
            out = []
            for page in pdf["id"]:
                for position, rec in enumerate(fetch(int(page))):
                    out.append((int(page), position, *rec))
            yield pd.DataFrame(out, columns=["page", "position", *names])

    numbers = spark.range(1, pages + 1, numPartitions=slices) if slices else spark.range(1, pages + 1)
    return numbers.mapInPandas(run, f"page bigint, position int, {schema}")
