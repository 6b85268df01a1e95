"""Joining events that happen within a given time of each other."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F


def join_within(first: DataFrame, second: DataFrame, on: list[str], first_time: str, second_time: str,
                within: timedelta) -> DataFrame:
    """Pairs with equal ``on`` columns where ``second`` came at the time of ``first`` or up to
    ``within`` later, both ends included.

    Time is divided into cells as long as ``within``.  What follows an event lies in its own
    cell or the next, so ``first`` is sent to two cells, ``second`` to one, and rows meet by
    equal keys; no row is compared with those of other cells.  Null times pair with nothing.
    The tables may share no other column names.
    """
    width = within // timedelta(microseconds=1)
    at, after = F.unix_micros(first_time), F.unix_micros(second_time)
    cell = F.floor(at / max(width, 1))
    sent = first.withColumn("_cell", F.explode(F.array(cell, cell + 1)))
    placed = second.withColumn("_cell", F.floor(after / max(width, 1)))
    return sent.join(placed, [*on, "_cell"]).where((after >= at) & (after <= at + width)).drop("_cell")
