"""Deterministic ids for keys.

An id is a SHA-256 digest of an unambiguous JSON encoding of the key values, so equal keys
get equal ids on every executor and on every rerun with no lookup, no shuffle and no
driver-side counter.  Grouping itself always compares the values; the id is only a label.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_id(*cols) -> Column:
    """Hex id of the tuple of ``cols``; nulls take part as JSON null."""
    encoded = F.to_json(F.array(*[_col(c).cast("string") for c in cols]))
    return F.sha2(encoded, 256)


def value_id_or_null(col) -> Column:
    """Id of a single value, null for a null value."""
    c = _col(col)
    return F.when(c.isNotNull(), value_id(c))
