"""Naming rules for retry and dead-letter topics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

RETRY_MARK = "_RETRY"
RETRY_SUFFIX = "_RETRY"
DLQ_SUFFIX = "_DLQ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def next_topic(topic) -> Column:
    """Where exhausted records of ``topic`` go next.

    A name holding ``_RETRY`` (any case, first occurrence) is cut before it and gets
    ``_DLQ``; any other name gets ``_RETRY``.  ``ORDER_EVENT`` -> ``ORDER_EVENT_RETRY`` ->
    ``ORDER_EVENT_DLQ``, and ``audit_Retry_2`` -> ``audit_DLQ``.
    """
    topic = _col(topic)
    i = F.instr(F.upper(topic), RETRY_MARK)
    return (F.when(i > 0, F.concat(topic.substr(F.lit(1), i - 1), F.lit(DLQ_SUFFIX)))
            .otherwise(F.concat(topic, F.lit(RETRY_SUFFIX))))


def dead_letter_topic(topic, suffix) -> Column:
    """The name plus a suffix such as ``_DLQ`` or ``.DLQ``; a text suffix is a literal, a
    Column (for example the policy's ``dead_letter_suffix``) is read per row."""
    suffix = F.lit(suffix) if isinstance(suffix, str) else suffix
    return F.concat(_col(topic), suffix)


def is_dead_letter(topic) -> Column:
    """True for dead-letter topics, which are never routed again."""
    return F.upper(_col(topic)).contains("DLQ")
