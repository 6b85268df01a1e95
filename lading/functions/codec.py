"""Byte codecs for message keys and values: UTF-8 text and big-endian integers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(b).cast("string"))


def text_bytes(s) -> Column:
    """Encode text as UTF-8 bytes."""
    return _col(s).cast("binary")


def long_bytes(n) -> Column:
    """A 64-bit integer as exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 16, "0"))


def bytes_long(b) -> Column:
    """8 big-endian bytes back to a signed 64-bit integer."""
    return F.conv(F.hex(_col(b)), 16, -10).cast("bigint")


def int_bytes(n) -> Column:
    """A 32-bit integer as exactly 4 bytes, big-endian two's complement."""
    return F.unhex(F.substring(F.lpad(F.hex(_col(n).cast("int").cast("bigint")), 16, "0"), 9, 8))


def bytes_int(b) -> Column:
    """4 big-endian bytes back to a signed 32-bit integer (sign-extended)."""
    unsigned = F.conv(F.hex(_col(b)), 16, 10).cast("bigint")
    return F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned).cast("int")


def to_hex(n) -> Column:
    """Lower-case hexadecimal text of a non-negative integer."""
    return F.lower(F.hex(_col(n)))


def hex_to_long(s) -> Column:
    """Base-16 text (any case) as an unsigned number in a signed 64-bit integer.

    Null when the text is null, empty, not hexadecimal, or above 2^63 - 1.
    """
    s = _col(s)
    digits = F.regexp_replace(s, "^0+", "")
    value = F.conv(F.when(digits == "", F.lit("0")).otherwise(digits), 16, 10).try_cast("bigint")
    return F.when(s.rlike(r"\A[0-9A-Fa-f]+\z") & (F.length(digits) <= 16), value)


def iso_timestamp(ts) -> Column:
    """Fixed-width ISO-8601 text of a timestamp, to milliseconds."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS")


def random_id() -> Column:
    """A random UUID text per row."""
    return F.expr("uuid()")


def bounded_random(n: int, seed: int | None = None) -> Column:
    """A random integer in [0, n) per row."""
    return F.floor(F.rand(seed) * n).cast("int")
