"""Strict checks on one-object-per-line JSON text."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession, functions as F

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line) -> Column:
    """Empty or white space only, Unicode's included."""
    return _col(line).rlike(r"(?U)\A\s*\z")


def json_object(line) -> Column:
    """The line parsed as a variant when it is exactly one JSON object, else null.

    Single quotes, truncation, a top-level array or scalar, and any text after the object
    make it null.  The parser stops after the first value, so the line is parsed a second
    time as the first of two array elements.  The other is the line's own digest: a line
    that closes the array by itself can't put it in its place.
    """
    line = _col(line)
    value = F.try_parse_json(line)
    digest = F.md5(line.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')))
    single = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.lit(False))
    ok = F.schema_of_variant(value).startswith("OBJECT") & single & line.rlike(r"\}\s*$")
    return F.when(ok, value)


def string_field(obj, name: str) -> Column:
    """Field ``name`` of a parsed object when it is a JSON string, else null."""
    path = f"$.{name}"
    field = F.try_variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(obj, path, "string"))


@contextmanager
def repeated_keys_allowed(spark: SparkSession):
    """Parse objects that repeat a key as valid JSON, the last value winning, like common
    JSON mappers.  The choice is fixed into expressions built inside the block."""
    before = spark.conf.get(_REPEATED_KEYS, None)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REPEATED_KEYS)
        else:
            spark.conf.set(_REPEATED_KEYS, before)
