"""Quality rules on single texts, and on the hosts that texts come from.

A text fails on its own when it is too short or repeats itself too much.  Hosts are judged
by how many of their texts fail.  A small host's failure rate says little, so rates are
shrunk towards those of all hosts with a beta prior fitted to the hosts themselves; a host
whose shrunk rate is too high takes all its texts with it.

All steps are SQL expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from lading.llm.common import saved
from lading.operators.sizing import broadcast_if_small

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
# Share of failing texts, after shrinking, from which a host is rejected.
HOST_LIMIT = 0.5
_ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur twice or more in the text."""
    def windows(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW),
                           lambda i: F.xxhash64(*(codes[i + k] for k in range(WINDOW))))

    def covered(places: Column) -> Column:
        # A window adds its words up to where the next repeated one starts.
        gaps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def repeated(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(F.sort_array(F.transform(F.filter(s, lambda x, i: (
            x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"]))), lambda x: x["i"])), covered))

    some = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: _let(windows(codes), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(repeated(found))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(some)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text and whether it fails on its own.

    ``n_words`` and ``word_chars`` count words (runs without ASCII white space) and their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in five-word windows found
    twice or more.  A text fails with under 10 words or over 20 % repeated ones.  A null
    text has no words and fails.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.drop(*_ADDED).withColumns({
        "_parts": F.split(text, r"[\x20\x09-\x0D]"),
        "_length": F.length(text),
        "n_symbols": F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    })
    # Every white-space character separates two parts, which may be empty.
    out = out.withColumns({"word_chars": F.col("_length") - F.size("_parts") + 1,
                           "_words": F.filter("_parts", lambda w: w != "")}).drop("_parts", "_length")
    out = out.withColumns({"n_words": F.size("_words"), "n_repeat_words": _repeat_words(F.col("_words"))}).drop("_words")
    counts = {c: F.col(c).cast("long") for c in _ADDED[:5]}
    return out.withColumns(counts).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def host_rates(measured: DataFrame, host_col: str) -> DataFrame:
    """(host, n, failed, rate): failure rates of hosts, shrunk by an empirical beta prior.

    The prior's mean and spread are those of the hosts' own rates, by moments; the spread
    that chance alone would give is taken out.  With no spread left all hosts get the mean.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    prior = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_pop(share), F.lit(0.0)).alias("spread"),
                      F.avg(1 / F.col("n")).alias("chance"))
    within = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - within * F.col("chance"), F.lit(1e-9))
    weight = F.greatest(within / between - 1, F.lit(0.0))
    return (hosts.join(F.broadcast(prior.select("mean", weight.alias("weight"))), F.lit(True))
            .select("host", "n", "failed", F.coalesce(
                F.try_divide(F.col("failed") + F.col("mean") * F.col("weight"), F.col("n") + F.col("weight")),
                share).alias("rate")))


def apply_host_rules(measured: DataFrame, host_col: str = "source", host_limit: float = HOST_LIMIT) -> DataFrame:
    """``measured`` texts with ``kept``: the text passes on its own and its host's shrunk rate is below the limit.

    Texts without a host form one host.  The input is read twice, so save it first if
    measuring it again would cost more.
    """
    rejected = saved(host_rates(measured, host_col).where(F.col("rate") >= host_limit).select(
        F.col("host").alias("_host"), F.lit(True).alias("_rejected")), "rejected-hosts")
    return (measured.join(broadcast_if_small(rejected), F.col(host_col).eqNullSafe(F.col("_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("_rejected").isNull()).drop("_host", "_rejected"))
