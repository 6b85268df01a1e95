"""Per-occurrence running word counts as a stream (a changelog of every update)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.codec import utf8_text
from lading.functions.text import tokens_by_word
from lading.operators.messages import MESSAGE_SCHEMA
from lading.operators.numbering import join_group_values, number_rows
from lading.session import run_dir
from lading.sources.tables import table_path
from lading.streaming.common import batch_sink, drain, latest_values, read_sink, stream_files
from lading.streaming.deliveries import once_per_record
from lading.streaming.messages import TEXT_TOPIC


def counting_sink(sink: str):
    """A ``foreachBatch`` function that continues each word's count over a micro-batch.

    One row per word occurrence goes to ``sink``, and the new totals of the batch's words to
    ``<sink>.totals``.  A batch builds on the totals of earlier batches only, so one that is
    replayed after a failure gives the same rows again.  The occurrences of a common word
    are numbered in parallel.
    """
    totals, occurrence = f"{sink}.totals", ["partition", "offset", "position"]

    def write(words: DataFrame, batch_id: int) -> None:
        earlier = read_sink(words.sparkSession, totals, "word string, total bigint").where(F.col("batch_id") < batch_id)
        numbered = number_rows(words, occurrence, ["word"], name="nth")
        counts = (numbered.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .join(latest_values(earlier, ["word"], ["total"]), "word", "left")
                  .select("word", "n", F.coalesce("total", F.lit(0)).alias("before")).checkpoint())
        changes = join_group_values(numbered, counts, ["word"], "nth", "n")
        batch_sink(sink)(changes.select(*occurrence, "word", (F.col("before") + F.col("nth")).alias("running_count")), batch_id)
        batch_sink(totals)(counts.select("word", (F.col("before") + F.col("n")).alias("total")), batch_id)
    return write


def changelog_query(messages: DataFrame, sink: str):
    """One output row per word occurrence with the word's count so far; every update is published."""
    words = once_per_record(messages).select(
        "partition", "offset", F.posexplode(tokens_by_word(utf8_text("value"))).alias("position", "word"))
    return words.writeStream.foreachBatch(counting_sink(sink))


def word_count_changelog_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the text topic and publish one running count per word occurrence."""
    run = run_dir(spark, "word_count_changelog_stream", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA,
                          files_per_batch=files_per_batch).where(F.col("topic") == TEXT_TOPIC)
    drain(changelog_query(stream, run + "/changes"), run + "/checkpoint")
    changes = read_sink(spark, run + "/changes", "partition int, offset bigint, position int, word string, running_count bigint")
    return changes.drop("batch_id")
