"""Word counts over text files and over a topic of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.codec import long_bytes, text_bytes, utf8_text
from lading.functions.text import tokens_by_space, tokens_by_word
from lading.operators.messages import distinct_records
from lading.operators.numbering import number_rows
from lading.session import job_dir, run_dir
from lading.sinks.files import format_pair, write_text_lines
from lading.sinks.topics import publish_archive
from lading.sources.tables import read_table
from lading.sources.topics import read_archive

TEXT_TOPIC = "text-lines"
COUNTS_TOPIC = "word-counts"
CHANGELOG_TOPIC = "word-count-changelog"


def count_words(lines: DataFrame, tokens) -> DataFrame:
    """(word, count) over the ``value`` column using a tokeniser expression."""
    words = lines.select(F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_space(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each space-separated token, case and punctuation kept."""
    return count_words(read_table(spark, root, "text_lines", ["value"]), tokens_by_space)


WORD_COUNT_BY_SPACE_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY word
"""


def word_count_by_word(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-cased word, splitting on runs of non-word characters."""
    return count_words(read_table(spark, root, "text_lines", ["value"]), tokens_by_word)


WORD_COUNT_BY_WORD_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(value), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+')) AS word
      FROM text_lines) WHERE word <> '' GROUP BY word
"""


def word_tokens_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every token with its file, line and place; also saved one token per text line."""
    lines = read_table(spark, root, "text_lines", ["file_name", "line_no", "value"])
    tokens = lines.select("file_name", "line_no", F.posexplode(tokens_by_space("value")).alias("position", "token"))
    path = job_dir(spark, "word_tokens_listing", root) + "/tokens"
    out = tokens.select("file_name", "line_no", F.col("position").cast("int").alias("position"), "token")
    out.write.mode("overwrite").parquet(path + "-table")
    written = spark.read.parquet(path + "-table")
    write_text_lines(written.select("token"), path)
    return written


WORD_TOKENS_LISTING_SQL = """
SELECT file_name, line_no, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS token
FROM (SELECT file_name, line_no, list_filter(string_split(value, ' '), lambda x: x <> '') AS arr FROM text_lines)
"""


def word_count_files(spark: SparkSession, root: str) -> DataFrame:
    """Replace an output folder with one ``(word,count)`` text line per word and return
    the lines as read back."""
    counts = word_count_by_space(spark, root)
    path = job_dir(spark, "word_count_files", root) + "/counts"
    write_text_lines(counts.select(format_pair("word", "count").alias("line")), path)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


WORD_COUNT_FILES_SQL = f"""
SELECT '(' || word || ',' || count || ')' AS line FROM ({WORD_COUNT_BY_SPACE_SQL})
"""


def word_count_records(counts: DataFrame, topic: str = COUNTS_TOPIC) -> DataFrame:
    """Counts as message records: UTF-8 word as key, 8-byte big-endian count as value."""
    return counts.select(F.lit(topic).alias("topic"), text_bytes("word").alias("key"),
                         long_bytes("count").alias("value"))


def encode_word_counts(spark: SparkSession, root: str, topic: str = COUNTS_TOPIC) -> DataFrame:
    """Publish the word counts to ``topic`` keyed by word and return the published records."""
    records = word_count_records(word_count_by_word(spark, root), topic)
    path = run_dir(spark, "encode_word_counts", root)
    publish_archive(records, path)
    return read_archive(spark, path).select("topic", "key", "value")


ENCODE_WORD_COUNTS_SQL = f"""
SELECT 'word-counts' AS topic, encode(word) AS key, unhex(lpad(hex(count), 16, '0')) AS value
FROM ({WORD_COUNT_BY_WORD_SQL})
"""


def approx_top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words (word tokeniser).

    Counts are exact, from a combinable aggregate, so the error bound holds trivially;
    the top ``k`` are taken with a distributed top-k (each partition keeps its own k).
    """
    counts = word_count_by_word(spark, root)
    return (counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)
            .select("word", F.col("count").cast("double").alias("est_count")))


def text_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the text topic, each once, with their text decoded."""
    msgs = read_table(spark, root, "topic_messages").where(F.col("topic") == TEXT_TOPIC)
    return distinct_records(msgs).select("partition", "offset", utf8_text("value").alias("text"))


def word_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """One updated count per word occurrence of the text topic, all published.

    A word's running count numbers its occurrences in (partition, offset, position)
    order.  The numbering is parallel even for the most common words, which a window per
    word would put in a single task.
    """
    occ = text_records(spark, root).select(
        "partition", "offset", F.posexplode(tokens_by_word("text")).alias("position", "word"))
    occ = occ.withColumn("position", F.col("position").cast("int"))
    # Records are distinct, so partition, offset and position name one occurrence.
    changes = number_rows(occ, ["partition", "offset", "position"], ["word"], name="running_count", unique=True)
    out = changes.select("partition", "offset", "position", "word", "running_count")
    path = run_dir(spark, "word_count_changelog", root)
    publish_archive(out.select(F.lit(CHANGELOG_TOPIC).alias("topic"), text_bytes("word").alias("key"),
                               long_bytes("running_count").alias("value"), F.col("partition").alias("src_partition"),
                               F.col("offset").alias("src_offset"), "position"),
                    path, order_by=["src_partition", "src_offset", "position"], unique=True)
    return out
