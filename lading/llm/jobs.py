"""The corpus operators as jobs over the tables in a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.llm import archives, decontamination, html_text, jaccard_join, licenses, packing, quality, repeats, sharding, token_alignment, token_counts
from lading.llm.common import saved
from lading.session import run_dir
from lading.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
SHARDS = 24


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are, or have a line that is, a known license text."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token count of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return token_counts.count_tokens(docs, _tokenizer(PIECES, tokenizer_dir))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents connected by a shingle Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_components(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_texts(read_table(spark, root, "documents"), _tokenizer(BYTE_BPE, tokenizer_dir), keep_ids=False)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    measured = quality.measure(read_table(spark, root, "documents", ["doc_id", "source", "text"])).drop("text")
    return quality.apply_host_rules(saved(measured, "quality")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    texts = html_text.extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Shard and place of every document; shards hold nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(records, run_dir(spark, "llm/shard-map", root), identity=["doc_id", "text_crc32"],
                                    size="size", shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and list the captures read back from them."""
    folder = run_dir(spark, "llm/archives", root)
    archives.write_archives(read_table(spark, root, "pages"), folder)
    captures = archives.read_captures(spark, folder, payloads=False)
    return captures.select(
        "page_id", F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"), F.col("refers_to_page").alias("refers_to"), "url")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, rated over all documents."""
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), _tokenizer(BYTE_BPE, tokenizer_dir),
                                           _tokenizer(PIECES, tokenizer_dir))
    return token_alignment.rate_links(saved(aligned, "aligned-tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
