"""From raw documents to packed training sequences.

Each stage works on what the one before kept.  A stage takes the session, its input and the
folder of the tables, and returns a table that `run` writes and reads again, so a failure
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.llm.common import saved
from lading.llm.decontamination import drop_leaks
from lading.llm.jaccard_join import jaccard_components
from lading.llm.jobs import BYTE_BPE
from lading.llm.packing import pack_texts
from lading.llm.quality import apply_host_rules, measure
from lading.llm.repeats import remove_repeats
from lading.operators.sizing import broadcast_if_small
from lading.sources.tables import read_table


def passing_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, as do their sources.

    Texts are measured once for their sources and again for themselves, as a copy of all
    texts with their measures would take more room than that takes time.
    """
    return apply_host_rules(measure(docs)).where("kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Near duplicates share 0.8 of their five-word shingles.  Rows are told apart by a key of
    their own, so different texts that share an id, or have none, all stay.
    """
    keyed = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = jaccard_components(keyed.select("_row", "text"), "_row", width=5, percent=80).select("_row", "component_id")
    shared = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id")
    members = saved(groups.join(shared, "component_id").join(keyed.select("_row", "doc_id"), "_row"), "near-duplicates")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    others = members.select("_row").join(first, "_row", "left_anti")
    # Up to this many row numbers go to the texts; more meet them in a shuffle.
    return keyed.join(broadcast_if_small(others, 2_000_000), "_row", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 400 bytes or more that also occur elsewhere.

    Characters that a cut divides go too.  Documents of which nothing is left stay as empty texts.
    """
    cut = remove_repeats(docs.select("*", F.col("text").alias("_text")).drop("text"), "_text", whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("_text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, cut into pieces and packed into sequences of 1024."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))


STAGES = [
    ("quality rules", passing_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root`` and return the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return docs
