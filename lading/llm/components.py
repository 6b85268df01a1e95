"""Connected components of a table of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lading.llm.common import saved


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links(a, b)``.

    Every node points at its smallest neighbour, pointers are followed to their roots, and
    links are redrawn between roots until none is left.  Each pass at least halves the
    trees that still have links, so the number of passes grows with the logarithm of the
    longest chain.  Nodes without links aren't listed; links to itself make a node known.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    labels = saved(nodes, "labels")
    while True:
        labels = _roots(labels)
        ends = (links.join(labels.withColumnsRenamed({"node": "a", "component": "ra"}), "a")
                .join(labels.withColumnsRenamed({"node": "b", "component": "rb"}), "b"))
        links = saved(ends.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
        if links.isEmpty():
            return labels
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.groupBy(F.col("a").alias("component")).agg(F.min(F.least("a", "b")).alias("to"))
        labels = saved(labels.join(moved, "component", "left")
                       .select("node", F.coalesce("to", "component").alias("component")), "labels")


def _roots(labels: DataFrame) -> DataFrame:
    """Follow each node's pointer to the end, doubling the distance on every pass."""
    while True:
        step = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        ahead = labels.join(step, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"),
            (F.col("next") < F.col("component")).alias("moved"))
        ahead = saved(ahead, "pointers")
        labels = ahead.select("node", "component")
        if ahead.where("moved").isEmpty():
            return labels
