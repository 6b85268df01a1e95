"""Till sales: an id per store and product pair, nested groups and totals."""

from __future__ import annotations

from bisect import bisect
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.ids import value_id
from lading.operators.groups import merge_by_key
from lading.operators.relational import nest
from lading.session import job_dir
from lading.sinks.tables import replace_table, write_partitions
from lading.sources.tables import read_table

PAIR = ["store", "product"]


def attach_group_ids(sales: DataFrame) -> DataFrame:
    """Every sale with the id of its (store, product) pair.

    The id is derived from the pair's values, so the lines need no join and no shuffle;
    equal pairs (exact text, null equal to null) get equal ids and different pairs
    different ones.
    """
    return sales.withColumn("group_id", value_id(*PAIR))


def sales_by_store_product(spark: SparkSession, root: str) -> DataFrame:
    """Write the group table (one row per pair and its id) and the sale lines under their
    group id; return the lines as written."""
    lines = attach_group_ids(read_table(spark, root, "till_sales"))
    out = job_dir(spark, "sales_by_store_product", root)
    replace_table(lines.select(*PAIR, "group_id").distinct(), out + "/groups")
    replace_table(lines, out + "/lines")
    return spark.read.parquet(out + "/lines").select(
        "sale_id", "store", "product", "amount", "units", "sold_at", "group_id")


SALES_BY_STORE_PRODUCT_SQL = """
SELECT sale_id, store, product, amount, units, sold_at, sha256(to_json([store, product])) AS group_id
FROM till_sales
"""


def sales_totals_by_store_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and amount and unit sums per pair (returns included)."""
    sales = read_table(spark, root, "till_sales", ["store", "product", "amount", "units"])
    return sales.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("amount").cast("bigint").alias("amount_sum"),
        F.sum("units").cast("bigint").alias("units_sum"))


SALES_TOTALS_BY_STORE_PRODUCT_SQL = """
SELECT store, product, count(*) AS n_sales, CAST(sum(amount) AS BIGINT) AS amount_sum,
       CAST(sum(units) AS BIGINT) AS units_sum
FROM till_sales GROUP BY store, product
"""


def sale_groups_nested(spark: SparkSession, root: str) -> DataFrame:
    """One row per pair holding its sales in sale_id order."""
    sales = read_table(spark, root, "till_sales", ["sale_id", "store", "product", "amount", "units"])
    return nest(sales, PAIR, ["sale_id", "amount", "units"], ["sale_id"], name="sales", count_name="n_sales")


SALE_GROUPS_NESTED_SQL = """
SELECT store, product, count(*) AS n_sales,
       list({'sale_id': sale_id, 'amount': amount, 'units': units} ORDER BY sale_id) AS sales
FROM till_sales GROUP BY store, product
"""


def records_per_partition(spark: SparkSession, root: str, n: int = 50, max_writers: int = 5) -> DataFrame:
    """Write all sales into ``n`` partitions through at most ``max_writers`` writers at once,
    and count the rows of each partition, to check that they are spread evenly."""
    path = job_dir(spark, "records_per_partition", root) + "/sales"
    return write_partitions(read_table(spark, root, "till_sales"), path, n, max_writers)


def join_spans(spans: list[list[int]], others: list[list[int]], max_gap: int) -> list[list[int]]:
    """Spans (first, last, number of sales) in order, those at most ``max_gap`` apart as one."""
    joined: list[list[int]] = []
    for first, last, n in sorted(spans + others):
        if joined and first - joined[-1][1] <= max_gap:
            joined[-1] = [joined[-1][0], max(joined[-1][1], last), joined[-1][2] + n]
        else:
            joined.append([first, last, n])
    return joined


def store_trading_spans(spark: SparkSession, root: str, max_gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """Unbroken spans of trading per store: when they began and ended, and their sales.

    A sale continues a span if it came at most ``max_gap`` after the sale before it.  Sales are
    merged into spans where they are read, so only spans move."""
    gap = max_gap // timedelta(microseconds=1)

    def add(spans: list[list[int]] | None, sale) -> list[list[int]]:
        spans, sold = spans or [], [sale.sold_at, sale.sold_at, 1]
        at = bisect(spans, sold)
        near = slice(max(at - 1, 0), at + 1)
        spans[near] = join_spans(spans[near], [sold], gap)
        return spans

    sales = read_table(spark, root, "till_sales", ["store", F.unix_micros("sold_at").alias("sold_at")])
    merged = merge_by_key(sales, ["store"], add, lambda a, b: join_spans(a, b, gap), "array<array<bigint>>", "spans")
    span = F.col("span")
    return merged.select("store", F.explode("spans").alias("span")).select(
        "store", F.timestamp_micros(span[0]).alias("started_at"), F.timestamp_micros(span[1]).alias("ended_at"), span[2].alias("n_sales"))


STORE_TRADING_SPANS_SQL = """
WITH s AS (SELECT store, sold_at, coalesce(sold_at - lag(sold_at) OVER w > INTERVAL 1 HOUR, true) AS begins
           FROM till_sales WINDOW w AS (PARTITION BY store ORDER BY sold_at)),
g AS (SELECT store, sold_at, sum(begins::INT) OVER (PARTITION BY store ORDER BY sold_at) AS span FROM s)
SELECT store, min(sold_at) AS started_at, max(sold_at) AS ended_at, count(*) AS n_sales FROM g GROUP BY store, span
"""
