"""Customer statements: one nested JSON document per customer, and per-customer totals."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.operators.groups import through_groups
from lading.operators.relational import nest, partition_sizes
from lading.session import job_dir
from lading.sinks.files import write_json_lines
from lading.sinks.tables import replace_table
from lading.sources.files import read_json_lines
from lading.sources.tables import read_table

_log = logging.getLogger(__name__)

STATEMENT_FIELDS = ["statement_id", "description", "customer", "amount"]
DOCUMENT_SCHEMA = ("name string, n_statements bigint, statements array<struct<statement_id:bigint,"
                   "description:string,customer:string,amount:decimal(18,2)>>")


def customer_documents(statements: DataFrame) -> DataFrame:
    """One row per exact customer value (null is one customer) with all its lines in
    statement_id order; lines posted twice stay twice."""
    return nest(statements, ["customer"], STATEMENT_FIELDS, ["statement_id"],
                name="statements", count_name="n_statements").withColumnRenamed("customer", "name")


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    """Export one JSON document per customer (JSON Lines, nulls kept, folder replaced)
    and return the documents as read back from the export."""
    docs = customer_documents(read_table(spark, root, "statement_rows", STATEMENT_FIELDS))
    path = job_dir(spark, "customer_statements", root) + "/documents"
    write_json_lines(docs.select("name", "n_statements", "statements"), path)
    return read_json_lines(spark, path, DOCUMENT_SCHEMA)


CUSTOMER_STATEMENTS_SQL = """
SELECT customer AS name, count(*) AS n_statements,
       list({'statement_id': statement_id, 'description': description, 'customer': customer,
             'amount': amount} ORDER BY statement_id) AS statements
FROM statement_rows GROUP BY customer
"""


def statement_totals_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Lines and exact amount total per customer; null amounts are counted apart."""
    rows = read_table(spark, root, "statement_rows", ["customer", "amount"])
    return rows.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("n_null_amount"))


STATEMENT_TOTALS_PER_CUSTOMER_SQL = """
SELECT customer, count(*) AS n_statements, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM statement_rows GROUP BY customer
"""


def find_repeats(statements: DataFrame) -> DataFrame:
    """Sets of lines equal in customer, description and amount: the first stands, the others repeat it."""
    same = ["customer", "description", "amount"]
    ids = F.array_sort(F.collect_list("statement_id"))
    sets = statements.dropna(subset=same).groupBy(*same).agg(ids.alias("ids")).where(F.size("ids") > 1)
    excess = F.col("amount") * F.size("repeat_ids")
    return (sets.select(F.col("ids")[0].alias("statement_id"), *same, F.slice("ids", 2, F.size("ids")).alias("repeat_ids"))
            .withColumn("excess", excess.cast("decimal(28,2)")))


def repeated_statements(spark: SparkSession, root: str) -> DataFrame:
    """Find statement lines posted more than once and what the repeats add to the account;
    write the lines without the repeats."""
    lines = read_table(spark, root, "statement_rows")
    out = job_dir(spark, "repeated_statements", root)
    replace_table(find_repeats(lines), out + "/repeats")
    repeats = spark.read.parquet(out + "/repeats")
    again = repeats.select(F.explode("repeat_ids").alias("statement_id"))
    replace_table(lines.join(again, "statement_id", "left_anti"), out + "/statements")
    return repeats


REPEATED_STATEMENTS_SQL = """
SELECT min(statement_id) AS statement_id, customer, description, amount,
       list(statement_id ORDER BY statement_id)[2:] AS repeat_ids,
       CAST(sum(amount) - amount AS DECIMAL(28,2)) AS excess
FROM statement_rows WHERE customer IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL
GROUP BY customer, description, amount HAVING count(*) > 1
"""


def for_each_notify(spark: SparkSession, root: str, action=None) -> DataFrame:
    """Run ``action`` on every partition of the statements, on the executors.

    ``action(rows)`` receives an iterator of rows, as in ``foreachPartition``; the
    default logs one line per partition.  An accumulator counts the rows handed over, and
    the result lists the rows per partition that were notified.
    """
    rows = read_table(spark, root, "statement_rows")
    handed = spark.sparkContext.accumulator(0)

    def run(it):
        seen = [0]

        def counted():
            for r in it:
                seen[0] += 1
                yield r

        if action is None:
            for _ in counted():
                pass
            logging.getLogger("lading.notify").info("notified %d statement lines", seen[0])
        else:
            action(counted())
        handed.add(seen[0])

    rows.foreachPartition(run)
    _log.info("for_each_notify handed %d rows to the action", handed.value)
    return partition_sizes(rows)


def running_balance(customer: tuple, lines: Iterator[tuple]) -> Iterator[tuple]:
    """The balance of one account after each of its lines."""
    balance = Decimal("0.00")
    for line_no, line in enumerate(lines, 1):
        balance += line.amount or 0
        yield line.statement_id, line.customer, line_no, balance


def statement_balances(spark: SparkSession, root: str, follow: Callable = running_balance) -> DataFrame:
    """Every statement line with its place in its account and the balance after it.

    Accounts are gone through in booking order, lines without a time last.  ``follow`` gets
    the customer and an iterator over the account's lines, which may have any length."""
    lines = read_table(spark, root, "statement_rows", ["statement_id", "customer", "amount", "booked_at"])
    return through_groups(lines, ["customer"], [F.col("booked_at").asc_nulls_last(), "statement_id"], follow,
                          "statement_id bigint, customer string, line_no bigint, balance decimal(28,2)")


STATEMENT_BALANCES_SQL = """
SELECT statement_id, customer, row_number() OVER w AS line_no,
       CAST(coalesce(sum(amount) OVER w, 0) AS DECIMAL(28,2)) AS balance
FROM statement_rows WINDOW w AS (PARTITION BY customer ORDER BY booked_at NULLS LAST, statement_id)
"""
