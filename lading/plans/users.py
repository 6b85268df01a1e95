"""Reconciling the user table of a relational store with its wide-column replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.operators.numbering import number_rows
from lading.operators.relational import exclude_keys, subtract_rows
from lading.session import job_dir
from lading.sinks.tables import replace_table
from lading.sources.tables import read_table

DEFAULT_LISTED_IDS = [1, 2]


def adults(users: DataFrame, min_age: int) -> DataFrame:
    """Users older than ``min_age``; unknown (null) and unset (0) ages are left out."""
    return users.where(F.col("num_age") > min_age)


def ranked_ids(ids: DataFrame) -> DataFrame:
    """Ids in ascending order (nulls last) with their 1-based position."""
    ranked = number_rows(ids.select("idt_user"), [F.col("idt_user").asc_nulls_last()], name="row_no")
    return ranked.select("row_no", "idt_user")


def missing_user_keys(spark: SparkSession, root: str, min_age: int = 10) -> DataFrame:
    """Ids of adult users in the relational store that the replica lacks, in order.

    Ids are compared as 64-bit integers; a null id matches nothing and is listed; each
    left row gives one output row.
    """
    left = adults(read_table(spark, root, "user_accounts", ["idt_user", "num_age"]), min_age)
    right = read_table(spark, root, "user_replica", ["idt_user"])
    return ranked_ids(left.join(right, "idt_user", "left_anti"))


MISSING_USER_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY idt_user NULLS LAST) AS row_no, idt_user
FROM user_accounts a
WHERE num_age > 10 AND NOT EXISTS (SELECT 1 FROM user_replica r WHERE r.idt_user = a.idt_user)
"""


def missing_user_keys_listed(spark: SparkSession, root: str, min_age: int = 10,
                             ids: list[int] | None = None) -> DataFrame:
    """Ids of adult users not in a short literal list of ids, in order."""
    left = adults(read_table(spark, root, "user_accounts", ["idt_user", "num_age"]), min_age)
    return ranked_ids(exclude_keys(left, "idt_user", DEFAULT_LISTED_IDS if ids is None else ids))


MISSING_USER_KEYS_LISTED_SQL = """
SELECT row_number() OVER (ORDER BY idt_user NULLS LAST) AS row_no, idt_user
FROM user_accounts WHERE num_age > 10 AND (idt_user IS NULL OR idt_user NOT IN (1, 2))
"""


def replica_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Replica rows whose id the relational store does not hold at all."""
    replica = read_table(spark, root, "user_replica", ["idt_user", "nam_user"])
    known = read_table(spark, root, "user_accounts", ["idt_user"]).where(F.col("idt_user").isNotNull())
    return replica.join(known, "idt_user", "left_anti")


REPLICA_ORPHANS_SQL = """
SELECT idt_user, nam_user FROM user_replica r
WHERE NOT EXISTS (SELECT 1 FROM user_accounts a WHERE a.idt_user = r.idt_user)
"""


def replica_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Users in both stores whose names differ as exact text."""
    left = (read_table(spark, root, "user_accounts", ["idt_user", "nam_name"])
            .where(F.col("idt_user").isNotNull() & F.col("nam_name").isNotNull()).distinct())
    right = read_table(spark, root, "user_replica", ["idt_user", "nam_user"]).where(F.col("nam_user").isNotNull())
    return left.join(right, "idt_user").where(F.col("nam_name") != F.col("nam_user")) \
        .select("idt_user", "nam_name", "nam_user")


REPLICA_NAME_DRIFT_SQL = """
SELECT DISTINCT a.idt_user, a.nam_name, r.nam_user
FROM user_accounts a JOIN user_replica r ON a.idt_user = r.idt_user
WHERE a.nam_name IS NOT NULL AND r.nam_user IS NOT NULL AND a.nam_name <> r.nam_user
"""


def account_row_subtract(spark: SparkSession, root: str) -> DataFrame:
    """Left (id, name) rows with no equal replica row, nulls equal; duplicates survive."""
    left = read_table(spark, root, "user_accounts", ["idt_user", "nam_name"])
    right = read_table(spark, root, "user_replica", ["idt_user", "nam_user"])
    return subtract_rows(left, right, ["idt_user", "nam_name"], ["idt_user", "nam_user"])


ACCOUNT_ROW_SUBTRACT_SQL = """
SELECT idt_user, nam_name FROM user_accounts a
WHERE NOT EXISTS (SELECT 1 FROM user_replica r
                  WHERE r.idt_user IS NOT DISTINCT FROM a.idt_user AND r.nam_user IS NOT DISTINCT FROM a.nam_name)
"""


def compare_stores(accounts: DataFrame, replica: DataFrame) -> DataFrame:
    """Every id of either store with the ``action`` that makes the replica agree (null: none).

    Ids whose account rows disagree about the name are a ``conflict`` and stay as they are.
    """
    names = accounts.where(F.col("idt_user").isNotNull()).select("idt_user", "nam_name").distinct()
    truth = names.groupBy("idt_user").agg(F.max("nam_name").alias("nam_name"), F.count(F.lit(1)).alias("n_names"))
    action = (F.when(F.col("n_names") > 1, "conflict").when(F.col("in_replica").isNull(), "insert")
              .when(F.col("n_names").isNull(), "delete").when(~F.col("nam_user").eqNullSafe(F.col("nam_name")), "update"))
    return (truth.join(replica.select("idt_user", "nam_user", F.lit(True).alias("in_replica")), "idt_user", "full")
            .select("idt_user", action.alias("action"), "in_replica", F.col("nam_user").alias("old_name"),
                    F.when(action.isin("insert", "update"), F.col("nam_name")).alias("new_name")))


def repair_user_replica(spark: SparkSession, root: str) -> DataFrame:
    """Work out the changes that make the replica agree with the relational store, write the
    repaired replica, and return the changes and the ids left alone because they conflict."""
    out = job_dir(spark, "repair_user_replica", root)
    replace_table(compare_stores(read_table(spark, root, "user_accounts", ["idt_user", "nam_name"]),
                                 read_table(spark, root, "user_replica")), out + "/compared")
    compared = spark.read.parquet(out + "/compared")
    changed = F.coalesce(F.col("action").isin("insert", "update"), F.lit(False))
    kept = changed | (F.col("in_replica") & ~F.col("action").eqNullSafe("delete"))
    replace_table(compared.where(kept).select(
        "idt_user", F.when(changed, F.col("new_name")).otherwise(F.col("old_name")).alias("nam_user")), out + "/replica")
    return compared.where(F.col("action").isNotNull()).select("idt_user", "action", "old_name", "new_name")


REPAIR_USER_REPLICA_SQL = """
WITH a AS (SELECT idt_user, max(nam_name) AS nam_name, count(*) AS n
           FROM (SELECT DISTINCT idt_user, nam_name FROM user_accounts WHERE idt_user IS NOT NULL) GROUP BY idt_user),
c AS (SELECT coalesce(a.idt_user, r.idt_user) AS idt_user, r.nam_user AS old_name, a.nam_name,
             CASE WHEN a.n > 1 THEN 'conflict' WHEN r.idt_user IS NULL THEN 'insert' WHEN a.idt_user IS NULL THEN 'delete'
                  WHEN r.nam_user IS DISTINCT FROM a.nam_name THEN 'update' END AS action
      FROM a FULL JOIN user_replica r ON a.idt_user = r.idt_user)
SELECT idt_user, action, old_name, CASE WHEN action IN ('insert', 'update') THEN nam_name END AS new_name
FROM c WHERE action IS NOT NULL
"""
