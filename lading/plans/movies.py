"""Films and years: one id per year by three equivalent strategies, films per year, and
the frequency of each year handed to a bounded writer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.ids import value_id_or_null
from lading.session import job_dir
from lading.sinks.tables import replace_table, write_bounded
from lading.sources.tables import read_table

_log = logging.getLogger(__name__)

STRATEGIES = ("group", "join", "cross")


def _year_ids(years: DataFrame) -> DataFrame:
    return years.withColumn("year_id", value_id_or_null("year"))


def pair_with_year_ids(movies: DataFrame, strategy: str = "join") -> DataFrame:
    """Every film with its year's id; all strategies give the same rows.

    ``group``: nest films per year, label the year, flatten again.  Each year becomes one
    row before flattening, so one very common year is one large value.
    ``join`` (default): distinct years, labelled, joined back to the films.  Adaptive
    execution measures the year table after its shuffle and broadcasts it when it is
    small, so a very common year is never one task's work; a large one is joined with a
    shuffle whose skewed partitions are split.  Counting it beforehand would cost another
    pass over the films.
    ``cross``: the films matched against the distinct years by a predicate; the planner
    turns the equality into a hash or sort-merge join, so no cartesian product runs.
    Films without a year get a null id.
    """
    if strategy == "group":
        nested = movies.groupBy("year").agg(F.collect_list(F.struct("movie_id", "name")).alias("films"))
        return (_year_ids(nested).select("year", "year_id", F.explode("films").alias("f"))
                .select("f.movie_id", "f.name", "year", "year_id"))
    years = (movies.where(F.col("year").isNotNull()).select(F.col("year").alias("y_year")).distinct()
             .withColumn("year_id", value_id_or_null("y_year")))
    if strategy == "join":
        joined = movies.join(years, movies["year"] == years["y_year"], "left")
    elif strategy == "cross":
        joined = movies.join(years, F.col("year").eqNullSafe(F.col("y_year")), "left")
    else:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")
    return joined.select("movie_id", "name", "year", "year_id")


def movies_with_year_ids(spark: SparkSession, root: str, strategy: str = "join") -> DataFrame:
    """Write the year table (one row per year and its id) and the films with their
    year_id; return the films as written."""
    films = pair_with_year_ids(read_table(spark, root, "movie_titles", ["movie_id", "name", "year"]), strategy)
    out = job_dir(spark, "movies_with_year_ids", root) + f"/{strategy}"
    replace_table(films, out + "/films")
    written = spark.read.parquet(out + "/films")
    replace_table(written.where(F.col("year").isNotNull()).select("year", "year_id").distinct(), out + "/years")
    return written.select("movie_id", "name", "year", "year_id")


MOVIES_WITH_YEAR_IDS_SQL = """
SELECT movie_id, name, year,
       CASE WHEN year IS NOT NULL THEN sha256(to_json([CAST(year AS VARCHAR)])) END AS year_id
FROM movie_titles
"""


def movies_by_year(spark: SparkSession, root: str) -> DataFrame:
    """One row per year (null is one year) with its films' ids in ascending order."""
    movies = read_table(spark, root, "movie_titles", ["movie_id", "year"])
    return movies.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"),
                                      F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))


MOVIES_BY_YEAR_SQL = """
SELECT year, count(*) AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids FROM movie_titles GROUP BY year
"""


def frequency_load(spark: SparkSession, root: str, writers: int = 5) -> DataFrame:
    """Count each year value and write the counts through at most ``writers`` concurrent
    writers; the rows per writer are saved next to the counts and logged.  Returns the
    counts."""
    years = read_table(spark, root, "movie_titles", ["year"])
    counts = years.groupBy(F.col("year").alias("n")).agg(F.count(F.lit(1)).alias("occurrences"))
    path = job_dir(spark, "frequency_load", root) + "/counts"
    per_writer = write_bounded(counts, path, writers)
    per_writer.write.mode("overwrite").parquet(path + "-writers")
    for r in spark.read.parquet(path + "-writers").collect():
        _log.info("writer %s wrote %d rows", r["writer"], r["rows"])
    return spark.read.parquet(path).select(F.col("n").cast("int").alias("n"), "occurrences")


FREQUENCY_LOAD_SQL = """
SELECT year AS n, count(*) AS occurrences FROM movie_titles GROUP BY year
"""
