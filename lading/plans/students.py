"""Student enrolment feed: validate JSON lines, normalise into a school table and a
student table linked by school id, merge later feeds, reload, and read the tables back.

Students are keyed by name and schools by school name (exact text).  Ids are dense
numbers in name order, assigned in parallel (``number_rows``), so the same input always
gives the same ids and a later merge can continue after the largest loaded id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.json import is_blank, json_object, repeated_keys_allowed, string_field
from lading.operators.numbering import number_rows
from lading.operators.relational import first_per_key
from lading.operators.sizing import broadcast_if_small
from lading.session import job_dir, work_root
from lading.sinks.tables import replace_table, truncate_table
from lading.sources.tables import read_table

OK, BLANK, MALFORMED, NO_SCHOOL, NO_NAME = "ok", "blank", "malformed", "no_school", "no_name"
SCHOOL_SCHEMA = "school_id bigint, school_name string"
STUDENT_SCHEMA = "student_id bigint, student_name string, school_id bigint"
QUARANTINE_SCHEMA = "line_id bigint, source_file string, line_no int, line string, status string"


class BadFeedError(ValueError):
    """Raised by a load with ``on_bad='fail'`` when the feed holds non-blank bad lines."""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``name`` and ``school_name`` to every feed line.

    ``blank``: empty or white space.  ``malformed``: not exactly one JSON object.
    ``no_school``: schoolName absent, null or not a string.  ``no_name``: the same for
    name.  Otherwise ``ok``.  Unknown fields and the id fields are ignored; string values
    are decoded exactly (escapes resolved, spaces and case kept).  An object that repeats
    a key is valid, its last value counting.
    """
    with repeated_keys_allowed(lines.sparkSession):
        parsed = lines.withColumn("_obj", json_object("line"))
        school = string_field(F.col("_obj"), "schoolName")
        name = string_field(F.col("_obj"), "name")
        status = (F.when(is_blank("line"), F.lit(BLANK))
                  .when(F.col("_obj").isNull(), F.lit(MALFORMED))
                  .when(school.isNull(), F.lit(NO_SCHOOL))
                  .when(name.isNull(), F.lit(NO_NAME))
                  .otherwise(F.lit(OK)))
        return parsed.select(*lines.columns, status.alias("status"), name.alias("name"),
                             school.alias("school_name"))


def validate_enrolment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Status of every line of the feed, with the decoded name and school name."""
    checked = classify_lines(read_table(spark, root, "enrolment_lines", ["line_id", "line"]))
    return checked.select("line_id", "status", "name", "school_name")


VALIDATE_ENROLMENT_LINES_SQL = r"""
WITH c AS (
  SELECT line_id, line,
         regexp_matches(line, '^\s*$') AS blank,
         coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj
  FROM enrolment_lines),
f AS (
  SELECT line_id, blank, obj,
         CASE WHEN obj AND json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
         CASE WHEN obj AND json_type(line, '$.schoolName') = 'VARCHAR'
              THEN json_extract_string(line, '$.schoolName') END AS school_name
  FROM c)
SELECT line_id,
       CASE WHEN blank THEN 'blank' WHEN NOT obj THEN 'malformed' WHEN school_name IS NULL THEN 'no_school'
            WHEN name IS NULL THEN 'no_name' ELSE 'ok' END AS status,
       CASE WHEN blank THEN NULL ELSE name END AS name,
       CASE WHEN blank THEN NULL ELSE school_name END AS school_name
FROM f
"""


def survivors(checked: DataFrame) -> DataFrame:
    """One ok line per student name: the one with the smallest line_id."""
    ok = checked.where(F.col("status") == OK).select("line_id", "name", "school_name")
    return first_per_key(ok, ["name"], ["line_id"])


def _paths(spark: SparkSession, job: str, root: str) -> dict[str, str]:
    base = job_dir(spark, job, root)
    return {t: f"{base}/{t}" for t in ("schools", "students", "quarantine")}


def load_students(checked: DataFrame, paths: dict[str, str], on_bad: str = "quarantine") -> None:
    """Write the school and student tables (and the quarantine) from classified lines.

    ``on_bad='fail'`` loads nothing and raises if any non-blank line is bad;
    ``'quarantine'`` writes such lines with their status and loads the rest.  Tables are
    replaced as a whole, so a rerun after a failed run leaves no duplicates.
    """
    if on_bad not in ("fail", "quarantine"):
        raise ValueError("on_bad must be 'fail' or 'quarantine'")
    bad = checked.where(~F.col("status").isin(OK, BLANK))
    if on_bad == "fail":
        n_bad = bad.limit(1).count()
        if n_bad:
            raise BadFeedError("the feed holds lines that are not valid student records; nothing was loaded")
    replace_table(bad.select("line_id", "source_file", "line_no", "line", "status"), paths["quarantine"])
    # One row per student, much smaller than the feed: saved once for both numberings.
    work_root(checked.sparkSession)
    kept = survivors(checked).checkpoint()
    schools = number_rows(kept.select("school_name").distinct(), ["school_name"], name="school_id")
    replace_table(schools.select("school_id", "school_name"), paths["schools"])
    students = number_rows(kept.select(F.col("name").alias("student_name"), "school_name"),
                           ["student_name"], name="student_id")
    sch = broadcast_if_small(students.sparkSession.read.parquet(paths["schools"]))
    linked = students.join(sch, "school_name").select("student_id", "student_name", "school_id")
    replace_table(linked, paths["students"])


def read_loaded(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The student table with each student's school name, through its foreign key."""
    students = spark.read.schema(STUDENT_SCHEMA).parquet(paths["students"])
    schools = broadcast_if_small(spark.read.schema(SCHOOL_SCHEMA).parquet(paths["schools"]))
    return (students.join(schools, "school_id", "left")
            .select("student_id", "student_name", "school_id", "school_name"))


def _checked(spark: SparkSession, root: str) -> DataFrame:
    """The classified feed, parsed once and saved for all tables that a load writes."""
    work_root(spark)
    return classify_lines(read_table(spark, root, "enrolment_lines")).checkpoint()


def normalize_and_load_students(spark: SparkSession, root: str, on_bad: str = "quarantine") -> DataFrame:
    """Validate the feed, load the school and student tables, return the loaded students."""
    paths = _paths(spark, "normalize_and_load_students", root)
    load_students(_checked(spark, root), paths, on_bad)
    return read_loaded(spark, paths)


SURVIVORS_SQL = VALIDATE_ENROLMENT_LINES_SQL.join(["WITH v AS (", """)
, s AS (SELECT DISTINCT ON (name) name, school_name FROM v WHERE status = 'ok' ORDER BY name, line_id)
SELECT name, school_name FROM s"""])

NORMALIZE_AND_LOAD_STUDENTS_SQL = f"""
WITH s AS ({SURVIVORS_SQL}),
k AS (SELECT school_name, dense_rank() OVER (ORDER BY school_name) AS school_id FROM (SELECT DISTINCT school_name FROM s))
SELECT CAST(row_number() OVER (ORDER BY s.name) AS BIGINT) AS student_id, s.name AS student_name,
       CAST(k.school_id AS BIGINT) AS school_id, s.school_name
FROM s JOIN k ON s.school_name = k.school_name
"""


def student_roster(spark: SparkSession, root: str) -> DataFrame:
    """The loaded students with their school names, numbered in student-name order."""
    paths = _paths(spark, "student_roster", root)
    load_students(_checked(spark, root), paths)
    loaded = read_loaded(spark, paths).select("student_name", "school_name")
    return number_rows(loaded, ["student_name"], name="row_no").select("row_no", "student_name", "school_name")


STUDENT_ROSTER_SQL = f"""
SELECT row_number() OVER (ORDER BY name) AS row_no, name AS student_name, school_name FROM ({SURVIVORS_SQL})
"""


def school_rosters(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded school with its students' names in order."""
    paths = _paths(spark, "school_rosters", root)
    load_students(_checked(spark, root), paths)
    loaded = read_loaded(spark, paths)
    return loaded.groupBy("school_name").agg(F.count(F.lit(1)).alias("n_students"),
                                              F.sort_array(F.collect_list("student_name")).alias("students"))


SCHOOL_ROSTERS_SQL = f"""
SELECT school_name, count(*) AS n_students, list(name ORDER BY name) AS students
FROM ({SURVIVORS_SQL}) GROUP BY school_name
"""


def student_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the student, school and quarantine tables after a load, and blank lines."""
    paths = _paths(spark, "student_load_counts", root)
    checked = _checked(spark, root)
    load_students(checked, paths)
    counts = [spark.read.parquet(paths[t]).count() for t in ("students", "schools", "quarantine")]
    n_blank = checked.where(F.col("status") == BLANK).count()
    return spark.createDataFrame([(*counts, n_blank)],
                                 "n_students bigint, n_schools bigint, n_quarantined bigint, n_blank bigint")


STUDENT_LOAD_COUNTS_SQL = f"""
WITH v AS ({VALIDATE_ENROLMENT_LINES_SQL}), s AS ({SURVIVORS_SQL})
SELECT (SELECT count(*) FROM s) AS n_students, (SELECT count(DISTINCT school_name) FROM s) AS n_schools,
       (SELECT count(*) FROM v WHERE status NOT IN ('ok', 'blank')) AS n_quarantined,
       (SELECT count(*) FROM v WHERE status = 'blank') AS n_blank
"""


def dense_school_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct school names of all ok lines, numbered 1..n in name order."""
    checked = classify_lines(read_table(spark, root, "enrolment_lines", ["line_id", "line"]))
    names = checked.where(F.col("status") == OK).select("school_name").distinct()
    return number_rows(names, ["school_name"], name="school_id").select("school_name", "school_id")


DENSE_SCHOOL_IDS_SQL = f"""
SELECT school_name, CAST(row_number() OVER (ORDER BY school_name) AS BIGINT) AS school_id
FROM (SELECT DISTINCT school_name FROM ({VALIDATE_ENROLMENT_LINES_SQL}) WHERE status = 'ok')
"""


def reload_students(spark: SparkSession, root: str) -> DataFrame:
    """Load, then empty both tables (keeping their definitions) and load everything again."""
    paths = _paths(spark, "reload_students", root)
    checked = _checked(spark, root)
    load_students(checked, paths)
    truncate_table(spark, paths["students"], STUDENT_SCHEMA)
    truncate_table(spark, paths["schools"], SCHOOL_SCHEMA)
    load_students(checked, paths)
    return read_loaded(spark, paths)


def merge_students(checked_new: DataFrame, paths: dict[str, str]) -> None:
    """Upsert a newly arrived feed by student name without touching loaded rows.

    A loaded name keeps its row, id and school.  A new name is added with the school of
    its earliest ok line in the new feed, and a school is added only when a new student
    names one not loaded yet.  New ids continue after the largest loaded id.
    """
    spark = checked_new.sparkSession
    students = spark.read.schema(STUDENT_SCHEMA).parquet(paths["students"])
    schools = spark.read.schema(SCHOOL_SCHEMA).parquet(paths["schools"])
    fresh = (survivors(checked_new).withColumnRenamed("name", "student_name")
             .join(students.select("student_name"), "student_name", "left_anti"))
    new_schools = fresh.select("school_name").distinct().join(schools.select("school_name"), "school_name",
                                                              "left_anti")
    top = schools.agg(F.max("school_id")).first()[0] or 0
    numbered = number_rows(new_schools, ["school_name"], name="school_id", start=top + 1)
    numbered.select("school_id", "school_name").write.mode("append").parquet(paths["schools"])
    all_schools = spark.read.schema(SCHOOL_SCHEMA).parquet(paths["schools"])
    top_student = students.agg(F.max("student_id")).first()[0] or 0
    new_students = number_rows(fresh.select("student_name", "school_name"), ["student_name"],
                               name="student_id", start=top_student + 1)
    (new_students.join(all_schools, "school_name").select("student_id", "student_name", "school_id")
     .write.mode("append").parquet(paths["students"]))


def split_feed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first half of the feed files (rounded down, ascending names) and the rest."""
    ranked = number_rows(lines.select("source_file").where(F.col("source_file").isNotNull()).distinct(),
                         ["source_file"], name="file_no")
    half = ranked.count() // 2
    last = ranked.where(F.col("file_no") == half).first()
    early = F.lit(False) if last is None else F.col("source_file") <= last["source_file"]
    return lines.where(early), lines.where(F.col("source_file").isNotNull() & ~early)


def incremental_student_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the first half of the feed files, merge the rest by name, return the students."""
    paths = _paths(spark, "incremental_student_load", root)
    first, rest = split_feed_files(_checked(spark, root))
    load_students(first, paths)
    merge_students(rest, paths)
    return read_loaded(spark, paths)


RELOAD_STUDENTS_SQL = NORMALIZE_AND_LOAD_STUDENTS_SQL

INCREMENTAL_STUDENT_LOAD_SQL = VALIDATE_ENROLMENT_LINES_SQL.join(["WITH v0 AS (", """),
v AS (SELECT v0.*, e.source_file FROM v0 JOIN enrolment_lines e ON e.line_id = v0.line_id),
f AS (SELECT source_file, row_number() OVER (ORDER BY source_file) AS k, count(*) OVER () AS n
      FROM (SELECT DISTINCT source_file FROM enrolment_lines)),
vf AS (SELECT v.*, f.k <= f.n // 2 AS early FROM v JOIN f ON v.source_file = f.source_file),
s1 AS (SELECT DISTINCT ON (name) name, school_name FROM vf WHERE status = 'ok' AND early ORDER BY name, line_id),
k1 AS (SELECT school_name, row_number() OVER (ORDER BY school_name) AS school_id FROM (SELECT DISTINCT school_name FROM s1)),
t1 AS (SELECT row_number() OVER (ORDER BY name) AS student_id, name, school_name FROM s1),
s2 AS (SELECT DISTINCT ON (name) name, school_name FROM vf WHERE status = 'ok' AND NOT early ORDER BY name, line_id),
new AS (SELECT * FROM s2 WHERE name NOT IN (SELECT name FROM s1)),
k2 AS (SELECT school_name, (SELECT coalesce(max(school_id), 0) FROM k1) + row_number() OVER (ORDER BY school_name) AS school_id
       FROM (SELECT DISTINCT school_name FROM new WHERE school_name NOT IN (SELECT school_name FROM k1))),
k AS (SELECT * FROM k1 UNION ALL SELECT * FROM k2),
t2 AS (SELECT (SELECT coalesce(max(student_id), 0) FROM t1) + row_number() OVER (ORDER BY name) AS student_id,
              name, school_name FROM new),
t AS (SELECT * FROM t1 UNION ALL SELECT * FROM t2)
SELECT CAST(t.student_id AS BIGINT) AS student_id, t.name AS student_name, CAST(k.school_id AS BIGINT) AS school_id,
       t.school_name
FROM t JOIN k ON t.school_name = k.school_name"""])


def contested_schools(spark: SparkSession, root: str) -> DataFrame:
    """Students whose ok lines name several schools: the one a load keeps, and the others.

    Lines are counted per student and school first, so many repeats of a line stay where they are."""
    checked = classify_lines(read_table(spark, root, "enrolment_lines", ["line_id", "line"]))
    named = checked.where(F.col("status") == OK).groupBy("name", "school_name").agg(
        F.min("line_id").alias("first_line"), F.count(F.lit(1)).alias("n"))
    schools = F.array_sort(F.collect_list("school_name"))
    per_student = named.groupBy("name").agg(F.min_by("school_name", "first_line").alias("kept_school"), schools.alias("schools"),
                                            F.sum("n").alias("n_lines")).where(F.size("schools") > 1)
    return per_student.select(F.col("name").alias("student_name"), "kept_school",
                              F.array_remove("schools", F.col("kept_school")).alias("other_schools"), "n_lines")


CONTESTED_SCHOOLS_SQL = f"""
WITH o AS (SELECT * FROM ({VALIDATE_ENROLMENT_LINES_SQL}) WHERE status = 'ok'),
g AS (SELECT name, arg_min(school_name, line_id) AS kept, list(DISTINCT school_name) AS schools, count(*) AS n FROM o GROUP BY name)
SELECT name AS student_name, kept AS kept_school, list_sort(list_filter(schools, lambda s: s <> kept)) AS other_schools, n AS n_lines
FROM g WHERE len(schools) > 1
"""
