"""Jobs over one directory tree holding class files and student files,
``school_lines(path, offset, line)``.

A row is a class row when its file's base name contains ``class``
(``class_id,class_name``); every other row is a student row
(``student_id,name,class_id``), whatever its folders are called. Ids match
exactly, blanks and case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.records import parse_school
from strata.operators.joins import lookup_join, pick_per_key, shuffle_lookup_join
from strata.plans.common import stage, table, work_dir
from strata.sources.sinks import text_sink


def _school(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return parse_school(table(spark, root, "school_lines", ["path", "offset", "line"]))


def student_class_join(spark: SparkSession, root: str) -> DataFrame:
    """Each student row with the name of the first class row (path, offset order) of its id.

    Reduce-side join; the joined rows are also written as comma-separated
    text with nulls written as ``null``.
    """
    classes, students = _school(spark, root)
    joined = shuffle_lookup_join(students.select("student_id", "name", "class_id"), classes,
                                 "class_id", ["class_name"], ["path", "offset"], last=False)
    out = work_dir(spark, "student_class_join")
    stored = stage(joined.select("student_id", "name", "class_id", "class_name"), f"{out}/table")
    text_sink(stored, f"{out}/text", ["student_id", "name", "class_id", "class_name"], sep=",")
    return stored


def class_map_join(spark: SparkSession, root: str) -> DataFrame:
    """Each student row joined to the class list where the last class row per id
    wins; class fields first."""
    classes, students = _school(spark, root)
    joined = lookup_join(students.select("student_id", "name", "class_id"), classes,
                         "class_id", ["class_name"], ["path", "offset"], last=True)
    return joined.select("class_id", "class_name", "student_id", "name")


def class_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Student rows per class id (empty and unknown ids included) with the first class name."""
    classes, students = _school(spark, root)
    sizes = students.groupBy("class_id").agg(F.count(F.lit(1)).alias("students"))
    names = pick_per_key(classes, "class_id", ["class_name"], ["path", "offset"], last=False)
    return sizes.join(names, "class_id", "left").select("class_id", "class_name", "students")


# Class and student rows as DuckDB sees them; shared by the reference queries below.
SCHOOL_CTE = """
WITH r AS (SELECT path, "offset", string_split(regexp_replace(line, ',+$', ''), ',') AS f,
                  contains(regexp_extract(path, '[^/]*$'), 'class') AS is_class
           FROM school_lines),
c AS (SELECT path, "offset", f[1] AS class_id, f[2] AS class_name
      FROM r WHERE is_class AND len(f) >= 2),
s AS (SELECT f[1] AS student_id, f[2] AS name, f[3] AS class_id
      FROM r WHERE NOT is_class AND len(f) >= 3),
first_c AS (SELECT class_id, class_name FROM (
      SELECT class_id, class_name,
             row_number() OVER (PARTITION BY class_id ORDER BY path, "offset") AS rn FROM c)
      WHERE rn = 1),
last_c AS (SELECT class_id, class_name FROM (
      SELECT class_id, class_name,
             row_number() OVER (PARTITION BY class_id ORDER BY path DESC, "offset" DESC) AS rn
      FROM c) WHERE rn = 1)
"""

STUDENT_CLASS_JOIN_SQL = SCHOOL_CTE + """
SELECT s.student_id, s.name, s.class_id, first_c.class_name
FROM s LEFT JOIN first_c ON s.class_id = first_c.class_id
"""

CLASS_MAP_JOIN_SQL = SCHOOL_CTE + """
SELECT s.class_id, last_c.class_name, s.student_id, s.name
FROM s LEFT JOIN last_c ON s.class_id = last_c.class_id
"""

CLASS_SIZES_SQL = SCHOOL_CTE + """
SELECT s.class_id, first_c.class_name, count(*)::BIGINT AS students
FROM s LEFT JOIN first_c ON s.class_id = first_c.class_id
GROUP BY s.class_id, first_c.class_name
"""
