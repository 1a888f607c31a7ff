"""Staff records and departments: filters, grouped summaries and a joined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_number
from quarry.sources.files import scan_json_lines
from quarry.sources.tables import read_table

STAFF_FIELDS = ["name", "gender", "deptid", "age", "salary"]
# Staff records arrive as JSON lines whose values are all quoted strings.
STAFF_SCHEMA = ", ".join(f"{c} string" for c in STAFF_FIELDS)


def read_staff_json(spark: SparkSession, path: str) -> DataFrame:
    """Staff records from JSON lines, read with a fixed all-string schema."""
    return scan_json_lines(spark, path, STAFF_SCHEMA)


def dept_report(staff: DataFrame, departments: DataFrame, min_age: float = 30) -> DataFrame:
    """Mean salary and top age per department for staff older than ``min_age``.

    The filter runs before the join; the join is an inner equi-join on the
    text id, which drops staff of unlisted departments.  Spark broadcasts
    the department table when its measured size is under the broadcast
    threshold and shuffles otherwise.
    """
    older = staff.select(F.col("deptid"), parse_number("age").alias("age"),
                         parse_number("salary").alias("salary")).where(F.col("age") > min_age)
    depts = departments.select(F.col("id").alias("dept_id"), F.col("name").alias("dept_name"))
    joined = older.join(depts, older["deptid"] == depts["dept_id"], "inner")
    return joined.groupBy("dept_id", "dept_name").agg(
        F.avg("salary").alias("avg_salary"), F.max("age").cast("int").alias("max_age"))


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_records").select(*STAFF_FIELDS)


def staff_dept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary and top age per department id, every row included."""
    staff = load_staff(spark, data_dir)
    return staff.groupBy("deptid").agg(F.avg(parse_number("salary")).alias("avg_salary"),
                                       F.max(parse_number("age")).cast("int").alias("max_age"))


def staff_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per gender value as written; null is its own group."""
    return load_staff(spark, data_dir).groupBy("gender").agg(F.count(F.lit(1)).alias("n"))


def staff_age_equals(spark: SparkSession, data_dir: str, age: float = 40) -> DataFrame:
    """Rows whose age, read as a number, equals ``age``."""
    return load_staff(spark, data_dir).where(parse_number("age") == F.lit(float(age)))


STAFF_DEPT_REPORT_SQL = """
WITH s AS (SELECT deptid, TRY_CAST(trim(age) AS DOUBLE) AS age,
                  TRY_CAST(trim(salary) AS DOUBLE) AS salary FROM staff_records)
SELECT d.id AS dept_id, d.name AS dept_name, avg(s.salary) AS avg_salary,
       CAST(max(s.age) AS INTEGER) AS max_age
FROM s JOIN departments d ON s.deptid = d.id WHERE s.age > 30 GROUP BY d.id, d.name"""

STAFF_DEPT_SUMMARY_SQL = """
SELECT deptid, avg(TRY_CAST(trim(salary) AS DOUBLE)) AS avg_salary,
       CAST(max(TRY_CAST(trim(age) AS DOUBLE)) AS INTEGER) AS max_age
FROM staff_records GROUP BY deptid"""

STAFF_GENDER_COUNTS_SQL = "SELECT gender, count(*)::BIGINT AS n FROM staff_records GROUP BY gender"

STAFF_AGE_EQUALS_SQL = """
SELECT name, gender, deptid, age, salary FROM staff_records
WHERE TRY_CAST(trim(age) AS DOUBLE) = 40"""
