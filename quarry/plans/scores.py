"""Employee score lines: extract name, ethics and engagement from wide CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import is_numeric, parse_number
from quarry.operators.relational import drop_containing
from quarry.operators.stats import pair_correlations
from quarry.session import fresh_dir
from quarry.sources.files import write_with_quarantine
from quarry.sources.tables import read_table

# Lines containing this marker are header lines.
HEADER_MARKER = "Emp Name"
NAME_FIELD, ETHICS_FIELD, ENGAGEMENT_FIELD = 0, 27, 28
FIRST_ANSWER = 1


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with name and the two scores; ``ok`` marks usable lines."""
    f = F.split(F.col("value"), ",")
    ethics = parse_number(F.get(f, ETHICS_FIELD), "float")
    engagement = parse_number(F.get(f, ENGAGEMENT_FIELD), "float")
    ok = (F.size(f) >= ENGAGEMENT_FIELD + 1) & ethics.isNotNull() & engagement.isNotNull()
    return drop_containing(lines, "value", HEADER_MARKER).select(
        F.coalesce(ok, F.lit(False)).alias("ok"), F.get(f, NAME_FIELD).alias("name"),
        ethics.alias("ethics"), engagement.alias("engagement"), "value")


def score_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Name, ethics and engagement per line; short or bad lines quarantined."""
    parsed = parse_score_lines(read_table(spark, data_dir, "score_lines").select("value"))
    good, _ = write_with_quarantine(parsed, "ok", ["name", "ethics", "engagement"],
                                    target or fresh_dir(spark, "score_table"))
    return good


def question_means(lines: DataFrame) -> DataFrame:
    """Count and mean of the numbers in every answer and score field of the survey lines.

    One row per field, also for a field without any number.  A short line counts
    for the fields it has; fields that are no number are left out.
    """
    fields = drop_containing(lines, "value", HEADER_MARKER).select(
        F.posexplode(F.split("value", ",")).alias("field", "text")).where(
        F.col("field").between(FIRST_ANSWER, ENGAGEMENT_FIELD))
    text = F.trim("text")
    number = F.when(is_numeric(text), text.cast("double"))
    means = fields.groupBy("field").agg(F.count(number).alias("n"), F.avg(number).alias("mean_value"))
    every = lines.sparkSession.range(FIRST_ANSWER, ENGAGEMENT_FIELD + 1).select(F.col("id").cast("int").alias("field"))
    return every.join(means, "field", "left").select("field", F.coalesce("n", F.lit(0)).alias("n"), "mean_value")


def score_field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two answer and score fields, over the lines where both are numbers."""
    lines = drop_containing(read_table(spark, data_dir, "score_lines"), "value", HEADER_MARKER).select(F.split("value", ",").alias("f"))
    fields = range(FIRST_ANSWER, ENGAGEMENT_FIELD + 1)
    text = {f"f{i}": F.trim(F.get("f", F.lit(i))) for i in fields}
    numbers = lines.select(*[F.when(is_numeric(t), t.cast("double")).alias(c) for c, t in text.items()])
    return pair_correlations(numbers, list(text)).select(
        (F.col("a") + FIRST_ANSWER).alias("field_a"), (F.col("b") + FIRST_ANSWER).alias("field_b"), "n", F.round("corr", 9).alias("corr"))


SCORE_EXTRACT_SQL = """
WITH s AS (SELECT string_split(value, ',') AS f FROM score_lines WHERE NOT contains(value, 'Emp Name'))
SELECT f[1] AS name, TRY_CAST(trim(f[28]) AS FLOAT) AS ethics, TRY_CAST(trim(f[29]) AS FLOAT) AS engagement
FROM s WHERE len(f) >= 29 AND TRY_CAST(trim(f[28]) AS FLOAT) IS NOT NULL
         AND TRY_CAST(trim(f[29]) AS FLOAT) IS NOT NULL"""

SCORE_FIELD_CORRELATIONS_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line, string_split(value, ',') AS f
               FROM score_lines WHERE NOT contains(value, 'Emp Name')),
fields AS (SELECT line, CAST(i AS INTEGER) AS field, TRY_CAST(trim(f[i + 1]) AS DOUBLE) AS v
           FROM lines, range(1, 29) AS r(i) WHERE regexp_full_match(trim(f[i + 1]), '[-+]?[0-9]*[.]?[0-9]+')),
pairs AS (SELECT CAST(a.i AS INTEGER) AS field_a, CAST(b.i AS INTEGER) AS field_b
          FROM range(1, 29) AS a(i), range(1, 29) AS b(i) WHERE a.i < b.i),
found AS (SELECT a.field AS field_a, b.field AS field_b, count(*) AS n,
                 CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN round(corr(a.v, b.v), 9) END AS corr
          FROM fields a JOIN fields b ON a.line = b.line AND a.field < b.field GROUP BY ALL)
SELECT field_a, field_b, coalesce(n, 0)::BIGINT AS n, corr FROM pairs LEFT JOIN found USING (field_a, field_b)"""
