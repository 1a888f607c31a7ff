"""Jobs over raw lines of a car-specification CSV file.

Input: a table of ``(line_no, value)`` rows, one per raw line.  The header line
opens every file, so it may occur many times; it is matched exactly and every
copy is dropped.  Malformed lines are quarantined, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import INTEGER_PATTERN, numeric_or_zero
from quarry.functions.text import split_keep_inner
from quarry.operators import stats
from quarry.operators.models import kmeans_segments
from quarry.operators.partitioning import number_in_order
from quarry.operators.relational import (count_contains, drop_equal, filter_contains, keep_valid,
                                         shortest_value)
from quarry.session import fresh_dir
from quarry.sources.files import write_text, write_with_quarantine
from quarry.sources.tables import read_table

# The header line of the car-specification file.
HEADER = "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE"
# Names of the twelve fields, in file order.
TEXT_FIELDS = ["make", "fueltype", "aspire", "doors", "body", "drive", "cylinders"]
INT_FIELDS = ["hp", "rpm", "mpg_city", "mpg_hwy", "price"]
CAR_FEATURES = ["doors_n", "body_n", "hp", "rpm", "mpg_city"]
CAR_Z = ["doors_z", "body_z", "hp_z", "rpm_z", "mpg_city_z"]


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_lines").select("line_no", "value")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than the header; empty lines stay."""
    return drop_equal(lines, "value", HEADER)


def field(c: str, i: int):
    """Field ``i`` (0-based) of a comma-separated line, null when absent."""
    return F.get(F.split(F.col(c), ","), i)


def _parse(lines: DataFrame):
    """Split non-empty data lines once; return (rows, ok, typed fields).

    A well-formed line splits, after trailing commas are removed, into exactly
    twelve fields whose last five are integers, except that HP may be ``?``
    (read as null).
    """
    rows = data_lines(lines).where(F.col("value") != "").select(
        "line_no", "value", F.split(F.regexp_replace("value", r",+\z", ""), ",").alias("_f"))
    f = F.col("_f")
    ints = {n: F.when(F.get(f, i).rlike(INTEGER_PATTERN), F.get(f, i).try_cast("int"))
            for i, n in enumerate(INT_FIELDS, start=7)}
    ok = (F.size(f) == 12) & (ints["hp"].isNotNull() | (F.get(f, 7) == "?"))
    for name in INT_FIELDS[1:]:
        ok = ok & ints[name].isNotNull()
    fields = ([F.get(f, i).alias(n) for i, n in enumerate(TEXT_FIELDS)] +
              [ints[n].alias(n) for n in INT_FIELDS])
    return rows, F.coalesce(ok, F.lit(False)), fields


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its typed fields and an ``ok`` flag."""
    rows, ok, fields = _parse(lines)
    return rows.select("line_no", "value", ok.alias("ok"), *fields)


def typed_cars(lines: DataFrame) -> DataFrame:
    """The typed car table: well-formed data lines only, repeats included."""
    rows, ok, fields = _parse(lines)
    return keep_valid(rows, ok, fields, keep=["line_no"])


def car_features(typed: DataFrame) -> DataFrame:
    """Recoded numeric features of cars with a known horsepower."""
    return typed.where(F.col("hp").isNotNull()).select(
        "line_no",
        F.when(F.col("doors") == "two", 1.0).otherwise(2.0).alias("doors_n"),
        F.when(F.col("body") == "sedan", 1.0).otherwise(2.0).alias("body_n"),
        F.col("hp").cast("double").alias("hp"), F.col("rpm").cast("double").alias("rpm"),
        F.col("mpg_city").cast("double").alias("mpg_city"))


def standardized_features(typed: DataFrame) -> DataFrame:
    feats = car_features(typed)
    z = stats.standardize(feats, CAR_FEATURES, suffix="_z")
    return z.select("line_no", *[F.col(f + "_z").alias(n) for f, n in zip(CAR_FEATURES, CAR_Z)])


# ---------------------------------------------------------------- jobs

def car_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line count and data line count, in one pass."""
    return load_lines(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value") != F.lit(HEADER)).alias("n_data_lines"))


def car_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw line with its number of occurrences."""
    return load_lines(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def car_lines_to_tsv(spark: SparkSession, data_dir: str, target: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Turn commas into tabs and write the lines as a new text folder.

    Writing fails when ``target`` exists unless ``overwrite`` is asked.  The
    returned DataFrame holds ``(line_no, value)`` of the converted lines.
    """
    converted = load_lines(spark, data_dir).select(
        "line_no", F.replace(F.col("value"), F.lit(","), F.lit("\t")).alias("value"))
    write_text(converted, target or fresh_dir(spark, "car_lines_tsv"), overwrite=overwrite)
    return converted


def car_lines_containing(spark: SparkSession, data_dir: str, needle: str = "sedan") -> DataFrame:
    """Lines containing ``needle``, case-sensitively."""
    return filter_contains(load_lines(spark, data_dir), "value", needle)


def car_line_tokens(spark: SparkSession, data_dir: str, needle: str = "sedan") -> DataFrame:
    """One row per comma-separated field of the lines containing ``needle``."""
    lines = filter_contains(load_lines(spark, data_dir), "value", needle)
    return lines.select("line_no", F.posexplode(split_keep_inner("value", ",")).alias("pos", "token"))


def car_line_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doors as a digit and drive upper-cased, printed as ``[a, b, ...]``."""
    rows = data_lines(load_lines(spark, data_dir)).select(
        "line_no", F.split(F.regexp_replace("value", r",+\z", ""), ",").alias("_f"))
    fixed = F.transform("_f", lambda x, i: F.when(i == 3, F.when(x == "two", "2").otherwise("4"))
                        .when(i == 5, F.upper(x)).otherwise(x))
    cleansed = F.concat(F.lit("["), F.array_join(fixed, ", "), F.lit("]")).alias("cleansed")
    return keep_valid(rows, F.size("_f") >= 6, [cleansed], keep=["line_no"])


def car_record_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the well-formed car records from 1, in file order and without gaps."""
    records = typed_cars(load_lines(spark, data_dir)).select("line_no")
    return number_in_order(records, ["line_no"], "record_no").select("line_no", "record_no")


def car_shortest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest non-empty line and its length; ties by smallest value."""
    return shortest_value(load_lines(spark, data_dir), "value").select(
        "value", F.col("length").cast("int"))


def car_city_mpg_mean_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of city MPG; missing or non-numeric values count as zero."""
    x = numeric_or_zero(field("value", 9))
    agg = data_lines(load_lines(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(x).cast("bigint").alias("sum_mpg"))
    return agg.select("n_lines", F.coalesce("sum_mpg", F.lit(0)).alias("sum_mpg"),
                      F.expr("coalesce(sum_mpg, 0) div nullif(n_lines, 0)").alias("mean_trunc"))


def car_hp_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horsepower sum, line count and integer mean per make."""
    lines = data_lines(load_lines(spark, data_dir)).where(F.col("value") != "")
    agg = lines.groupBy(field("value", 0).alias("make")).agg(
        F.sum(numeric_or_zero(field("value", 7))).cast("bigint").alias("hp_sum"),
        F.count(F.lit(1)).alias("n"))
    return agg.withColumn("hp_mean_trunc", F.expr("hp_sum div n"))


def car_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines mentioning sedan and hatchback, counted in one scan."""
    return count_contains(load_lines(spark, data_dir), "value",
                          {"sedan_lines": "sedan", "hatchback_lines": "hatchback"})


def car_lines_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse lines into the typed car table and store it with its quarantine.

    Header and empty lines are dropped; malformed lines are stored apart under
    ``quarantined=true``.  Returns the stored typed table.
    """
    parsed = parse_lines(load_lines(spark, data_dir))
    good, _ = write_with_quarantine(parsed, "ok", ["line_no", *TEXT_FIELDS, *INT_FIELDS],
                                    target or fresh_dir(spark, "car_table"))
    return good


def car_high_hp(spark: SparkSession, data_dir: str, min_hp: int = 200) -> DataFrame:
    """Cars above ``min_hp`` horsepower, by SQL over a registered view."""
    typed_cars(load_lines(spark, data_dir)).createOrReplaceTempView("cars")
    return spark.sql("SELECT line_no, make, body, hp, price FROM cars WHERE hp > :min_hp",
                     args={"min_hp": min_hp})


def car_make_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make: rows, maximum horsepower and mean price, ordered by mean price."""
    typed_cars(load_lines(spark, data_dir)).createOrReplaceTempView("cars")
    return spark.sql("""
        SELECT make, count(*) AS n, max(hp) AS max_hp, avg(price) AS avg_price
        FROM cars GROUP BY make ORDER BY avg_price, make""")


def car_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doors, body, horsepower, RPM and city MPG recoded and standardised."""
    return standardized_features(typed_cars(load_lines(spark, data_dir)))


def car_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Four k-means clusters of cars on their standardised features."""
    z = standardized_features(typed_cars(load_lines(spark, data_dir)))
    return kmeans_segments(z, CAR_Z, k=k, seed=seed, max_iter=20)


# ---------------------------------------------------------------- reference SQL

_DATA = f"value <> '{HEADER}'"
_NUM = r"'[-+]?[0-9]*\.?[0-9]+'"
_INT = r"'[-+]?[0-9]+'"

CAR_LINE_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_lines, (count(*) FILTER (WHERE {_DATA}))::BIGINT AS n_data_lines
FROM car_lines"""

CAR_DISTINCT_LINES_SQL = "SELECT value, count(*)::BIGINT AS n FROM car_lines GROUP BY value"

CAR_LINES_TO_TSV_SQL = "SELECT line_no, replace(value, ',', chr(9)) AS value FROM car_lines"

CAR_LINES_CONTAINING_SQL = "SELECT line_no, value FROM car_lines WHERE contains(value, 'sedan')"

CAR_LINE_TOKENS_SQL = """
WITH s AS (SELECT line_no, string_split(rtrim(value, ','), ',') AS parts
           FROM car_lines WHERE contains(value, 'sedan') AND rtrim(value, ',') <> '')
SELECT line_no, unnest(range(len(parts)))::INTEGER AS pos, unnest(parts) AS token FROM s"""

CAR_LINE_CLEANSE_SQL = f"""
WITH s AS (SELECT line_no, string_split(rtrim(value, ','), ',') AS f
           FROM car_lines WHERE {_DATA} AND rtrim(value, ',') <> '')
SELECT line_no,
       '[' || array_to_string(list_transform(f, lambda x, i: CASE WHEN i = 4 THEN
           (CASE WHEN x = 'two' THEN '2' ELSE '4' END) WHEN i = 6 THEN upper(x) ELSE x END),
           ', ') || ']' AS cleansed
FROM s WHERE len(f) >= 6"""

CAR_SHORTEST_LINE_SQL = """
SELECT value, length(value)::INTEGER AS length FROM car_lines
WHERE length(value) > 0 ORDER BY length(value), value LIMIT 1"""

CAR_CITY_MPG_MEAN_TRUNCATED_SQL = f"""
WITH d AS (SELECT string_split(value, ',')[10] AS f FROM car_lines WHERE {_DATA}),
x AS (SELECT CASE WHEN regexp_full_match(f, {_NUM}) THEN CAST(f AS DOUBLE) ELSE 0 END AS x FROM d)
SELECT count(*)::BIGINT AS n_lines, coalesce(CAST(trunc(sum(x)) AS BIGINT), 0) AS sum_mpg,
       (coalesce(CAST(trunc(sum(x)) AS BIGINT), 0) // count(*))::BIGINT AS mean_trunc FROM x"""

CAR_HP_BY_MAKE_SQL = f"""
WITH d AS (SELECT string_split(value, ',')[1] AS make, string_split(value, ',')[8] AS f
           FROM car_lines WHERE {_DATA} AND value <> ''),
x AS (SELECT make, CASE WHEN regexp_full_match(f, {_NUM}) THEN CAST(f AS DOUBLE) ELSE 0 END AS hp
      FROM d)
SELECT make, CAST(trunc(sum(hp)) AS BIGINT) AS hp_sum, count(*)::BIGINT AS n,
       (CAST(trunc(sum(hp)) AS BIGINT) // count(*))::BIGINT AS hp_mean_trunc
FROM x GROUP BY make"""

CAR_KEYWORD_COUNTS_SQL = """
SELECT (count(*) FILTER (WHERE contains(value, 'sedan')))::BIGINT AS sedan_lines,
       (count(*) FILTER (WHERE contains(value, 'hatchback')))::BIGINT AS hatchback_lines
FROM car_lines"""

CAR_LINES_LOAD_SQL = f"""
WITH s AS (SELECT line_no, string_split(rtrim(value, ','), ',') AS f
           FROM car_lines WHERE {_DATA} AND value <> ''),
t AS (SELECT line_no, f,
             CASE WHEN regexp_full_match(f[8], {_INT}) THEN TRY_CAST(f[8] AS INTEGER) END AS hp,
             CASE WHEN regexp_full_match(f[9], {_INT}) THEN TRY_CAST(f[9] AS INTEGER) END AS rpm,
             CASE WHEN regexp_full_match(f[10], {_INT}) THEN TRY_CAST(f[10] AS INTEGER) END AS mpg_city,
             CASE WHEN regexp_full_match(f[11], {_INT}) THEN TRY_CAST(f[11] AS INTEGER) END AS mpg_hwy,
             CASE WHEN regexp_full_match(f[12], {_INT}) THEN TRY_CAST(f[12] AS INTEGER) END AS price
      FROM s WHERE len(f) = 12)
SELECT line_no, f[1] AS make, f[2] AS fueltype, f[3] AS aspire, f[4] AS doors, f[5] AS body,
       f[6] AS drive, f[7] AS cylinders, hp, rpm, mpg_city, mpg_hwy, price
FROM t WHERE (hp IS NOT NULL OR f[8] = '?') AND rpm IS NOT NULL AND mpg_city IS NOT NULL
         AND mpg_hwy IS NOT NULL AND price IS NOT NULL"""

CAR_RECORD_NUMBERS_SQL = f"""
WITH cars AS ({CAR_LINES_LOAD_SQL})
SELECT line_no, row_number() OVER (ORDER BY line_no) AS record_no FROM cars"""

CAR_HIGH_HP_SQL = f"""
WITH cars AS ({CAR_LINES_LOAD_SQL})
SELECT line_no, make, body, hp, price FROM cars WHERE hp > 200"""

CAR_MAKE_SQL_SUMMARY_SQL = f"""
WITH cars AS ({CAR_LINES_LOAD_SQL})
SELECT make, count(*)::BIGINT AS n, max(hp) AS max_hp, avg(price) AS avg_price
FROM cars GROUP BY make ORDER BY avg_price, make"""

CAR_STANDARDIZED_FEATURES_SQL = f"""
WITH cars AS ({CAR_LINES_LOAD_SQL}),
f AS (SELECT line_no, CASE WHEN doors = 'two' THEN 1.0 ELSE 2.0 END AS doors_n,
             CASE WHEN body = 'sedan' THEN 1.0 ELSE 2.0 END AS body_n,
             hp::DOUBLE AS hp, rpm::DOUBLE AS rpm, mpg_city::DOUBLE AS mpg_city
      FROM cars WHERE hp IS NOT NULL),
st AS (SELECT avg(doors_n) AS m1, stddev_samp(doors_n) AS s1, avg(body_n) AS m2,
              stddev_samp(body_n) AS s2, avg(hp) AS m3, stddev_samp(hp) AS s3,
              avg(rpm) AS m4, stddev_samp(rpm) AS s4, avg(mpg_city) AS m5, stddev_samp(mpg_city) AS s5
       FROM f)
SELECT line_no, (doors_n - m1) / nullif(s1, 0) AS doors_z, (body_n - m2) / nullif(s2, 0) AS body_z,
       (hp - m3) / nullif(s3, 0) AS hp_z, (rpm - m4) / nullif(s4, 0) AS rpm_z,
       (mpg_city - m5) / nullif(s5, 0) AS mpg_city_z
FROM f, st"""
