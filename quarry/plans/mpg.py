"""Fuel-economy records: typed load, correlations and a least-squares model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_number
from quarry.operators import stats
from quarry.operators.features import assemble, keyed_split
from quarry.operators.metrics import r_squared
from quarry.operators.models import least_squares
from quarry.operators.relational import keep_valid
from quarry.session import fresh_dir
from quarry.sources.files import write_with_quarantine
from quarry.sources.tables import read_table

NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]
COLUMNS = NUMERIC + ["name"]
# Horsepower is marked missing with '?', which is replaced by this fixed value.
MISSING_HP_MARK = "?"
MISSING_HP_VALUE = 80.0
REGRESSORS = ["displacement", "weight", "acceleration"]


def parse_records(raw: DataFrame) -> DataFrame:
    """Typed records; ``ok`` is false when a field other than name is unparseable."""
    cols = {c: parse_number(c) for c in NUMERIC}
    cols["horsepower"] = F.when(F.trim("horsepower") == MISSING_HP_MARK,
                                F.lit(MISSING_HP_VALUE)).otherwise(cols["horsepower"])
    ok = F.lit(True)
    for c in NUMERIC:
        ok = ok & cols[c].isNotNull()
    return raw.select(ok.alias("ok"), *[cols[c].alias(c) for c in NUMERIC], "name",
                      F.to_json(F.struct(*raw.columns)).alias("raw_record"))


def clean_records(raw: DataFrame) -> DataFrame:
    return keep_valid(parse_records(raw), F.col("ok"), [F.col(c) for c in COLUMNS])


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_table(spark, data_dir, "mpg_records"))


def mpg_clean_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed fuel-economy table, stored with its quarantine."""
    parsed = parse_records(read_table(spark, data_dir, "mpg_records"))
    good, _ = write_with_quarantine(parsed, "ok", COLUMNS, target or fresh_dir(spark, "mpg_table"))
    return good


def mpg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of MPG with every other numeric column."""
    return stats.target_correlations(load_clean(spark, data_dir), "mpg", NUMERIC[1:])


def mpg_regression(spark: SparkSession, data_dir: str, seed: int = 42,
                   train_fraction: float = 0.9) -> DataFrame:
    """Least squares of MPG on displacement, weight and acceleration.

    The split hashes the whole row, so identical rows share a side; R squared
    is measured on the held-out rows.
    """
    clean = load_clean(spark, data_dir)
    train, test = keyed_split(clean, COLUMNS, seed, train_fraction)
    model = least_squares(train, "mpg", REGRESSORS)
    scored = model.transform(assemble(test.select("mpg", *REGRESSORS), REGRESSORS))
    fit = r_squared(scored, "mpg", "prediction").withColumnRenamed("n", "n_test")
    coef = [float(c) for c in model.coefficients]
    n_train = int(model.summary.numInstances)
    return fit.select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", F.lit(float(model.intercept)).alias("intercept"),
        *[F.lit(c).alias(f"coef_{n}") for c, n in zip(coef, REGRESSORS)], "r2")


def mpg_by_cylinders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cylinder count: records, mean MPG, mean weight and mean horsepower."""
    return load_clean(spark, data_dir).groupBy("cylinders").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mpg").alias("mean_mpg"),
        F.avg("weight").alias("mean_weight"), F.avg("horsepower").alias("mean_horsepower"))


MPG_CLEAN_LOAD_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN trim(horsepower) = '?' THEN 80.0 ELSE TRY_CAST(trim(horsepower) AS DOUBLE) END AS {c}"
     if c == "horsepower" else f"TRY_CAST(trim({c}) AS DOUBLE) AS {c}") for c in NUMERIC) + \
    ", name FROM mpg_records"
MPG_CLEAN_LOAD_SQL = f"SELECT * FROM ({MPG_CLEAN_LOAD_SQL}) WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in NUMERIC)

MPG_CORRELATIONS_SQL = f"WITH c AS ({MPG_CLEAN_LOAD_SQL})\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN var_samp({c}) = 0 OR var_samp(mpg) = 0 THEN NULL "
    f"ELSE corr(mpg, {c}) END AS corr FROM c" for c in NUMERIC[1:])

MPG_BY_CYLINDERS_SQL = f"""
SELECT cylinders, count(*)::BIGINT AS n, avg(mpg) AS mean_mpg, avg(weight) AS mean_weight,
       avg(horsepower) AS mean_horsepower
FROM ({MPG_CLEAN_LOAD_SQL}) GROUP BY cylinders"""
