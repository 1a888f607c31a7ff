"""Model evaluation as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, label: str, prediction: str, n: str = "n") -> DataFrame:
    """Count per (label, prediction) pair; pairs that never occur are absent."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias(n))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n rows and the share predicted correctly."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def r_squared(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n and ``1 - SSE / SST`` with SST around the mean of ``label``."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.count(F.lit(1)).alias("n"),
                  (F.lit(1.0) - F.try_divide(F.sum(err * err),
                                             F.var_pop(F.col(label)) * F.count(F.lit(1))))
                  .alias("r2"))
