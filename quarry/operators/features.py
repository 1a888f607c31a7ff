"""Feature preparation: keyed and stratified splits, and vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.partitioning import number_in_order

_SPLIT_BUCKETS = 1_000_000


def keyed_split_flag(keys: Sequence[str | Column], seed: int, fraction: float) -> Column:
    """True for about ``fraction`` of keys, decided by a seeded hash of the key.

    Membership depends only on the seed and the key values, never on
    partitioning or row order, so copies of a key share a side and reruns
    agree.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SPLIT_BUCKETS))
    return bucket < F.lit(int(round(fraction * _SPLIT_BUCKETS)))


def keyed_split(df: DataFrame, keys: Sequence[str | Column], seed: int, fraction: float
                ) -> tuple[DataFrame, DataFrame]:
    """(train, test) by ``keyed_split_flag``."""
    flag = keyed_split_flag(keys, seed, fraction)
    return df.where(flag), df.where(~flag)


def stratified_split(df: DataFrame, key: str, stratum: str, weights: Mapping[str, float], seed: int) -> DataFrame:
    """Divide the distinct (key, stratum) rows by exact quotas per stratum; adds the column ``side``.

    The keys of a stratum are put in the order of a seeded hash and cut where the
    weights say, so each side has its share of every stratum to within one key.
    The result depends only on the seed, the weights and the distinct rows.  Keys
    are numbered by a distributed sort, so a stratum may hold any share of them.
    A null stratum is one of its own; a null key is a key.
    """
    total = sum(Decimal(str(w)) for w in weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    rows = df.select(key, stratum).distinct().withColumn("_draw", F.xxhash64(F.lit(seed), key))
    numbered = number_in_order(rows, [stratum, "_draw", key], "_no")
    strata = numbered.groupBy(F.col(stratum).alias("_of")).agg(F.min("_no").alias("_first"), F.count("*").alias("_n"))
    placed = numbered.join(strata, F.col(stratum).eqNullSafe(F.col("_of")))
    side, upto = F.lit(None), Decimal(0)
    choices = []
    for name, weight in weights.items():
        upto += Decimal(str(weight))
        edge = F.round(F.col("_n").cast("decimal(20,0)") * F.lit((upto / total).quantize(Decimal("1e-15"))))
        choices.append((name, edge))
    for name, edge in reversed(choices):
        side = F.when(F.col("_no") - F.col("_first") < edge, F.lit(name)).otherwise(side)
    return placed.select(key, stratum, side.cast("string").alias("side"))


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)
