"""Joining on keys where one value may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], buckets: int,
                how: str = "inner") -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``buckets`` tasks.

    Each row of ``big`` gets a salt from a hash of its own columns (so a
    retried task assigns the same salt), and each row of ``small`` is
    repeated once per salt.  A key holding a third of ``big`` then lands in
    ``buckets`` partitions instead of one.  ``small`` grows ``buckets``-fold,
    so use it when that side has one row per key (for example per-key
    statistics).  Adaptive execution's skew-join split is the default
    alternative; salting also holds when partition sizes stay under its
    thresholds.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep every row of the big side: inner or left only")
    salted_big = big.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]),
                                             F.lit(buckets)).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*keys, SALT], how).drop(SALT)
