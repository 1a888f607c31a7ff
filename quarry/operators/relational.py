"""Filters, grouped reports, top-k and set operations on DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import round_away


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose text contains ``needle`` (case-sensitive substring)."""
    return df.where(F.col(column).contains(needle))


def count_contains(df: DataFrame, column: str, needles: Mapping[str, str]) -> DataFrame:
    """One row with, per output name, the rows containing its needle.

    All counts come from a single scan; a row may count for several needles.
    """
    return df.agg(*[F.count_if(F.coalesce(F.col(column).contains(w), F.lit(False))).alias(name)
                    for name, w in needles.items()])


def shortest_value(df: DataFrame, column: str) -> DataFrame:
    """The non-empty value of least length; ties go to the smallest value.

    ``min`` of a (length, value) struct is an ordinary aggregate, so each
    partition keeps one candidate and only those are shuffled.
    """
    best = (df.where(F.length(column) > 0)
            .agg(F.min(F.struct(F.length(column).alias("length"), F.col(column).alias("value")))
                 .alias("m")))
    return best.where(F.col("m").isNotNull()).select("m.value", "m.length")


def rate_by_group(df: DataFrame, keys: Sequence[str], flag: str, total: str = "total",
                  positives: str = "positives", pct: str = "pct") -> DataFrame:
    """Per group: row count, flag sum and the rounded percentage of flags.

    The percentage is SQL ``ROUND`` (halves away from zero) of
    ``positives * 100 / total``.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total), F.sum(F.col(flag).cast("bigint")).alias(positives))
            .withColumn(pct, round_away(F.col(positives) * 100.0 / F.col(total)).cast("bigint")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered operator that keeps ``k``
    rows per partition; the ranking window then runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their rank.

    A row-number filter lets Spark insert a per-partition group limit before
    the shuffle, so a group never ships more than ``k`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return a.unionByName(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set intersection; each common row appears once."""
    return a.intersect(b)


def keep_valid(df: DataFrame, ok: Column, record: Sequence[Column], keep: Sequence[str] = ()
               ) -> DataFrame:
    """Rows whose parse succeeded, with the parsed ``record`` columns.

    The record is generated only where ``ok`` holds.  A plain filter on a
    computed flag would be pushed below the projection by the optimizer and
    repeat the whole parse inside the predicate; generating an optional
    record evaluates each row's parse once.
    """
    parsed = F.when(F.coalesce(ok, F.lit(False)), F.array(F.struct(*record))).otherwise(F.array())
    return df.select(*keep, F.inline(parsed))


def drop_and_rename(df: DataFrame, drop: Sequence[str] = (), names: Sequence[str] | None = None
                    ) -> DataFrame:
    """Remove columns, then optionally rename the remaining ones by position."""
    out = df.drop(*drop)
    return out.toDF(*names) if names is not None else out


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered when a stable result is needed."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def attach_labels(features: DataFrame, source: DataFrame, key: str, label: str) -> DataFrame:
    """Join a label column back onto feature rows by key.

    An inner equi-join with no strategy hint: repeated keys on either side
    multiply rows, as the data says they should.
    """
    return features.join(source.select(key, label), on=key, how="inner")


def mean_excluding_header(df: DataFrame, value: Column, header: Column) -> DataFrame:
    """Mean of ``value`` over the rows where ``header`` is false, with typed sums."""
    return df.where(~header).agg(F.avg(value).alias("mean"))


def filter_not_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose value does not start with ``prefix``; null values go too."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).startswith(prefix))


def drop_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop every row equal to ``value`` (for example each copy of a header line)."""
    return df.where(F.col(column) != F.lit(value))


def drop_containing(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Drop every row containing ``marker`` (for example header lines)."""
    return df.where(~F.col(column).contains(marker))


def cast_columns(df: DataFrame, columns: Sequence[tuple[str, str]], lenient: bool = False
                 ) -> DataFrame:
    """Rename and cast columns by position: ``columns`` is [(name, type), ...].

    Strict casts fail on a malformed value (under ANSI mode); ``lenient``
    uses ``try_cast`` so a malformed value becomes null instead.
    """
    if len(columns) > len(df.columns):
        raise ValueError("more target columns than input columns")
    out = []
    for src, (name, dtype) in zip(df.columns, columns):
        value = F.trim(F.col(src)) if dtype != "string" else F.col(src)
        out.append((value.try_cast(dtype) if lenient else value.cast(dtype)).alias(name))
    return df.select(*out)


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Give every row the values of a one-row result (statistics, parameters).

    The row is fetched once and added as literals, which Catalyst folds into
    the projection; no join is needed.  Anything but exactly one row is an
    error, so an unbounded input never reaches the driver.
    """
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    return df.select("*", *[F.lit(v).alias(k) for k, v in rows[0].asDict().items()])
