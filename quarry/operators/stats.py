"""Descriptive statistics, correlations, standardisation and principal components.

Statistics per column are one aggregate over the data: partial aggregates are
combined map-side, so the work is a single pass whatever the row count, and only
one small row reaches the driver.  Statistics of all pairs of columns come from
one matrix of centred cross-products, in a second pass after that of the means.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import is_numeric

def _d(c: str) -> Column:
    return F.col(c).cast("double")


def guarded_corr(a: str, b: str) -> Column:
    """Sample Pearson correlation; null when either column has zero variance.

    A column's correlation with itself is exactly 1 when it varies.
    """
    if a == b:
        return F.when(F.var_samp(_d(a)) > 0, F.lit(1.0))
    return F.try_divide(F.covar_samp(_d(a), _d(b)),
                        F.sqrt(F.var_samp(_d(a)) * F.var_samp(_d(b))))


def _rows(items: Sequence[tuple[str, Column]], names: Sequence[str]) -> Column:
    """An array of structs, one per item, ready to explode into rows."""
    return F.array(*[F.struct(F.lit(label).alias(names[0]), *[
        expr.alias(n) for expr, n in zip(exprs, names[1:])])
        for label, exprs in items])


def target_correlations(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """One row per feature: (feature, corr) with the target, in one pass."""
    aggs = [guarded_corr(target, f).alias(f"c{i}") for i, f in enumerate(features)]
    wide = df.agg(*aggs)
    rows = _rows([(f, [F.col(f"c{i}")]) for i, f in enumerate(features)], ["feature", "corr"])
    return wide.select(F.inline(rows))


# What is kept of each pair (a, b) of columns, over the rows where both have a value.
_PAIR_SUMS = ["n", "sum_a", "sum_b", "square_a", "square_b", "product"]
_PAIR_RANGES = ["low_a", "high_a", "low_b", "high_b"]


def pair_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Centred sums of every pair of columns: (a, b, n, cov, var_a, var_b), a and b being positions with a <= b.

    Each pair counts the rows where both columns have a value; a null or NaN is none.
    ``cov`` and the variances have the divisor n - 1 and are null below two rows; a
    variance is exactly 0 if all values are equal.  The columns' means are taken off
    first, so a large common offset costs no precision, and sums around the same
    centre can simply be added.  Each task multiplies its rows as a matrix and ships
    one row per pair.  ``df`` is read twice; persist it if it is costly.
    """
    values = df.select(*[_d(c).alias(f"c{i}") for i, c in enumerate(features)])
    means = values.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))) for c in values.columns]).first()
    centre = np.array([0.0 if m is None else m for m in means])
    width = len(features)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((width, width)) for _ in range(4)]
        low, high = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            seen = ~np.isnan(x)
            # Columns that lack the same rows share their partners' ranges.
            for rows in np.unique(seen, axis=1).T:
                alike = (seen == rows[:, None]).all(axis=0)
                both = seen & rows[:, None]
                low[:, alike] = np.minimum(low[:, alike], np.where(both, x, np.inf).min(axis=0, initial=np.inf)[:, None])
                high[:, alike] = np.maximum(high[:, alike], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf)[:, None])
            x, present = np.where(seen, x - centre, 0.0), seen.astype(float)
            for total, part in zip(sums, (present.T @ present, x.T @ present, (x * x).T @ present, x.T @ x)):
                total += part
        a, b = np.triu_indices(width)
        n, first, second, product = sums
        columns = [n[a, b], first[a, b], first[b, a], second[a, b], second[b, a], product[a, b],
                   low[a, b], high[a, b], low[b, a], high[b, a]]
        yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), *map(pa.array, columns)],
                                         names=["a", "b", *_PAIR_SUMS, *_PAIR_RANGES])

    schema = "a int, b int, " + ", ".join(f"{c} double" for c in _PAIR_SUMS + _PAIR_RANGES)
    merged = values.mapInArrow(multiply, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _PAIR_SUMS],
        *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _PAIR_RANGES])

    def shared(sum_of_products: str, x: str, y: str) -> Column:
        rest = F.col(sum_of_products) - F.col(x) * F.col(y) / F.col("n")
        return F.when(F.col("n") > 1, rest / (F.col("n") - 1))

    def variance(side: str) -> Column:
        varied = F.greatest(shared(f"square_{side}", f"sum_{side}", f"sum_{side}"), F.lit(0.0))
        return F.when(F.col(f"high_{side}") > F.col(f"low_{side}"), varied).when(F.col("n") > 1, 0.0)

    return merged.select("a", "b", F.col("n").cast("bigint").alias("n"), shared("product", "sum_a", "sum_b").alias("cov"),
                         variance("a").alias("var_a"), variance("b").alias("var_b"))


def pair_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(a, b, n, corr) for every two columns by position, a < b; ``corr`` is null if either doesn't vary.

    Every pair has a row, also in an empty table.
    """
    spread = F.sqrt("var_a") * F.sqrt("var_b")
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("cov", spread)))
    found = pair_moments(df, features).where("a < b").select("a", "b", "n", F.when(spread > 0, corr).alias("corr"))
    places = df.sparkSession.range(len(features)).select(F.col("id").cast("int").alias("a"))
    every = places.select("a", F.explode(F.sequence(F.col("a") + 1, F.lit(len(features)))).alias("b")).where(
        F.col("b").between(F.col("a") + 1, len(features) - 1))
    return every.join(found, ["a", "b"], "left").select("a", "b", F.coalesce("n", F.lit(0)).alias("n"), "corr")


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """All ordered pairs (feature_a, feature_b, corr); the diagonal is 1."""
    name = lambda c: F.get(F.array(*map(F.lit, features)), F.col(c))
    both = F.array(*[F.struct(name(x).alias("feature_a"), name(y).alias("feature_b"), "corr") for x, y in (("a", "b"), ("b", "a"))])
    same = df.sparkSession.createDataFrame([(f, f, 1.0) for f in features], "feature_a string, feature_b string, corr double")
    return pair_correlations(df, features).select(F.inline(both)).union(same)


def summary_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, mean, variance, min, max); variance uses divisor n - 1."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(_d(f)).alias(f"m{i}"), F.var_samp(_d(f)).alias(f"v{i}"),
                 F.min(_d(f)).alias(f"lo{i}"), F.max(_d(f)).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = _rows([(f, [F.col(f"m{i}"), F.col(f"v{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")])
                  for i, f in enumerate(features)], ["feature", "mean", "variance", "min", "max"])
    return wide.select(F.inline(rows))


def mean_stddev(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, mean, stddev) with the sample standard deviation."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(_d(f)).alias(f"m{i}"), F.stddev_samp(_d(f)).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = _rows([(f, [F.col(f"m{i}"), F.col(f"s{i}")]) for i, f in enumerate(features)],
                 ["feature", "mean", "stddev"])
    return wide.select(F.inline(rows))


def fit_scaler(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float | None]]:
    """Mean and sample standard deviation per feature, in one pass.

    The result is model-sized (two numbers per feature), so it is brought to
    the driver and later applied as literals that Catalyst folds into the
    projection.
    """
    row = mean_stddev(df, features).collect()
    return {r["feature"]: (r["mean"], r["stddev"]) for r in row}


def standardize(df: DataFrame, features: Sequence[str], suffix: str = "_z",
                negate: bool = False, scaler: dict | None = None) -> DataFrame:
    """Add ``(x - mean) / sd`` per feature; a zero or undefined sd gives null.

    ``negate`` gives ``(mean - x) / sd`` instead; distances do not change.
    """
    scaler = scaler or fit_scaler(df, features)
    out = df
    for f in features:
        mean, sd = scaler[f]
        if mean is None or sd is None or sd == 0:
            z = F.lit(None).cast("double")
        else:
            z = (_d(f) - F.lit(mean)) / F.lit(sd)
            if negate:
                z = -z
        out = out.withColumn(f + suffix, z)
    return out


def covariance_matrix(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Sample covariance matrix of the features, which is as small as their number squared; see ``pair_moments``."""
    cov = np.full((len(features), len(features)), np.nan)
    for r in pair_moments(df, features).where("cov is not null").select("a", "b", "cov").collect():
        cov[r.a, r.b] = cov[r.b, r.a] = r.cov
    return cov


def principal_components(df: DataFrame, features: Sequence[str], k: int
                         ) -> list[tuple[float, np.ndarray]]:
    """Top-k (eigenvalue, unit eigenvector) pairs of the sample covariance.

    Each vector's sign makes its largest-magnitude loading positive.
    """
    cov = covariance_matrix(df, features)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    out = []
    for idx in order:
        vec = vectors[:, idx]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        out.append((float(values[idx]), vec))
    return out


def project(df: DataFrame, features: Sequence[str], components: list[tuple[float, np.ndarray]],
            prefix: str = "pc") -> DataFrame:
    """Add one column per component: the dot product of features and loadings.

    Like Spark's PCA model, the projection does not centre the data.
    """
    out = df
    for i, (_, vec) in enumerate(components, start=1):
        expr = None
        for f, w in zip(features, vec):
            term = _d(f) * F.lit(float(w))
            expr = term if expr is None else expr + term
        out = out.withColumn(f"{prefix}{i}", expr)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Type, gaps, distinct values and range of every column of a table of texts.

    A number is an optional sign and digits with at most one decimal point, which has
    a digit after it; spaces around it don't count.  A column is ``integer`` if every
    non-empty value is a number without a point, ``decimal`` if every one is a number,
    and ``text`` otherwise or if it has no value.  The range is null for ``text``.
    Equal values are counted together first, so each distinct value is parsed once.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                                           for c in df.columns])).alias("f")).select("f.*")
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    text = F.trim("value")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n")).select(
        "column_name", "n", filled.alias("filled"), F.when(filled & is_numeric(text), text.cast("double")).alias("number"),
        F.contains("value", F.lit(".")).alias("pointed"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(~F.col("filled"), F.col("n")).otherwise(0)).alias("n_empty"),
        F.count_if("filled").alias("n_distinct"), F.count("number").alias("n_numbers"),
        F.count_if(F.col("filled") & F.col("pointed")).alias("n_pointed"),
        F.min("number").alias("low"), F.max("number").alias("high"))
    kind = F.when((F.col("n_distinct") == 0) | (F.col("n_numbers") < F.col("n_distinct")), "text").when(
        F.col("n_pointed") > 0, "decimal").otherwise("integer")
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    zero = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_empty", "n_distinct")}
    return (names.join(found.withColumn("type", kind), "column_name", "left")
            .select("column_name", F.coalesce("type", F.lit("text")).alias("type"), *zero.values(),
                    F.when(F.col("type") != "text", F.col("low")).alias("min_value"),
                    F.when(F.col("type") != "text", F.col("high")).alias("max_value")))
