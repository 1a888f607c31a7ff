"""Model fitting with pyspark.ml, returning results as DataFrames.

Iterative learners cache their own input; callers that fit several models on
one training set persist it once and release it afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from quarry.operators.features import assemble


def kmeans_segments(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 1,
                    max_iter: int = 20, names: Sequence[str] | None = None) -> DataFrame:
    """Fit k-means and report (cluster, size, centre coordinates).

    Sizes come from assigning every row to its nearest final centre, so they
    sum to the input row count.  The feature vectors are persisted for the
    fit and the assignment pass and released afterwards; the result has at
    most ``k`` rows.  A feature that is null in every row, as a constant one
    is after standardizing, plays no part and its coordinate is null.
    """
    names = list(names or features)
    given = df.select(*features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = given.agg(*[F.count(f) for f in features]).first()
        constant = [n == 0 for n in present]
        data = assemble(given.fillna(0.0, [f for f, absent in zip(features, constant) if absent]), features)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="cluster").fit(data)
        sizes = {r.cluster: r.size for r in model.transform(data).groupBy("cluster")
                 .agg(F.count(F.lit(1)).alias("size")).collect()}
    finally:
        given.unpersist()
    schema = StructType([StructField("cluster", IntegerType(), False),
                         StructField("size", LongType(), False)] +
                        [StructField(n, DoubleType(), True) for n in names])
    rows = [tuple([i, sizes[i]] + [None if absent else float(x) for x, absent in zip(c, constant)])
            for i, c in enumerate(model.clusterCenters()) if i in sizes]
    return df.sparkSession.createDataFrame(rows, schema)


def least_squares(train: DataFrame, label: str, features: Sequence[str]):
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    data = assemble(train.select(label, *features), features)
    return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, solver="normal",
                            standardization=False).fit(data)
