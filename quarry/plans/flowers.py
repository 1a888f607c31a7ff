"""Flower measurements: statistics, recoding and a species tree classifier."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_up
from quarry.functions.recode import recode_contains
from quarry.operators import stats
from quarry.operators.features import assemble, keyed_split
from quarry.operators.metrics import confusion_matrix
from quarry.operators.partitioning import number_in_order
from quarry.operators.trees import RULES_SCHEMA, tree_rules
from quarry.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
# Species codes: the first substring that matches decides the code.
SPECIES_CODES = [("vernalis", 2.0), ("montana", 3.0)]
OTHER_SPECIES_CODE = 1.0


def load_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_samples")


def flower_species_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric species code by first matching substring."""
    return load_flowers(spark, data_dir).select(
        "sample_id", recode_contains("species", SPECIES_CODES, OTHER_SPECIES_CODE).alias("code"))


def flower_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample variance, minimum and maximum per measurement."""
    return stats.summary_stats(load_flowers(spark, data_dir), MEASURES)


def flower_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs Pearson correlation of the measurements (16 rows)."""
    return stats.correlation_matrix(load_flowers(spark, data_dir), MEASURES)


def flower_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per species."""
    return load_flowers(spark, data_dir).groupBy("species").agg(F.count(F.lit(1)).alias("n"))


def flower_mean_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sepal length per species."""
    return load_flowers(spark, data_dir).groupBy("species").agg(
        F.avg("sepal_length").alias("mean_sepal_length"))


def flower_above_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean sepal length and the samples strictly above it.

    The mean is a scalar subquery, so both numbers come from one plan.
    """
    flowers = load_flowers(spark, data_dir)
    mean = flowers.select(F.avg("sepal_length")).scalar()
    return flowers.agg(F.count_if(F.col("sepal_length") > mean).alias("n_above")).select(
        mean.alias("mean_sepal_length"), "n_above")


def flower_round_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements rounded half up to whole numbers, species upper-cased."""
    return load_flowers(spark, data_dir).select(
        "sample_id", *[round_half_up(m).cast("bigint").alias(m) for m in MEASURES],
        F.upper("species").alias("species"))


def label_index(df: DataFrame, column: str) -> DataFrame:
    """(label, n, label_index): most frequent first, ties in code-point order."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    numbered = number_in_order(counts, [F.col("n").desc(), F.col(column).asc()], "label_index")
    return numbered.withColumn("label_index", (F.col("label_index") - 1).cast("double"))


def flower_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric label index per species, most frequent first."""
    return label_index(load_flowers(spark, data_dir), "species")


def flower_tree_classifier(spark: SparkSession, data_dir: str, seed: int = 42,
                           train_fraction: float = 0.7, features: list[str] | None = None,
                           max_depth: int = 5) -> DataFrame:
    """Decision tree on the measurements; held-out confusion matrix.

    Labels are indexed by frequency over all rows (ties alphabetical); the
    split hashes the sample id.  ``features`` defaults to all four
    measurements; a smaller list, depth and training share give the other
    common variant (for example without sepal width, depth 4, 90/10).
    """
    features = list(features or MEASURES)
    flowers = load_flowers(spark, data_dir)
    indexer = StringIndexer(inputCol="species", outputCol="label",
                            stringOrderType="frequencyDesc").fit(flowers)
    data = assemble(indexer.transform(flowers), features)
    train, test = keyed_split(data, ["sample_id"], seed, train_fraction)
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=32, seed=seed).fit(train)
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return confusion_matrix(decode.transform(tree.transform(test)), "species", "predicted")


def flower_tree_rules(spark: SparkSession, data_dir: str, max_depth: int = 4, seed: int = 42) -> DataFrame:
    """The nodes of a species tree on three measurements of all samples, with their rules and sample counts."""
    features = [m for m in MEASURES if m != "sepal_width"]
    flowers = load_flowers(spark, data_dir)
    if flowers.isEmpty():
        return spark.createDataFrame([], RULES_SCHEMA).withColumnRenamed("label", "species")
    indexed = StringIndexer(inputCol="species", outputCol="label").fit(flowers).transform(flowers)
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=32, seed=seed).fit(assemble(indexed, features))
    return tree_rules(tree, features, flowers, "species").withColumnRenamed("label", "species")


_PAIRS = [(a, b) for a in MEASURES for b in MEASURES]

FLOWER_SPECIES_CODE_SQL = """
SELECT sample_id, CASE WHEN contains(species, 'vernalis') THEN 2.0
                       WHEN contains(species, 'montana') THEN 3.0 ELSE 1.0 END AS code
FROM flower_samples"""

FLOWER_SUMMARY_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS feature, avg({m}) AS mean, var_samp({m}) AS variance, min({m}) AS min, "
    f"max({m}) AS max FROM flower_samples" for m in MEASURES)

FLOWER_CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    + ("1.0::DOUBLE AS corr" if a == b else f"corr({a}, {b}) AS corr FROM flower_samples")
    for a, b in _PAIRS)

FLOWER_SPECIES_COUNTS_SQL = "SELECT species, count(*)::BIGINT AS n FROM flower_samples GROUP BY species"

FLOWER_MEAN_BY_SPECIES_SQL = """
SELECT species, avg(sepal_length) AS mean_sepal_length FROM flower_samples GROUP BY species"""

FLOWER_ABOVE_MEAN_COUNT_SQL = """
SELECT (SELECT avg(sepal_length) FROM flower_samples) AS mean_sepal_length,
       count(*)::BIGINT AS n_above
FROM flower_samples WHERE sepal_length > (SELECT avg(sepal_length) FROM flower_samples)"""

FLOWER_ROUND_UPPER_SQL = "SELECT sample_id, " + ", ".join(
    f"CAST(floor({m} + 0.5) AS BIGINT) AS {m}" for m in MEASURES) + \
    ", upper(species) AS species FROM flower_samples"

FLOWER_LABEL_INDEX_SQL = """
SELECT species, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::DOUBLE AS label_index
FROM flower_samples GROUP BY species"""
