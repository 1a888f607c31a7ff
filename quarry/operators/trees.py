"""The rules of a fitted decision tree as a table that can be read and applied without the model."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir

RULES_SCHEMA = "node int, parent int, depth int, feature string, threshold double, n bigint, label string"


class Split(NamedTuple):
    """A test of a node: rows whose feature is at most the threshold go to child 2 * node, others to the next."""

    feature: str
    threshold: float


def tree_splits(model: DecisionTreeClassificationModel, features: Sequence[str]) -> dict[int, Split | None]:
    """Every node of a tree on numeric features, with its split, or None for a leaf.

    The root is node 1 and the children of a node are 2 * node and 2 * node + 1.
    The nodes are read from the model's stored form, which is as small as the model.
    """
    spark = SparkSession.active()
    path = fresh_dir(spark, "tree_model")
    model.save(path)
    stored = {r.id: r for r in spark.read.parquet(f"{path}/data").collect()}
    splits: dict[int, Split | None] = {}
    waiting = [(1, 0)]
    while waiting:
        node, at = waiting.pop()
        row = stored[at]
        if row.leftChild < 0:
            splits[node] = None
            continue
        splits[node] = Split(features[row.split.featureIndex], row.split.leftCategoriesOrThreshold[0])
        waiting += [(2 * node, row.leftChild), (2 * node + 1, row.rightChild)]
    return splits


def leaf_of(splits: Mapping[int, Split | None], node: int = 1) -> Column:
    """The leaf that a row reaches from ``node``, by the rules alone."""
    split = splits[node]
    if split is None:
        return F.lit(node)
    return F.when(F.col(split.feature) <= split.threshold, leaf_of(splits, 2 * node)).otherwise(
        leaf_of(splits, 2 * node + 1))


def tree_rules(model: DecisionTreeClassificationModel, features: Sequence[str], rows: DataFrame, label: str) -> DataFrame:
    """One row per node: its place, its split, the ``rows`` that reach it and their most frequent label.

    At a tie the label that comes first is named.  The rules are applied to the rows
    in one aggregate by leaf and label, and only these counts reach the driver.
    """
    splits = tree_splits(model, features)
    reached: dict[int, Counter] = defaultdict(Counter)
    for leaf, value, n in rows.groupBy(leaf_of(splits).alias("leaf"), label).count().collect():
        while leaf:
            reached[leaf][value] += n
            leaf //= 2
    table = [(node, node // 2 or None, node.bit_length() - 1, split and split.feature, split and split.threshold,
              reached[node].total(), min(reached[node], key=lambda v: (-reached[node][v], v), default=None))
             for node, split in sorted(splits.items())]
    return SparkSession.active().createDataFrame(table, RULES_SCHEMA)
