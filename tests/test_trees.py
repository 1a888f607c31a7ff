"""Published tree rules against the model they come from and against the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import functions as F

from quarry.operators.features import assemble
from quarry.operators.trees import leaf_of, tree_rules, tree_splits
from quarry.plans import flowers


@pytest.mark.parametrize("depth", [0, 3, 7])
def test_rules_give_the_predictions_of_the_model(spark, sf_dir, depth):
    rows = flowers.load_flowers(spark, sf_dir)
    indexer = StringIndexer(inputCol="species", outputCol="label").fit(rows)
    data = assemble(indexer.transform(rows), flowers.MEASURES)
    model = DecisionTreeClassifier(maxDepth=depth, seed=3).fit(data)
    rules = tree_rules(model, flowers.MEASURES, rows, "species")
    assert rules.count() == model.numNodes and rules.agg(F.max("depth")).first()[0] == model.depth
    predicted = IndexToString(inputCol="prediction", outputCol="said", labels=indexer.labels).transform(model.transform(data))
    read = predicted.withColumn("node", leaf_of(tree_splits(model, flowers.MEASURES))).join(rules.select("node", "label", "n").withColumnRenamed(
        "label", "rule"), "node")
    leaves = Counter((r.node, r.n, r.rule == r.said) for r in read.select("node", "n", "rule", "said").collect())
    assert sum(leaves.values()) == rows.count() and all(n == seen for (_, n, _), seen in leaves.items())
    ties = {node for node, _, agree in leaves if not agree}
    for node in ties:    # the model may name another of equally frequent species
        counts = Counter(r.species for r in read.where(F.col("node") == node).select("species").collect()).most_common(2)
        assert counts[0][1] == counts[1][1]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_species_rules_are_a_tree_that_rows_can_follow(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    nodes = {r.node: r for r in flowers.flower_tree_rules(spark, data).collect()}
    reached, right, rows = Counter(), 0, flowers.load_flowers(spark, data).collect()
    for row in rows:
        node = 1
        reached[node] += 1
        while nodes[node].feature:
            node = 2 * node + (row[nodes[node].feature] > nodes[node].threshold)
            reached[node] += 1
        right += nodes[node].species == row.species
    assert {n: r.n for n, r in nodes.items()} == dict(reached) and right >= 0.85 * len(rows)
    assert all((2 * n in nodes) == (2 * n + 1 in nodes) == (r.feature is not None) for n, r in nodes.items())
    assert all(r.parent == (n // 2 or None) and r.depth <= 4 for n, r in nodes.items())


def test_no_flowers_give_no_rules(spark, tmp_path):
    spark.createDataFrame([], "sample_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, species string"
                          ).write.parquet(str(tmp_path / "flower_samples.parquet"))
    assert flowers.flower_tree_rules(spark, str(tmp_path)).count() == 0
