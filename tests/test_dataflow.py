"""User-function operators against built-in equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.dataflow import flat_map_rows, map_rows, reduce_by_key
from quarry.plans.dataflow_jobs import USER_FUNCTION_TRANSFORM_SQL, user_function_transform
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_user_function_transform(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(user_function_transform(spark, data), USER_FUNCTION_TRANSFORM_SQL, data, rel=1e-9)


def test_reduce_by_key_with_hot_key_and_many_partitions(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 7}", i) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(9)
    got = {r.k: (r.v, r.m) for r in reduce_by_key(
        df.withColumn("m", F.col("v")), ["k"], ["v", "m"], lambda a, b: (a[0] + b[0], max(a[1], b[1])))
        .collect()}
    want = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(F.sum("v").alias("s"), F.max("v").alias("m")).collect()}
    assert got == want


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, s string")
    upper = map_rows(df, lambda r: {"id": r["id"], "s": r["s"].upper()}, "id long, s string")
    assert sorted(r.s for r in upper.collect()) == ["", "A B", "C"]
    words = flat_map_rows(df, lambda r: [{"id": r["id"], "w": w} for w in r["s"].split()],
                          "id long, w string")
    assert sorted((r.id, r.w) for r in words.collect()) == [(1, "a"), (1, "b"), (3, "c")]
