"""Small operators and sources on rows the tests build, including odd ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import numeric, recode, text
from quarry.operators import partitioning, relational
from quarry.sources import files, literals


def test_literal_tables(spark):
    vals = literals.table_from_values(spark, [11, 2, 7, 2, 30, 7], "int", partitions=3)
    assert vals.rdd.getNumPartitions() == 3
    agg = vals.agg(F.count("*").alias("n"), F.countDistinct("value").alias("d"), F.sum("value").alias("s")).first()
    assert (agg.n, agg.d, agg.s) == (6, 4, 59)
    recs = literals.table_from_records(spark, [{"id": "100", "name": "Sales"}, {"name": "Ops", "id": "200"}],
                                       "id string, name string")
    assert [tuple(r) for r in recs.orderBy("id").collect()] == [("100", "Sales"), ("200", "Ops")]
    rows = literals.table_from_rows(spark, [(31, "north"), (47, "coast")], "id int, name string")
    assert rows.schema.simpleString() == "struct<id:int,name:string>"


def test_union_keeps_and_intersect_drops_duplicates(spark):
    a = literals.table_from_values(spark, ["spark", "hadoop", "scala", "java"])
    b = literals.table_from_values(spark, ["spark", "scala", "python", "spark"])
    assert relational.union_all(a, b).count() == 8
    assert sorted(r.value for r in relational.intersect_distinct(a, b).collect()) == ["scala", "spark"]


def test_numeric_rules(spark):
    df = spark.createDataFrame([("12",), ("-3.5",), (".5",), ("5.",), ("1e3",), ("",), (None,), (" 7",)], "v string")
    got = [r.x for r in df.select(numeric.numeric_or_zero("v").alias("x")).collect()]
    assert got == [12.0, -3.5, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0]
    parsed = [r.x for r in df.select(numeric.parse_number("v").alias("x")).collect()]
    assert parsed[7] == 7.0 and parsed[5] is None and parsed[6] is None
    halves = spark.createDataFrame([(-2.5,), (2.5,), (25.0,), (24.9,)], "x double")
    r = halves.select(numeric.round_half_up("x").alias("up"), numeric.round_away("x").alias("away"),
                      numeric.bucket_nearest("x", 10).alias("b")).collect()
    assert [(x.up, x.away, x.b) for x in r] == [(-2, -3.0, 0.0), (3, 3.0, 0.0), (25, 25.0, 30.0), (25, 25.0, 20.0)]


def test_recode_and_indicators(spark):
    df = spark.createDataFrame([("two",), ("four",), (None,), (" Single ",)], "v string")
    r = df.select(recode.recode("v", [("two", 1)], 2).alias("c"),
                  recode.indicator("v", "single").alias("i")).collect()
    assert [(x.c, x.i) for x in r] == [(1, 0.0), (2, 0.0), (2, 0.0), (2, 1.0)]


def test_split_keep_inner(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (None,), (",x",)], "v string")
    got = [r.p for r in df.select(text.split_keep_inner("v", ",").alias("p")).collect()]
    assert got == [["a", "", "b"], [], [], None, ["", "x"]]


def test_consecutive_ids_are_dense_and_unique(spark):
    df = spark.range(0, 1000).repartition(7)
    ids = [r.row_id for r in partitioning.consecutive_ids(df).collect()]
    assert sorted(ids) == list(range(1000))


def test_rebalance_and_partition_sizes(spark):
    df = spark.range(0, 100).withColumn("k", F.col("id") % 3)
    sizes = partitioning.partition_sizes(partitioning.rebalance(df, 5)).collect()
    assert sum(r.n for r in sizes) == 100 and len(sizes) <= 5
    by_key = partitioning.partition_sizes(partitioning.rebalance(df, 4, ["k"])).collect()
    assert sum(r.n for r in by_key) == 100


def test_observe_counts_passes_rows_through(spark):
    # A session of its own: once a session has run an Observation, model
    # summaries that reference it can no longer be serialized into tasks.
    own = spark.newSession()
    df = literals.table_from_values(own, ["a sedan", "hatchback", "sedan hatchback", None])
    out, obs = partitioning.observe_counts(df, {"sedan": F.col("value").contains("sedan"),
                                                "hatch": F.col("value").contains("hatchback")})
    assert out.count() == 4
    assert obs.get == {"sedan": 2, "hatch": 2}


def test_keep_valid_generates_each_parsed_row_once(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,)], "v string")
    parsed = numeric.parse_number("v")
    out = relational.keep_valid(df, parsed.isNotNull(), [parsed.alias("n")])
    assert [r.n for r in out.collect()] == [1.0]


def test_preview_and_rename(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [r.k for r in relational.preview(df, 2, [F.col("k")]).collect()] == [1, 2]
    assert relational.drop_and_rename(df, ["v"], ["key"]).columns == ["key"]


def test_text_csv_json_round_trips(spark, tmp_path, sf_dir):
    parts = spark.read.parquet(os.path.join(sf_dir, "part.parquet")).select(
        "p_partkey", "p_brand", "p_type", "p_size")
    csv_path, semi_path, json_path, text_path = (str(tmp_path / n) for n in ("csv", "semi", "json", "text"))
    parts.write.option("header", True).csv(csv_path)
    back = files.scan_csv(spark, csv_path)
    assert all(t == "string" for _, t in back.dtypes) and back.count() == parts.count()
    inferred = files.scan_csv(spark, csv_path, infer=True)
    assert dict(inferred.dtypes)["p_size"] == "int"
    parts.write.option("sep", ";").option("header", True).csv(semi_path)
    assert files.scan_csv(spark, semi_path, sep=";").columns == parts.columns
    headerless = files.scan_csv(spark, csv_path, header=False)
    assert headerless.columns[:2] == ["_c0", "_c1"] and headerless.count() == parts.count() + len(
        os.listdir(csv_path)) - sum(1 for f in os.listdir(csv_path) if not f.endswith(".csv"))
    files.write_json_lines(parts, json_path)
    js = files.scan_json_lines(spark, json_path, "p_partkey bigint, p_brand string, p_type string, p_size int")
    assert js.exceptAll(parts).count() == 0 and parts.exceptAll(js).count() == 0
    files.write_text(parts.select(F.col("p_brand").alias("value")), text_path)
    assert files.scan_text(spark, text_path).count() == parts.count()
    with pytest.raises(Exception):
        files.write_text(parts.select(F.col("p_brand").alias("value")), text_path)


def test_mean_excluding_header_uses_typed_values(spark):
    df = spark.createDataFrame([("Species,x",), ("a,1.5",), ("b,2.5",)], "value string")
    x = numeric.numeric_or_zero(F.get(F.split("value", ","), 1))
    got = relational.mean_excluding_header(df, x, F.col("value").contains("Species")).first()
    assert got.mean == 2.0


def test_line_filters(spark):
    df = literals.table_from_values(spark, ["aaaaa1", "12", None, "Emp Name,x", "HDR", "HDR"])
    assert [r.value for r in relational.filter_not_prefix(df, "value", "aaaaa").collect()] == [
        "12", "Emp Name,x", "HDR", "HDR"]
    assert relational.drop_equal(df, "value", "HDR").count() == 3
    assert relational.drop_containing(df, "value", "Emp Name").count() == 4


def test_cast_columns_strict_and_lenient(spark):
    # Made-up rating rows for the test, one with a malformed number.
    df = spark.createDataFrame([("1", "7", " 5.0"), ("2", "x", "3")], "_c0 string, _c1 string, _c2 string")
    cols = [("user", "int"), ("item", "int"), ("rating", "double")]
    lenient = relational.cast_columns(df, cols, lenient=True).collect()
    assert [tuple(r) for r in lenient] == [(1, 7, 5.0), (2, None, 3.0)]
    with pytest.raises(Exception):
        relational.cast_columns(df, cols).collect()


def test_with_constants_needs_exactly_one_row(spark):
    df = spark.range(3)
    stats_row = df.agg(F.avg("id").alias("mean"))
    assert [r.mean for r in relational.with_constants(df, stats_row).collect()] == [1.0, 1.0, 1.0]
    with pytest.raises(ValueError):
        relational.with_constants(df, df)


def test_end_anchors_ignore_a_final_line_break(spark):
    df = spark.createDataFrame([("33\n",), ("33",), (",\n",)], "v string")
    r = df.select(numeric.is_numeric("v").alias("n"), text.split_keep_inner("v", ",").alias("p")).collect()
    assert [x.n for x in r] == [False, True, False]
    assert r[2].p == ["", "\n"]
