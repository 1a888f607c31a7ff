"""Loaders accept empty tables and keep bad rows out without failing; ids stay exact."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_number
from quarry.operators.dataflow import flat_map_rows, map_rows, reduce_by_key
from quarry.operators.models import kmeans_segments
from quarry.plans import bank, cars, credit, mpg, scores
from quarry.sources.tables import read_table


@pytest.mark.parametrize("job,table", [
    (cars.car_lines_load, "car_lines"), (credit.credit_profile_build, "card_accounts"),
    (bank.bank_campaign_features, "bank_campaign"), (mpg.mpg_clean_load, "mpg_records"),
    (scores.score_extract, "score_lines")], ids=lambda x: x if isinstance(x, str) else "")
def test_empty_table_gives_no_rows(spark, sf_dir, tmp_path, job, table):
    read_table(spark, sf_dir, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    empty, full = job(spark, str(tmp_path)), job(spark, sf_dir)
    assert empty.count() == 0 and empty.dtypes == full.dtypes


def test_only_decimal_numbers_parse(spark):
    texts = ["12", " -3.5 ", ".5", "7.", "12d", "0x1p3", "NaN", "inf", "1e3", "", None, "12,5"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in got] == [12.0, -3.5, 0.5, 7.0] + [None] * 8


def test_credit_ids_are_exact_and_huge_codes_are_quarantined(spark, sf_dir, tmp_path):
    # Made-up changes to one valid account: an id above 2^53, and an unusable row with a huge code.
    good = credit.credit_profile_build(spark, sf_dir).select("cust_id").first()[0]
    row = read_table(spark, sf_dir, "card_accounts").where(F.trim("custid") == str(good)).limit(1)
    big = row.withColumn("custid", F.lit("9007199254740993"))
    bad = row.withColumn("limit_bal", F.lit("n/a")).withColumn("sex", F.lit("99999999999"))
    fraction = row.withColumn("custid", F.lit("12.7"))
    big.union(bad).union(fraction).write.parquet(str(tmp_path / "card_accounts.parquet"))
    assert [r.cust_id for r in credit.credit_profile_build(spark, str(tmp_path)).collect()] == [9007199254740993]


def test_user_functions_keep_integers_and_combine_null_keys(spark):
    big = 9007199254740993
    rows = spark.createDataFrame([(None, 1), (None, 2), (big, 3), (None, 4), (big, None)], "k bigint, v bigint")

    def add(a, b):
        return ((a[0] or 0) + (b[0] or 0),)

    for max_keys in (1, 100):
        got = reduce_by_key(rows, ["k"], ["v"], add, max_keys=max_keys).collect()
        assert {tuple(r) for r in got} == {(None, 7), (big, 3)} and len(got) == 2
    assert {r.k for r in map_rows(rows, lambda r: {"k": r["k"]}, "k bigint").collect()} == {None, big}
    twice = flat_map_rows(rows, lambda r: [{"k": r["k"]}] * 2, "k bigint")
    assert twice.where(F.col("k") == big).count() == 4


def test_kmeans_ignores_a_feature_without_values(spark):
    rows = spark.createDataFrame([(float(i % 2) * 10, None) for i in range(20)], "a double, b double")
    got = kmeans_segments(rows, ["a", "b"], k=2).collect()
    assert sorted((r.size, r.a, r.b) for r in got) == [(10, 0.0, None), (10, 10.0, None)]
