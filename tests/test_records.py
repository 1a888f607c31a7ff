"""Loading delimited files, numbering rows in order, and the jobs built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.partitioning import number_in_order
from quarry.operators.stats import column_profile
from quarry.plans import cars, credit, scores
from quarry.plans.dataflow_jobs import USER_FUNCTION_EXPAND_SQL, user_function_expand
from quarry.plans.sms import load_messages_csv
from quarry.sources.records import load_delimited, load_untyped
from quarry.streaming import tweets
from tests.conftest import assert_matches_sql


def test_malformed_records_are_quarantined(spark, tmp_path):
    # Made-up records for the test: line breaks, quotes and wrong field counts included.
    for name, rows in (("a", ['7;" x;""y""\n\\";+5', "8;;", "9;short", "10;long;1;2", "11;word;12d"]),
                       ("b", ["9223372036854775807;last; 3 ", "9223372036854775808;over;1"])):
        (tmp_path / f"{name}.csv").write_text("\n".join(["id;note;n", *rows]) + "\n")
    good, bad = load_delimited(spark, str(tmp_path), {"id": "bigint", "note": "string", "n": "bigint"},
                               header=True, sep=";")
    assert sorted(tuple(r) for r in good.collect()) == [
        (7, ' x;"y"\n\\', 5), (8, None, None), (9223372036854775807, "last", 3)]
    assert bad.count() == 4 and bad.where("record is null").count() == 0


def test_messages_without_header_keep_the_first_record(spark, tmp_path):
    (tmp_path / "m.csv").write_text('1,ham,"a, b\r\nc"\n,spam,no id\n2,"",""\n')
    good, bad = load_messages_csv(spark, str(tmp_path))
    assert sorted(tuple(r) for r in good.collect()) == [(1, "ham", "a, b\r\nc"), (2, None, None)]
    assert bad.count() == 1


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 10007).alias("v")).repartition(6)
    got = [tuple(r) for r in number_in_order(rows, [F.col("v").desc()]).orderBy("row_no").select("row_no", "v").collect()]
    assert got == list(enumerate(sorted((i * 7919 % 10007 for i in range(5000)), reverse=True), 1))


def test_car_records_are_numbered(spark, sf_dir):
    assert_matches_sql(cars.car_record_numbers(spark, sf_dir), cars.CAR_RECORD_NUMBERS_SQL, sf_dir)


def test_question_means(spark):
    lines = spark.createDataFrame([("Emp Name,Q1",), ("a,1,x",), ("b, 4 ,5.",), (None,), ("",)], "value string")
    got = {r.field: (r.n, r.mean_value) for r in scores.question_means(lines).collect()}
    assert got == {1: (2, 2.5), **{i: (0, None) for i in range(2, 29)}}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_digit_runs(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(user_function_expand(spark, data), USER_FUNCTION_EXPAND_SQL, data)


def test_risk_groups_are_even_and_fall(spark, sf_dir):
    rows = credit.credit_risk_deciles(spark, sf_dir).orderBy("decile").collect()
    assert [r.decile for r in rows] == list(range(1, 11))
    sizes = [r.n for r in rows]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert all(a.min_score >= b.max_score for a, b in zip(rows, rows[1:]))
    assert rows == credit.credit_risk_deciles(spark, sf_dir).orderBy("decile").collect()


def test_distinct_posts_survive_a_restart(spark, tmp_path):
    landing, run = str(tmp_path / "in"), {"target": str(tmp_path / "out"), "checkpoint": str(tmp_path / "ck")}
    at = dt.datetime(2024, 5, 1, 12)
    for ids in ([1, 2, 2], [2, 3, 1]):
        spark.createDataFrame([(i, at, f"@u{i}", None) for i in ids],
                              "tweet_id bigint, ts timestamp, author string, value string"
                              ).write.mode("append").parquet(landing)
        got = tweets.tweet_distinct_posts(spark, None, source=landing, **run)
    assert sorted(r.tweet_id for r in got.collect()) == [1, 2, 3]


def test_late_rows(spark, sf_dir):
    assert_matches_sql(tweets.tweet_stream_late_rows(spark, sf_dir), tweets.TWEET_STREAM_LATE_ROWS_SQL, sf_dir)


def test_columns_of_an_export_are_profiled(spark, tmp_path):
    # Made-up records for the test, dealt over two files.
    (tmp_path / "a.csv").write_text('whole,part,mixed,none,"odd.name"\n 7 ,.5,1,,5.\n-3,2,x,,1\n')
    (tmp_path / "b.csv").write_text('whole,part,mixed,none,"odd.name"\n7,,"a\nb","",1\n7,+2.50,1,,1\n')
    got = {r[0]: tuple(r)[1:] for r in column_profile(load_untyped(spark, str(tmp_path))).collect()}
    assert got == {"whole": ("integer", 4, 0, 3, -3.0, 7.0), "part": ("decimal", 4, 1, 3, 0.5, 2.5),
                   "mixed": ("text", 4, 0, 3, None, None), "none": ("text", 4, 4, 0, None, None),
                   "odd.name": ("text", 4, 0, 2, None, None)}
    empty = column_profile(spark.createDataFrame([], "a string"))
    assert [tuple(r) for r in empty.collect()] == [("a", "text", 0, 0, 0, None, None)]
