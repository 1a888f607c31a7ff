"""Edge cases of the parsing and reporting rules, and partition independence."""

from __future__ import annotations


from quarry.operators import stats
from quarry.plans import cars, credit, sms, staff, texts


def test_numbers_held_as_text_are_compared_as_numbers(spark, tmp_path):
    # Made-up staff records for the test.
    rows = [("a", "male", "100", "9", "100"), ("b", "male", "100", "10", "200.50"),
            ("c", None, "100", " 40 ", None), ("d", "Male", "200", "x", "300")]
    staff_df = spark.createDataFrame(rows, staff.STAFF_SCHEMA)
    path = str(tmp_path / "staff")
    staff_df.write.json(path)
    depts = spark.createDataFrame([("100", "Sales")], "id string, name string")
    report = staff.dept_report(staff.read_staff_json(spark, path), depts, min_age=0).first()
    assert report.max_age == 40                      # numeric, not the text maximum '9'
    assert abs(report.avg_salary - 150.25) < 1e-12   # null salary ignored


def test_negated_standardisation_flips_sign_only(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (6.0,)], "x double")
    usual = [r.x_z for r in stats.standardize(df, ["x"]).collect()]
    flipped = [r.x_z for r in stats.standardize(df, ["x"], negate=True).collect()]
    assert all(abs(a + b) < 1e-12 for a, b in zip(usual, flipped))
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r.x_z for r in stats.standardize(const, ["x"]).collect()] == [None, None]


def test_whole_message_is_kept(spark):
    # Made-up text messages for the test.
    raw = spark.createDataFrame([(1, " Spam", "win, now,\nreally"), (2, "ham", None), (3, None, "x")],
                                "msg_id bigint, label string, message string")
    rows = sms.labeled_messages(raw).collect()
    assert [(r.msg_id, r.label, r.message) for r in rows] == [(1, 1.0, "win, now,\nreally")]


def test_single_row_statistics(spark):
    df = spark.createDataFrame([(5.0, 1.0)], "x double, y double")
    got = stats.mean_stddev(df, ["x"]).first()
    assert got.mean == 5.0 and got.stddev is None
    assert stats.target_correlations(df, "y", ["x"]).first().corr is None


def test_integer_means_truncate_toward_zero(spark, tmp_path):
    # Made-up car lines for the test, including malformed ones.
    lines = [(1, cars.HEADER), (2, "a,gas,std,two,sedan,fwd,four,-7,1,-7,1,1"),
             (3, "a,gas,std,two,sedan,fwd,four,?,1,x,1,1"), (4, "")]
    data = tmp_path / "d"
    data.mkdir()
    spark.createDataFrame(lines, "line_no bigint, value string").write.parquet(str(data / "car_lines.parquet"))
    row = cars.car_city_mpg_mean_truncated(spark, str(data)).first()
    assert (row.n_lines, row.sum_mpg, row.mean_trunc) == (3, -7, -2)
    by_make = cars.car_hp_by_make(spark, str(data)).first()
    assert (by_make.make, by_make.hp_sum, by_make.n, by_make.hp_mean_trunc) == ("a", -7, 2, -3)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    lines = cars.load_lines(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/card_accounts.parquet")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    msgs = sms.documents(spark.read.parquet(f"{sf_dir}/sms_messages.parquet"))
    cases = [(lambda d: cars.typed_cars(d), lines), (lambda d: credit.credit_profile(d), raw),
             (lambda d: texts.annotate(d), docs), (lambda d: sms.tf_idf(d), msgs)]
    for fn, df in cases:
        one = fn(df.repartition(1))
        many = fn(df.repartition(7))
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
