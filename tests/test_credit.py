"""Credit profile, reports and models."""

from __future__ import annotations

import pytest

from quarry.plans import credit
from tests.conftest import assert_matches_sql, duck

SQL_CHECKED = [
    (credit.credit_profile_build, credit.CREDIT_PROFILE_SQL, False),
    (credit.credit_default_by_sex, credit.CREDIT_DEFAULT_BY_SEX_SQL, False),
    (credit.credit_default_by_marriage_education, credit.CREDIT_DEFAULT_BY_MARRIAGE_EDUCATION_SQL, True),
    (credit.credit_default_by_pay_delay, credit.CREDIT_DEFAULT_BY_PAY_DELAY_SQL, True),
    (credit.credit_default_by_age_band, credit.CREDIT_DEFAULT_BY_AGE_BAND_SQL, True),
    (credit.credit_default_correlations, credit.CREDIT_DEFAULT_CORRELATIONS_SQL, False),
    (credit.credit_feature_stats, credit.CREDIT_FEATURE_STATS_SQL, False),
    (credit.credit_limit_by_default, credit.CREDIT_LIMIT_BY_DEFAULT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CHECKED, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, ordered, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, data), sql, data, ordered=ordered, rel=1e-7)


def test_profile_rules_on_small_rows(spark):
    cols = ["custid", "limit_bal", "sex", "education", "marriage", "age", *credit.PAY, *credit.BILL,
            *credit.PAID, "defaulted"]
    # Made-up account rows for the test, including deliberately broken ones.
    base = ["1000", "M", "2", "1", "25", "-2", "1", "2", "0", "0", "1",
            "100", "200", "300", "400", "500", "600", "10", "20", "30", "40", "50", "60", "1"]
    rows = [["7", *base],
            ["aaaaa1", *base],                              # junk export row
            [None, *base],                                  # null id
            ["8", "12,5", *base[1:]],                       # unparseable limit
            ["9", base[0], "3", *base[2:]],                 # unlisted sex code
            ["10", base[0], " F", *base[2:]]]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = {r.cust_id: r for r in credit.credit_profile(raw).collect()}
    assert set(out) == {7, 10}
    r = out[7]
    assert (r.sex, r.sex_name, r.age, r.edu_name, r.marriage_name) == (1, "Male", 30, "University", "Single")
    assert r.avg_pay_dur == 1.0            # mean of |pays| = 6/6 = 1
    assert r.avg_bill_amt == 350.0 and r.avg_pay_amt == 35.0
    assert r.per_paid == 0.0               # 35 / 351 * 100 = 9.97 -> nearest 25 is 0
    assert out[10].sex == 2


def test_classifier_comparison_laws(spark, sf_dir):
    res = {r.model: r for r in credit.credit_classifier_comparison(spark, sf_dir).collect()}
    assert set(res) == {"decision_tree", "random_forest", "naive_bayes"}
    assert len({r.n_test for r in res.values()}) == 1
    major = duck(f"""WITH p AS ({credit.CREDIT_PROFILE_SQL})
        SELECT max(c) * 1.0 / sum(c) AS m FROM (SELECT defaulted, count(*) c FROM p GROUP BY 1)""",
                 sf_dir)["m"][0]
    for name in ("decision_tree", "random_forest"):
        assert res[name].accuracy >= major - 0.01
    again = {r.model: r.accuracy for r in credit.credit_classifier_comparison(spark, sf_dir).collect()}
    assert again == {k: v.accuracy for k, v in res.items()}


def test_customer_segments_laws(spark, sf_dir):
    seg = credit.credit_customer_segments(spark, sf_dir).toPandas()
    n = duck(f"SELECT count(*) AS n FROM ({credit.CREDIT_PROFILE_SQL})", sf_dir)["n"][0]
    assert seg["size"].sum() == n and len(seg) <= 4
