"""Model jobs: checked by brute force (NumPy) and by the laws they must obey."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators.features import keyed_split, keyed_split_flag
from quarry.plans import bank, flowers, mpg, staff
from tests.conftest import assert_matches_sql, duck


def test_pca_matches_numpy(spark, sf_dir):
    got = bank.bank_pca_components(spark, sf_dir).toPandas()
    feats = duck(bank.BANK_CAMPAIGN_FEATURES_SQL, sf_dir)[bank.FEATURES].to_numpy(dtype=float)
    values, vectors = np.linalg.eigh(np.cov(feats, rowvar=False))
    for comp in (1, 2, 3):
        idx = np.argsort(values)[::-1][comp - 1]
        vec = vectors[:, idx]
        vec = vec if vec[np.argmax(np.abs(vec))] > 0 else -vec
        rows = got[got.component == comp].set_index("feature").loc[bank.FEATURES]
        assert np.allclose(rows["loading"].to_numpy(), vec, atol=1e-6)
        assert np.allclose(rows["variance"].to_numpy(), values[idx], rtol=1e-6)


def test_pca_forest_laws(spark, sf_dir):
    cm = bank.bank_pca_forest(spark, sf_dir).toPandas()
    feats = bank.load_features(spark, sf_dir)
    _, test = keyed_split(feats, ["record_id"], 42, 0.7)
    n_test = test.count()
    assert cm["n"].sum() == n_test
    majority = test.groupBy("outcome").count().agg(F.max("count")).first()[0] / n_test
    accuracy = cm[cm.outcome == cm.prediction]["n"].sum() / n_test
    assert accuracy >= majority - 0.01
    again = bank.bank_pca_forest(spark, sf_dir).toPandas()
    key = ["outcome", "prediction"]
    assert again.sort_values(key).reset_index(drop=True).equals(cm.sort_values(key).reset_index(drop=True))


def test_keyed_split_is_stable_and_near_fraction(spark, sf_dir):
    msgs = spark.read.parquet(f"{sf_dir}/sms_messages.parquet").select("msg_id").distinct()
    flagged = msgs.withColumn("t", keyed_split_flag(["msg_id"], 7, 0.7))
    one = {r.msg_id: r.t for r in flagged.collect()}
    two = {r.msg_id: r.t for r in msgs.repartition(3).withColumn(
        "t", keyed_split_flag(["msg_id"], 7, 0.7)).collect()}
    assert one == two
    n = len(one)
    share = sum(one.values()) / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)


def test_flower_tree_laws(spark, sf_dir):
    cm = flowers.flower_tree_classifier(spark, sf_dir).toPandas()
    _, test = keyed_split(flowers.load_flowers(spark, sf_dir), ["sample_id"], 42, 0.7)
    assert cm["n"].sum() == test.count()
    assert cm[cm.species == cm.predicted]["n"].sum() / cm["n"].sum() >= 0.85


def test_regression_solves_normal_equations(spark, sf_dir):
    row = mpg.mpg_regression(spark, sf_dir).first()
    train, test = keyed_split(mpg.load_clean(spark, sf_dir), mpg.COLUMNS, 42, 0.9)
    tr = train.toPandas()
    x = np.column_stack([np.ones(len(tr))] + [tr[c].to_numpy(float) for c in mpg.REGRESSORS])
    beta = np.linalg.solve(x.T @ x, x.T @ tr["mpg"].to_numpy(float))
    got = np.array([row.intercept, row.coef_displacement, row.coef_weight, row.coef_acceleration])
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-9)
    assert row.n_train == len(tr) and row.n_test == test.count()
    assert row.n_train + row.n_test == mpg.load_clean(spark, sf_dir).count()
    assert row.r2 >= 0.5


def test_regression_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 3.0])
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "displacement double, weight double, acceleration double, mpg double")
    from quarry.operators.models import least_squares
    model = least_squares(df, "mpg", mpg.REGRESSORS)
    assert np.allclose(model.coefficients.toArray(), [1.5, -0.5, 3.0], atol=1e-8)
    assert abs(model.intercept - 2.0) < 1e-8


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dept_report_from_json_lines(spark, sf_dir, odd_dir, tmp_path, which):
    data = sf_dir if which == "sf" else odd_dir
    path = str(tmp_path / "staff_json")
    spark.read.parquet(f"{data}/staff_records.parquet").write.json(path)
    report = staff.dept_report(staff.read_staff_json(spark, path),
                               spark.read.parquet(f"{data}/departments.parquet"))
    assert_matches_sql(report, staff.STAFF_DEPT_REPORT_SQL, data, rel=1e-9)


def test_kmeans_recovers_blobs(spark):
    from quarry.operators.models import kmeans_segments
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.3, size=(50, 2)) for c in centres])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    seg = kmeans_segments(df, ["x", "y"], k=4, seed=1).toPandas()
    assert sorted(seg["size"]) == [50, 50, 50, 50]
    found = sorted((round(r.x), round(r.y)) for r in seg.itertuples())
    assert found == [(0, 0), (0, 10), (10, 0), (10, 10)]


def test_correlations_null_on_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 3.0), (3.0, 5.0, 2.0)], "y double, c double, x double")
    got = {r.feature: r.corr for r in stats.target_correlations(df, "y", ["c", "x"]).collect()}
    assert got["c"] is None and abs(got["x"] - 0.5) < 1e-12


def test_flower_tree_variant_without_sepal_width(spark, sf_dir):
    cm = flowers.flower_tree_classifier(spark, sf_dir, train_fraction=0.9, max_depth=4,
                                        features=["sepal_length", "petal_length", "petal_width"]).toPandas()
    _, test = keyed_split(flowers.load_flowers(spark, sf_dir), ["sample_id"], 42, 0.9)
    assert cm["n"].sum() == test.count()


def _check_kmeans_laws(seg, points, names):
    centres = seg[names].to_numpy(float)
    dist = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = dist.argmin(axis=1)
    sizes = np.bincount(nearest, minlength=len(centres))
    assert list(sizes) == list(seg["size"])
    for i in range(len(centres)):
        assert np.allclose(points[nearest == i].mean(axis=0), centres[i], atol=1e-3)


def test_car_segments_by_brute_force(spark, sf_dir):
    from quarry.plans import cars
    seg = cars.car_segments(spark, sf_dir).toPandas().sort_values("cluster").reset_index(drop=True)
    z = duck(cars.CAR_STANDARDIZED_FEATURES_SQL, sf_dir)[cars.CAR_Z].to_numpy(float)
    _check_kmeans_laws(seg, z, cars.CAR_Z)


def test_credit_segments_by_brute_force(spark, sf_dir):
    from quarry.plans import credit
    seg = credit.credit_customer_segments(spark, sf_dir).toPandas().sort_values("cluster").reset_index(drop=True)
    prof = duck(credit.CREDIT_PROFILE_SQL, sf_dir)[credit.SCALED].to_numpy(float)
    z = (prof - prof.mean(axis=0)) / prof.std(axis=0, ddof=1)
    names = [c + "_z" for c in credit.SCALED]
    centres = seg[names].to_numpy(float)
    nearest = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert list(np.bincount(nearest, minlength=len(centres))) == list(seg["size"])


def test_self_correlation_is_exactly_one(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (1.0,)], "y double")
    assert stats.target_correlations(df, "y", ["y"]).first().corr == 1.0
    const = spark.createDataFrame([(1.0,), (1.0,)], "y double")
    assert stats.target_correlations(const, "y", ["y"]).first().corr is None
