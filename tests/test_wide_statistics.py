"""Statistics of all pairs of columns against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import stats
from quarry.plans import scores
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("offset", [0.0, 1e6])
def test_two_hundred_columns_agree_with_numpy(spark, offset):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 8)) @ rng.normal(size=(8, 200)) + rng.normal(size=(400, 200))
    names = [f"x.{i}" if i == 3 else f"x{i}" for i in range(200)]
    frame = spark.createDataFrame((x + offset).tolist(), [n.replace(".", "_") for n in names]).repartition(5)
    cov = stats.covariance_matrix(frame, frame.columns)
    assert np.allclose(cov, np.cov(x, rowvar=False), atol=1e-6)
    got = np.eye(200)
    for r in stats.pair_correlations(frame, frame.columns).collect():
        got[r.a, r.b] = got[r.b, r.a] = r["corr"]
        assert r.n == 400
    assert np.abs(got - np.corrcoef(x, rowvar=False)).max() < 1e-6


def test_missing_and_equal_values(spark):
    rows = [(1.0, 2.0, None, 5.1, 7.3), (2.0, None, 3.0, 5.1, 0.1), (4.0, 1.0, 5.0, 5.1, 0.1), (None, 0.0, 8.0, 5.1, 0.1),
            (3.0, float("nan"), 1.0, 5.1, 0.1)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, same double, nearly double")
    x = np.array(rows, dtype=float)
    got = {(r.a, r.b): (r.n, r["corr"]) for r in stats.pair_correlations(frame, frame.columns).collect()}
    assert len(got) == 10
    for (a, b), (n, corr) in got.items():
        both = x[~np.isnan(x[:, a]) & ~np.isnan(x[:, b])][:, [a, b]]
        assert n == len(both)
        if n and (np.ptp(both, axis=0) > 0).all():
            assert corr == pytest.approx(np.corrcoef(both, rowvar=False)[0, 1], abs=1e-9)
        else:
            assert corr is None
    assert got[2, 4][1] is None    # where both have a value, the last column doesn't vary
    empty = stats.pair_correlations(frame.limit(0), frame.columns).collect()
    assert len(empty) == 10 and all((r.n, r["corr"]) == (0, None) for r in empty)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_field_correlations_match_sql(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(scores.score_field_correlations(spark, data), scores.SCORE_FIELD_CORRELATIONS_SQL, data, rel=2e-9)
