"""Jobs whose result SQL can state exactly, checked against DuckDB."""

from __future__ import annotations

import pytest

from quarry.plans import bank, flowers, mpg, scores, staff
from tests.conftest import assert_matches_sql

SQL_CHECKED = [
    (bank.bank_campaign_features, bank.BANK_CAMPAIGN_FEATURES_SQL, False),
    (bank.bank_outcome_correlations, bank.BANK_OUTCOME_CORRELATIONS_SQL, False),
    (flowers.flower_species_code, flowers.FLOWER_SPECIES_CODE_SQL, False),
    (flowers.flower_summary_stats, flowers.FLOWER_SUMMARY_STATS_SQL, False),
    (flowers.flower_correlation_matrix, flowers.FLOWER_CORRELATION_MATRIX_SQL, False),
    (flowers.flower_species_counts, flowers.FLOWER_SPECIES_COUNTS_SQL, False),
    (flowers.flower_mean_by_species, flowers.FLOWER_MEAN_BY_SPECIES_SQL, False),
    (flowers.flower_above_mean_count, flowers.FLOWER_ABOVE_MEAN_COUNT_SQL, False),
    (flowers.flower_round_upper, flowers.FLOWER_ROUND_UPPER_SQL, False),
    (flowers.flower_label_index, flowers.FLOWER_LABEL_INDEX_SQL, False),
    (mpg.mpg_clean_load, mpg.MPG_CLEAN_LOAD_SQL, False),
    (mpg.mpg_correlations, mpg.MPG_CORRELATIONS_SQL, False),
    (staff.staff_dept_summary, staff.STAFF_DEPT_SUMMARY_SQL, False),
    (staff.staff_gender_counts, staff.STAFF_GENDER_COUNTS_SQL, False),
    (staff.staff_age_equals, staff.STAFF_AGE_EQUALS_SQL, False),
    (scores.score_extract, scores.SCORE_EXTRACT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CHECKED, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, ordered, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, data), sql, data, ordered=ordered, rel=1e-7)


ADDED = [
    (mpg.mpg_by_cylinders, mpg.MPG_BY_CYLINDERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ADDED, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_added_jobs_match_sql(spark, sf_dir, odd_dir, job, sql, ordered, which):
    data = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, data), sql, data, ordered=ordered, rel=1e-7)
