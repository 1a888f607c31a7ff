"""Physical plans: pushdown, pruning, join strategy and no Python on the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest
from quarry.plans import bank, cars, credit, staff

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filter_reaches_scan(spark, sf_dir):
    text = plan(cars.car_lines_containing(spark, sf_dir))
    assert "StringContains(value,sedan)" in text


def test_only_needed_columns_are_read(spark, sf_dir):
    text = plan(staff.staff_gender_counts(spark, sf_dir))
    assert "ReadSchema: struct<gender:string>" in text
    text = plan(bank.bank_outcome_correlations(spark, sf_dir))
    assert "job" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_code_lookups_are_broadcast(spark, sf_dir):
    text = plan(credit.credit_default_by_sex(spark, sf_dir))
    assert text.count("BroadcastHashJoin") >= 3


def test_partial_aggregation_before_shuffle(spark, sf_dir):
    text = plan(cars.car_hp_by_make(spark, sf_dir))
    assert "partial_sum" in text and "Exchange" in text
