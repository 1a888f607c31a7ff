"""Property test: the typed car parser against a plain-Python reading of its rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.plans import cars

FIELDS = st.sampled_from(["two", "four", "sedan", "Sedan", "?", "12", "-3", "+4", "1.5", "", "x",
                          "99999999999", "7\n", " 5"])
LINES = st.lists(st.builds(lambda fs, tail: ",".join(fs) + tail,
                           st.lists(FIELDS, min_size=10, max_size=13),
                           st.sampled_from(["", ",", ",,", "\n"])), min_size=1, max_size=40)
INT = re.compile(r"[-+]?[0-9]+")


def as_int(field: str):
    if INT.fullmatch(field) and -2**31 <= int(field) < 2**31:
        return int(field)
    return None


def reference(value: str):
    if value in ("", cars.HEADER):
        return None
    f = value.rstrip(",").split(",")
    if len(f) != 12:
        return None
    nums = [as_int(x) for x in f[7:]]
    if not (nums[0] is not None or f[7] == "?") or any(n is None for n in nums[1:]):
        return None
    return tuple(f[:7]) + tuple(nums)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_typed_cars_follow_the_rules(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    got = {r.line_no: tuple(r)[1:] for r in cars.typed_cars(df).collect()}
    want = {i: reference(v) for i, v in enumerate(lines) if reference(v) is not None}
    assert got == want
