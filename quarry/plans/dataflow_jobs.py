"""Worked uses of the user-function operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.dataflow import flat_map_rows, map_rows, reduce_by_key
from quarry.plans.sms import documents, load_messages
from quarry.sources.tables import read_table


def user_function_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: number of ratings and rating total, computed by Python functions.

    A row function turns each rating into ``(user_id, 1, rating)`` and an
    associative combiner adds the pairs per user.  The result equals a
    grouped count and sum, which makes the operators easy to check.  The two
    functions are defined here, so they travel to the Python workers by value
    and the workers need nothing installed beyond pandas.
    """
    def as_count_and_total(row: dict) -> dict:
        return {"user_id": row["user_id"], "n_ratings": 1, "rating_sum": float(row["rating"])}

    def add(a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0], a[1] + b[1])

    ratings = read_table(spark, data_dir, "user_ratings").select("user_id", "rating")
    pairs = map_rows(ratings, as_count_and_total,
                     "user_id bigint, n_ratings bigint, rating_sum double")
    return reduce_by_key(pairs, ["user_id"], ["n_ratings", "rating_sum"], add)


def user_function_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of digits in every message, found by a Python function that yields one row per run."""
    def digit_runs(row: dict) -> Iterator[dict]:
        for pos, run in enumerate(re.findall("[0-9]+", row["message"])):
            yield {"msg_id": row["msg_id"], "pos": pos, "digits": run}

    return flat_map_rows(documents(load_messages(spark, data_dir)), digit_runs,
                         "msg_id bigint, pos int, digits string")


USER_FUNCTION_TRANSFORM_SQL = """
SELECT user_id, count(*)::BIGINT AS n_ratings, sum(rating) AS rating_sum
FROM user_ratings GROUP BY user_id"""

USER_FUNCTION_EXPAND_SQL = """
WITH m AS (SELECT DISTINCT msg_id, message FROM sms_messages WHERE message IS NOT NULL),
     r AS (SELECT msg_id, regexp_extract_all(message, '[0-9]+') AS runs FROM m)
SELECT msg_id, (i - 1)::INTEGER AS pos, runs[i] AS digits
FROM (SELECT msg_id, runs, unnest(range(1, len(runs) + 1)) AS i FROM r)"""
