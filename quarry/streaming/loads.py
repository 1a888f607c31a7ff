"""Loads of files that keep arriving, into typed tables and quarantines.

Each call loads what has arrived since the last one with the same ``target`` and
``checkpoint``, in micro-batches of at most ``max_files_per_trigger`` files.  A stop
at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import cars, credit
from quarry.streaming.sinks import load_batches, read_counts, read_loaded
from quarry.streaming.source import stream_table, stream_text_lines

CARS, MALFORMED = "cars", "malformed"


def _sorted_cars(lines: DataFrame) -> DataFrame:
    parsed = cars.parse_lines(lines.select(F.lit(None).cast("bigint").alias("line_no"), "value"))
    typed = [F.when(F.col("ok"), F.col(c)).alias(c) for c in cars.TEXT_FIELDS + cars.INT_FIELDS]
    return parsed.select(F.when(~F.col("ok"), F.col("value")).alias("line"), *typed,
                         F.when(F.col("ok"), CARS).otherwise(MALFORMED).alias("fate"))


def load_arriving_cars(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Load car lines from the text files in ``landing``; return the typed cars and the malformed lines.

    Header lines and empty lines are dropped.  Typed rows have no ``line``, malformed
    ones nothing else.
    """
    stream = stream_text_lines(spark, landing, max_files_per_trigger)
    load_batches(stream, target, checkpoint, sort_out=_sorted_cars, fates=[CARS, MALFORMED],
                 stored=[CARS, MALFORMED]).awaitTermination()
    lines = spark.createDataFrame([], "value string")
    stored = read_loaded(spark, target, _sorted_cars(lines).schema)
    return stored.select((F.col("fate") == MALFORMED).alias("quarantined"), "line", *cars.TEXT_FIELDS, *cars.INT_FIELDS)


def audit_credit_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Load raw credit accounts into the profile and account for every row: (fate, n) over all batches.

    Well-formed rows with listed codes are stored, unparseable ones quarantined, and
    both can be read with ``read_loaded``; ``read_counts`` has the counts of each batch.
    """
    stream = stream_table(spark, source, max_files_per_trigger)
    load_batches(stream, target, checkpoint, sort_out=credit.account_fates, fates=credit.ACCOUNT_FATES,
                 stored=[credit.STORED, credit.UNPARSEABLE]).awaitTermination()
    every = spark.createDataFrame([(f,) for f in credit.ACCOUNT_FATES], "fate string")
    counts = read_counts(spark, target).groupBy("fate").agg(F.sum("n").alias("n"))
    return every.join(counts, "fate", "left").select("fate", F.coalesce("n", F.lit(0)).alias("n"))
