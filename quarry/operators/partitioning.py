"""Partition-level tools: consecutive row ids, rebalancing and observed counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import write_table

_PARTITION_SHIFT = 33


def consecutive_ids(df: DataFrame, column: str = "row_id") -> DataFrame:
    """Number rows 0..n-1 without moving them to one partition.

    ``monotonically_increasing_id`` puts the partition index in the upper
    bits and the position inside the partition in the lower 33 bits.  Row
    counts per partition (one small row per partition) give each partition
    its starting offset, which is broadcast back.  The input must be
    deterministic (a table scan or a stored result), because it is read twice.
    """
    return _numbered(_tagged(df), column, first=0)


def number_in_order(df: DataFrame, order: Sequence[str | Column], column: str = "row_no") -> DataFrame:
    """Number rows 1..n in the given order without moving them to one partition.

    The sorted rows are stored with their partition and their place in it,
    because a second sort may cut the partitions elsewhere.
    """
    return _numbered(write_table(_tagged(df.orderBy(*order)), fresh_dir(df.sparkSession, "ordered")), column, first=1)


def running_starts(df: DataFrame, key: str, n: str) -> DataFrame:
    """(key, n, start): for every distinct key, the sum of ``n`` over all lower keys, nulls first.

    Keys are sorted and stored in ranges; each range is summed on its own and starts
    where the ranges before it end.
    """
    stored = write_table(df.select(key, n).orderBy(key).withColumn("_pid", F.spark_partition_id()),
                         fresh_dir(df.sparkSession, "ranges"))
    ranges = stored.groupBy("_pid").agg(F.sum(n).alias("_all"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_pid", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return stored.withColumn("_in", F.coalesce(F.sum(n).over(within), F.lit(0))).join(F.broadcast(offsets), "_pid").select(
        key, n, (F.col("_off") + F.col("_in")).alias("start"))


def dense_codes(df: DataFrame, column: str, code: str) -> DataFrame:
    """A dictionary (column, code): the distinct values of ``column`` as 32-bit integers from 0, in order.

    For learners that take small integer ids only.  The dictionary is stored and
    distributed; nulls have no code.  More than 2**31 distinct values are an error.
    """
    values = df.select(column).where(F.col(f"`{column}`").isNotNull()).distinct()
    return number_in_order(values, [column], code).withColumn(code, (F.col(code) - 1).cast("int"))


def _tagged(df: DataFrame) -> DataFrame:
    return df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())


def _numbered(tagged: DataFrame, column: str, first: int) -> DataFrame:
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(column, F.col("_off") + local + F.lit(first)).drop("_pid", "_mid", "_off"))


def rebalance(df: DataFrame, partitions: int, keys: Sequence[str] = ()) -> DataFrame:
    """Redistribute rows over ``partitions`` partitions, by key hash when given."""
    return df.repartition(partitions, *keys) if keys else df.repartition(partitions)


def write_in_order(df: DataFrame, key: str, n_files: int, path: str) -> DataFrame:
    """Store ``df`` in at most ``n_files`` files of about equal length, sorted by ``key``; return a row per file.

    A search for one key then opens only the files whose range holds it.  A key's
    place in the order follows from the counts of lower keys; the rows of a key that
    fills more than a file are dealt out over the files it spans by a hash of their
    position.  So rows are shuffled once, and each file has a task of its own, which
    holds no more than its chance deviation beyond that, however frequent a key is.  ``df`` must be a stored table,
    because it is read twice, and is stored partitioned by ``file_no``.

    Returns (file_no, n_rows, first_key, last_key) for the files with rows.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n"))
    starts = running_starts(counts, key, "_n").withColumnRenamed(key, "_key")
    length = max(1, -(-df.count() // n_files))
    place = F.col("start") + F.pmod(F.col("_draw"), "_n")
    placed = (df.withColumn("_draw", F.xxhash64(F.monotonically_increasing_id()))
              .join(starts, F.col(key).eqNullSafe(F.col("_key")))
              .select(*df.columns, (F.floor(place / length) + 1).cast("int").alias("file_no")))
    stored = placed.repartitionById(n_files, F.col("file_no") - 1).sortWithinPartitions("file_no", key)
    stored.write.mode("errorifexists").partitionBy("file_no").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path).groupBy("file_no").agg(
        F.count("*").alias("n_rows"), F.min(key).alias("first_key"), F.max(key).alias("last_key"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """(partition, n): how many rows each partition holds."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("n"))


def observe_counts(df: DataFrame, predicates: Mapping[str, Column], name: str = "counts"
                   ) -> tuple[DataFrame, Observation]:
    """Count rows matching each predicate while the rows pass through unchanged.

    The counts are filled in when an action on the returned DataFrame
    finishes; read them with ``observation.get``.  In Spark 4.1 a session
    that has run an Observation can no longer ship models carrying a
    training summary (random forests, for example) to tasks, so observe in
    a separate ``spark.newSession()`` when the same application fits such
    models.
    """
    observation = Observation(name)
    observed = df.observe(observation, *[F.count_if(F.coalesce(p, F.lit(False))).alias(k)
                                         for k, p in predicates.items()])
    return observed, observation
