"""Exactly-once sinks for streaming queries.

* Append-only results go to Spark's Parquet file sink.  Its commit log in the
  output folder records which files each batch produced, so a restart from
  the checkpoint neither loses nor duplicates rows.
* Aggregates run in update mode with their state in the checkpoint.  Each
  batch's updated rows are written to ``epoch=<e>/batch_id=<n>``, overwriting that
  folder, so a batch replayed after a failure replaces its own output.  The
  current value of a key is its row from the highest batch id.  The first batch
  of an epoch stores the current value of every key, so readers need only the last
  two epochs: the last one's first batch may still be under way.
* Loads sort each batch into tables by a ``fate`` column and count the rows of every
  fate while they are written, in folders of the batch that a replay replaces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

EPOCH_COLUMN, BATCH_COLUMN, FATE_COLUMN = "epoch", "batch_id", "fate"
COUNTS_SCHEMA = f"{FATE_COLUMN} string, n bigint"


def append_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True
                 ) -> StreamingQuery:
    """Start an append-mode query into a Parquet folder."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def update_versions(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, *,
                    keys: Sequence[str], epoch_batches: int = 50) -> StreamingQuery:
    """Start an update-mode aggregate by ``keys``; every ``epoch_batches`` batches start a new epoch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        epoch, place = divmod(batch_id, epoch_batches)
        if epoch and not place:
            earlier = _versions(batch.sparkSession, path, batch.schema).where(F.col(EPOCH_COLUMN) == epoch - 1)
            batch = _latest(earlier.drop(EPOCH_COLUMN).unionByName(batch.withColumn(BATCH_COLUMN, F.lit(batch_id))),
                            keys, batch.columns)
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH_COLUMN}={epoch}/{BATCH_COLUMN}={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_batches(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, *,
                 sort_out: Callable[[DataFrame], DataFrame], fates: Sequence[str], stored: Sequence[str]) -> StreamingQuery:
    """Start a load of micro-batches; see ``read_loaded`` and ``read_counts`` for its results.

    ``sort_out`` turns a batch into rows with a column ``fate``, one of ``fates``.
    Rows whose fate is in ``stored`` go to the table of that name.  The rows of every
    fate are counted while they pass, so a batch is read once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = Observation()
        rows = sort_out(batch).observe(counts, *[F.count_if(F.col(FATE_COLUMN) == f).alias(f"n{i}") for i, f in enumerate(fates)])
        (rows.where(F.col(FATE_COLUMN).isin(*stored)).write.mode("overwrite").partitionBy(FATE_COLUMN)
         .parquet(f"{path}/rows/{BATCH_COLUMN}={batch_id}"))
        (batch.sparkSession.createDataFrame([(f, counts.get[f"n{i}"]) for i, f in enumerate(fates)], COUNTS_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{path}/counts/{BATCH_COLUMN}={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``load_batches`` has stored, with ``fate`` and ``batch_id``; a filter on ``fate`` reads one table."""
    kept = StructType([f for f in schema if f.name != FATE_COLUMN]).add(FATE_COLUMN, StringType())
    return read_appended(spark, f"{path}/rows", kept.add(BATCH_COLUMN, LongType()))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """(fate, n, batch_id): how many rows of every batch met each fate."""
    schema = spark.createDataFrame([], f"{COUNTS_SCHEMA}, {BATCH_COLUMN} bigint").schema
    return read_appended(spark, f"{path}/counts", schema)


def _versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    stored = StructType(list(schema.fields)).add(EPOCH_COLUMN, LongType()).add(BATCH_COLUMN, LongType())
    return spark.read.schema(stored).parquet(path)


def _latest(updates: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key's row from its highest batch id.

    A key has one row per batch id, so a separate ``max_by`` per value column picks
    the same row each time, and keeps fixed-width buffers that a hash aggregate can
    combine map-side.
    """
    return updates.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in columns if c not in keys]
                                      ).select(*columns)


def _missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored below ``path``, none when nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current value of every key written by ``update_versions``; ``schema`` is the aggregate's."""
    try:
        updates = _versions(spark, path, schema)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return spark.createDataFrame([], schema)
    epochs = [int(e) for e in re.findall(rf"/{EPOCH_COLUMN}=(\d+)/", "\n".join(updates.inputFiles()))]
    recent = updates.where(F.col(EPOCH_COLUMN) >= max(epochs, default=0) - 1)
    return _latest(recent, keys, schema.names)
