"""Reading a Parquet table as a stream, in stored order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 partitions: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path``.

    ``path`` is a landing folder that receives new files, or a single Parquet
    file (read through a glob filter on its folder).  Files are taken in
    arrival order and rows in stored order; ``max_files_per_trigger`` caps
    how many files one micro-batch takes.  The schema is read once from the
    files already present.  ``partitions`` deals the rows of each micro-batch
    out to so many tasks, for a source of few large files; by default no
    rows are shuffled.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    else:
        stream = reader.parquet(path)
    return stream.repartition(partitions) if partitions else stream


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Lines of the text files arriving in ``folder`` as ``(ts, value)``.

    Plain text carries no event time, so ``ts`` is the time the micro-batch
    is processed; windows over it count by arrival, like a socket feed, but
    the file source keeps replayable offsets in the checkpoint.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.current_timestamp().alias("ts"), "value")


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket with their arrival time as ``ts``.

    Spark's socket source keeps no replayable offsets, so it suits
    demonstrations only; production streams read files or a message bus.
    """
    lines = (spark.readStream.format("socket").option("host", host).option("port", port)
             .option("includeTimestamp", True).load())
    return lines.withColumnRenamed("timestamp", "ts")
