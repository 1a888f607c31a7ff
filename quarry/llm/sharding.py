"""Training shards from an external shuffle in two passes.

The first pass scatters records uniformly over buckets that fit in memory, by a
seeded hash of each record's place in the stored table, so copies and repeated
ids never gather in one bucket.  The second pass puts each bucket in random order
with a Fisher-Yates shuffle and writes it.  The buckets in order are one random
order of all records, which is cut into shards of equal length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

ROWS_PER_BATCH = 512


def shuffled_shards(records: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20,
                    text_col: str = "text", target: str | None = None) -> DataFrame:
    """Every record with its ``shard`` (0 to n_shards - 1) and its ``slot`` there, gapless from 0.

    The shards' row counts differ by one at most.  Returns (shard, slot, record);
    ``record`` is a struct of all given columns, so no name can clash.  Null and
    empty texts, repeated rows and repeated ids are records like any other; an
    empty table gives no rows.

    ``records`` must be a stored table, because it is read twice.  The same files,
    seed and split settings give the same order.  Whole records are shuffled and
    written once, below ``target``, one file part per bucket; to get one folder per
    shard, write the result partitioned by ``shard``.  A bucket holds about
    ``bucket_bytes`` of text, and one small row per bucket is brought together to
    number the records: some 50 MB for 100 TB.
    """
    spark = records.sparkSession
    total = records.agg(F.sum(F.octet_length(F.col(text_col).cast("string")) + F.lit(64))).first()[0] or 0
    n_buckets = max(1, math.ceil(total / bucket_bytes))
    draw = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = records.select(F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"), draw.alias("draw"))
    scattered = scattered.withColumn("bucket", F.pmod(F.xxhash64("draw"), F.lit(n_buckets)).cast("int"))

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(received).combine_chunks() if (received := list(batches)) else None
        buckets = rows["bucket"].to_numpy() if rows else np.empty(0, np.int32)
        for number in np.unique(buckets):
            own = np.flatnonzero(buckets == number)
            arrival_free = own[np.argsort(rows["draw"].to_numpy()[own])]
            order = np.random.default_rng([seed, number]).permutation(arrival_free)    # a Fisher-Yates shuffle
            for at in range(0, len(order), ROWS_PER_BATCH):
                chosen = order[at:at + ROWS_PER_BATCH]
                yield pa.RecordBatch.from_arrays(
                    [rows["record"].take(pa.array(chosen)).combine_chunks(), pa.array(np.full(len(chosen), number, np.int32)),
                     pa.array(np.arange(at, at + len(chosen)))], names=["record", "bucket", "place"])

    schema = scattered.select("record", "bucket", F.lit(0).cast("bigint").alias("place")).schema
    stored = write_table(scattered.repartitionById(n_buckets, F.col("bucket")).mapInArrow(shuffle, schema),
                         target or fresh_dir(spark, "shuffled"))

    counts = stored.groupBy("bucket").agg(F.count("*").alias("n"))
    length, longer = divmod(stored.count(), n_shards)    # the first shards hold one record more
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    at, edge = F.col("at"), longer * (length + 1)
    shard = F.when(at < edge, F.floor(at / (length + 1))).otherwise(longer + F.floor((at - edge) / max(length, 1)))
    first = F.col("shard") * length + F.least("shard", F.lit(longer))
    return (stored.join(F.broadcast(starts), "bucket").withColumn("at", F.col("start") + F.col("place"))
            .withColumn("shard", shard.cast("int")).select("shard", (at - first).alias("slot"), "record"))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffled_shards(read_table(spark, data_dir, "documents"), n_shards).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
