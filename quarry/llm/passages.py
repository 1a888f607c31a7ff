"""Repeated passages by content-defined chunking.

A gear hash rolls over each text.  A chunk ends where the hash is lowest within
``radius`` characters on both sides, so boundaries depend on nearby text alone:
after an insertion, or in another document, the same passage is cut at the same
places again.  Digests of short runs of chunks lead to the documents that share
them.  From there the two texts are compared outward, so a passage is reported
from its first to its last common character, and only then judged by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import mix, slices
from quarry.sources.tables import read_table

GEAR_CHARS = 8
BLOCK = 4096     # characters of text that are looked up at once
REACH = 255      # characters compared beyond each end of a repeated run of chunks
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gear_hashes(chars: np.ndarray) -> np.ndarray:
    """Rolling hash of the last eight characters at every position; character 0 adds nothing."""
    rolled = np.where(chars > 0, mix(chars.astype(np.uint64) * _FACTOR) >> np.uint64(32), 0).astype(np.uint32)
    width = 1
    while width < GEAR_CHARS:
        earlier = rolled[:-width] << np.uint32(32 // GEAR_CHARS * width)
        rolled[width:] = rolled[width:] + earlier
        width *= 2
    return rolled


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``values[i:i + width]`` for every i with a full window."""
    have, reach = values, 1
    while 2 * reach <= width:
        have, reach = np.minimum(have[:-reach], have[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(have[:len(have) - rest], have[rest:]) if rest else have


def chunk(texts: list[str], radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts: (text, start, length, digest), in order; together they cover every text."""
    gap = max(GEAR_CHARS, radius) + 1
    joined = "\0" * gap + ("\0" * gap).join(texts) + "\0" * gap
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    begins = gap + np.cumsum(lengths + gap) - lengths - gap
    rolled = gear_hashes(chars)
    lowest = window_minimum(rolled, radius)
    at = np.arange(gap, len(chars) - gap)
    cuts = at[(rolled[at] < lowest[at - radius]) & (rolled[at] <= lowest[at + 1])]
    owner = np.searchsorted(begins, cuts, side="right") - 1
    cuts = cuts[(cuts > begins[owner]) & (cuts < begins[owner] + lengths[owner])]
    filled = lengths > 0
    starts = np.union1d(cuts, begins[filled])
    owner = np.searchsorted(begins, starts, side="right") - 1
    # an empty text begins where the next gap starts, so no chunk start can belong to it
    ends = np.minimum(np.append(starts[1:], len(chars)), begins[owner] + lengths[owner])
    powers = np.full(len(chars), _FACTOR)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    weighted = mix(chars.astype(np.uint64) + np.uint64(1)) * powers
    weighted[chars == 0] = 0
    sums = np.add.reduceat(weighted, starts) if len(starts) else np.empty(0, np.uint64)
    back = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
    inverse = np.full(len(chars), back)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    digests = mix(sums * inverse[starts] + (ends - starts).astype(np.uint64))
    return owner, starts - begins[owner], ends - starts, digests


def phrases(owner: np.ndarray, length: np.ndarray, digest: np.ndarray,
            min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest runs of chunks of one text with ``min_chars`` characters: (first chunk, last chunk, digest)."""
    if not len(owner):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    ends = np.cumsum(length)
    last = np.searchsorted(ends, ends - length + min_chars)
    first = np.flatnonzero(last < len(owner))
    first = first[owner[last[first]] == owner[first]]
    last = last[first]
    powers, inverse = np.full(len(owner), _FACTOR), np.full(len(owner), np.uint64(pow(int(_FACTOR), -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(digest * np.multiply.accumulate(powers)))
    return first, last, mix((sums[last + 1] - sums[first]) * np.multiply.accumulate(inverse)[first] + np.uint64(1))


def text_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 16,
                 phrase_chars: int = 35) -> DataFrame:
    """Runs of chunks with at least ``phrase_chars`` characters, one from each chunk on: (id, start, length, digest).

    Null texts and texts shorter than that have none.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 512):
                owner, start, length, digest = chunk([t or "" for t in batch.column(1).to_pylist()], radius)
                first, last, joint = phrases(owner, length, digest, phrase_chars)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[first])), pa.array(start[first].astype(np.int32)),
                     pa.array((start[last] + length[last] - start[first]).astype(np.int32)), pa.array(joint.view(np.int64))],
                    names=["id", "start", "length", "digest"])

    return (chosen.mapInArrow(cut, f"`{id_col}` {id_type}, start int, length int, digest bigint")
            .withColumnRenamed(id_col, "id"))


def text_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts in blocks of ``BLOCK`` characters: (id, block, part), each with ``REACH`` more on both sides."""
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    id_type = chosen.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 512):
                texts = [t or "" for t in batch.column(1).to_pylist()]
                places = [(i, n) for i, text in enumerate(texts) for n in range(len(text) // BLOCK + 1)]
                parts = [texts[i][max(n * BLOCK - REACH, 0):(n + 1) * BLOCK + REACH] for i, n in places]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i for i, _ in places], pa.int64())),
                     pa.array([n for _, n in places], pa.int32()), pa.array(parts, pa.string())],
                    names=["id", "block", "part"])

    return chosen.mapInArrow(cut, f"`{id_col}` {id_type}, block int, part string").withColumnRenamed(id_col, "id")


def _beyond(place: str) -> Column:
    """Text of a block from ``place`` on, or back from there, nearest character first."""
    at = F.col(place) - F.greatest(F.col("block") * BLOCK - REACH, F.lit(0))
    back = F.reverse(F.substring("part", F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH))))
    return F.when(F.col("back"), back).otherwise(F.substring("part", at + 1, F.lit(REACH)))


def _common_prefix(a: str, b: str) -> Column:
    """Number of leading characters that two strings of at most ``REACH`` characters share."""
    shortest = F.least(F.length(a), F.length(b))

    def longer(have: Column, step: Column) -> Column:
        size = have + step
        same = F.substring(a, F.lit(1), size) == F.substring(b, F.lit(1), size)
        return F.when((size <= shortest) & same, size).otherwise(have)

    return F.aggregate(F.array(*[F.lit(1 << i) for i in reversed(range(REACH.bit_length()))]), F.lit(0), longer)


def _widened(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Move both ends of every run (id, start, end, first_id, shift) outward while the two texts agree."""
    ends = runs.withColumn("back", F.explode(F.array(F.lit(True), F.lit(False))))
    ends = ends.withColumn("place", F.when(F.col("back"), F.col("start")).otherwise(F.col("end")))
    ends = ends.withColumn("first_place", F.col("place") - F.col("shift"))
    for key, place, text in (("id", "place", "here"), ("first_id", "first_place", "there")):
        parts = blocks.withColumnRenamed("id", "holder")
        ends = (ends.join(parts, (F.col(key) == F.col("holder")) & ((F.col(place) / BLOCK).cast("int") == F.col("block")))
                .withColumn(text, _beyond(place)).drop("holder", "block", "part"))
    more = ends.withColumn("more", _common_prefix("here", "there")).drop("here", "there")
    return (more.groupBy("id", "first_id", "shift", "start", "end")
            .agg(F.max(F.when(F.col("back"), F.col("more"))).alias("before"),
                 F.max(F.when(~F.col("back"), F.col("more"))).alias("after"))
            .select("id", "first_id", "shift", (F.col("start") - F.col("before")).alias("start"),
                    (F.col("end") + F.col("after")).alias("end")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 120,
                      radius: int = 16, phrase_chars: int = 35, bridge: int = 100) -> DataFrame:
    """Passages that occur in two or more documents, one row per document and passage.

    Returns (id, start, n_chars, first_id, kept): the part of the text, the document
    that it was found in, and whether this is that document, which is the lowest id
    that holds one of the passage's runs of chunks.  Removing all rows with ``kept``
    false leaves one document with each passage.

    Spans end where the two texts begin to differ.  Spans that both documents share
    with at most ``bridge`` other characters between them are one edited passage, of
    which ``min_chars`` must be repeated; the other characters stay out of the
    result.  Rows with a null id are left out; null and empty texts have no passages.

    A text is compared with one other document for each run of chunks, the lowest
    that holds it.  A short passage is missed if all its runs also stand in lower
    documents that do not hold the rest of it.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    found = text_phrases(docs, id_col, text_col, radius, phrase_chars)
    shared = (found.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last_id"))
              .where(F.col("first.id") != F.col("last_id"))
              .select("digest", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start")))
    line = Window.partitionBy("id", "first_id", "shift").orderBy("start")
    runs = (found.join(shared, "digest").where(F.col("id") != F.col("first_id"))
            .select("id", "first_id", (F.col("start") - F.col("first_start")).alias("shift"), "start",
                    (F.col("start") + F.col("length")).alias("end")).repartition("id")
            .withColumn("apart", F.coalesce(F.col("start") > F.lag("end").over(line), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(line))
            .groupBy("id", "first_id", "shift", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))
    order = Window.partitionBy("id", "first_id").orderBy("start", F.desc("end"))
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    whole = F.sum("fresh").over(Window.partitionBy("id", "first_id", "passage"))
    spans = (_widened(runs, text_blocks(docs, id_col, text_col)).withColumn("reached", F.coalesce(reached, F.lit(-bridge - 1)))
             .withColumn("fresh", F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0)))
             .withColumn("passage", F.sum((F.col("start") - F.col("reached") > bridge).cast("int")).over(order))
             .withColumn("whole", whole).where(F.col("whole") >= min_chars))
    first = F.struct(F.col("first_id").alias("id"), (F.col("start") - F.col("shift")).alias("start"),
                     (F.col("end") - F.col("shift")).alias("end"))
    return (spans.select("first_id", F.explode(F.array(F.struct("id", "start", "end"), first)).alias("s"))
            .select("s.*", "first_id").distinct()
            .withColumn("reached", F.coalesce(reached, F.lit(-1))).where(F.col("end") > F.col("reached"))
            .select(F.col("id").alias(id_col), F.col("start").cast("long").alias("start"),
                    (F.col("end") - F.col("start")).cast("long").alias("n_chars"), "first_id",
                    (F.col("id") == F.col("first_id")).alias("kept")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with other documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
