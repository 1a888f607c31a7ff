"""Near-duplicate documents by ProbMinHash.

A document is the set of its five-word shingles, weighted by how often they occur.
Each shingle sends out arrivals of a Poisson process whose rate is its weight; an
arrival falls into a random register, and a register keeps the shingle that came
first.  Two documents agree in a register with a probability equal to their
probability Jaccard similarity.  Once every register has an arrival earlier than
all later ones, the process stops.

Documents with the same shingles form a class, and only one of each class is
compared.  Groups of registers (bands) are hashed to buckets.  In each bucket the
document that shares the most buckets with others is compared with the rest, which
links a group of n copies with about n comparisons.  Documents that share a bucket
but are not yet connected are then compared in pairs.  Every comparison computes the
exact similarity from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import mix, shingle_sets, slices
from quarry.llm.components import connected_components
from quarry.session import fresh_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

BANDS, BAND_ROWS = 24, 8
REGISTERS = 320  # the first 192 make up the bands
_STEP = np.uint64(0x9E3779B97F4A7C15)
# A digest keeps three bits of each register, one bit of all registers per plane.  At similarity 0.8 on average 56 of
# the 320 registers differ in a digest, and more than 81 once in 10,000 times.
PLANES, PLANE_WORDS, MAX_DIFFERENT = 3, REGISTERS // 64, 81


def registers(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """ProbMinHash signatures, one row of shingle hashes per document; 0 where a document has no shingle."""
    earliest = np.full(n_docs * REGISTERS, np.inf)
    kept = np.zeros(n_docs * REGISTERS, dtype=np.uint64)
    stop = np.full(n_docs, np.inf)
    time, state = np.zeros(len(doc)), mix(shingle + _STEP)
    turn = 0
    while len(doc):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weight
        going = time < stop[doc]
        doc, shingle, weight, time, state, draw = (x[going] for x in (doc, shingle, weight, time, state, draw))
        place = doc * REGISTERS + (mix(draw ^ _STEP) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = earliest[place] == time
        kept[place[first]] = shingle[first]
        turn += 1
        if turn < 8 or turn % 8 == 0:
            active = np.unique(doc)
            stop[active] = earliest.reshape(n_docs, REGISTERS)[active].max(axis=1)
    return kept.reshape(n_docs, REGISTERS)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, set_a, set_b, digest, bands) of every text that has words."""
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def lists(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)),
                                        pa.array(rows.reshape(-1)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1024):
                doc, shingle, count = shingle_sets(batch.column(1))
                n = batch.num_rows
                signature = registers(doc, shingle, count.astype(float), n)
                sizes = np.bincount(doc, minlength=n)
                some = np.flatnonzero(sizes)
                if not len(some):
                    continue
                begins = (np.cumsum(sizes) - sizes)[some]
                weighted = mix(shingle + count.astype(np.uint64) * _STEP)
                sets = [np.add.reduceat(x, begins).view(np.int64) for x in (weighted, mix(weighted ^ _STEP))]
                mixed = mix(signature[some] ^ _STEP)
                planes = [(mixed >> np.uint64(k)) & np.uint64(1) for k in range(PLANES)]
                digest = np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1).view(np.int64)
                factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
                bands = mix((mixed[:, :BANDS * BAND_ROWS].reshape(len(some), BANDS, BAND_ROWS) * factors).sum(axis=2, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(some)), pa.array(sizes[some]), *(pa.array(x) for x in sets),
                     lists(digest), lists(bands.view(np.int64))],
                    names=["id", "n_shingles", "set_a", "set_b", "digest", "bands"])

    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(summarise, f"id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, "
                                        "digest array<bigint>, bands array<bigint>")


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard similarity of two weighted sets: sorted elements ``a``, ``b`` with weights ``x``, ``y``.

    For each common element the sum over all elements of the larger of both weights,
    each relative to that element's own, is taken from running totals of the
    elements sorted by the ratio of their weights.
    """
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    p, q = x[at_a], y[at_b]
    ratio = p / q
    order = np.argsort(ratio)
    p, q, ratio = p[order], q[order], ratio[order]
    only_a, only_b = x.sum() - p.sum(), y.sum() - q.sum()
    below = np.cumsum(q)
    above = p.sum() - np.cumsum(p)
    return float((p / (above + only_a + ratio * (below + only_b))).sum())


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts have at least the given similarity."""
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 512):
                sides = []
                for column in (2, 3):
                    doc, shingle, count = shingle_sets(batch.column(column))
                    ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
                    sides.append((shingle, count.astype(float), ends))
                (s, x, i), (t, y, j) = sides
                alike = [probability_jaccard(s[i[n]:i[n + 1]], x[i[n]:i[n + 1]], t[j[n]:j[n + 1]], y[j[n]:j[n + 1]])
                         >= threshold for n in range(batch.num_rows)]
                yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    kind = both.schema["a"].dataType.simpleString()
    return both.mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.8) -> DataFrame:
    """Group of every document: (id, group_id), the group being named by its lowest id.

    Documents are in one group when a chain of pairs, each of at least ``threshold``
    similarity, connects them.  With 24 bands of 8 registers a pair of similarity
    0.8 shares a bucket with probability 0.99, one of 0.9 with 0.999999.  A document
    without words is a group of its own.  Every input row gives one row; rows with
    equal ids count as copies of each other.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, fresh_dir(spark, name))

    sketches = stored(sketch(docs.where(F.col(id_col).isNotNull()), id_col, text_col), "sketches")
    classes = stored(sketches.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("id").alias("id"), F.first("digest").alias("digest"), F.first("bands").alias("bands")), "classes")
    placed = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    crowded = placed.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    places = stored(placed.join(crowded, ["band", "bucket"]), "places")
    reach = places.groupBy("id").agg(F.sum("n").alias("reach"))
    shared = stored(places.drop("n").join(reach.join(classes.select("id", "digest"), "id"), "id"), "buckets")
    centre = (shared.groupBy("band", "bucket").agg(F.max(F.struct("reach", "id", "digest")).alias("c"))
              .select("band", "bucket", "c.id", "c.digest"))
    # Merge joins here and below: the text side is large at any scale that matters, and merge joins split hot keys.
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                   .join(reach.select("id").hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts")

    def may_match(x: str, y: str) -> Column:
        def word(side: str, plane: int, at: int) -> Column:
            return F.get(F.col(f"{side}.digest"), F.lit(plane * PLANE_WORDS + at))

        return sum((F.bit_count(reduce(Column.bitwiseOR, [
            word(x, plane, at).bitwiseXOR(word(y, plane, at)) for plane in range(PLANES)]))
            for at in range(PLANE_WORDS)), F.lit(0)) <= MAX_DIFFERENT

    def pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        return (left.alias("x").join(right.alias("y"), ["band", "bucket"]).where(condition & may_match("x", "y"))
                .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())

    tried = stored(pairs(shared, centre, F.col("x.id") != F.col("y.id")), "star_pairs")
    links = stored(similar_pairs(tried, texts, threshold), "star_links")
    first = connected_components(links)
    labelled = shared.join(first.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    split = labelled.groupBy("band", "bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = stored(labelled.join(split.select("band", "bucket"), ["band", "bucket"], "left_semi")
                   .join(classes.select("id", "bands"), "id"), "apart")
    met_before = reduce(Column.__or__, [  # a pair that shares several buckets is compared in the first of them only
        (F.lit(band) < F.col("band")) & (F.get("x.bands", F.lit(band)) == F.get("y.bands", F.lit(band)))
        for band in range(BANDS)])
    rest = pairs(apart, apart, (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
                 & ~met_before)
    more = stored(similar_pairs(rest.join(tried, ["a", "b"], "left_anti"), texts, threshold), "pair_links")
    groups = connected_components(links.union(more)) if not more.isEmpty() else first

    members = sketches.select("set_a", "set_b", "n_shingles", F.col("id").alias("member")).distinct()
    named = (members.join(classes.select("set_a", "set_b", "n_shingles", "id"), ["set_a", "set_b", "n_shingles"])
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .groupBy("member").agg(F.min(F.coalesce("component", "id")).alias("group_id")))
    return (docs.select(F.col(id_col)).join(named, F.col(id_col) == F.col("member"), "left")
            .select(id_col, F.coalesce("group_id", id_col).alias("group_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
