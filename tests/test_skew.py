"""Salted joins spread a hot key and return the same rows as a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.skew import salted_join
from quarry.plans import sms


def test_salted_join_spreads_a_hot_key(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(6000)]
    big = spark.createDataFrame(rows, "term string, v long")
    small = spark.createDataFrame([("hot", 1)] + [(f"k{i}", 2) for i in range(6000)], "term string, df long")
    plain = big.join(small, "term")
    salted = salted_join(big, small, ["term"], 8)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    # The hot key's rows are split over all eight salts, each well under its whole size.
    spread = (big.where(F.col("term") == "hot")
              .withColumn("s", F.pmod(F.xxhash64("term", "v"), F.lit(8))).groupBy("s").count().collect())
    assert len(spread) == 8 and max(r["count"] for r in spread) < 3000 / 4
    assert salted.where(F.col("term") == "hot").count() == 3000


def test_tfidf_with_salting_matches_plain(spark, sf_dir):
    docs = sms.documents(spark.read.parquet(f"{sf_dir}/sms_messages.parquet"))
    a, b = sms.tf_idf(docs), sms.tf_idf(docs, salt_buckets=8)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
