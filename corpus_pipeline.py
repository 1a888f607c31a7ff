"""Preparing a document corpus for training, from quality rules to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.  All but the last return
documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark_items
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import packed_pieces
from quarry.llm.quality import rate_documents
from quarry.llm.secret_scan import redact
from quarry.session import fresh_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not in the only column of ``ids``; null ids stay.

    The ids are stored first, so that Spark knows their size and moves them, not the
    texts, where they are few.
    """
    listed = write_table(ids.toDF("listed_id").distinct(), fresh_dir(docs.sparkSession, "dropped_ids"))
    return docs.join(listed, docs["doc_id"] == listed["listed_id"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, each row by its own text."""
    whole = docs.select(F.struct(*docs.columns).alias("record"), "text")
    return rate_documents(whole, id_col="record").where("kept").select("record.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of every group of near duplicates.

    Rows that repeat an id are copies too, so one row of each id stays, the lowest by
    its columns.  Rows without an id stay.
    """
    groups = near_duplicate_groups(docs)
    single = _without(docs, groups.where(F.col("doc_id") != F.col("group_id")).select("doc_id"))
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return single
    row = F.min(F.struct(*docs.columns)).alias("record")
    return single.where("doc_id is not null").groupBy("doc_id").agg(row).select("record.*").union(single.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every document that holds a benchmark item, however many others hold it."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and correct the stored text lengths."""
    clean = redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, whose token ids are in the result."""
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_dir(spark, f"corpus_{name}"))
    return docs
