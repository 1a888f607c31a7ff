"""Text, CSV and JSON-lines sources, and sinks that store results as tables.

Writers that separate good rows from quarantined ones make one pass over the
input: every parsed row is written once, partitioned by ``row_status`` (``good``
or ``quarantined``), and each side is read back with partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATUS = "row_status"
GOOD, QUARANTINED = "good", "quarantined"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a single ``value`` column."""
    return spark.read.text(path)


def scan_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",",
             schema: StructType | str | None = None, infer: bool = False) -> DataFrame:
    """Delimited text.  Without a schema every column is a string."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json_lines(spark: SparkSession, path: str,
                    schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines; pass a schema to avoid an inference pass over the data."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_text(df: DataFrame, path: str, column: str = "value", overwrite: bool = False) -> None:
    """Write one string column as text files, one part file per partition.

    Fails when ``path`` already exists unless ``overwrite`` is asked.
    """
    df.select(column).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_json_lines(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write rows as JSON Lines."""
    df.write.mode("overwrite" if overwrite else "errorifexists").json(path)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Store ``df`` as Parquet and return the stored table, which cuts lineage."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_with_quarantine(parsed: DataFrame, ok: str, good_columns: list[str],
                          path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows once, split by ``ok``; return (good, quarantined).

    ``parsed`` must hold the boolean column ``ok``, the typed ``good_columns``
    and whatever raw columns explain a rejected row.  The good side is stored
    under ``<path>/row_status=good`` and the rejected side under
    ``<path>/row_status=quarantined``.  Raw columns are kept on rejected rows only,
    so the good table is not stored twice.
    """
    bad = ~F.coalesce(F.col(ok), F.lit(False))
    evidence = [c for c in parsed.columns if c not in good_columns and c != ok]
    flagged = parsed.select(*good_columns, *[F.when(bad, F.col(c)).alias(c) for c in evidence],
                            F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(GOOD)).alias(STATUS))
    flagged.write.mode("errorifexists").partitionBy(STATUS).parquet(path)
    stored = parsed.sparkSession.read.schema(flagged.schema).parquet(path)
    good = stored.where(F.col(STATUS) == GOOD).select(*good_columns)
    rejected = stored.where(F.col(STATUS) == QUARANTINED).drop(STATUS)
    return good, rejected
