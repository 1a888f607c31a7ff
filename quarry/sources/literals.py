"""Small literal tables built on the driver: value lists, lookups, typed rows.

These are for inputs whose size is fixed by the code that states them (code
lookups, parameter lists), which is also what makes them safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_from_values(spark: SparkSession, values: Iterable, dtype: str = "string",
                      column: str = "value", partitions: int | None = None) -> DataFrame:
    """One column holding the given values, optionally spread over ``partitions``."""
    df = spark.createDataFrame([(v,) for v in values], f"{column} {dtype}")
    return df.repartition(partitions) if partitions else df


def table_from_records(spark: SparkSession, records: Sequence[Mapping[str, object]],
                       schema: StructType | str) -> DataFrame:
    """A table from named records (dicts), with columns in schema order."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = struct.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], struct)


def table_from_rows(spark: SparkSession, rows: Sequence[Sequence[object]],
                    schema: StructType | str) -> DataFrame:
    """A table from positional rows under a declared schema."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)
