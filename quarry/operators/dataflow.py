"""Applying a caller's own Python functions to a DataFrame.

Built-in expressions are always preferred; these operators are for logic
that only exists as Python code.  Rows travel to Python in Arrow batches and
keep their exact values: integers stay integers and nulls are None.
``reduce_by_key`` combines values within each partition before the shuffle,
so a key that holds a large share of the rows reaches its final task as a few
partial values per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS = 10_000


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and return rows of ``schema``."""
    return flat_map_rows(df, lambda row: (fn(row),), schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]],
                  schema: StructType | str) -> DataFrame:
    """Apply a one-to-many ``fn``; each input row yields zero or more rows."""
    arrow = _arrow_schema(schema, df)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for row in batch.to_pylist() for out in fn(row)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)
    return df.mapInArrow(run, schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  combine: Callable[[tuple, tuple], tuple], max_keys: int = 100_000) -> DataFrame:
    """Fold the ``values`` of each key with an associative, commutative ``combine``.

    ``combine`` takes two tuples of values and returns one; null keys are one
    key.  Each partition first folds its own rows, holding at most ``max_keys``
    keys at a time, and ships partial results.  After the shuffle the partials
    are sorted by key and folded one key at a time, so memory stays bounded
    however many keys there are.
    """
    keys, values = list(keys), list(values)
    chosen = df.select(*keys, *values)
    schema, width = chosen.schema, len(keys)
    arrow = _arrow_schema(schema, df)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple]]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                yield row[:width], row[width:]

    def batch_of(folded: Iterable[tuple]) -> pa.RecordBatch:
        columns = list(zip(*folded)) or [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for key, value in rows_of(batches):
            found[key] = combine(found[key], value) if key in found else value
            if len(found) >= max_keys:
                yield batch_of(k + v for k, v in found.items())
                found = {}
        yield batch_of(k + v for k, v in found.items())

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for key, value in rows_of(batches):
            if current is not None and current[0] == key:
                current = (key, combine(current[1], value))
                continue
            if current is not None:
                done.append(current[0] + current[1])
            current = (key, value)
            if len(done) >= CHUNK_ROWS:
                yield batch_of(done)
                done = []
        if current is not None:
            done.append(current[0] + current[1])
        yield batch_of(done)

    partials = chosen.mapInArrow(partial, schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(final, schema)


def _arrow_schema(schema: StructType | str, df: DataFrame) -> pa.Schema:
    if not isinstance(schema, StructType):
        schema = df.sparkSession.createDataFrame([], schema).schema
    return to_arrow_schema(schema)
