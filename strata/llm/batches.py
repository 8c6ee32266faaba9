"""Running Python functions over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_A_TIME = 512


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of a few rows at a time as Python lists, so that a worker
    never holds a whole batch of texts as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield [column.to_pylist() for column in batch.slice(at, ROWS_AT_A_TIME).columns]
    pa.default_memory_pool().release_unused()  # workers live on after the task


def map_columns(df: DataFrame, schema: str, start: Callable[[], Callable[..., Iterable]]) -> DataFrame:
    """Apply a Python function to all rows, some hundred at a time.

    ``start`` runs once per task and returns the function; that gets the
    rows' columns as Python lists and returns the result's columns, in the
    order of ``schema``.  The number of rows may change."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for rows in _slices(batches):
            columns = work(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)


def map_stream(df: DataFrame, schema: str, run: Callable[[Iterator[tuple]], Iterator[tuple]],
               rows_per_batch: int = ROWS_AT_A_TIME) -> DataFrame:
    """Apply a Python generator to all rows of each partition, in their order.

    ``run`` gets an iterator of row tuples and yields result tuples; only a few
    rows are held at a time."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, arrow, strict=True)], schema=arrow)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for columns in _slices(batches) for row in zip(*columns, strict=True))
        held: list[tuple] = []
        for row in run(rows):
            held.append(row)
            if len(held) == rows_per_batch:
                yield batch_of(held)
                held = []
        if held:
            yield batch_of(held)

    return df.mapInArrow(stream, schema)


class Remembered(dict):
    """A dictionary that computes missing values and forgets all when full.

    Words repeat a lot, so most lookups cost one dictionary access; the limit
    bounds the memory of a worker whatever the corpus holds."""

    def __init__(self, compute: Callable, limit: int = 150_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
