"""Rows that a task makes one by one, passed on to Spark in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "date": pa.date32()}
#: Rows of a batch; few enough that long texts never pile up.
BATCH_ROWS = 64


def map_partitions(table: DataFrame, each: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``each`` with the rows of a partition, one after the other; it gives the tuples of the new rows.

    ``schema`` declares their columns, ``name kind`` each, of the kinds in ARROW_TYPES.
    """
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (part.split() for part in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part in batched(each(rows), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), fields)], schema=fields)

    return table.mapInArrow(run, schema)
