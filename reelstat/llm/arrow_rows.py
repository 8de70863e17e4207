"""Helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

#: Rows turned into Python objects at a time, so that long texts never pile up.
SLICE_ROWS = 128


def map_rows(table: DataFrame, each: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``each(*row)`` for every row; it returns the tuples of the new rows.

    Rows are converted in small slices and results are passed on slice by
    slice, so memory follows the longest texts, not the partition.
    """
    return map_slices(table, lambda rows: (new for row in rows for new in each(*row)), schema)


def map_slices(table: DataFrame, each: Callable[[list[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Like :func:`map_rows`, for work that gains from seeing the rows of a slice together."""
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (part.split() for part in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = list(each(list(zip(*(column.to_pylist() for column in part.columns)))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), fields)], schema=fields)

    return table.mapInArrow(run, schema)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal keys of a partition that is sorted by these integer keys.

    A run that continues in the next batch is carried over, so memory is one
    batch and one group.
    """
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        columns = [table.column(key).to_numpy() for key in keys]
        changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        edges = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(edges, edges[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows:
        yield rest


def vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long, non-null vectors as a matrix in double precision."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
