"""Small helpers for work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Rows taken at a time inside a batch, so that a task holds the results of few texts at once.
ROWS_AT_ONCE = 500


def texts(column: pa.Array) -> list[str]:
    """The strings of a column, null as the empty string."""
    return [t or "" for t in column.to_pylist()]


def map_rows(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to slices of every Arrow batch of ``df``; ``schema`` describes its result."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield work(batch.slice(start, ROWS_AT_ONCE))

    return df.mapInArrow(run, schema)


def batch_of(**columns) -> pa.RecordBatch:
    """A record batch from named Arrow arrays."""
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
