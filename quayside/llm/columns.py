"""Add a column that Python computes, with memory bounded by a few megabytes of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

PART_BYTES = 1 << 20


def _row_bytes(column: pa.Array) -> np.ndarray:
    """Rough size of each value of a text, binary or list column."""
    lengths = column.value_lengths() if pa.types.is_list(column.type) else pc.binary_length(column)
    return np.asarray(lengths.fill_null(0)).astype(np.int64) * (4 if pa.types.is_list(column.type) else 1)


def with_column(docs: DataFrame, result: str, kind: DataType, source: str, compute: Callable[[pa.Array], pa.Array],
                drop_source: bool = False) -> DataFrame:
    """Add ``result``, computed from the column ``source``; a column of that name is replaced.

    Unlike a column function, which returns a whole batch of rows at once, this
    passes rows on about a megabyte of ``source`` at a time.  It suits results
    larger than their source.
    """
    kept = [name for name in docs.columns if name != result and not (drop_source and name == source)]
    schema = StructType([docs.schema[name] for name in kept]).add(result, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(_row_bytes(batch.column(source)))
            first = 0
            while first < batch.num_rows:
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), compute(part.column(source))], [*kept, result])
                first = last

    return docs.mapInArrow(run, schema)


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The given names for helper columns, lengthened where ``docs`` has such a column."""
    taken = {name.lower() for name in docs.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
