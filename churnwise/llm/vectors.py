"""Sums over all vectors of a table, worked out in numpy where the vectors are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that are multiplied together.
ROWS_TOGETHER = 4096


def matrix_of(column: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def array_total(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``partial`` over all vectors, one array from each task."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            vectors = matrix_of(batch.column(0))
            for first in range(0, len(vectors), ROWS_TOGETHER):
                part = partial(vectors[first : first + ROWS_TOGETHER])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.mapInArrow(summed, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.column("value").to_numpy()[np.argsort(cells.column("cell").to_numpy())]
