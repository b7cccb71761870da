"""Sums of fixed-length arrays over all tasks of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 13


def array_slices(total: np.ndarray) -> pa.RecordBatch:
    """``(slice, part)`` rows of one task's array; all-zero slices are left out."""
    parts = [(k, total[k : k + SLICE]) for k in range(0, len(total), SLICE)]
    parts = [(k, part) for k, part in parts if part.any()]
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in parts], pa.int32()), pa.array([p.tobytes() for _, p in parts], pa.binary())],
        names=["slice", "part"],
    )


def sum_slices(slices: DataFrame, length: int, kind: type) -> np.ndarray:
    """The sum of all tasks' arrays; only this one array of ``length`` numbers reaches the driver."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(group["part"].iat[0]) // np.dtype(kind).itemsize, kind)
        for part in group["part"]:
            total += np.frombuffer(part, kind)
        return pd.DataFrame({"slice": [group["slice"].iat[0]], "part": [total.tobytes()]})

    total = np.zeros(length, kind)
    for row in slices.groupBy("slice").applyInPandas(add, "slice int, part binary").collect():
        part = np.frombuffer(row["part"], kind)
        total[row["slice"] : row["slice"] + len(part)] = part
    return total


def sum_over_tasks(
    rows: DataFrame, length: int, kind: type, fold: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Let each task fold its batches into one array, and add these arrays up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield array_slices(fold(batches))

    return sum_slices(rows.mapInArrow(run, "slice int, part binary"), length, kind)
