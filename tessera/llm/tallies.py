"""Counts over a fixed range of numbers, such as vocabulary ids or hash buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.session import ship_package

#: Neighbouring counts that travel together.
BLOCK = 1 << 10


def _blocks(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    seen = [b for b, counts in sums.items() if counts.any()]
    return pa.RecordBatch.from_arrays(
        [pa.array(seen, pa.int32()), pa.array([sums[b].tobytes() for b in seen], pa.binary())], names=["block", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
    yield _blocks(sums)


def tally(rows: DataFrame, numbers: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How often each of 0 ... size - 1 occurs in the arrays that ``numbers`` yields for the rows of a task.

    Every task keeps one array of ``size`` counts. These are added up by block
    in a shuffle, so what reaches the driver has ``size`` counts, however many
    rows and tasks there are.
    """
    ship_package(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
        for found in numbers(batches):
            counts += np.bincount(found, minlength=len(counts))
        yield _blocks(dict(enumerate(counts.reshape(-1, BLOCK))))

    kind = "block int, counts binary"
    total = np.zeros(-(-size // BLOCK) * BLOCK, np.int64)
    for r in rows.mapInArrow(count, kind).repartition("block").mapInArrow(_add, kind).collect():
        total[r["block"] * BLOCK:(r["block"] + 1) * BLOCK] = np.frombuffer(r["counts"], np.int64)
    return total[:size]
