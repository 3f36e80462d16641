"""Large arrays of counters that all tasks add to, merged block by block."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16


def sum_counters(
    frame: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None], finish: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Let every task ``add`` its batches to ``size`` counters, and sum the tasks' counters.

    ``size`` is a multiple of ``BLOCK``.  ``finish`` turns each summed block into
    the form that is returned, in which the whole array reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            add(batch, counts)
        for k, block in enumerate(counts.reshape(-1, BLOCK)):
            if block.any():
                planes = block.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()), "counts": [zlib.compress(planes, 1)]})

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for planes in table.column("counts").to_pylist():
            total += np.frombuffer(zlib.decompress(planes), np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(-1)
        return pa.table({"block": table.column("block")[:1], "sums": [finish(total).tobytes()]})

    merged = frame.mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(merge, "block int, sums binary")
    empty = finish(np.zeros(BLOCK, np.int64))
    sums = np.repeat(empty[None], size // BLOCK, axis=0)
    for row in merged.toLocalIterator():
        sums[row.block] = np.frombuffer(row.sums, empty.dtype)
    return sums.reshape(-1)
