"""Tree aggregation of model-sized vectors across the tasks of a job."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from pixelmill import workspace

# Training collects a sum on every update, so multiple partial sums are collected only up to this total size.
MAX_COLLECT_BYTES = 8 << 20

# Above that size, they are merged on the executors FAN_IN at a time, with one chunk of values per group.
FAN_IN = 32
CHUNK_SIZE = 1 << 18

_PARTIAL_SUM_SCHEMA = "task bigint, vector bigint, start bigint, values binary"

AccumulateFn = Callable[[Iterator[pa.RecordBatch], list[np.ndarray]], None]


def sum_over_partitions(
    df: DataFrame,
    max_partitions: int,
    layout: Sequence[tuple[int, np.dtype]],
    accumulate: AccumulateFn,
    max_collect_bytes: int = MAX_COLLECT_BYTES,
) -> list[np.ndarray]:
    """Sum vectors of the sizes and dtypes in ``layout`` over all partitions of ``df``.

    ``accumulate(batches, vectors)`` adds one partition's contribution to zero-initialized vectors. Each
    task and the driver hold only a bounded number of partial sums. These are added in partition order,
    so the result does not depend on task completion order.
    """
    with workspace.passing_shuffles(df.sparkSession):
        partials = sum_on_executors(
            df, max_partitions, layout, accumulate, max_collect_bytes
        ).toArrow()
    totals = [np.zeros(size, dtype) for size, dtype in layout]
    for vector_id, start, values in _iter_partials_by_task(partials, layout):
        totals[vector_id][start : start + len(values)] += values
    return totals


def sum_on_executors(
    df: DataFrame,
    max_partitions: int,
    layout: Sequence[tuple[int, np.dtype]],
    accumulate: AccumulateFn,
    stop_at_bytes: int = 0,
) -> DataFrame:
    """Like :func:`sum_over_partitions`, but return chunk rows: the ``values`` of each ``vector`` at offset ``start``.

    Merging stops once the partial sums total no more than ``stop_at_bytes``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = [np.zeros(size, dtype) for size, dtype in layout]
        accumulate(batches, vectors)
        task_id = TaskContext.get().partitionId()
        for vector_id, vector in enumerate(vectors):
            for start in range(0, len(vector), CHUNK_SIZE):
                yield _make_partial_batch(
                    task_id, vector_id, start, vector[start : start + CHUNK_SIZE]
                )

    def merge_partials(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        task_id, vector_id, start = (part.as_py() for part in key)
        total = sum(values for *_, values in _iter_partials_by_task(group, layout))
        return pa.table(_make_partial_batch(task_id, vector_id, start, total))

    partials = df.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    n_partials = max_partitions
    bytes_per_partial = sum(size * np.dtype(dtype).itemsize for size, dtype in layout)
    while n_partials > 1 and n_partials * bytes_per_partial > stop_at_bytes:
        with_parent = partials.withColumn("parent", floor(col("task") / FAN_IN))
        partials = with_parent.groupBy("parent", "vector", "start").applyInArrow(
            merge_partials, _PARTIAL_SUM_SCHEMA
        )
        n_partials = -(-n_partials // FAN_IN)
    return partials


def _make_partial_batch(
    task_id: int, vector_id: int, start: int, values: np.ndarray
) -> pa.RecordBatch:
    row = {
        "task": task_id,
        "vector": vector_id,
        "start": start,
        "values": values.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _iter_partials_by_task(
    partials: pa.Table, layout
) -> Iterator[tuple[int, int, np.ndarray]]:
    vector_ids = partials["vector"].to_pylist()
    starts = partials["start"].to_pylist()
    for row in np.argsort(partials["task"].to_numpy(), kind="stable"):
        values = partials["values"][row].as_buffer()
        yield vector_ids[row], starts[row], np.frombuffer(
            values, layout[vector_ids[row]][1]
        )
