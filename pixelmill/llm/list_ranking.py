"""Compute prefix sums over linked lists whose elements are distributed across a DataFrame.

Each pass repartitions the elements. Each task finds the contiguous sublists within its partition, ranks them by
pointer jumping and contracts each into a single element with the same total weight. The contracted lists are
ranked recursively, and their prefix sums are then propagated back down (after Helman and JáJá 1999).

The first pass partitions by the caller's approximate ordering. Later passes do not depend on it: each element is
randomly partitioned by either its own id or its successor's, which shortens any list by a quarter in
expectation (Anderson and Miller 1990). Each task processes at most about ``task_rows`` elements.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from pixelmill import workspace
from pixelmill.operators.joins import lookup_join

TASK_ROWS = 1 << 20


def rank_lists(
    df: DataFrame,
    weight_cols: Sequence[str],
    order_hint_cols: Sequence[str] = ("id",),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Replace each of ``weight_cols`` with its exclusive prefix sum along the list, and drop ``next``.

    ``id`` must be unique, and ``next`` must be the successor's id, or null at the end of a list. Weights must be
    integers; a constant weight of 1 gives the zero-based rank. The closer adjacent elements are when sorted by
    ``order_hint_cols``, the fewer passes are needed. A cycle fails the job.
    """
    spark = df.sparkSession
    with workspace.staging(spark) as keep:
        n_tasks = max(
            spark.sparkContext.defaultParallelism, -(-df.count() // task_rows)
        )
        partitioned_df, passes = df.repartitionByRange(n_tasks, *order_hint_cols), []
        while True:
            contracted_df = workspace.stage(_contract(partitioned_df, weight_cols))
            passes.append(contracted_df.drop("_stretch"))
            sublists_df = contracted_df.filter(isnotnull("_stretch")).select(
                "id", "_stretch.*"
            )
            n_sublists, n_links = sublists_df.agg(count("*"), count("next")).first()
            if n_links == 0:
                break
            n_tasks = -(-n_sublists // task_rows)
            partitioned_df = sublists_df.repartitionById(
                n_tasks, pmod(_contraction_key(len(passes)), lit(n_tasks)).cast("int")
            )

        ranked_df = passes.pop()
        while passes:
            offsets_df = ranked_df.select(
                col("id").alias("_head"), struct(*weight_cols).alias("_start")
            )
            prefix_sums = {
                name: col(name) + col("_start")[name] for name in weight_cols
            }
            ranked_df = (
                lookup_join(passes.pop(), offsets_df, ["_head"])
                .withColumns(prefix_sums)
                .drop("_start")
            )
            ranked_df = workspace.stage(ranked_df) if passes else ranked_df
        return keep(ranked_df.select(df.drop("next").columns))


def _contraction_key(salt: int) -> Column:
    """Return a random partition key that co-locates an element and its successor if both pick the successor's id."""
    use_own_id = (xxhash64(lit(f"coin {salt}"), "id") < 0) | isnull("next")
    return xxhash64(
        lit(f"task {salt}"), when(use_own_id, col("id")).otherwise(col("next"))
    )


def _contract(df: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Return each element with the ``_head`` of its partition-local sublist and its prefix sums from that head.

    Head rows also carry the contracted sublist in ``_stretch``.
    """
    sum_cols = [col(name).cast("bigint").alias(name) for name in weight_cols]
    passthrough_cols = df.drop("next", *weight_cols).columns
    added_cols = [
        *sum_cols,
        col("id").alias("_head"),
        struct("next", *sum_cols).alias("_stretch"),
    ]
    schema = df.select(*passthrough_cols, *added_cols).schema.toNullable()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            rows = pa.concat_batches(all_batches)
            successors = pc.index_in(rows["next"], rows["id"]).fill_null(-1).to_numpy()
            weights = np.stack(
                [rows[name].to_numpy().astype(np.int64) for name in weight_cols]
            )
            heads, prefix_sums = _pointer_jump(successors, weights)
            tails = np.flatnonzero(successors < 0)
            tail_by_head = np.zeros(len(rows), np.int64)
            tail_by_head[heads[tails]] = tails
            sublists = pa.StructArray.from_arrays(
                [
                    rows["next"].take(tail_by_head),
                    *(prefix_sums + weights).take(tail_by_head, axis=1),
                ],
                ["next", *weight_cols],
                mask=pa.array(heads != np.arange(len(rows))),
            )
            columns = [
                *rows.select(passthrough_cols).columns,
                *prefix_sums,
                rows["id"].take(heads),
                sublists,
            ]
            yield pa.record_batch(columns, schema.names)

    return df.mapInArrow(contract_partition, schema)


def _pointer_jump(
    successors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each element's list head and exclusive prefix sums by pointer jumping."""
    linked = np.flatnonzero(successors >= 0)
    heads = np.arange(len(successors))
    prefix_sums = np.zeros_like(weights)
    heads[successors[linked]], prefix_sums[:, successors[linked]] = (
        linked,
        weights[:, linked],
    )
    is_head = np.ones(len(successors), bool)
    is_head[successors[linked]] = False
    active = np.flatnonzero(~is_head[heads])
    for _ in range(len(successors).bit_length()):
        prefix_sums[:, active] += prefix_sums[:, heads[active]]
        heads[active] = heads[heads[active]]
        active = active[~is_head[heads[active]]]
    if len(active):
        raise ValueError("the elements form a cycle")
    return heads, prefix_sums
