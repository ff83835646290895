"""Distributed selection: find the k-th smallest row without sorting (Saukas and Song 1998).

Each task reports the median and count of its remaining keys, and the weighted median of those medians is the
pivot. Half of all keys belong to tasks whose median is at most the pivot, and half of those keys are at most
their task's median. The same holds above the pivot, so each pass eliminates at least a quarter of the keys.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pixelmill import workspace
from pixelmill.llm.tasks import arrow_schema

Key = tuple[int, ...]

_BELOW, _EQUAL, _ABOVE = range(3)
_MEDIANS_SCHEMA = "side int, size bigint, median array<bigint>"

# Restage the keys once only this fraction of them remains, so the total number of rows scanned across all
# passes stays linear in the input size.
_RESTAGED_SHARE = 1 / 16


@dataclass(frozen=True)
class SelectionResult:
    """The selected ``key`` and the number of keys ``remaining`` before each pass."""

    key: Key
    remaining: tuple[int, ...]


def select_key(keys: DataFrame, rank: int) -> SelectionResult:
    """Return the row at the zero-based ``rank`` of ``keys`` when ordered by all columns.

    Columns must be non-null integers; duplicate rows are allowed. The DataFrame is scanned several times but
    never shuffled, and the driver collects at most three small rows per task in each pass. Raises ``IndexError``
    if ``rank`` is out of range.
    """
    key = as_key(keys.columns)
    medians = _collect_partition_medians(keys, lit(_BELOW))[_BELOW]
    n_stored, remaining = _size(medians), []
    if not 0 <= rank < n_stored:
        raise IndexError(f"there is no place {rank} among {n_stored} keys")

    bounds = {}
    with workspace.staging(keys.sparkSession):
        while True:
            remaining.append(_size(medians))
            candidates = keys.filter(
                bounds.get(_BELOW, lit(True)) & bounds.get(_ABOVE, lit(True))
            )
            if remaining[-1] <= n_stored * _RESTAGED_SHARE:
                keys = candidates = workspace.stage(candidates)
                n_stored = remaining[-1]

            pivot = weighted_median(medians)
            is_below, is_above = key < key_literal(pivot), key > key_literal(pivot)
            medians_by_side = _collect_partition_medians(
                candidates,
                when(is_below, _BELOW).when(is_above, _ABOVE).otherwise(_EQUAL),
            )
            n_below, n_equal = _size(medians_by_side[_BELOW]), _size(
                medians_by_side[_EQUAL]
            )
            if rank < n_below:
                medians, bounds[_BELOW] = medians_by_side[_BELOW], is_below
            elif rank < n_below + n_equal:
                return SelectionResult(pivot, tuple(remaining))
            else:
                medians, bounds[_ABOVE] = medians_by_side[_ABOVE], is_above
                rank -= n_below + n_equal


def weighted_median(medians: Sequence[tuple[Key, int]]) -> Key:
    """Return the smallest key whose cumulative weight is at least half of the total."""
    keys, weights = zip(*sorted(medians))
    cumulative_weights = list(accumulate(weights))
    return keys[bisect_left(cumulative_weights, (cumulative_weights[-1] + 1) // 2)]


def as_key(columns: Sequence[Column | str]) -> Column:
    """Combine integer columns into a struct that compares lexicographically."""
    parts = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(part.cast("bigint").alias(f"k{i}") for i, part in enumerate(parts)))


def key_literal(key: Key) -> Column:
    return as_key([lit(part) for part in key])


def _collect_partition_medians(
    keys: DataFrame, side: Column
) -> list[list[tuple[Key, int]]]:
    """Collect each partition's median key and key count, grouped by side of the pivot."""
    schema = arrow_schema(_MEDIANS_SCHEMA)

    def compute_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if chunks:
            rows = np.concatenate(chunks)
            groups = (
                (int(side_id), rows[rows[:, 0] == side_id, 1:])
                for side_id in np.unique(rows[:, 0])
            )
            summaries = [
                {"side": side_id, "size": len(group), "median": _median(group)}
                for side_id, group in groups
            ]
            yield pa.RecordBatch.from_pylist(summaries, schema)

    medians_by_side = [[], [], []]
    for row in (
        keys.select(side.alias("_side"), "*")
        .mapInArrow(compute_medians, _MEDIANS_SCHEMA)
        .collect()
    ):
        medians_by_side[row.side].append((tuple(row.median), row["size"]))
    return medians_by_side


def _median(rows: np.ndarray) -> list[int]:
    """Find the lexicographic median row in linear time, narrowing to the tied rows one column at a time."""
    rank = (len(rows) - 1) // 2
    for column in range(rows.shape[1]):
        values = rows[:, column]
        pivot = np.partition(values, rank)[rank]
        rank -= np.count_nonzero(values < pivot)
        rows = rows[values == pivot]
    return rows[0].tolist()


def _size(medians: Sequence[tuple[Key, int]]) -> int:
    return sum(size for _, size in medians)
