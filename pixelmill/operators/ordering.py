"""Row positions and running totals in sort order, without moving a table or group to a single partition.

Rows are range-partitioned into blocks by sort key. Only the small table of block totals is accumulated
across blocks; each block is then sorted independently. A row's block depends only on its own
values, so the assignment is stable across passes and task retries. The input is read more than once and
must be deterministic; checkpoint it first if it is expensive to compute.
"""

import operator
from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from pixelmill.functions.arrays import constant, let
from pixelmill.functions.draws import random_key

Keys = Sequence[Column | str]

BLOCKS_PER_TASK = 16
_MIN_ROWS_PER_TASK = 10_000

# Limits how many boundary keys and block sizes are collected to the driver and embedded in the query plan.
MAX_BLOCKS = 1 << 15


class Ordering:
    """An ascending ordering of a DataFrame by sort keys that together uniquely identify a row."""

    def __init__(self, df: DataFrame, order_by: Keys, block: Column | None = None):
        self._df = df
        self._order_by = list(order_by)
        self._block = range_blocks(df, order_by) if block is None else block
        block_sizes = dict(
            df.select(self._block.alias("block")).groupBy("block").count().collect()
        )
        block_ids = range(max(block_sizes, default=0) + 1)
        self._starts = list(
            accumulate((block_sizes.get(b, 0) for b in block_ids), initial=0)
        )

    @classmethod
    def random(
        cls, df: DataFrame, id_column: str, seed: int, purpose: str
    ) -> "Ordering":
        """Create a uniformly random ordering that depends only on ``seed``, ``purpose`` and the row IDs."""
        key = random_key(seed, purpose, id_column)
        bits = _get_block_count(df.sparkSession).bit_length() - 1
        block = (shiftright(key, 64 - bits) + 2 ** (bits - 1)).cast("int")
        return cls(df, [key, id_column], block)

    @property
    def count(self) -> int:
        return self._starts[-1]

    def numbered(self) -> DataFrame:
        """Return all rows with their zero-based position as ``pos``.

        Even small inputs are partitioned across the cores, since callers go on to expand or train on the rows.
        """
        spark = self._df.sparkSession
        n_partitions = max(
            spark.sparkContext.defaultParallelism, self.count // _MIN_ROWS_PER_TASK
        )
        blocks_df = self._df.withColumn("_block", self._block)
        return self._number(
            blocks_df.repartition(
                min(n_partitions, get_shuffle_partitions(spark)), "_block"
            )
        )

    def take(self, *ranges: range) -> DataFrame:
        """Return the rows whose ``pos`` is in any of the ranges, sorting only the blocks that contain them."""
        pos_bounds = [(r.start, r.stop - 1) for r in ranges]
        block_bounds = [
            tuple(bisect_right(self._starts, p) - 1 for p in bounds)
            for bounds in pos_bounds
        ]
        blocks_df = self._df.withColumn("_block", self._block)
        pruned_df = blocks_df.filter(
            let(col("_block"), lambda block: _in_any_range(block, block_bounds))
        )
        return self._number(pruned_df).filter(_in_any_range(col("pos"), pos_bounds))

    def before(self, position: int) -> Column:
        """Return a predicate that matches the first ``position`` rows. Applying it requires no shuffle."""
        if not 0 < position < self.count:
            return lit(position > 0)
        key = _sort_key(self._order_by)
        boundary_df = self.take(range(position, position + 1)).select(key.alias("key"))
        boundary_key = struct(*map(lit, boundary_df.collect()[0].key))
        return key < boundary_key.cast(boundary_df.schema["key"].dataType.toNullable())

    def _number(self, blocks_df: DataFrame) -> DataFrame:
        block_offset = get(constant(self._starts, "array<bigint>"), "_block")
        row_number = F.row_number().over(
            Window.partitionBy("_block").orderBy(*self._order_by)
        )
        return blocks_df.withColumn("pos", block_offset + row_number - 1).drop("_block")


def range_blocks(df: DataFrame, order_by: Keys, max_blocks: int = MAX_BLOCKS) -> Column:
    """Return a block ID that is non-decreasing in sort order.

    Up to about ``max_blocks`` range boundaries are sampled from ``df``. The sample only balances
    the block sizes: results are exact for any DataFrame that has the key columns.
    """
    key = _sort_key(order_by)
    keys_df = df.select(key.alias("key"))
    n_blocks = min(_get_block_count(df.sparkSession), max_blocks)
    sample = (
        keys_df.sample(n_blocks / max(df.count(), n_blocks), seed=0)
        .select(to_json("key"))
        .collect()
    )
    sample_json = lit(f"[{','.join(row[0] for row in sample)}]")
    boundaries = sort_array(
        from_json(sample_json, ArrayType(keys_df.schema["key"].dataType))
    )
    strides = [2**bit for bit in reversed(range(len(sample).bit_length()))]

    def binary_search(value: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            can_advance = get(boundaries, offset + stride - 1) <= value
            return when(can_advance, offset + stride).otherwise(offset)

        return aggregate(constant(strides, "array<int>"), lit(0), advance)

    return let(key, binary_search)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Keys,
    block: Column | None = None,
    **totals: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add ``pos``, ``group_size`` and running totals over the preceding rows within each group.

    ``name=(F.sum, value)`` adds the sum of ``value`` over the preceding rows (null for the first
    row); ``F.min`` and ``F.max`` are also supported. A group of any size is distributed across tasks:
    each block gets one extra row, sorted first, that holds the totals of the preceding blocks.
    """
    if block is None:
        block = range_blocks(df, [*by, *order_by])
    totals = {"pos": (F.sum, lit(1).cast("bigint")), **totals}

    def aggregate_preceding(window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: agg_fn(name).over(frame) for name, (agg_fn, _) in totals.items()}

    blocks_df = df.withColumns(
        {"_block": block, **{name: v for name, (_, v) in totals.items()}}
    )
    group_window = Window.partitionBy(*by).orderBy("_block")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocks_df.groupBy(*by, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
        .withColumns(
            {
                **aggregate_preceding(group_window),
                "_size": F.sum("pos").over(full_group_window),
            }
        )
    )
    is_data_row = col("_size").isNull()
    block_window = Window.partitionBy(*by, "_block").orderBy(is_data_row, *order_by)
    group_size = F.max("_size").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({**aggregate_preceding(block_window), "group_size": group_size})
        .filter(is_data_row)
        .withColumn("pos", zeroifnull("pos"))
        .drop("_block", "_size")
    )


def get_latest_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the highest ``order_by`` values, partially aggregating before the shuffle."""
    value_columns = [name for name in df.columns if name not in by]
    latest_record = max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    return (
        df.groupBy(*by).agg(latest_record).select(*by, "winner.*").select(*df.columns)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_block_count(spark: SparkSession) -> int:
    return min(BLOCKS_PER_TASK * get_shuffle_partitions(spark), MAX_BLOCKS)


def _sort_key(order_by: Keys) -> Column:
    columns = (col(c) if isinstance(c, str) else c for c in order_by)
    return struct(*(column.alias(f"k{i}") for i, column in enumerate(columns)))


def _in_any_range(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    return reduce(
        operator.or_, (value.between(*bounds) for bounds in ranges), lit(False)
    )
