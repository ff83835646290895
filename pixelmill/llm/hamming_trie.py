"""Self-join 64-bit fingerprints on Hamming distance by traversing pairs of binary trie nodes.

A single trie over the corpus would not fit in one task, and nothing can be pruned near its root. The bits are
therefore split into max_distance + 1 bands: two fingerprints within max_distance match on at least one band,
so they share the sub-trie keyed by that band's bits. Sub-tries are independent, and each is traversed by one
task. An oversized sub-trie is split again on its remaining bits, so skewed groups do not increase per-task work.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    transform,
)

from pixelmill import workspace
from pixelmill.functions.arrays import constant, let
from pixelmill.operators.joins import lookup_join
from pixelmill.operators.ordering import get_shuffle_partitions

MAX_LEAVES = 4096
_PAIRS_PER_BATCH = 1 << 17

# A sub-trie is identified by the bit positions on its path (a mask) and their values.
_SUB_TRIE_KEY = ["mask", "path"]


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct ``fingerprint`` values within ``max_distance``.

    Each sub-trie's matches are reduced to a spanning forest, which preserves the connected components.
    """
    if not 0 <= max_distance < 64 or max_leaves < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and max_leaves at least 2 ** max_distance"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves, same_trie_as_next in _batch_by_sub_trie(batches):
            roots = np.arange(len(leaves))
            for a, b in TrieForest(
                leaves.view(np.uint64), same_trie_as_next
            ).close_pairs(max_distance):
                _union_sets(roots, a, b)
            non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
            yield pa.record_batch(
                {"node": leaves[non_roots], "other": leaves[roots[non_roots]]}
            )

    return (
        _partition_fingerprints(fingerprints_df, max_distance + 1, max_leaves)
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession), *_SUB_TRIE_KEY
        )
        .sortWithinPartitions(*_SUB_TRIE_KEY, "fingerprint")
        .mapInArrow(build_edges, "node bigint, other bigint")
    )


def _partition_fingerprints(
    fingerprints_df: DataFrame, n_bands: int, max_leaves: int
) -> DataFrame:
    """Assign each fingerprint to all of its sub-tries, splitting any with more than ``max_leaves`` leaves."""
    # Spark does not constant-fold lambdas, so compute the initial masks once up front.
    [band_masks] = (
        fingerprints_df.sparkSession.range(0, 1, 1, 1)
        .select(_extend_masks(col("id"), n_bands))
        .first()
    )
    pending_df = fingerprints_df.select(
        "fingerprint", explode(constant(band_masks, "array<bigint>")).alias("deeper")
    )
    assigned_dfs = []
    while True:
        path = col("fingerprint").bitwiseAND(col("deeper"))
        leaves_df = pending_df.select(
            col("deeper").alias("mask"), path.alias("path"), "fingerprint"
        )
        oversized_df = (
            leaves_df.groupBy(_SUB_TRIE_KEY).count().filter(col("count") > max_leaves)
        )
        child_mask = explode(_extend_masks(col("mask"), n_bands)).alias("deeper")
        splits_df = workspace.stage(oversized_df.select(*_SUB_TRIE_KEY, child_mask))
        if splits_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, leaves_df)
        joined_df = lookup_join(leaves_df, splits_df, _SUB_TRIE_KEY, "left")
        assigned_dfs.append(joined_df.filter(isnull("deeper")).drop("deeper"))
        pending_df = workspace.stage(
            joined_df.filter(isnotnull("deeper")).select("fingerprint", "deeper")
        )


def _extend_masks(mask: Column, n_bands: int) -> Column:
    """Split the unset bits of ``mask`` round-robin into bands and return one extended mask per band."""
    unset_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get(mask, bit) == 0
    )

    def set_bit(acc: Column, bit: Column) -> Column:
        return acc.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))

    def add_band(bits: Column, band: Column) -> Column:
        return aggregate(
            F.filter(bits, lambda _, index: index % n_bands == band), mask, set_bit
        )

    return let(
        unset_bits,
        lambda bits: transform(
            lit(list(range(n_bands))), lambda band: add_band(bits, band)
        ),
    )


def _batch_by_sub_trie(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted leaves in batches of whole sub-tries, flagging each leaf that shares a sub-trie with the next."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in (*_SUB_TRIE_KEY, "fingerprint")],
            ]
        )
        same_trie_as_next = (buffer[:2, 1:] == buffer[:2, :-1]).all(axis=0)
        if boundary := np.flatnonzero(~same_trie_as_next).max(initial=-1) + 1:
            yield buffer[2, :boundary], same_trie_as_next[: boundary - 1]
            buffer = buffer[:, boundary:]
    if buffer.size:
        yield buffer[2], np.ones(buffer.shape[1] - 1, bool)


class TrieForest:
    """Path-compressed binary tries over runs of sorted, distinct fingerprints.

    Nodes 0 to n-1 are the leaves, and node n+i is the branch between leaves i and i+1. A node's height
    is the number of low-order bits after the common prefix of its leaves.
    """

    def __init__(self, leaves: np.ndarray, same_trie_as_next: np.ndarray):
        n = len(leaves)
        diff_bits = np.where(same_trie_as_next, leaves[:-1] ^ leaves[1:], np.uint64(0))
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> np.uint64(shift)
        self._bits = np.concatenate([leaves, leaves[:-1]])
        self._height = np.concatenate(
            [np.zeros(n, np.uint8), np.bitwise_count(diff_bits)]
        )
        self._left, self._right = np.zeros((2, 2 * n), np.int64)

        # Build bottom-up: each branch merges the two completed subtrees adjacent to it.
        subtree_root = np.arange(n)
        opposite_end = np.arange(n)
        for height in np.unique(self._height)[1:]:
            splits = np.flatnonzero(self._height[n:] == height)
            first = opposite_end[splits]
            last = opposite_end[splits + 1]
            self._left[n + splits], self._right[n + splits] = (
                subtree_root[splits],
                subtree_root[splits + 1],
            )
            subtree_root[first] = subtree_root[last] = n + splits
            opposite_end[first], opposite_end[last] = last, first

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of leaves in the same trie that differ in at most ``max_distance`` bits, exactly once.

        A node pair is pruned as soon as the prefix bits fixed in both nodes exceed that distance. Otherwise the
        higher node is replaced by its children. Depth-first traversal bounds memory usage.
        """
        branches = np.flatnonzero(self._height)
        stack = [(self._left[branches], self._right[branches])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack.append((a[_PAIRS_PER_BATCH:], b[_PAIRS_PER_BATCH:]))
                a, b = a[:_PAIRS_PER_BATCH], b[:_PAIRS_PER_BATCH]
            swap = self._height[a] < self._height[b]
            high = np.where(swap, b, a)
            low = np.where(swap, a, b)
            suffix_bits = self._height[high]
            within_distance = (
                np.bitwise_count((self._bits[high] ^ self._bits[low]) >> suffix_bits)
                <= max_distance
            )
            is_match = within_distance & (suffix_bits == 0)
            should_expand = within_distance & (suffix_bits > 0)
            if is_match.any():
                yield high[is_match], low[is_match]
            if should_expand.any():
                high = high[should_expand]
                low = low[should_expand]
                stack.append(
                    (
                        np.concatenate([self._left[high], self._right[high]]),
                        np.tile(low, 2),
                    )
                )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
