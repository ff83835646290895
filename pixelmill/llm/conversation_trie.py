"""Build a prefix trie of conversations and compute the tokens saved by prefix sharing (Tarjan and Vishkin 1985).

Conversations that start with the same turns can share computation through prefix caching or packed training.
Each trie node is a distinct prefix. Aggregating subtrees bottom-up would take one pass per level, so this module
uses an Euler tour: every node has an entry arc and an exit arc, and each arc points to the next in the tour.
A subtree is then a contiguous range of that list, and its sum is the difference of two running totals.
The number of passes is independent of the tree's depth and shape.

Texts are hashed to 128-bit digests on read. A node is identified by its minimum conversation ID and its depth.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.llm.corpus import WORD_PATTERN, null_to_empty
from pixelmill.llm.list_ranking import TASK_ROWS, rank_lists
from pixelmill.llm.tasks import arrow_schema
from pixelmill.operators.ordering import range_blocks, with_running_totals

# Each 128-bit digest is stored as two 64-bit columns.
_KEY = ("key0", "key1")
_PARENT = ("parent0", "parent1")
_NODE_ID_COLUMNS = ("conv_id", "depth")

# Depths or IDs that differ only in this many low-order bits are processed in the same block.
_RUN_BITS = 12

_DIGEST_SCHEMA = "key0 bigint, key1 bigint, ends_sha256 binary"
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie:
    """Prefix trie built from a DataFrame of turns with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` within each conversation, nulls first. Rows with the same turn number are separate
    turns, ordered by digest. A null role or text is treated as empty, and text is never truncated. Rows with a null
    ``conv_id`` are dropped. Pass ``conv_ids`` to also include conversations with no turns. Token counts default to
    word counts unless ``n_tokens`` names a count column. Other columns are ignored. If there are no conversations,
    the trie has no nodes.

    Data skew is supported: one conversation may contain most of the turns, and one node most of the conversations.
    """

    def __init__(
        self,
        turns_df: DataFrame,
        conv_ids: DataFrame | None = None,
        n_tokens: str | None = None,
    ):
        with workspace.staging(turns_df.sparkSession) as keep:
            hashed_df = workspace.stage(
                _hash_turns(turns_df.filter(isnotnull("conv_id")), n_tokens)
            )
            self._visits = keep(_visits(hashed_df, conv_ids))

    def nodes(self, task_rows: int = TASK_ROWS) -> DataFrame:
        """Return one row per node, including the root at depth 0.

        ``conv_id`` and ``parent_conv_id`` are the minimum conversation IDs of the node and its parent. ``n_convs``
        counts the conversations sharing the prefix, and ``n_tokens`` the tokens in its last turn. ``n_leaves`` and
        ``saved_tokens`` are subtree totals, where each node saves ``(n_convs - 1) * n_tokens``. ``n_ends`` counts
        the conversations ending at the node, and ``ends_sha256`` hashes their comma-separated IDs in ascending
        order. ``tour_enter`` and ``tour_exit`` are Euler tour positions: a node is a descendant of another if and
        only if its positions lie between the other's.
        """
        with workspace.staging(self._visits.sparkSession) as keep:
            nodes_df = keep(
                _aggregate_nodes(self._visits).join(
                    _hash_terminal_ids(self._visits), list(_KEY), "left"
                )
            )
            # Nodes with the same conv_id form a path, and siblings are visited in ID order.
            tour_df = rank_lists(
                workspace.stage(_build_euler_tour_arcs(nodes_df)),
                ("place", "leaves", "saved"),
                _NODE_ID_COLUMNS,
                task_rows,
            )
            subtrees_df = keep(_aggregate_subtrees(tour_df))
        digest = coalesce(lower(F.hex("ends_sha256")), sha2(lit(""), 256))
        return (
            nodes_df.drop(*_KEY, *_PARENT)
            .join(subtrees_df, list(_NODE_ID_COLUMNS))
            .withColumn("ends_sha256", digest)
        )

    def endings(self) -> DataFrame:
        """Return ``conv_id``, ``n_turns`` and ``digest`` for each conversation. Exact duplicates share a digest."""
        digest = lower(concat(*(lpad(F.hex(key_col), 16, "0") for key_col in _KEY)))
        return self._visits.filter("ends").select(
            "conv_id", col("depth").alias("n_turns"), digest.alias("digest")
        )


def _hash_turns(df: DataFrame, n_tokens: str | None) -> DataFrame:
    length = (
        zeroifnull(n_tokens)
        if n_tokens
        else regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
    )
    hashes = (
        xxhash64(lit(name), null_to_empty("role"), null_to_empty("text")).alias(name)
        for name in _KEY
    )
    row_id = monotonically_increasing_id().alias("serial")
    return df.select(
        col("conv_id").cast("bigint"),
        "turn",
        *hashes,
        length.cast("bigint").alias("n_tokens"),
        row_id,
    )


def _visits(hashed_df: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and node on its path, with the node and parent digests.

    A node's digest is the XOR of its turns' digests, each hashed with its position. This can be
    accumulated in blocks regardless of conversation length. The root's digest is zero.
    """
    indexed_df = with_running_totals(hashed_df, ["conv_id"], ["turn", *_KEY, "serial"])
    turns_df = indexed_df.select(
        "conv_id",
        (col("pos") + 1).alias("depth"),
        (col("pos") + 1 == col("group_size")).alias("ends"),
        "n_tokens",
        *(xxhash64(key_col, "pos").alias(key_col) for key_col in _KEY),
    )
    turns_df = workspace.stage(turns_df)
    prefix_aggs = {
        parent_col: (bit_xor, col(key_col))
        for parent_col, key_col in zip(_PARENT, _KEY)
    }
    prefixes_df = with_running_totals(
        turns_df, ["conv_id"], ["depth"], shiftright("depth", _RUN_BITS), **prefix_aggs
    )
    visits_df = prefixes_df.fillna(0, list(_PARENT)).withColumns(
        {
            key_col: col(key_col).bitwiseXOR(col(parent_col))
            for parent_col, key_col in zip(_PARENT, _KEY)
        }
    )

    conversations_df = turns_df.filter(col("depth") == 1).select(
        "conv_id", lit(False).alias("ends")
    )
    if conv_ids is not None:
        provided_ids_df = conv_ids.filter(isnotnull("conv_id")).select(
            col("conv_id").cast("bigint"), lit(True)
        )
        conversations_df = (
            conversations_df.union(provided_ids_df)
            .groupBy("conv_id")
            .agg(bool_and("ends").alias("ends"))
        )
    root_df = conversations_df.withColumns(
        {name: lit(0).cast("bigint") for name in ("depth", "n_tokens", *_KEY)}
    )
    return visits_df.drop("pos", "group_size").unionByName(
        root_df, allowMissingColumns=True
    )


def _aggregate_nodes(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy(*_KEY).agg(
        *(
            F.min(name).alias(name)
            for name in ("conv_id", "depth", "n_tokens", *_PARENT)
        ),
        count("*").alias("n_convs"),
        count_if("ends").alias("n_ends"),
    )


def _build_euler_tour_arcs(nodes_df: DataFrame) -> DataFrame:
    """Return an entry arc and an exit arc for every node, each pointing to the ``next`` arc in the Euler tour.

    The tour visits children in descending ID order. Each parent's group consists of a header row for the parent,
    its children in ascending order, and a footer row for the parent. For every row except the header, the next
    child to enter is in the preceding row; if there is no such child, the tour exits the parent. The header row
    propagates the parent's ID to its children.
    """
    header, child, footer = range(3)
    role, conv_id = col("role"), col("conv_id")
    roles = when(col("n_ends") < col("n_convs"), lit([header, footer])).otherwise(
        lit([footer])
    )
    saved_tokens = (col("n_convs") - 1) * col("n_tokens")
    parents_df = nodes_df.select(
        *_NODE_ID_COLUMNS,
        *_KEY,
        saved_tokens.alias("saved"),
        explode(roles).alias("role"),
    )
    children_df = nodes_df.select(
        *_NODE_ID_COLUMNS,
        *(col(parent).alias(key) for parent, key in zip(_PARENT, _KEY)),
    )
    combined_df = parents_df.unionByName(
        children_df.withColumn("role", lit(child)), allowMissingColumns=True
    )

    # A single task aggregates each group's blocks, so the block count must not exceed the rows per block.
    sibling_block = range_blocks(
        nodes_df, ["conv_id"], math.isqrt(nodes_df.count()) + 1
    )
    block = (
        when(role == header, -1)
        .when(role == footer, 2**31 - 1)
        .otherwise(sibling_block)
    )
    ordered_df = with_running_totals(
        combined_df,
        list(_KEY),
        ["conv_id"],
        block,
        parent_conv_id=(F.min, when(role == header, conv_id)),
        sibling=(F.max, when(role == child, conv_id)),
    )
    is_entry, depth = role == footer, col("depth")
    parent_depth = when(is_entry, depth).otherwise(depth - 1)
    next_child_arc = when(
        isnotnull("sibling"), _arc_id(col("sibling"), parent_depth + 1, lit(True))
    )
    parent_id = when(is_entry, conv_id).otherwise(col("parent_conv_id"))
    return ordered_df.filter(role != header).select(
        _arc_id(conv_id, depth, is_entry).alias("id"),
        next_child_arc.otherwise(_arc_id(parent_id, parent_depth, lit(False))).alias(
            "next"
        ),
        "conv_id",
        "depth",
        is_entry.alias("enters"),
        when(~is_entry, col("parent_conv_id")).alias("parent_conv_id"),
        when(is_entry, greatest(col("pos") - 1, lit(0))).alias("n_children"),
        lit(1).alias("place"),
        (is_entry & (col("pos") == 0)).cast("int").alias("leaves"),
        zeroifnull("saved").alias("saved"),
    )


def _arc_id(conv_id: Column, depth: Column, is_entry: Column) -> Column:
    """Return an arc's ID, or null if the node does not exist."""
    return concat(conv_id, when(is_entry, ">").otherwise("<"), depth)


def _aggregate_subtrees(tour_df: DataFrame) -> DataFrame:
    """Compute subtree totals as the difference between the running totals at each node's exit and entry arcs."""

    def total_at(is_entry: bool, total_col: str) -> Column:
        return F.max(when(col("enters") == is_entry, col(total_col)))

    return tour_df.groupBy(*_NODE_ID_COLUMNS).agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_children").alias("n_children"),
        (total_at(False, "leaves") - total_at(True, "leaves")).alias("n_leaves"),
        (total_at(False, "saved") - total_at(True, "saved")).alias("saved_tokens"),
        total_at(True, "place").alias("tour_enter"),
        total_at(False, "place").alias("tour_exit"),
    )


def _hash_terminal_ids(visits_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the IDs of the conversations that end at each node.

    SHA-256 must consume its input sequentially. IDs are therefore serialised in chunks across the cluster, and
    each node's chunks are streamed through a single task, which holds one at a time.
    """
    schema = arrow_schema(_DIGEST_SCHEMA)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for key, chunks in groupby(rows, lambda row: row[:-1]):
            digest = hashlib.sha256(next(chunks)[-1])
            for *_, chunk in chunks:
                digest.update(b"," + chunk)
            yield *key, digest.digest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    ids_csv = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks_df = (
        visits_df.filter("ends")
        .groupBy(*_KEY, shiftright("conv_id", _RUN_BITS).alias("run"))
        .agg(ids_csv.alias("ids"))
    )
    return (
        chunks_df.repartition(*_KEY)
        .sortWithinPartitions(*_KEY, "run")
        .drop("run")
        .mapInArrow(hash_partition, _DIGEST_SCHEMA)
    )
