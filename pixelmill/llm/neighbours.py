"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A router is trained on a bounded sample (see :mod:`pixelmill.llm.partition_router`), and every row is assigned to
its most probable partition. Each query runs an exact search over its top few partitions. The number of probes
needed depends on the data, so it is calibrated: held-out rows are searched by brute force against all rows, and
the index probes the fewest partitions that reach the target recall on them.

As a table grows, oversized partitions are subdivided, each by a branch router trained in a task on a sample of
that partition's rows. The fraction of the table scanned per query therefore shrinks with table size.

The probed partitions are concatenated and split into equal-sized blocks. Small partitions share a block and a
large one spans many, so no task holds more than one block, regardless of data skew.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from pixelmill import workspace
from pixelmill.functions.arrays import all_finite, constant
from pixelmill.functions.draws import DEFAULT_SEED, random_key, uniform
from pixelmill.llm.partition_router import Router, train_router
from pixelmill.llm.tasks import arrow_schema
from pixelmill.networks.arrow import slice_batches, to_lists, to_matrix
from pixelmill.sources.tables import read_table, create_small_dataframe, write_table

logger = logging.getLogger(__name__)

DEFAULT_RECALL = 0.97

# Hard memory limits: 128 MB for the sample in double precision, and 32 MB for a block or a per-task sample.
# The branch router weights, which are sent to every task, are also capped at 32 MB.
MAX_SAMPLE_VALUES = 1 << 24
MAX_BLOCK_VALUES = 1 << 22
MAX_BRANCH_WEIGHTS = 1 << 23

_MIN_SAMPLE_PER_PARTITION = 16
_SAMPLE_PER_BRANCH_PARTITION = 128
_DISTANCES_PER_BATCH = 1 << 21

_BRANCH_SCHEMA = "centre array<double>, scale double, weights array<float>"
_ROUTER_SCHEMA = f"{_BRANCH_SCHEMA}, branches array<struct<{_BRANCH_SCHEMA}>>, sizes array<bigint>, recall array<double>"
_CANDIDATE_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index. Only training and probe calibration use samples; every row is indexed.

    The router is trained on at most ``sample_rows`` distinct vectors, each linked to its ``graph_degree`` nearest
    neighbours. There are ``partitions`` partitions, or one per 16 sampled vectors if that is fewer. Up to
    ``held_out_rows`` additional vectors are used to measure recall at ``graph_degree`` neighbours.

    A partition with more than ``partition_rows`` distinct vectors is split into enough subpartitions to meet that
    limit, up to ``max_division``. Its branch router is also trained on at most ``sample_rows`` vectors.
    """

    partitions: int = 256
    sample_rows: int = 8192
    held_out_rows: int = 256
    graph_degree: int = 10
    seed: int = DEFAULT_SEED
    partition_rows: int = 1024
    max_division: int = 128

    def __post_init__(self):
        row_limits = self.sample_rows, self.held_out_rows, self.partition_rows
        if min(self.partitions, self.max_division, self.graph_degree, *row_limits) < 1:
            raise ValueError(
                "the numbers of partitions, rows and neighbours must be positive"
            )


@dataclass(frozen=True, eq=False)
class PartitionIndex:
    """Indexed ``rows`` with their ``partition``, the partition ``sizes``, and the ``recall`` at 1, 2, 3... probes.

    A row is dropped, from both the index and the queries, if its id is null, or if its vector is null, empty or
    zero, has a null or non-finite component, or differs from the most common length. Duplicate rows are all
    indexed. Other columns are ignored, and searching an empty index returns no results.
    """

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    recall: np.ndarray

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PartitionIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns."""
        width_counts_df = (
            _filter_valid_vectors(vectors_df)
            .groupBy(array_size("embedding").alias("width"))
            .count()
        )
        most_common = width_counts_df.orderBy(desc("count"), "width").first()
        width = most_common.width if most_common else 1
        valid_df = _filter_valid_vectors(vectors_df, width)
        held_out_ids, held_out, sample = _draw_sample(valid_df, width, settings)
        graph = _neighbour_graph(vectors_df.sparkSession, sample, settings.graph_degree)
        n_partitions = max(
            1, min(settings.partitions, len(sample) // _MIN_SAMPLE_PER_PARTITION)
        )
        router = train_router(sample, graph, n_partitions, settings.seed)
        indexed_df, sizes = _assign_partitions(valid_df, router)
        if branches := _fit_branches(indexed_df, sizes, width, settings):
            router = replace(router, branches=branches)
            indexed_df, sizes = _assign_partitions(indexed_df, router)
        return cls(
            router,
            indexed_df,
            sizes,
            _recall_by_probes(
                router, indexed_df, held_out_ids, held_out, settings.graph_degree
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PartitionIndex":
        router_row = read_table(spark, f"{folder}/router").first()
        router = Router.from_state(router_row.asDict(recursive=True))
        return cls(
            router,
            read_table(spark, f"{folder}/rows"),
            np.array(router_row.sizes),
            np.array(router_row.recall),
        )

    def save(self, folder: str) -> None:
        """Write the ``rows`` and ``router`` tables read by :meth:`load`.

        Rows are sorted by partition, so a search can skip the row groups it does not probe.
        """
        partitioned_df = self.rows.withColumn(
            "origin", _row_location_hash()
        ).repartitionByRange("partition", "origin")
        write_table(
            partitioned_df.drop("origin").sortWithinPartitions("partition"),
            f"{folder}/rows",
        )
        state = (*self.router.state().values(), self.sizes, self.recall)
        write_table(
            create_small_dataframe(self.rows.sparkSession, [state], _ROUTER_SCHEMA),
            f"{folder}/router",
        )

    @property
    def width(self) -> int:
        return len(self.router.centre)

    def probes_for(self, recall: float) -> int:
        """Return the minimum number of probes that reached this recall on the held-out rows."""
        return min(int(np.searchsorted(self.recall, recall)) + 1, len(self.sizes))

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        probes: int | None = None,
        recall: float = DEFAULT_RECALL,
    ) -> DataFrame:
        """Return the ``k`` nearest rows found per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same columns as the indexed table and never match rows with their own id. ``score`` is the
        distance in double precision; ties are broken by the lower id. Queries are deduplicated. More than
        ``probes`` partitions are read if those contain too few rows, and probing all of them is a brute-force search.
        Partitions that no query probes are pruned at scan time, so a small query set shuffles few rows.
        """
        if k < 1 or (probes is not None and probes < 1):
            raise ValueError("k and probes must be positive")
        probes = probes or self.probes_for(recall)
        expected_recall = self.recall[min(probes, len(self.recall)) - 1]
        logger.info(
            "probing %d of %d partitions, for a recall of about %.3f",
            probes,
            len(self.sizes),
            expected_recall,
        )

        staged_queries_df = workspace.stage(
            self._probe(
                _filter_valid_vectors(queries_df, self.width).distinct(), k, probes
            )
        )
        sizes = self.sizes * _probed_partition_mask(staged_queries_df, len(self.sizes))
        spark = self.rows.sparkSession
        width = self.width
        n_rows = int(sizes.sum())
        block_rows = max(
            1,
            min(
                MAX_BLOCK_VALUES // width,
                -(-n_rows // spark.sparkContext.defaultParallelism),
            ),
        )
        offsets = np.cumsum(sizes) - sizes
        offset, size = (
            get(constant(values.tolist(), "array<bigint>"), "partition")
            for values in (offsets, sizes)
        )
        block_id = call_function(
            "div", offset + pmod(_row_location_hash(), size), lit(block_rows)
        ).cast("int")
        # Build a single SQL string so that thousands of partition ids reach the JVM in one call.
        partition_ids_sql = ", ".join(map(str, np.flatnonzero(sizes))) or "NULL"
        indexed_df = self.rows.filter(f"partition IN ({partition_ids_sql})").withColumn(
            "block", block_id
        )
        routed_queries_df = _route_queries(
            staged_queries_df, offsets, sizes, block_rows
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_blocks(batches, width, k)

        candidates_df = (
            indexed_df.unionByName(routed_queries_df, allowMissingColumns=True)
            .repartitionById(max(1, -(-n_rows // block_rows)), "block")
            .sortWithinPartitions("block", asc_nulls_last("partition"))
            .mapInArrow(search_batches, _CANDIDATE_SCHEMA)
        )
        return _select_top_k(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _probe(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        """Add each query's ``query_key`` and a ``probed`` bitmask of the partitions to search."""
        router = self.router
        sizes = self.sizes
        width = self.width

        @arrow_udf("binary")
        def build_probe_masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in slice_batches(
                batches, _rows_per_batch(max(width, len(sizes)))
            ):
                order = router.preferences(_matrix(batch, width))
                rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
                probed = np.zeros(order.shape, bool)
                np.put_along_axis(
                    probed,
                    order,
                    (np.arange(len(sizes)) < probes) | (rows_before <= k),
                    axis=1,
                )
                yield pa.array(
                    [row.tobytes() for row in np.packbits(probed, axis=1)], pa.binary()
                )

        return queries_df.withColumns(
            {
                "query_key": xxhash64("embedding"),
                "probed": build_probe_masks("embedding"),
            }
        )


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in the results, or None if there are no exact neighbours."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(join_keys).join(
        results_df.select(join_keys).distinct().withColumn("hit", lit(1)),
        join_keys,
        "left",
    )
    return hits_df.agg(try_divide(count("hit"), count("*"))).first()[0]


def find_nearest_candidates(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, vector) index pairs that include each query's ``k`` nearest neighbours, excluding its own id.

    A single matrix product gives all distances up to rounding error. Every vector that could be in the top ``k``
    within that error is included.
    """
    query_sq_norms = np.square(queries).sum(1)[:, None]
    sq_norms = np.square(vectors).sum(1)
    tolerance = 2 * (queries.shape[1] + 2) * np.finfo(np.float64).eps
    lower_bounds = queries @ (-2 * vectors.T)
    lower_bounds += (1 - tolerance) * sq_norms
    is_candidate = query_ids[:, None] != ids
    if len(ids) > k:
        upper_bounds = np.where(
            is_candidate, lower_bounds + 2 * tolerance * sq_norms, np.inf
        )
        is_candidate &= (
            lower_bounds
            <= np.partition(upper_bounds, k - 1, axis=1)[:, k - 1 : k]
            + 2 * tolerance * query_sq_norms
        )
    return np.nonzero(is_candidate)


def _probed_partition_mask(queries_df: DataFrame, n_partitions: int) -> np.ndarray:
    """Return a mask of the partitions probed by any query. Each task emits a partition id at most once."""

    def merge_probe_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged_mask = np.zeros(n_partitions, bool)
        for batch in slice_batches(batches, _rows_per_batch(n_partitions)):
            merged_mask |= _unpack_probe_masks(batch["probed"]).any(0)[:n_partitions]
        yield pa.record_batch({"partition": np.flatnonzero(merged_mask)})

    probed = (
        queries_df.select("probed")
        .mapInArrow(merge_probe_masks, "partition bigint")
        .distinct()
        .toArrow()
    )
    return np.isin(np.arange(n_partitions), probed["partition"].to_numpy())


def _route_queries(
    queries_df: DataFrame, offsets: np.ndarray, sizes: np.ndarray, block_rows: int
) -> DataFrame:
    """Replicate each query to every ``block`` that contains rows of a partition it probes."""
    first_blocks = offsets // block_rows
    last_blocks = (offsets + sizes - 1) // block_rows
    n_blocks = max(1, int(last_blocks.max()) + 1)

    @arrow_udf("array<int>")
    def find_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, _rows_per_batch(max(len(sizes), n_blocks))):
            query_idx, partition_ids = np.nonzero(
                _unpack_probe_masks(batch)[:, : len(sizes)] & (sizes > 0)
            )
            coverage_deltas = np.zeros((len(batch), n_blocks + 1), np.int32)
            np.add.at(coverage_deltas, (query_idx, first_blocks[partition_ids]), 1)
            np.add.at(coverage_deltas, (query_idx, last_blocks[partition_ids] + 1), -1)
            query_idx, block_ids = np.nonzero(np.cumsum(coverage_deltas, axis=1))
            yield pa.ListArray.from_arrays(
                np.searchsorted(query_idx, range(len(batch) + 1)),
                block_ids.astype(np.int32),
            )

    return queries_df.withColumn("block", explode(find_block_ids("probed")))


def _unpack_probe_masks(probed: pa.Array) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(b"".join(probed.to_pylist()), np.uint8).reshape(len(probed), -1),
        axis=1,
    )


def _row_location_hash() -> Column:
    """Hash a row's id and storage location, so that even large numbers of identical rows are evenly distributed."""
    return xxhash64("vec_id", "_metadata.file_path", "_metadata.row_index")


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` pairs and their exact distances, sorted by query and then by distance."""
    (query_idx, vector_idx), batch_size = pairs, _rows_per_batch(16 * queries.shape[1])
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), batch_size):
        differences = (
            queries[query_idx[start : start + batch_size]]
            - vectors[vector_idx[start : start + batch_size]]
        )
        distances[start : start + batch_size] = np.sqrt(
            np.cumsum(np.square(differences), axis=1)[:, -1]
        )
    order = np.lexsort((ids[vector_idx], distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], vector_idx[top_k], distances[top_k]


class _Block:
    """A block of indexed rows held in a task's memory, sorted by partition."""

    def __init__(self, batch: pa.RecordBatch, width: int, k: int):
        ids = batch["vec_id"].to_numpy()
        vectors = _matrix(batch["embedding"], width)
        candidate_idx = _limit_duplicates(vectors, ids, k)
        self._ids = ids[candidate_idx]
        self._vectors = vectors[candidate_idx]
        self._k = k
        self._partitions, offsets = np.unique(
            batch["partition"].to_numpy()[candidate_idx], return_index=True
        )
        self._bounds = [*offsets, len(candidate_idx)]

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_bits = 8 * len(queries["probed"][0].as_py())
        values_per_query = max(
            int(np.diff(self._bounds).max()), self._k * len(self._partitions), n_bits
        )
        for batch in slice_batches([queries], _rows_per_batch(values_per_query)):
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = _matrix(batch["embedding"], self._vectors.shape[1])
            probed = _unpack_probe_masks(batch["probed"])
            pairs = []
            for partition, start, stop in zip(
                self._partitions, self._bounds, self._bounds[1:]
            ):
                probing_idx = np.flatnonzero(probed[:, partition])
                vectors_and_ids = self._vectors[start:stop], self._ids[start:stop]
                query_idx, vector_idx = find_nearest_candidates(
                    query_vectors[probing_idx],
                    query_ids[probing_idx],
                    *vectors_and_ids,
                    self._k,
                )
                pairs.append((probing_idx[query_idx], start + vector_idx))
            query_idx, vector_idx, distances = _rerank(
                query_vectors, self._vectors, self._ids, np.hstack(pairs), self._k
            )
            columns = [
                query_ids[query_idx],
                batch["query_key"].take(query_idx),
                self._ids[vector_idx],
                distances,
            ]
            yield pa.record_batch(columns, ["query_id", "query_key", "vec_id", "score"])


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Load each block and stream its queries against it. A block's rows must arrive before its queries."""

    def iter_runs() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            run_keys = 2 * batch["block"].to_numpy().astype(np.int64) + np.asarray(
                batch["partition"].is_null()
            )
            for run_key, start, size in zip(
                *np.unique(run_keys, return_index=True, return_counts=True)
            ):
                yield divmod(run_key, 2), batch.slice(start, size)

    loaded_block_id, block = None, None
    for (block_id, is_query), runs in groupby(iter_runs(), lambda run: run[0]):
        if not is_query:
            loaded_block_id = block_id
            block = _Block(pa.concat_batches([rows for _, rows in runs]), width, k)
        elif block_id == loaded_block_id:
            for _, queries in runs:
                yield from block.search(queries)


def _limit_duplicates(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that can be in a query's top ``k``. Among duplicate vectors, only the lowest ids can."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    groups = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    groups = groups[order]
    ids = ids[order]
    positions = np.arange(len(order))
    is_first = np.concatenate(
        [[True], (groups[1:] != groups[:-1]) | (ids[1:] != ids[:-1])]
    )
    running_id_count = np.cumsum(is_first)
    id_ranks = running_id_count - running_id_count[np.searchsorted(groups, groups)]
    duplicate_ranks = positions - np.maximum.accumulate(positions * is_first)
    return np.sort(order[(id_ranks <= k) & (duplicate_ranks < k)])


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "query_key").orderBy("score", "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors_df: DataFrame, width: int | None = None) -> DataFrame:
    vector = col("embedding")
    is_zero = (array_min(vector) == 0) & (array_max(vector) == 0)
    has_valid_width = lit(True) if width is None else array_size(vector) == width
    projected_df = vectors_df.select(col("vec_id").cast("bigint"), "embedding")
    return projected_df.filter(
        isnotnull("vec_id") & has_valid_width & all_finite(vector) & ~is_zero
    )


def _draw_sample(
    valid_df: DataFrame, width: int, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the held-out ids, held-out vectors and training vectors. Vectors are distinct and in random order."""
    sample_size = min(
        settings.sample_rows + settings.held_out_rows,
        max(1, MAX_SAMPLE_VALUES // width),
    )
    key = random_key(settings.seed, "index sample", "vec_id", "embedding")
    # Compute the cutoff from the keys alone, so that tasks do not each send their local top N full vectors.
    cutoff = (
        valid_df.select(key.alias("key"))
        .distinct()
        .orderBy("key")
        .limit(sample_size)
        .agg(F.max("key"))
        .first()[0]
    )
    if cutoff is None:
        return np.empty(0, np.int64), np.empty((0, width)), np.zeros((1, width))
    sample_table = (
        valid_df.withColumn("key", key)
        .filter(col("key") <= cutoff)
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    vectors = _matrix(sample_table["embedding"].combine_chunks(), width)
    distinct_idx = np.sort(
        np.unique(vectors.view(f"V{vectors[0].nbytes}").ravel(), return_index=True)[1]
    )
    held_out_idx, train_idx = np.split(
        distinct_idx, [min(settings.held_out_rows, len(distinct_idx) // 4)]
    )
    return (
        sample_table["vec_id"].to_numpy()[held_out_idx],
        vectors[held_out_idx],
        vectors[train_idx[: settings.sample_rows]],
    )


def _assign_partitions(
    vectors_df: DataFrame, router: Router
) -> tuple[DataFrame, np.ndarray]:
    """Stage the rows with their assigned ``partition``, and return them with the row count per partition."""
    width = len(router.centre)

    @arrow_udf("int")
    def predict_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            batches, _rows_per_batch(max(width, router.n_parts))
        ):
            yield pa.array(router.home(_matrix(batch, width)), pa.int32())

    indexed_df = workspace.stage(
        vectors_df.withColumn("partition", predict_partition("embedding"))
    )
    return indexed_df, _count_per_partition(indexed_df, count("*"), router.n_partitions)


def _count_per_partition(
    df: DataFrame, count_expr: Column, n_partitions: int
) -> np.ndarray:
    partition_ids, partition_counts = (
        df.groupBy("partition").agg(count_expr).toArrow().columns
    )
    counts = np.zeros(n_partitions, np.int64)
    counts[partition_ids.to_numpy()] = partition_counts.to_numpy()
    return counts


def _fit_branches(
    indexed_df: DataFrame, sizes: np.ndarray, width: int, settings: IndexSettings
) -> tuple[Router, ...]:
    """Return a router per partition, or ``()`` if none is split. Duplicates cannot be separated, so they count once."""
    max_parts = min(
        settings.max_division, MAX_BRANCH_WEIGHTS // ((width + 1) * len(sizes))
    )
    if max_parts < 2 or sizes.max() <= settings.partition_rows:
        return ()
    keyed_df = indexed_df.select(
        "partition",
        "embedding",
        random_key(settings.seed, "branch sample", "embedding").alias("key"),
    )
    n_distinct = _count_per_partition(
        keyed_df, approx_count_distinct("key"), len(sizes)
    ).clip(1)
    n_parts = (-(-n_distinct // settings.partition_rows)).clip(1, max_parts)
    if n_parts.max() == 1:
        return ()

    max_rows = min(settings.sample_rows, max(1, MAX_BLOCK_VALUES // width))
    fractions = (
        (n_parts > 1)
        * np.minimum(n_parts * _SAMPLE_PER_BRANCH_PARTITION, max_rows)
        / n_distinct
    )
    sampled_df = keyed_df.filter(
        uniform(col("key"), 0)
        < get(constant(fractions.tolist(), "array<double>"), "partition")
    )
    row_number = F.row_number().over(Window.partitionBy("partition").orderBy("key"))
    # The samples are small but slow to fit, so their shuffle partitions must not be coalesced by size.
    n_tasks = min(
        np.count_nonzero(fractions),
        2 * indexed_df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned_df = sampled_df.dropDuplicates(["key"]).repartition(
        int(n_tasks), "partition"
    )
    train_df = repartitioned_df.withColumn("place", row_number).filter(
        col("place") <= max_rows
    )
    schema = f"partition int, {_BRANCH_SCHEMA}"
    pa_schema = arrow_schema(schema)

    def fit_branch(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        partition = key[0].as_py()
        sample = _matrix(group.sort_by("key")["embedding"].combine_chunks(), width)
        n_subpartitions = min(
            int(n_parts[partition]), len(sample) // _MIN_SAMPLE_PER_PARTITION
        )
        if n_subpartitions < 2:
            return pa_schema.empty_table()
        graph = _find_sample_neighbours(
            sample, np.arange(len(sample)), min(settings.graph_degree, len(sample) - 1)
        )
        branch = train_router(sample, graph, n_subpartitions, settings.seed)
        return pa.Table.from_pylist(
            [{"partition": partition, **branch.state()}], pa_schema
        )

    states = (
        train_df.groupBy("partition")
        .applyInArrow(fit_branch, schema)
        .toArrow()
        .to_pylist()
    )
    branches = {state["partition"]: Router.from_state(state) for state in states}
    return (
        tuple(
            branches.get(partition, Router.undivided(width))
            for partition in range(len(sizes))
        )
        if branches
        else ()
    )


def _find_sample_neighbours(
    sample: np.ndarray, row_idx: np.ndarray, degree: int
) -> np.ndarray:
    """Return the indices of the ``degree`` nearest neighbours of the given sample rows, excluding self-matches."""
    sample_idx = np.arange(len(sample))
    batch_size = _rows_per_batch(16 * len(sample))
    neighbours = []
    for batch_idx in np.split(row_idx, range(batch_size, len(row_idx), batch_size)):
        pairs = find_nearest_candidates(
            sample[batch_idx], batch_idx, sample, sample_idx, degree
        )
        neighbours.append(
            _rerank(sample[batch_idx], sample, sample_idx, pairs, degree)[1]
        )
    return np.concatenate(neighbours).reshape(len(row_idx), degree)


def _neighbour_graph(
    spark: SparkSession, sample: np.ndarray, degree: int
) -> np.ndarray:
    """Build the sample's k-NN graph as row indices. Each task compares its slice with the full broadcast sample."""
    degree = min(degree, len(sample) - 1)
    if degree == 0:
        return np.empty((len(sample), 0), np.int64)
    broadcast_sample = spark.sparkContext.broadcast(sample)

    @arrow_udf("array<bigint>")
    def find_neighbours(row_idx: pa.Array) -> pa.Array:
        return to_lists(
            _find_sample_neighbours(broadcast_sample.value, row_idx.to_numpy(), degree)
        )

    try:
        graph = (
            spark.range(len(sample))
            .select("id", find_neighbours("id").alias("rows"))
            .toArrow()
            .sort_by("id")
        )
    finally:
        broadcast_sample.destroy()
    return to_matrix(graph["rows"].combine_chunks(), degree)


def _recall_by_probes(
    router: Router, indexed_df: DataFrame, ids: np.ndarray, held_out: np.ndarray, k: int
) -> np.ndarray:
    """Return the recall at each probe count, using a brute-force search of the held-out vectors as ground truth."""
    if len(ids) == 0:
        return np.eye(router.n_partitions)[-1]
    broadcast_queries = indexed_df.sparkSession.sparkContext.broadcast(held_out)
    width = held_out.shape[1]

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _rows_per_batch(max(len(ids), width))):
            vectors_and_ids = (
                _matrix(batch["embedding"], width),
                batch["vec_id"].to_numpy(),
            )
            query_idx, vector_idx, distances = _rerank(
                broadcast_queries.value,
                *vectors_and_ids,
                find_nearest_candidates(
                    broadcast_queries.value, ids, *vectors_and_ids, k
                ),
                k,
            )
            columns = [
                ids[query_idx],
                query_idx,
                vectors_and_ids[1][vector_idx],
                distances,
                batch["partition"].take(vector_idx),
            ]
            yield pa.record_batch(
                columns, ["query_id", "query_key", "vec_id", "score", "partition"]
            )

    try:
        ground_truth = (
            _select_top_k(
                indexed_df.mapInArrow(
                    search_exact, f"{_CANDIDATE_SCHEMA}, partition int"
                ),
                k,
            )
            .select("query_key", "partition")
            .toArrow()
        )
    finally:
        broadcast_queries.destroy()
    probe_ranks = np.argsort(router.preferences(held_out), axis=1)[
        ground_truth[0].to_numpy(), ground_truth[1].to_numpy()
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=router.n_partitions)) / len(
        probe_ranks
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return to_matrix(column, width).astype(np.float64)


def _rows_per_batch(values_per_row: int) -> int:
    return max(1, _DISTANCES_PER_BATCH // values_per_row)
