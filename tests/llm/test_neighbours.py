import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pixelmill.llm import jobs, neighbours
from pixelmill.llm.neighbours import IndexSettings, PartitionIndex
from pixelmill.llm.partition_router import balanced_partition
from pixelmill.sources.tables import create_small_dataframe
from tests.llm.texts import with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, read_rows

UNLIMITED = 10**6


def make_embeddings_df(spark, rows, element_type="float"):
    return create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)


def brute_force_knn(rows, queries, k=10) -> list[tuple]:
    results = []
    for query_id, query in queries:
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        ]
    return sorted(results)


def assert_neighbours_equal(df, expected):
    actual = sorted(map(tuple, df.collect()))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-13, abs=0
    )


def recall(df, expected) -> float:
    retrieved = {(row.query_id, row.vec_id) for row in df.collect()}
    return np.mean(
        [(query_id, vec_id) in retrieved for query_id, _, vec_id, _ in expected]
    )


def make_clustered_vectors(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (
        4 * rng.normal(size=(40, 12))[rng.integers(40, size=n)]
        + rng.normal(size=(n, 12))
    ).astype(np.float32)


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(make_clustered_vectors(4000).tolist()))


@pytest.fixture(scope="module")
def index(spark, rows):
    return PartitionIndex.build(
        make_embeddings_df(spark, rows), IndexSettings(partitions=32, sample_rows=1500)
    )


def test_few_probes_reach_target_recall_on_clustered_vectors(spark, rows, index):
    assert index.sizes.sum() == 4000 and index.sizes.max() < 2.5 * 4000 / 32
    assert index.probes_for(neighbours.DEFAULT_RECALL) <= 4
    queries_df = make_embeddings_df(spark, rows[::20])
    expected = brute_force_knn(rows, rows[::20])
    result_df = index.search(queries_df)
    single_probe_df = index.search(queries_df, probes=1)
    assert recall(single_probe_df, expected) < recall(result_df, expected) >= 0.95
    assert recall(single_probe_df, expected) == pytest.approx(index.recall[0], abs=0.05)
    assert neighbours.measure_recall(
        result_df, index.search(queries_df, probes=UNLIMITED)
    ) == recall(result_df, expected)


def test_exhaustive_search_matches_brute_force_regardless_of_block_size(
    spark, rows, index, monkeypatch
):
    queries_df = make_embeddings_df(spark, rows[::97])
    baseline = index.search(queries_df).toArrow()
    monkeypatch.setattr(neighbours, "MAX_BLOCK_VALUES", 12 * 90)
    assert_neighbours_equal(
        index.search(queries_df, k=7, probes=UNLIMITED),
        brute_force_knn(rows, rows[::97], 7),
    )
    assert_same_rows(index.search(queries_df), baseline)


def test_probes_extra_partitions_to_return_k_results(spark, rows, index):
    assert (
        index.search(make_embeddings_df(spark, rows[:2]), k=900, probes=1).count()
        == 1800
    )


def test_reloaded_index_returns_same_results(spark, rows, index, tmp_path):
    index.save(str(tmp_path))
    queries_df = make_embeddings_df(
        spark,
        [
            (-1 - n, vector)
            for n, vector in enumerate(make_clustered_vectors(20).tolist())
        ],
    )
    assert_same_rows(
        PartitionIndex.load(spark, str(tmp_path)).search(queries_df),
        index.search(queries_df),
    )


def test_search_scans_only_probed_partitions(spark, rows, index, tmp_path):
    index.save(str(tmp_path))
    stored_partitions = [
        pq.read_table(file)["partition"].to_numpy()
        for file in sorted(tmp_path.glob("rows/*/*.parquet"))
    ]
    assert (
        np.concatenate(stored_partitions).tolist()
        == np.repeat(np.arange(32), index.sizes).tolist()
    )

    probed_partitions = sorted(
        index.router.preferences(np.array([rows[0][1]]))[0, :3].tolist()
    )
    candidates = [
        (row.vec_id, row.embedding)
        for row in index.rows.collect()
        if row.partition in probed_partitions
    ]
    result_df = PartitionIndex.load(spark, str(tmp_path)).search(
        make_embeddings_df(spark, rows[:1]), k=50, probes=3
    )
    pushed_filter = re.search(
        r"PushedFilters: \[In\(partition, \[([\d,]+)\]", get_physical_plan(result_df)
    )
    assert sorted(map(int, pushed_filter[1].split(","))) == probed_partitions
    assert_neighbours_equal(result_df, brute_force_knn(candidates, rows[:1], 50))


def test_split_partitions_reach_target_recall_scanning_fewer_rows(
    spark, rows, tmp_path
):
    def mean_rows_scanned(index: PartitionIndex) -> float:
        probe_order = index.router.preferences(
            np.array([vector for _, vector in rows[::40]])
        )
        return (
            index.sizes[probe_order[:, : index.probes_for(neighbours.DEFAULT_RECALL)]]
            .sum(1)
            .mean()
        )

    flat_index, split_index = (
        PartitionIndex.build(
            make_embeddings_df(spark, rows),
            IndexSettings(4, 1000, partition_rows=100, max_division=max_division),
        )
        for max_division in (1, 16)
    )
    assert (
        len(flat_index.sizes) == 4
        and 36 <= len(split_index.sizes) <= 48
        and split_index.sizes.sum() == 4000
    )
    assert mean_rows_scanned(split_index) < mean_rows_scanned(flat_index) / 2

    split_index.save(str(tmp_path))
    loaded_index = PartitionIndex.load(spark, str(tmp_path))
    queries_df = make_embeddings_df(spark, rows[::40])
    expected = brute_force_knn(rows, rows[::40])
    assert (
        loaded_index.router.preferences(make_clustered_vectors(50))
        == split_index.router.preferences(make_clustered_vectors(50))
    ).all()
    assert recall(loaded_index.search(queries_df), expected) >= 0.95
    assert_neighbours_equal(loaded_index.search(queries_df, probes=UNLIMITED), expected)


def test_duplicate_vectors_do_not_trigger_partition_split(spark):
    vectors = make_clustered_vectors(64).tolist()
    rows = [(n, vectors[min(n, 63)]) for n in range(1000)]
    assert (
        PartitionIndex.build(
            make_embeddings_df(spark, rows), IndexSettings(partition_rows=100)
        ).router.branches
        == ()
    )


def test_empty_query_set_returns_no_results(spark, index):
    assert index.search(make_embeddings_df(spark, [])).collect() == []


def test_job_reaches_target_recall_on_stored_embeddings(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(f"{data_root}/sf0.1", "embeddings")
    ]
    result_df = jobs.find_nearest_neighbours(
        spark, f"{data_root}/sf0.1", query_every=20
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df, brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0])
        )
        >= 0.9
    )


def test_search_handles_heavily_duplicated_vector(spark):
    vectors = make_clustered_vectors(900).tolist()
    rows = [(n, vectors[0 if n % 3 == 0 else n]) for n in range(900)]
    index = PartitionIndex.build(make_embeddings_df(spark, rows))
    assert_neighbours_equal(
        index.search(make_embeddings_df(spark, rows[:40]), probes=UNLIMITED),
        brute_force_knn(rows, rows[:40]),
    )


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (-2, [0.0, -1.0]),
        (4, [2.0**127, 0.0]),
        (7, [2.0**-140, 0.0]),
    ]
    valid_rows += [valid_rows[1]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
        [1.0, 2.0, 3.0],
    ]
    df = with_clashing_columns(
        make_embeddings_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
        )
    )
    assert_neighbours_equal(
        PartitionIndex.build(df).search(df),
        brute_force_knn(valid_rows, valid_rows[:-1]),
    )


def test_matmul_rounding_error_does_not_drop_neighbours(spark):
    rows = list(
        enumerate((1e8 + np.random.default_rng(0).normal(size=(200, 5)) / 100).tolist())
    )
    df = make_embeddings_df(spark, rows, "double")
    result_df = PartitionIndex.build(df).search(
        df.filter(col("vec_id") < 9), k=3, probes=UNLIMITED
    )
    assert_neighbours_equal(result_df, brute_force_knn(rows, rows[:9], 3))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_results_with_fewer_than_two_valid_rows(spark, rows):
    assert (
        PartitionIndex.build(make_embeddings_df(spark, rows))
        .search(make_embeddings_df(spark, rows))
        .collect()
        == []
    )


@pytest.mark.parametrize("n_parts", [1, 2, 7, 16])
def test_partitions_are_balanced_with_low_edge_cut(n_parts):
    vectors = make_clustered_vectors(1000)
    knn_graph = np.argsort(np.square(vectors[:, None] - vectors).sum(2), axis=1)[:, 1:9]
    partition_ids = balanced_partition(vectors, knn_graph, n_parts)
    assert np.ptp(np.bincount(partition_ids, minlength=n_parts)) <= 1
    assert np.mean(partition_ids[knn_graph] != partition_ids[:, None]) <= 0.2 * (
        1 - 1 / n_parts
    )
