"""Tests for row numbering, dataset splits, shuffling and batch schedules."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pixelmill.operators import splits
from pixelmill.operators.images import concat_shards
from pixelmill.operators.ordering import Ordering, range_blocks, with_running_totals
from pixelmill.plans import preparation
from pixelmill.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame and its sorted rows: about half share one group, and about half one sort value."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", rng.choice(["", "a", "é", None])]),
            rng.choice([7, rng.randrange(50)]),
            i,
        )
        for i in rng.sample(range(3000), 3000)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", *row[1:])
    )
    return (
        create_small_dataframe(
            spark, rows, "name string, value int, id bigint"
        ).repartition(5),
        sorted_rows,
    )


def test_positions_slices_and_split_points_follow_sort_order(skewed):
    df, sorted_rows = skewed
    ids = [row[2] for row in sorted_rows]
    ordering = Ordering(df, ["name", "value", "id"])
    assert ordering.count == len(ids)
    assert [
        (r["pos"], r["id"]) for r in collect_rows(ordering.numbered(), "pos")
    ] == list(enumerate(ids))
    sliced_df = ordering.take(range(3), range(1500, 1500), range(2990, 4000))
    assert collect_column(sliced_df, "id", "pos") == ids[:3] + ids[2990:]
    for position in (0, 1, 1777, 3000):
        assert set(collect_column(df.filter(ordering.before(position)), "id")) == set(
            ids[:position]
        )


def test_running_totals_span_blocks_and_keep_null_groups(skewed):
    df, sorted_rows = skewed
    value_col = col("value")
    result_df = with_running_totals(
        df, ["name"], ["value", "id"], total=(F.sum, value_col), top=(F.max, value_col)
    )
    group_sizes = Counter(row[0] for row in sorted_rows)
    values_by_group = defaultdict(list)
    expected = {}
    for name, value, row_id in sorted_rows:
        preceding = values_by_group[name]
        expected[row_id] = (
            len(preceding),
            group_sizes[name],
            sum(preceding) if preceding else None,
            max(preceding, default=None),
        )
        preceding.append(value)
    assert {
        r["id"]: (r["pos"], r["group_size"], r["total"], r["top"])
        for r in collect_rows(result_df)
    } == expected


def test_skewed_group_is_split_into_small_blocks(skewed):
    df, sorted_rows = skewed
    block_sizes_df = df.groupBy(range_blocks(df, ["name", "value", "id"])).count()
    assert max(collect_column(block_sizes_df, "count")) < len(sorted_rows) / 12


@pytest.mark.parametrize(
    "job",
    [
        preparation.concat_shards,
        preparation.shuffle_examples,
        preparation.cyclic_batches,
    ],
)
def test_row_numbering_shuffles_once_and_never_reads_pixels(spark, medium_dir, job):
    plan = get_physical_plan(job(spark, medium_dir))
    assert plan.count("Exchange") == 1
    assert "SinglePartition" not in plan and "pixels" not in plan


def test_concat_shards_preserves_order_and_duplicates(spark):
    a_df, empty_df, b_df = (
        create_small_dataframe(spark, [(v, 1), (v, 0)] * bool(v), "v string, p int")
        for v in ("A", "", "B")
    )
    concatenated_df = concat_shards(
        [(a_df, ["p"]), (empty_df, ["p"]), (b_df, ["p"]), (a_df, [-col("p")])]
    )
    assert [
        tuple(row.values())
        for row in collect_rows(
            concatenated_df.select("pos", "input_no", "v", "p"), "pos"
        )
    ] == [
        (0, 0, "A", 0),
        (1, 0, "A", 1),
        (2, 2, "B", 0),
        (3, 2, "B", 1),
        (4, 3, "A", 1),
        (5, 3, "A", 0),
    ]


@pytest.mark.parametrize("n, n_train", [(0, 0), (1, 0), (7, 5), (2001, 1600)])
def test_random_split_has_exact_sizes(spark, n, n_train):
    assignments = collect_column(
        splits.split_fraction(spark.range(n), Fraction(4, 5), "id"), "split", "id"
    )
    assert (len(assignments), assignments.count("train")) == (n, n_train)
    assert abs(assignments[: n // 2].count("train") - n_train / 2) <= n**0.5


def test_csv_split_covers_every_valid_line(spark, awkward_dir):
    split_df = preparation.split_fraction(spark, awkward_dir)
    assert Counter(collect_column(split_df, "split")) == {"train": 20, "test": 6}


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: splits.split_fraction(df, Fraction(4, 5), "id", seed),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, draw):
    baseline_df = draw(spark.range(200, numPartitions=1), 1)
    assert_same_rows(baseline_df, draw(spark.range(199, -1, -1).repartition(7), 1))
    assert baseline_df.exceptAll(draw(spark.range(200), 2)).count() > 20


def test_cyclic_batches_use_one_permutation_per_shuffle_round(spark, awkward_dir):
    ids = {row["image_id"] for row in read_rows(awkward_dir, "images")}
    rows = collect_rows(preparation.cyclic_batches(spark, awkward_dir), "step", "slot")
    assert [(r["step"], r["slot"], r["shuffle_round"], r["pos"]) for r in rows] == [
        (step, slot, step // 45, 32 * step % 58 + slot)
        for step in range(181)
        for slot in range(32)
    ]
    assignments = {(r["shuffle_round"], r["pos"], r["image_id"]) for r in rows}
    assert (
        len(assignments)
        == len({r[:2] for r in assignments})
        == len({r[::2] for r in assignments})
    )
    assert {r["image_id"] for r in rows} == ids
