"""Tests for joining wide rows to lookup tables that are too large to broadcast."""

import pytest
from pyspark.sql.functions import array, col, explode, lit

from pixelmill import workspace
from pixelmill.operators import joins
from pixelmill.sources import labeled_csv
from tests.support import assert_same_rows, shuffled_columns


@pytest.fixture
def many_small_parts(monkeypatch):
    monkeypatch.setattr(joins, "_STRETCH_ROWS", 700)
    monkeypatch.setattr(joins, "_MATCHES_PER_FOLDER", 3000)
    monkeypatch.setattr(joins, "_ROW_GROUP_BYTES", 4096)


@pytest.fixture(scope="module")
def wide(spark):
    """Return wide rows with a skewed join key: a third share one key, and some keys contain a null."""
    columns = [
        "id",
        "if(id % 3 = 0, 0, id) n",
        "nullif(string(id % 3 * id % 5), '4') kind",
        "repeat('x', 99) `a.body`",
    ]
    return workspace.stage(spark.range(20_000, numPartitions=3).selectExpr(*columns))


@pytest.mark.parametrize("matching", ["true", "n % 1000 = 0", "false"])
def test_lookup_join_does_not_shuffle_wide_rows_at_any_match_rate(
    spark, wide, many_small_parts, matching
):
    value_exprs = [
        "n * 2 twice",
        "timestamp_seconds(n) at",
        "named_struct('items', array(n)) nested",
    ]
    lookup_df = (
        wide.filter(matching)
        .select("n", "kind")
        .distinct()
        .selectExpr("*", *value_exprs)
    )
    lookup_df = workspace.stage(
        lookup_df.union(
            spark.range(-9, 0)
            .selectExpr("id n", "'0' kind")
            .selectExpr("*", *value_exprs)
        )
    )
    with shuffled_columns(spark) as shuffled:
        actual_df = workspace.stage(
            joins.sparse_lookup_join(wide.filter("id > 5"), lookup_df, ["kind", "n"])
        )
    assert "n" in shuffled and "a.body" not in shuffled
    expected_df = wide.filter("id > 5").join(lookup_df, ["kind", "n"], "left")
    assert (
        actual_df.columns == expected_df.columns
        and actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()
    )


def test_lookup_join_supports_non_scan_inputs(spark, wide):
    lookup_df = spark.range(0, 60, 7).selectExpr("id n", "-id found")
    subset_df = wide.select("n").filter("n < 50")
    for df in (
        subset_df.union(subset_df),
        subset_df.select(explode(array("n", col("n") + 1)).alias("n")),
        subset_df.distinct(),
    ):
        assert_same_rows(
            joins.sparse_lookup_join(df, lookup_df, ["n"], 0),
            df.join(lookup_df, "n", "left"),
        )


def test_duplicate_key_in_large_lookup_table_raises(spark, wide):
    with pytest.raises(Exception, match="several rows for one key"):
        joins.sparse_lookup_join(
            wide, spark.range(2).selectExpr("1L n", "id other"), ["n"], 0
        ).collect()


@pytest.mark.parametrize("invalid", ["id % 97 = 0", "id % 10 != 0"])
def test_csv_lines_are_not_shuffled_at_any_rejection_rate(
    spark, many_small_parts, invalid
):
    layout = labeled_csv.CsvLayout(n_features=2)
    columns = [
        "(id - 15000) * 5 line_id",
        "id + 1 line_no",
        f"if({invalid}, '1,x,3', '1,2,3') line_text",
    ]
    lines_df = workspace.stage(
        spark.range(30_000, numPartitions=3).selectExpr(*columns)
    )
    with shuffled_columns(spark) as shuffled:
        valid_df = workspace.stage(labeled_csv.read_labeled_csv(lines_df, layout))
        rejected_df = workspace.stage(
            labeled_csv.get_rejected_lines(lines_df, valid_df, layout)
        )
    assert shuffled and not shuffled & {"line_id", "line_text", "features"}
    assert_same_rows(
        rejected_df,
        lines_df.filter("line_no > 1 AND line_text = '1,x,3'").withColumn(
            "reason", lit("bad_value")
        ),
    )
