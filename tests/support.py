"""Helpers for comparing results."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pixelmill.operators import joins


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in collect_rows(df, *order_by)]


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffled_columns(spark: SparkSession) -> Iterator[set[str]]:
    """Disable broadcast joins and record the columns shuffled in the plan of each Parquet write."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan):
            column_names.update(re.findall(r"([^ ,#]+)#\d+", columns))
        return original_write(writer, *args, **kwargs)

    with (
        patch.object(DataFrameWriter, "parquet", record_and_write),
        patch.object(joins, "_row_bytes", lambda table: 1 << 60),
        spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield column_names


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with ``rtol=1e-9``."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            values = (array.to_numpy(zero_copy_only=False) for array in (left, right))
            np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert left.equals(right), name


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = (
        f.name
        for f in table.schema
        if not (pa.types.is_list(f.type) or pa.types.is_floating(f.type))
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])
