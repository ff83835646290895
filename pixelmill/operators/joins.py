"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per key."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pixelmill import workspace
from pixelmill.operators.ordering import get_shuffle_partitions
from pixelmill.sources.files import resolve_uri, resolve_file_system

MAX_BROADCAST_BYTES = 64 << 20

# Salt this many of the most frequent keys in a sample. No other key can account for more than 1% of the
# rows, and adaptive query execution handles the remaining skew.
_MAX_HOT_KEYS = 100
_SAMPLE_FRACTION = 0.01

# A chunk (identified by the _stretch column) is this many consecutive rows of a file. Matches for many chunks
# share a partition directory, in row groups small enough that a task reads little more than its own matches.
_STRETCH_ROWS = 1 << 16
_MATCHES_PER_FOLDER = 1 << 21
_ROW_GROUP_BYTES = 1 << 20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner, left or anti join to a lookup table with one row, or a few, per key.

    The table is measured and broadcast if it is small. The optimizer's own estimate is unreliable here:
    for a few columns of an image table, it reflects the size of the pixel data stored alongside them.

    Otherwise hot keys are salted to spread their rows over all tasks, and their lookup rows are replicated
    for each salt. Hot keys are found by sampling ``df``; pass ``keys_like`` to sample instead if ``df`` is
    expensive to compute or streaming.
    """
    if _row_bytes(table) <= max_broadcast_bytes:
        return df.join(broadcast(table), list(on), how)

    key_hash = _key_hash(df, on)
    sample_df = (df if keys_like is None else keys_like).sample(
        _SAMPLE_FRACTION, seed=0
    )
    hot_keys = (
        sample_df.groupBy(key_hash.alias("key"))
        .count()
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys])
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = when(is_hot, n_salts - 1).otherwise(0)
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def sparse_lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a lookup table with one row per key, without shuffling the potentially wide rows of ``df``.

    A small table is broadcast. Otherwise only the join keys of ``df`` are shuffled, each tagged with the ID of its
    source file chunk. Matches are written by chunk to the shared staging directory, and a task scanning a chunk reads
    only that chunk's matches. The result is exact for any table size, and a task holds one chunk's matches at a time.

    Rows not read directly from Parquet files are staged first, to give them a file path and row index.
    """
    if _row_bytes(table) <= max_broadcast_bytes:
        return df.join(broadcast(table), list(on), "left")

    chunked_df, on = _with_chunk_id(df), list(on)
    value_schema = table.drop(*on).schema.toNullable()
    matches_uri, n_partitions = _write_matches(
        chunked_df.select("_stretch", *on), table, on, max_broadcast_bytes
    )
    arrow_schema = to_arrow_schema(value_schema)

    @arrow_udf(value_schema)
    def fetch_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_chunk_id = matches = None
        for batch in batches:
            keys = pa.Table.from_struct_array(batch)
            chunk_ids = keys["_stretch"].to_numpy()
            for start, stop in pairwise(
                [
                    0,
                    *np.flatnonzero(chunk_ids[1:] != chunk_ids[:-1]) + 1,
                    len(chunk_ids),
                ]
            ):
                if chunk_ids[start] != cached_chunk_id:
                    cached_chunk_id = int(chunk_ids[start])
                    matches = _read_matches(
                        matches_uri,
                        cached_chunk_id,
                        n_partitions,
                        pa.unify_schemas([keys.schema, arrow_schema]),
                    )
                values = matches.select(value_schema.names).take(
                    _find_key_indices(keys[start:stop].select(on), matches.select(on))
                )
                yield pa.StructArray.from_arrays(
                    [column.combine_chunks() for column in values], value_schema.names
                )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    joined_df = chunked_df.withColumn(
        "_found", fetch_matches.asNondeterministic()(struct("_stretch", *on))
    )
    return joined_df.select(
        *on, *(f"`{name}`" for name in df.drop(*on).columns), "_found.*"
    )


def _with_chunk_id(df: DataFrame) -> DataFrame:
    chunk_id = xxhash64(
        "_metadata.file_path", floor(col("_metadata.row_index") / _STRETCH_ROWS)
    )
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    has_row_index = (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().simpleString()
    )
    return (df if has_row_index else workspace.stage(df)).withColumn(
        "_stretch", chunk_id
    )


def _write_matches(
    keys_df: DataFrame, table: DataFrame, on: list[str], max_broadcast_bytes: int
) -> tuple[str, int]:
    """Write the matching lookup rows for each chunk, and return the output URI and partition count."""
    spark = keys_df.sparkSession
    staging_path = workspace.new_staging_path(spark)
    with workspace.staging(spark):
        matched_df = lookup_join(
            workspace.stage(keys_df.distinct()),
            table,
            on,
            max_broadcast_bytes=max_broadcast_bytes,
        )
        matched_df = workspace.stage(matched_df)
        n_partitions = 1 + matched_df.count() // _MATCHES_PER_FOLDER
        bucketed_df = matched_df.withColumn(
            "_folder", pmod("_stretch", lit(n_partitions)).cast("int")
        )
        sorted_df = bucketed_df.repartitionById(
            n_partitions, "_folder"
        ).sortWithinPartitions("_folder", "_stretch")
        sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "_folder"
        ).parquet(staging_path)
    return resolve_uri(spark, staging_path), n_partitions


def _read_matches(
    matches_uri: str, chunk_id: int, n_partitions: int, schema: pa.Schema
) -> pa.Table:
    file_system, path = resolve_file_system(
        f"{matches_uri}/_folder={chunk_id % n_partitions}"
    )
    matches = [schema.empty_table()]
    for file in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if file.extension != "parquet":
            continue
        with pq.ParquetFile(
            file.path, filesystem=file_system, coerce_int96_timestamp_unit="us"
        ) as parquet:
            column_index = parquet.schema.names.index("_stretch")
            for row_group in range(parquet.num_row_groups):
                stats = (
                    parquet.metadata.row_group(row_group)
                    .column(column_index)
                    .statistics
                )
                if stats.min <= chunk_id <= stats.max:
                    rows = parquet.read_row_group(row_group, use_threads=False)
                    matches.append(
                        rows.filter(rows["_stretch"].to_numpy() == chunk_id)
                        .select(schema.names)
                        .cast(schema)
                    )
    return pa.concat_tables(matches)


def _find_key_indices(probe_keys: pa.Table, lookup_keys: pa.Table) -> pa.ChunkedArray:
    """Return each probe key's row index in ``lookup_keys``, or null if it has no match."""
    left = probe_keys.append_column("_asking", pa.array(np.arange(len(probe_keys))))
    right = lookup_keys.append_column("_place", pa.array(np.arange(len(lookup_keys))))
    joined = left.join(
        right, lookup_keys.column_names, join_type="left outer", use_threads=False
    )
    if len(joined) > len(probe_keys):
        raise ValueError("the table has several rows for one key")
    return joined.sort_by("_asking")["_place"]


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    return xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in on))


def _row_bytes(table: DataFrame) -> int:
    """Estimate the table's in-memory size: 8 bytes per row and per field, plus string, binary and nested data."""
    string_sizes = [
        octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    # A nested value takes at least two JSON characters for each 8-byte word it occupies in memory.
    nested_sizes = [
        4 * octet_length(to_json(name))
        for name, dtype in table.dtypes
        if dtype.endswith(">")
    ]
    row_size = sum(
        map(zeroifnull, string_sizes + nested_sizes), lit(8 * (1 + len(table.columns)))
    )
    return table.agg(zeroifnull(F.sum(row_size))).first()[0]
