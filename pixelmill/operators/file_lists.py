"""Load batch files from ordered file lists and report the status of every listed file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from pixelmill import workspace
from pixelmill.functions import names
from pixelmill.networks.presets import IMAGE_INPUT
from pixelmill.operators.joins import lookup_join
from pixelmill.operators.ordering import get_latest_records, with_running_totals
from pixelmill.operators.splits import TEST, TRAIN
from pixelmill.sources import batch_files
from pixelmill.sources.files import resolve_path, read_files
from pixelmill.sources.tables import create_small_dataframe

LOADED = "loaded"


class ListedFileError(OSError):
    """Raised when a listed file is missing, empty or invalid."""


@dataclass(frozen=True)
class FileListResult:
    """A status ``report`` for every listed file, and the loaded ``images`` with their ``split`` and ``pos``."""

    report: DataFrame
    images: DataFrame


def create_file_lists(
    spark: SparkSession, files_by_split: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame of ``file_name``, ``split`` and ``rank``. File names must be unique across all splits."""
    rows = [
        (name, split, rank)
        for split, file_names in files_by_split.items()
        for rank, name in enumerate(file_names)
    ]
    if len({name for name, _, _ in rows}) < len(rows):
        raise ValueError("a file is listed twice")
    return create_small_dataframe(
        spark, rows, "file_name string, split string, rank bigint"
    )


def infer_file_lists(files_df: DataFrame) -> DataFrame:
    """Infer the training and test file lists from ``file_name``, ranking training files by batch number."""
    name = col("file_name")
    split = when(names.is_training(name), TRAIN).when(names.is_test(name), TEST)
    rank = zeroifnull(names.batch_number(name))
    return (
        files_df.select(name)
        .distinct()
        .withColumns({"split": split, "rank": rank})
        .filter(isnotnull("split"))
    )


def read_listed_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the paths as batch files, skipping missing ones. Each ``file_name`` is the path as given."""
    path_pairs = [
        (resolved, path) for path in paths if (resolved := resolve_path(spark, path))
    ]
    if len(dict(path_pairs)) < len(path_pairs):
        raise ValueError("a file is listed twice")
    paths_df = create_small_dataframe(
        spark, path_pairs, "path string, file_name string"
    )
    return batch_files.to_batch_files(
        lookup_join(
            read_files(spark, [path for _, path in path_pairs]), paths_df, ["path"]
        )
    )


def load_file_lists(
    file_lists_df: DataFrame,
    files_df: DataFrame,
    strict: bool = False,
    width: int = IMAGE_INPUT.size,
) -> FileListResult:
    """Load the latest version of each listed file, ordering each split by ``rank``, then file name.

    There is no fallback to an older version if the latest is invalid. A file's ``status`` is ``absent``,
    ``empty`` (no bytes or no images), ``unsound`` (invalid) or ``loaded``. With ``strict``, any status
    other than ``loaded`` raises :class:`ListedFileError`.
    """
    latest_df = get_latest_records(
        files_df.select("file_name", "modified_at", "file_id"),
        ["file_name"],
        ["modified_at", "file_id"],
    )
    selected_df = workspace.stage(
        file_lists_df.join(latest_df.drop("modified_at"), "file_name", "left")
    )
    to_parse_df = lookup_join(
        files_df.drop("file_name", "modified_at"),
        selected_df.select("file_id"),
        ["file_id"],
    )
    parsed = batch_files.parse_and_stage(to_parse_df, width)

    @arrow_udf("bigint")
    def sum_bytes(packed: pa.Array) -> pa.Array:
        return pa.array(
            [int(np.frombuffer(row.as_buffer(), np.uint8).sum()) for row in packed],
            pa.int64(),
        )

    stats_df = parsed.packed.groupBy("file_id").agg(
        count("*").alias("n_images"), F.sum(sum_bytes("pixels")).alias("pixel_sum")
    )
    status = (
        when(isnull("file_id"), "absent")
        .when(isnotnull("n_images"), LOADED)
        .when(col("verdict").isin(batch_files.EMPTY, batch_files.SOUND), "empty")
        .otherwise("unsound")
    )
    audit_df = workspace.stage(
        parsed.audit.select("file_id", "verdict").join(stats_df, "file_id", "left")
    )
    status_df = workspace.stage(
        lookup_join(selected_df, audit_df, ["file_id"], "left").withColumn(
            "status", status
        )
    )
    if strict and (
        failure := status_df.filter(col("status") != LOADED)
        .orderBy("split", "rank", "file_name")
        .first()
    ):
        raise ListedFileError(
            f"the listed file {failure.file_name} is {failure.status}"
        )

    offsets_df = with_running_totals(
        status_df, ["split"], ["rank", "file_name"], earlier=(F.sum, col("n_images"))
    )
    first_pos = when(col("status") == LOADED, zeroifnull("earlier")).alias("first_pos")
    columns = [
        "file_name",
        "split",
        "file_id",
        "status",
        "n_images",
        "pixel_sum",
        first_pos,
    ]
    report_df = workspace.stage(offsets_df.select(*columns))
    images_df = lookup_join(
        parsed.packed, report_df.select("file_id", "split", "first_pos"), ["file_id"]
    ).select(
        "split",
        (col("first_pos") + col("shard_pos")).alias("pos"),
        "file_id",
        "shard_pos",
        "label",
        "pixels",
    )
    return FileListResult(report_df, batch_files.unpack_pixels(images_df))
