"""Ingestion jobs that validate incoming files and load them into tables.

By default, images are 32x32x3, CSV lines have 784 features and there are ten classes. Override these with
`shape` (height, width and channels), `features` and `classes`.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from pixelmill import workspace
from pixelmill.functions import arrays, names
from pixelmill.networks.presets import GLYPH_INPUT, IMAGE_INPUT, N_CLASSES
from pixelmill.operators import file_lists, images, splits
from pixelmill.plans.inputs import create_output_folder
from pixelmill.sources import batch_files, labeled_csv
from pixelmill.sources.catalog import (
    has_table,
    load,
    repartition_for_compute,
    unpack_images,
)
from pixelmill.sources.tables import write_table


def validate_batch_files(
    spark: SparkSession,
    data_dir: str,
    shape: list[int] | None = None,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Validate incoming batch files and report rejection reasons. Results for raw files include their `path`."""
    files = load(spark, data_dir, "batch_files").drop("modified_at")
    audit = batch_files.audit_batch_files(files, _width(shape), classes)
    leading_columns = (
        "file_id",
        "file_name",
        "verdict",
        "n_bytes",
        "n_images",
        "n_bad_labels",
    )
    return audit.select(*leading_columns, *audit.drop(*leading_columns).columns)


def read_image_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: list[int] | None = None,
) -> DataFrame:
    """Decode valid batch files into the `images` table and list rejected files in `quarantine`."""
    output_dir = create_output_folder(spark, output)
    with workspace.staging(spark):
        decoded = _decode_or_quarantine(
            load(spark, data_dir, "batch_files"), output_dir, _width(shape)
        )
        return write_table(
            decoded.select("file_id", "shard_pos", "shard", "pixels", "label"),
            f"{output_dir}/images",
        )


def load_listed_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train: list[str] | None = None,
    test: list[str] | None = None,
    paths: bool = False,
    strict: bool = False,
    shape: list[int] | None = None,
) -> DataFrame:
    """Load the training and test splits from lists of batch files and report each file's load status.

    The lists contain names from `batch_files`, or arbitrary file paths if `paths` is set. If both are omitted,
    they default to all training and test file names in `images` and `batch_files`. Images are written to the
    `sets` table, numbered in list order. In strict mode, a missing, empty or invalid file fails the job.
    """
    output_dir = create_output_folder(spark, output)
    files_by_split = {splits.TRAIN: train or [], splits.TEST: test or []}
    if paths:
        files = file_lists.read_listed_paths(
            spark, [path for manifest in files_by_split.values() for path in manifest]
        )
    else:
        files = load(spark, data_dir, "batch_files")
    if train is None and test is None:
        file_names = files.select("file_name")
        if has_table(spark, data_dir, "images"):
            file_names = file_names.union(
                load(spark, data_dir, "images").select("shard")
            )
        manifest = file_lists.infer_file_lists(file_names)
    else:
        manifest = file_lists.create_file_lists(spark, files_by_split)
    with workspace.staging(spark):
        load_result = file_lists.load_file_lists(manifest, files, strict, _width(shape))
        write_table(load_result.images, f"{output_dir}/sets", partition_by=["split"])
        return write_table(load_result.report, f"{output_dir}/report")


def append_image_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: list[str] | None = None,
    shape: list[int] | None = None,
) -> DataFrame:
    """Concatenate training images from multiple sources into the `training_set` table.

    A source is `images` or `batch_files`, optionally followed by `=` and another input directory. By default,
    stored images come first, then incoming batch files. Load order is preserved within each source.
    """
    output_dir = create_output_folder(spark, output)
    with workspace.staging(spark):
        source_specs = (
            source.partition("=") for source in sources or ["images", "batch_files"]
        )
        training_sources = [
            _load_training_source(spark, source_dir or data_dir, table, _width(shape))
            for table, _, source_dir in source_specs
        ]
        columns = ["pos", "input_no", "source_id", "shard_pos", "label", "pixels"]
        return write_table(
            images.concat_shards(training_sources).select(*columns),
            f"{output_dir}/training_set",
        )


def prepare_image_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: list[int] | None = None,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Convert batch files to train, validation and test splits of scaled images with one-hot targets.

    The output table `sets` is partitioned by split so that each split can be read independently.
    """
    output_dir = create_output_folder(spark, output)
    shape = shape or IMAGE_INPUT.shape
    with workspace.staging(spark):
        examples = splits.read_image_splits(
            load(spark, data_dir, "batch_files"), width=_width(shape)
        )
        examples = images.to_channels_last(examples, "pixels", "features", shape)
        examples = images.scale_pixels(examples, "features", "features")
        examples = images.one_hot(
            examples, "label", "target", classes
        ).withColumnRenamed("split_pos", "pos")
        prepared = examples.select(
            "file_id", "shard_pos", "split", "pos", "features", "target"
        )
        return write_table(prepared, f"{output_dir}/sets", partition_by=["split"])


def merge_image_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape: list[int] | None = None,
) -> DataFrame:
    """Upsert incoming batch files into the stored images and report the merge status of each shard position.

    Merged images are written to the `images` table and rejected files to `quarantine`.
    """
    output_dir = create_output_folder(spark, output)
    stored_images = load(spark, data_dir, "images").withColumnRenamed(
        "image_id", "source_id"
    )
    with workspace.staging(spark):
        incoming_images = _decode_or_quarantine(
            load(spark, data_dir, "batch_files"), output_dir, _width(shape)
        )
        merged = images.merge_images(
            stored_images, incoming_images.withColumnRenamed("file_id", "source_id")
        )
        saved_images = write_table(merged, f"{output_dir}/images")
    return saved_images.withColumn("pixel_sum", arrays.integer_sum(col("pixels"))).drop(
        "pixels"
    )


def read_labeled_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strict: bool = False,
    features: int = GLYPH_INPUT.size,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Parse valid CSV lines into the `examples` table and write rejected lines to `quarantine`.

    In strict mode, an invalid line fails the job instead.
    """
    output_dir = create_output_folder(spark, output)
    layout = labeled_csv.CsvLayout(features, n_classes=classes)
    with workspace.staging(spark):
        lines = load(spark, data_dir, "csv_lines")
        examples = labeled_csv.read_labeled_csv(
            repartition_for_compute(lines), layout, strict, element_type="float"
        )
        saved_examples = write_table(examples, f"{output_dir}/examples")
        write_table(
            labeled_csv.get_rejected_lines(lines, saved_examples, layout),
            f"{output_dir}/quarantine",
        )
    return saved_examples


def validate_csv_files(
    spark: SparkSession,
    data_dir: str,
    features: int = GLYPH_INPUT.size,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Count each CSV file's lines by validation status and report its first invalid line."""
    status = col("status")
    status_values = (*labeled_csv.REJECTION_REASONS, labeled_csv.VALID)
    with workspace.staging(spark) as materialize:
        layout = labeled_csv.CsvLayout(features, n_classes=classes)
        lines = labeled_csv.validate_lines(load(spark, data_dir, "csv_lines"), layout)
        return materialize(
            lines.groupBy("file_name").agg(
                count_if(status != labeled_csv.HEADER).alias("n_lines"),
                *(
                    count_if(status == value).alias(f"n_{value}")
                    for value in status_values
                ),
                F.min(
                    when(status.isin(*labeled_csv.REJECTION_REASONS), col("line_no"))
                ).alias("first_bad_line"),
            )
        )


def _width(shape: list[int] | None) -> int:
    return math.prod(shape or IMAGE_INPUT.shape)


def _decode_or_quarantine(files: DataFrame, output_dir: str, width: int) -> DataFrame:
    parsed = batch_files.parse_and_stage(files, width)
    write_table(
        batch_files.get_rejected_files(parsed.audit), f"{output_dir}/quarantine"
    )
    return unpack_images(parsed.packed, width).withColumnRenamed("file_name", "shard")


def _load_training_source(
    spark: SparkSession, data_dir: str, table: str, width: int
) -> tuple[DataFrame, list]:
    """Return a table's training images and the sort keys that define their load order."""
    if table == "images":
        training_images = load(spark, data_dir, table).filter(
            names.is_training(col("shard"))
        )
        return (
            training_images.withColumn("source_id", col("image_id")),
            images.load_order(),
        )
    if table != "batch_files":
        raise ValueError(f"a source must be images or batch_files, not {table!r}")
    files = load(spark, data_dir, table).filter(names.is_training(col("file_name")))
    training_images = batch_files.unpack_pixels(
        batch_files.parse_and_stage(files, width).packed, width
    )
    sort_keys = [names.batch_number(col("file_name")), "file_id", "shard_pos"]
    return training_images.withColumn("source_id", col("file_id")), sort_keys
