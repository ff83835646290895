"""Jobs that validate, reshape, order, split and batch stored examples."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    explode,
    floor,
)

from pixelmill import workspace
from pixelmill.functions import names
from pixelmill.functions.arrays import constant
from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks.presets import N_CLASSES
from pixelmill.operators import batches, images, splits
from pixelmill.operators.batches import BATCH_SIZE
from pixelmill.operators.ordering import Ordering
from pixelmill.plans.inputs import create_output_folder
from pixelmill.sources import labeled_csv
from pixelmill.sources.catalog import load
from pixelmill.sources.tables import create_small_dataframe, write_table

logger = logging.getLogger(__name__)


def to_channels_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every image from channels-first (CHW) to channels-last (HWC) layout."""
    interleaved_df = images.to_channels_last(
        load(spark, data_dir, "images"), "pixels", "interleaved"
    )
    return interleaved_df.select("image_id", "interleaved")


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every image's raw pixel values to floats between 0 and 1."""
    scaled_df = images.scale_pixels(
        load(spark, data_dir, "images"), "pixels", "features"
    )
    return scaled_df.select("image_id", "features")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every image's label."""
    labels_df = load(spark, data_dir, "images").select("image_id", "label")
    return images.one_hot(labels_df, "label", "target")


def check_shape(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    on_error: Literal["flag", "drop", "raise"] = "flag",
) -> DataFrame:
    """Validate every image's shape, return the statuses and copy invalid images to `quarantine`."""
    images_df = load(spark, data_dir, "images")
    invalid_df = images.check_shape(images_df).filter(col("status") != images.SHAPE_OK)
    write_table(invalid_df, f"{create_output_folder(spark, output)}/quarantine")
    return images.check_shape(images_df, on_error=on_error).select(
        "image_id",
        array_size("pixels").alias("n_values"),
        images.shape_status(col("pixels")).alias("status"),
    )


def concat_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the training shards in load order and assign each image a global position."""
    keys_df = _load_training_images(spark, data_dir).select(
        "image_id", "shard", "shard_pos"
    )
    return images.concat_shards([(keys_df, images.load_order())]).drop("input_no")


def split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the tail of the training images for validation, before any shuffle."""
    training_df = _load_training_images(spark, data_dir)
    split_df = splits.split_at(
        training_df, splits.IMAGE_TRAIN_FRACTION, images.load_order()
    )
    return split_df.select("image_id", "label", "split", "split_pos")


def split_fraction(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the valid CSV lines into exactly 80% training and 20% test rows."""
    examples_df = labeled_csv.read_labeled_csv(load(spark, data_dir, "csv_lines"))
    labels_df = workspace.checkpoint(examples_df.select("line_id", "label"))
    return splits.split_fraction(labels_df, splits.CSV_TRAIN_FRACTION, "line_id", seed)


def split_sizes(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Report the size, batch count and class distribution of the train, validation and test splits."""
    assignments_df = splits.assign_image_splits(load(spark, data_dir, "images"))
    all_splits_df = create_small_dataframe(
        spark, [(splits.TRAIN,), (splits.VALIDATION,), (splits.TEST,)], "split string"
    )
    n_images = count("image_id")
    return (
        assignments_df.select("split", "image_id", "label")
        .unionByName(all_splits_df, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            n_images.alias("n_images"),
            floor(n_images / batch_size).alias("full_batches"),
            (n_images % batch_size).cast("int").alias("left_over"),
            array(*(count_if(col("label") == k) for k in range(N_CLASSES))).alias(
                "class_counts"
            ),
            (n_images - count_if(images.has_valid_label())).alias("n_unlabelled"),
        )
    )


def shuffle_examples(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a reproducible random permutation of all images for each epoch."""
    labels_df = load(spark, data_dir, "images").select("image_id", "label")
    shuffled_df = batches.shuffle_examples(labels_df, "image_id", range(epochs), seed)
    return shuffled_df.select("epoch", "image_id", "label", "pos")


def take_range(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Return the first and middle slices of the ordered test images."""
    test_df = load(spark, data_dir, "images").filter(names.is_test(col("shard")))
    ordering = Ordering(test_df, ["shard", "shard_pos", "image_id"])
    offsets = {"first": 0, "middle": ordering.count // 2}
    return (
        ordering.take(*(range(start, start + size) for start in offsets.values()))
        .select(
            "*",
            explode(constant(offsets, "map<string, bigint>")).alias(
                "slice_name", "start"
            ),
        )
        .filter((col("pos") - col("start")).between(0, size - 1))
        .select("slice_name", "pos", "image_id", "label", "pixels")
    )


def assign_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign the training images to full batches in load order. The remainder gets a null batch ID."""
    batched_df = batches.assign_batches(
        _load_training_images(spark, data_dir), images.load_order(), batch_size
    )
    return batched_df.select("image_id", "batch_id", "slot")


def cyclic_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    steps: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the per-step batch schedule, cycling through the dataset with reshuffling."""
    ids_df = load(spark, data_dir, "images").select("image_id")
    try:
        schedule_df = batches.cyclic_batches(
            ids_df, "image_id", batch_size, steps, seed
        )
    except batches.SetTooSmall as error:
        logger.warning("no batches: %s", error)
        schema = "step bigint, slot int, shuffle bigint, pos bigint, image_id bigint"
        schedule_df = create_small_dataframe(spark, [], schema)
    return schedule_df.select(
        "step", "slot", col("shuffle").alias("shuffle_round"), "pos", "image_id"
    )


def _load_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "images").filter(names.is_training(col("shard")))
