"""Exact-size dataset splits and samples.

Unless row positions are required, a split is a filter on the boundary key and does not shuffle the data.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from pixelmill import workspace
from pixelmill.functions import names
from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks.presets import IMAGE_INPUT
from pixelmill.operators.images import load_order
from pixelmill.operators.joins import lookup_join
from pixelmill.operators.ordering import Keys, Ordering, with_running_totals
from pixelmill.sources import batch_files
from pixelmill.sources.catalog import repartition_for_compute

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Of 50,000 training images, 45,200 are used for training and the rest for validation. CSV examples are split 80/20.
IMAGE_TRAIN_FRACTION = Fraction(45_200, 50_000)
CSV_TRAIN_FRACTION = Fraction(4, 5)


def head_size(n_rows: int, size: int | Fraction) -> int:
    """Convert ``size``, a row count or an exact fraction, to a number of leading rows, capped at ``n_rows``."""
    if isinstance(size, float) or size < 0:
        raise ValueError(f"give a number of rows or a Fraction, not {size!r}")
    return min(n_rows, size if isinstance(size, int) else math.floor(size * n_rows))


def is_in_head(ordering: Ordering, size: int | Fraction) -> Column:
    """Return a predicate that matches the leading rows. It applies to any DataFrame that has the key columns."""
    return ordering.before(head_size(ordering.count, size))


def split_at(df: DataFrame, train_size: int | Fraction, order_by: Keys) -> DataFrame:
    """Hold out the trailing rows for validation, adding ``split`` and the position within it, ``split_pos``."""
    ordering = Ordering(df, order_by)
    return _assign_splits(
        ordering.numbered(), lit(True), head_size(ordering.count, train_size)
    ).drop("pos")


def split_fraction(
    df: DataFrame, train_fraction: Fraction, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, assigning exactly ``floor(train_fraction * N)`` random rows to train and the rest to test."""
    in_train_split = is_in_head(
        Ordering.random(df, id_column, seed, "split"), train_fraction
    )
    return df.withColumn("split", when(in_train_split, TRAIN).otherwise(TEST))


def assign_image_splits(
    images: DataFrame, train_fraction: Fraction = IMAGE_TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` to the images in training and test shards, and drop all other images."""
    is_training = names.is_training(col("shard"))
    is_test = names.is_test(col("shard"))
    in_train_split = is_in_head(
        Ordering(images.filter(is_training), load_order()), train_fraction
    )
    split = when(is_test, TEST).when(in_train_split, TRAIN).otherwise(VALIDATION)
    return images.filter(is_training | is_test).withColumn("split", split)


def read_image_splits(
    files: DataFrame,
    train_fraction: Fraction = IMAGE_TRAIN_FRACTION,
    width: int = IMAGE_INPUT.size,
) -> DataFrame:
    """Decode the valid training and test files, adding ``split`` and ``split_pos`` to each image.

    Offsets are computed per file from the audit table, so the images are never sorted.
    """
    file_name = col("file_name")
    parsed = batch_files.parse_and_stage(
        files.filter(names.is_training(file_name) | names.is_test(file_name)), width
    )
    valid_files = parsed.audit.filter(col("verdict") == batch_files.SOUND).select(
        "file_id",
        "n_images",
        names.is_training(file_name).alias("is_training"),
        names.batch_number(file_name).alias("number"),
    )
    n_training = (
        valid_files.filter("is_training").agg(zeroifnull(F.sum("n_images"))).first()[0]
    )
    offsets_df = with_running_totals(
        valid_files,
        ["is_training"],
        ["number", "file_id"],
        start=(F.sum, col("n_images")),
    ).select("file_id", "is_training", zeroifnull("start").alias("start"))
    joined_df = lookup_join(
        parsed.packed.drop("file_name", "modified_at"),
        workspace.stage(offsets_df),
        ["file_id"],
    )
    images = batch_files.unpack_pixels(
        repartition_for_compute(joined_df, "file_id", "shard_pos", scan=parsed.packed),
        width,
    )
    numbered_df = images.withColumn("pos", col("start") + col("shard_pos"))
    split_df = _assign_splits(
        numbered_df, col("is_training"), head_size(n_training, train_fraction)
    )
    return split_df.drop("is_training", "start", "pos")


def _assign_splits(
    numbered_df: DataFrame, is_training: Column, n_train: int
) -> DataFrame:
    pos = col("pos")
    is_validation = is_training & (pos >= n_train)
    return numbered_df.withColumns(
        {
            "split": when(is_validation, VALIDATION)
            .when(is_training, TRAIN)
            .otherwise(TEST),
            "split_pos": when(is_validation, pos - n_train).otherwise(pos),
        }
    )
