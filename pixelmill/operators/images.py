"""Validate, transform and merge DataFrames of decoded images."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    struct,
    when,
)

from pixelmill import workspace
from pixelmill.functions import arrays, names
from pixelmill.networks.layers import Shape
from pixelmill.networks.presets import IMAGE_INPUT, N_CLASSES
from pixelmill.operators.joins import MAX_BROADCAST_BYTES, sparse_lookup_join
from pixelmill.operators.ordering import Keys, Ordering

SHAPE_OK = "ok"


def shape_status(pixels: Column, size: int = IMAGE_INPUT.size) -> Column:
    """Return ``ok`` if the pixels are valid network input, otherwise the first failure reason."""
    return (
        when(pixels.isNull(), "missing")
        .when(array_size(pixels) != size, "wrong_length")
        .when(arrays.has_null(pixels), "null_pixel")
        .otherwise(SHAPE_OK)
    )


def has_valid_shape(column: str = "pixels", size: int = IMAGE_INPUT.size) -> Column:
    return shape_status(col(column), size) == SHAPE_OK


def has_valid_label(n_classes: int = N_CLASSES) -> Column:
    """Check that ``label`` is a valid class index. The result is never null."""
    return col("label").isNotNull() & col("label").between(0, n_classes - 1)


def load_order() -> Keys:
    """Return the sort keys for reading training images. Batches sort numerically, so 9 comes before 10."""
    return [names.batch_number(col("shard")), "shard_pos", "image_id"]


def check_shape(
    df: DataFrame,
    column: str = "pixels",
    size: int = IMAGE_INPUT.size,
    on_error: Literal["flag", "drop", "raise"] = "flag",
) -> DataFrame:
    """Validate the input shape: add a ``status`` column, drop invalid rows, or fail on the first one."""
    status = shape_status(col(column), size)
    if on_error == "flag":
        return df.withColumn("status", status)
    if on_error == "drop":
        return df.filter(status == SHAPE_OK)
    if on_error == "raise":
        message = concat(lit(f"{column} must hold {size} values, none null: "), status)
        return df.filter(when(status == SHAPE_OK, True).otherwise(raise_error(message)))
    raise ValueError(f"on_error must be 'flag', 'drop' or 'raise', not {on_error!r}")


def to_channels_last(
    df: DataFrame, column: str, output_column: str, shape: Shape = IMAGE_INPUT.shape
) -> DataFrame:
    """Convert planar pixels to (row, column, channel) order. Images with an invalid shape yield null."""
    height, width, channels = shape
    interleaved = arrays.interleave(col(column), height * width, channels)
    return df.withColumn(
        output_column,
        when(has_valid_shape(column, height * width * channels), interleaved),
    )


def scale_pixels(
    df: DataFrame, column: str, output_column: str, divisor: float = IMAGE_INPUT.divisor
) -> DataFrame:
    """Divide every pixel value by ``divisor``, without centring or clipping."""
    return df.withColumn(output_column, arrays.scale(col(column), divisor))


def one_hot(
    df: DataFrame, column: str, output_column: str, n_classes: int = N_CLASSES
) -> DataFrame:
    """One-hot encode the class as an array of length ``n_classes``, regardless of the classes in the data."""
    return df.withColumn(output_column, arrays.one_hot(col(column), n_classes))


def concat_shards(shards: Sequence[tuple[DataFrame, Keys]]) -> DataFrame:
    """Concatenate DataFrames, each ordered by its own sort keys, keeping duplicates.

    Adds ``input_no``, the DataFrame's index in the list, and ``pos``, the row's position across all inputs.
    Columns missing from an input are filled with nulls.
    """
    numbered_dfs, offset = [], 0
    for input_no, (df, order_by) in enumerate(shards):
        ordering = Ordering(df, order_by)
        numbered_dfs.append(
            ordering.numbered().withColumns(
                {"input_no": lit(input_no), "pos": col("pos") + offset}
            )
        )
        offset += ordering.count
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered_dfs)


def merge_images(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Upsert incoming images by ``shard`` and ``shard_pos``, recording the ``action`` taken.

    Both sides have ``source_id``, ``label`` and ``pixels``. An incoming image always replaces an
    existing one. Incoming images are deduplicated by latest ``modified_at``, and remaining ties on either
    side are broken by highest ``source_id``. The result can be used as ``existing_df`` in the next merge.

    Conflicts are resolved on the key columns alone. Each side then looks up the keys that have incoming
    or duplicate rows, so pixel data is never shuffled, regardless of the size of the incoming data.
    """
    merge_keys = ["shard", "shard_pos"]
    existing_keys_df = existing_df.select(
        *merge_keys, "source_id", lit(False).alias("is_new")
    )
    incoming_keys_df = incoming_df.select(
        *merge_keys, "source_id", lit(True).alias("is_new"), "modified_at"
    )
    resolved_df = workspace.stage(
        existing_keys_df.unionByName(incoming_keys_df, allowMissingColumns=True)
        .groupBy(*merge_keys)
        .agg(
            F.max(struct("is_new", "modified_at", "source_id")).alias("winner"),
            count_if(~col("is_new")).alias("n_stored"),
        )
        .filter(col("winner.is_new") | (col("n_stored") > 1))
        .select(
            *merge_keys,
            "n_stored",
            "winner.is_new",
            col("winner.source_id").alias("winner_id"),
        )
    )
    has_incoming = col("is_new")
    is_selected = col("source_id") == col("winner_id")
    unchanged_df = sparse_lookup_join(
        existing_df, resolved_df, merge_keys, max_broadcast_bytes
    )
    unchanged_df = unchanged_df.filter(
        has_incoming.isNull() | (~has_incoming & is_selected)
    )
    upserts_df = sparse_lookup_join(
        incoming_df, resolved_df, merge_keys, max_broadcast_bytes
    )
    upserts_df = upserts_df.filter(has_incoming & is_selected)

    def with_action(df: DataFrame, action: Column) -> DataFrame:
        return df.select(
            *merge_keys, action.alias("action"), "source_id", "label", "pixels"
        )

    upsert_action = when(col("n_stored") > 0, "updated").otherwise("inserted")
    return with_action(unchanged_df, lit("kept")).unionByName(
        with_action(upserts_df, upsert_action)
    )
