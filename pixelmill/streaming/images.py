"""Incrementally decode and label incoming images.

All output is written under ``folder``. If a job has run there before, it is resumed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pixelmill import workspace
from pixelmill.networks.network import Model
from pixelmill.networks.presets import IMAGE_INPUT
from pixelmill.operators import scoring
from pixelmill.operators.images import SHAPE_OK, check_shape
from pixelmill.operators.joins import sparse_lookup_join
from pixelmill.sources import batch_files
from pixelmill.sources.catalog import SCHEMAS, repartition_for_compute, unpack_images
from pixelmill.sources.files import Listing
from pixelmill.sources.journal import AppendTable, UpsertTable
from pixelmill.streaming import folders
from pixelmill.streaming.sinks import start

DECODED_IMAGES = AppendTable(
    "decoded",
    "file_id bigint, shard string, shard_pos bigint, pixels array<int>, label int",
)

DELIVERIES = UpsertTable(
    "deliveries",
    "file_name string, modified_at timestamp, file_id bigint",
    key=("file_name",),
    newest=("modified_at", "file_id"),
)

REJECTED_FILES = AppendTable(
    "quarantine",
    "file_id bigint, file_name string, modified_at timestamp, n_bytes bigint, reason string, path string",
)

PREDICTIONS = AppendTable(
    "predictions",
    "image_id bigint, taken_at timestamp, prediction int, confidence double",
)

REJECTED_IMAGES = AppendTable("quarantine", f"{SCHEMAS['images']}, status string")


def ingest_batches(
    files_df: DataFrame,
    folder: str,
    interval: str | None = None,
    width: int = IMAGE_INPUT.size,
) -> StreamingQuery:
    """Ingest a stream of batch files so that :func:`read_current_images` has the latest valid delivery per file name.

    A redelivery only upserts the name's row in :data:`DELIVERIES`, which is written last, so readers
    never see a delivery whose images are missing. Superseded images are removed during compaction.
    """
    writer = files_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _ingest_micro_batch(
            batch_df, batch_id, folder, width
        )
    )
    return start(
        files_df.sparkSession, writer, f"{folder}/checkpoints/ingest", interval
    )


def ingest_batch_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    interval: str | None = None,
    width: int = IMAGE_INPUT.size,
) -> None:
    """Like :func:`ingest_batches`, but for the raw files under ``source``.

    Every new or overwritten file is a delivery. Deleting a file retains its images, so ``source`` is safe to clear.
    """

    def process_batch(listing: Listing, batch_id: int) -> None:
        # Hash in the batch ID so that a file restored with its old modification time is a separate delivery.
        file_id = xxhash64("file_id", lit(batch_id))
        _ingest_micro_batch(
            batch_files.listing_to_batch_files(listing).withColumn("file_id", file_id),
            batch_id,
            folder,
            width,
        )

    folders.watch_folder(spark, source, folder, process_batch, interval)


def read_current_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read the image table maintained by :func:`ingest_batches`, including pixels."""
    return _make_current_deliveries_filter(spark, folder)(
        DECODED_IMAGES.read(spark, folder)
    )


def label_images(
    images_df: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score images with a valid shape into :data:`PREDICTIONS` and append the rest to :data:`REJECTED_IMAGES`."""
    predict = scoring.make_predictor(images_df.sparkSession, model, "pixels")

    def label_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = repartition_for_compute(check_shape(batch_df, on_error="drop"))
        scored_df = predict(valid_df)
        predictions_df = scored_df.select(
            "image_id", "taken_at", "prediction", "confidence"
        )
        PREDICTIONS.write(predictions_df, folder, batch_id)
        malformed_df = check_shape(batch_df).filter(col("status") != SHAPE_OK)
        REJECTED_IMAGES.write(malformed_df, folder, batch_id)

    writer = images_df.writeStream.foreachBatch(label_batch)
    return start(
        images_df.sparkSession, writer, f"{folder}/checkpoints/predictions", interval
    )


def _ingest_micro_batch(
    batch_df: DataFrame, batch_id: int, folder: str, width: int
) -> None:
    spark = batch_df.sparkSession
    with workspace.staging(spark):
        parsed = batch_files.parse_and_stage(batch_df, width)
        decoded_df = unpack_images(
            parsed.packed.withColumnRenamed("file_name", "shard").drop("modified_at"),
            width,
        )
        DECODED_IMAGES.write(
            decoded_df,
            folder,
            batch_id,
            prune=_make_current_deliveries_filter(spark, folder),
        )
        rejected_df = batch_files.get_rejected_files(parsed.audit).to(
            StructType.fromDDL(REJECTED_FILES.schema)
        )
        REJECTED_FILES.write(rejected_df, folder, batch_id)
        valid_df = parsed.audit.filter(col("verdict") == batch_files.SOUND)
        DELIVERIES.write(
            valid_df.select(*DELIVERIES.key, *DELIVERIES.newest), folder, batch_id
        )


def _make_current_deliveries_filter(
    spark: SparkSession, folder: str
) -> Callable[[DataFrame], DataFrame]:
    current_df = DELIVERIES.read(spark, folder).select(
        "file_id", lit(True).alias("is_current")
    )
    return (
        lambda decoded_df: sparse_lookup_join(decoded_df, current_df, ["file_id"])
        .filter("is_current")
        .drop("is_current")
    )
