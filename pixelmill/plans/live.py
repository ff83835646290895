"""Structured Streaming jobs that incrementally update an output table from an input table.

Each job processes all available data, stops, and returns the table. Rerunning with the same `output`
processes only new data. With a trigger `interval` such as "1 minute", the job keeps running instead.
The two ingestion jobs can also watch a directory of raw files recursively.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelmill.functions.arrays import integer_sum
from pixelmill.networks.presets import (
    CONV_FACTORIZED,
    GLYPH_INPUT,
    IMAGE_INPUT,
    N_CLASSES,
)
from pixelmill.plans.inputs import create_output_folder, load_stored_model
from pixelmill.sources.catalog import is_raw_folder, load, load_stream
from pixelmill.sources.labeled_csv import CsvLayout
from pixelmill.streaming import csv_examples, images, monitoring


def stream_ingest_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    shape: list[int] | None = None,
) -> DataFrame:
    """Stream batch files into an image table. A newer version of a file fully replaces the older one."""
    output_dir = create_output_folder(spark, output)
    width = math.prod(shape or IMAGE_INPUT.shape)
    if is_raw_folder(spark, data_dir):
        images.ingest_batch_folder(spark, data_dir, output_dir, interval, width)
    else:
        images.ingest_batches(
            load_stream(spark, data_dir, "batch_files"), output_dir, interval, width
        ).awaitTermination()
    return images.read_current_images(spark, output_dir).select(
        "shard",
        "shard_pos",
        "file_id",
        "label",
        integer_sum(col("pixels")).alias("pixel_sum"),
    )


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    features: int = GLYPH_INPUT.size,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Stream labelled CSV lines or files into an examples table, quarantining invalid lines."""
    output_dir = create_output_folder(spark, output)
    layout = CsvLayout(features, n_classes=classes)
    if is_raw_folder(spark, data_dir):
        csv_examples.ingest_csv_folder(spark, data_dir, output_dir, layout, interval)
    else:
        line_stream = load_stream(spark, data_dir, "csv_lines")
        csv_examples.ingest_lines(
            line_stream, output_dir, layout, interval
        ).awaitTermination()
    return csv_examples.read_current_rows(spark, output_dir)


def stream_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    parameters: str | None = None,
) -> DataFrame:
    """Classify each incoming image exactly once with the stored factorized model."""
    model = load_stored_model(spark, data_dir, CONV_FACTORIZED, parameters)
    image_stream = load_stream(spark, data_dir, "images")
    output_dir = create_output_folder(spark, output)
    images.label_images(image_stream, model, output_dir, interval).awaitTermination()
    return images.PREDICTIONS.read(spark, output_dir)


def stream_accuracy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update accuracy per run, epoch and split from the stream of evaluation scores."""
    score_stream = load_stream(spark, data_dir, "eval_scores")
    output_dir = create_output_folder(spark, output)
    labelled_images = load(spark, data_dir, "images")
    static_scores = load(spark, data_dir, "eval_scores")
    monitoring.track_accuracy(
        score_stream, labelled_images, static_scores, output_dir, interval
    ).awaitTermination()
    return monitoring.ACCURACY.read(spark, output_dir)


def stream_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest value per run, split and metric into a progress table."""
    history_stream = load_stream(spark, data_dir, "run_history")
    output_dir = create_output_folder(spark, output)
    monitoring.track_progress(history_stream, output_dir, interval).awaitTermination()
    return monitoring.PROGRESS.read(spark, output_dir).select(
        "run_id", "split", "metric", "epoch", "step", "metric_value", "logged_at"
    )


def stream_loss_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate each run's training loss over hourly windows to detect divergence."""
    history_stream = load_stream(spark, data_dir, "run_history")
    output_dir = create_output_folder(spark, output)
    monitoring.track_hourly_loss(
        history_stream, output_dir, interval
    ).awaitTermination()
    return monitoring.HOURLY_LOSS.read(spark, output_dir)
