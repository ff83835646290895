"""Schemas and loaders for the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pixelmill.networks.presets import IMAGE_INPUT
from pixelmill.sources.batch_files import find_batch_files, unpack_pixels
from pixelmill.sources.labeled_csv import read_csv_files
from pixelmill.sources.runs import HISTORY_TABLE, RUN_TABLE, read_saved_runs
from pixelmill.workspace import get_hadoop_path

SCHEMAS = {
    "images": (
        "image_id bigint, shard string, shard_pos bigint, pixels array<int>, label int, "
        "taken_at timestamp"
    ),
    "batch_files": "file_id bigint, file_name string, modified_at timestamp, payload binary",
    "csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "model_tensors": (
        "tensor_id bigint, model string, tensor string, shape array<int>, vals array<float>, "
        "init_kind string, init_value double, weight_decay double"
    ),
    "feature_maps": (
        "map_id bigint, image_id bigint, layer string, height int, width int, channels int, "
        "vals array<float>"
    ),
    "training_runs": (
        "run_id bigint, preset string, started_at timestamp, base_rate double, "
        "decay_steps bigint, decay_rate double, l2 double"
    ),
    "run_history": (
        "entry_id bigint, run_id bigint, epoch int, step bigint, split string, metric string, "
        "metric_value double, logged_at timestamp"
    ),
    "eval_scores": (
        "score_id bigint, run_id bigint, epoch int, split string, image_id bigint, "
        "logits array<float>, scored_at timestamp"
    ),
    "run_params": "run_id bigint, tensor string, idx bigint, weight double, velocity double",
    "run_grads": "run_id bigint, tensor string, idx bigint, grad double",
}

# Readers for tables that can also be loaded from a folder of raw files or training job outputs.
_RAW_READERS = {
    "batch_files": find_batch_files,
    "csv_lines": read_csv_files,
    "run_history": partial(
        read_saved_runs, table=HISTORY_TABLE, schema=SCHEMAS["run_history"]
    ),
    "training_runs": partial(
        read_saved_runs, table=RUN_TABLE, schema=SCHEMAS["training_runs"]
    ),
}


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    file_system, path = get_hadoop_path(spark, f"{data_dir}/{table_name}.parquet")
    return file_system.exists(path)


def is_raw_folder(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the folder contains none of the input tables."""
    return not any(has_table(spark, data_dir, table_name) for table_name in SCHEMAS)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``.

    If the folder contains none of the input tables, ``batch_files`` and ``csv_lines`` are read from raw
    files, and ``run_history`` and ``training_runs`` are read from training job outputs.
    """
    if table_name in _RAW_READERS and is_raw_folder(spark, data_dir):
        return _RAW_READERS[table_name](spark, data_dir)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_for_compute(
    df: DataFrame, *key_columns: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input ahead of compute-heavy work.

    A small input has too few row groups or files to keep the cores busy, so it is hash-partitioned by
    ``key_columns`` (default: the first column). A large input is returned unchanged. If ``df`` involves more
    than filters and projections, pass its source table as ``scan`` to check that partition count instead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() >= 2 * parallelism:
        return df
    return df.repartition(parallelism, *(key_columns or df.columns[:1]))


def unpack_images(packed_df: DataFrame, width: int = IMAGE_INPUT.size) -> DataFrame:
    """Unpack pixels into arrays, repartitioning small inputs by image to avoid skew from one large file."""
    return unpack_pixels(
        repartition_for_compute(packed_df, "file_id", "shard_pos"), width
    )


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream ``<data_dir>/<table_name>.parquet``, either a single file or a folder that receives new files."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
