"""Incrementally parse labelled CSV lines into an examples table and a quarantine table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pixelmill import workspace
from pixelmill.operators.joins import sparse_lookup_join
from pixelmill.sources import labeled_csv
from pixelmill.sources.catalog import SCHEMAS, repartition_for_compute
from pixelmill.sources.files import Listing
from pixelmill.sources.journal import AppendTable
from pixelmill.sources.labeled_csv import GLYPH_CSV, CsvLayout
from pixelmill.streaming import folders
from pixelmill.streaming.sinks import start

EXAMPLES = AppendTable(
    "examples",
    "line_id bigint, file_name string, line_no bigint, label int, features array<float>, batch_id bigint",
)

REJECTED_LINES = AppendTable(
    "quarantine", f"{SCHEMAS['csv_lines']}, reason string, batch_id bigint"
)

# Each batch of raw files gets its own range of line IDs.
_LINE_IDS_PER_BATCH = 1 << 40


def ingest_lines(
    lines_df: DataFrame,
    folder: str,
    layout: CsvLayout = GLYPH_CSV,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream's valid lines to :data:`EXAMPLES` and invalid lines to :data:`REJECTED_LINES`, exactly once."""
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: _ingest_micro_batch(
            batch_df, batch_id, folder, layout
        )
    )
    return start(
        lines_df.sparkSession, writer, f"{folder}/checkpoints/examples", interval
    )


def ingest_csv_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    layout: CsvLayout = GLYPH_CSV,
    interval: str | None = None,
) -> None:
    """Keep :func:`read_current_rows` in sync with the CSV files under ``source``, reading only changed files.

    Overwriting a file replaces all of its rows. Deleting a file removes them, so an upload that is renamed on
    completion is not counted twice. A file that cannot be decompressed is quarantined until it is fixed or deleted.
    """

    def process_batch(listing: Listing, batch_id: int) -> None:
        line_id = col("line_id") + batch_id * _LINE_IDS_PER_BATCH
        _ingest_micro_batch(
            labeled_csv.read_listed_lines(listing).withColumn("line_id", line_id),
            batch_id,
            folder,
            layout,
        )

    folders.watch_folder(spark, source, folder, process_batch, interval)


def read_current_rows(
    spark: SparkSession, folder: str, table: AppendTable = EXAMPLES
) -> DataFrame:
    """Read the examples or rejected lines, excluding rows from superseded or deleted files."""
    return _make_current_files_filter(spark, folder)(table.read(spark, folder)).drop(
        "batch_id"
    )


def _ingest_micro_batch(
    lines_df: DataFrame, batch_id: int, folder: str, layout: CsvLayout
) -> None:
    spark = lines_df.sparkSession
    batch_df = lines_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    with workspace.staging(spark):
        prune = _make_current_files_filter(spark, folder)
        examples_df = labeled_csv.read_labeled_csv(
            repartition_for_compute(batch_df), layout, element_type="float"
        )
        EXAMPLES.write(examples_df, folder, batch_id, prune)
        accepted_df = EXAMPLES.read(spark, folder).filter(col("batch_id") == batch_id)
        REJECTED_LINES.write(
            labeled_csv.get_rejected_lines(batch_df, accepted_df, layout),
            folder,
            batch_id,
            prune,
        )


def _make_current_files_filter(
    spark: SparkSession, folder: str
) -> Callable[[DataFrame], DataFrame]:
    if not folders.has_watch_state(spark, folder):
        return lambda df: df
    join_keys = ["file_name", "batch_id"]
    current_df = (
        folders.read_current_files(spark, folder)
        .select("name", "batch_id", lit(True))
        .toDF(*join_keys, "is_current")
    )
    return (
        lambda df: sparse_lookup_join(df, current_df, join_keys)
        .filter("is_current")
        .select(df.columns)
    )
