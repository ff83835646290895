"""Watch a folder recursively for added, overwritten and deleted raw files.

Spark's file stream source keeps every file name it has seen in driver memory, skips empty and hidden files, and
never reprocesses a path. Here executors list the folder, and changes are detected by joining the listing with the
table of ingested files. Only changed files are opened.

A batch's changes are recorded before any file is read and marked as ingested after all other writes, so an
interrupted batch is replayed on the same files. Each watched folder needs its own output folder.
"""

from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from pixelmill import workspace
from pixelmill.sources.files import Listing, resolve_uri, walk
from pixelmill.sources.journal import AppendTable, UpsertTable

# Deleted files have a null length and modificationTime.
_CHANGE_SCHEMA = "path string, uri string, name string, length bigint, modificationTime timestamp, batch_id bigint"

CHANGES = AppendTable("changes", _CHANGE_SCHEMA)
INGESTED_FILES = UpsertTable(
    "files", _CHANGE_SCHEMA, key=("name",), newest=("batch_id",)
)

BatchHandler = Callable[[Listing, int], None]


def watch_folder(
    spark: SparkSession,
    source: str,
    folder: str,
    take_in: BatchHandler,
    interval: str | None = None,
) -> None:
    """Pass files in ``source`` that are new, or whose size or mtime changed, to ``take_in`` with a batch ID.

    IDs start at 0, and ``take_in`` must be idempotent per batch ID. An unchanged folder produces no batch.
    Given an ``interval`` such as "1 minute", the folder is polled indefinitely with that delay between polls.
    """
    source_uri, folder_uri = (
        f"{resolve_uri(spark, location).rstrip('/')}/" for location in (source, folder)
    )
    if folder_uri.startswith(source_uri):
        raise ValueError(
            f"the output folder must lie outside {source}, or it would be taken for input"
        )
    interval_ms = (
        interval
        and spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        ).intervalMs()
    )
    while True:
        _ingest_pending_changes(spark, folder, take_in)
        _record_changes(spark, source, folder)
        _ingest_pending_changes(spark, folder, take_in)
        if not interval:
            return
        sleep(interval_ms / 1000)


def has_watch_state(spark: SparkSession, folder: str) -> bool:
    """Return whether an output folder is populated by :func:`watch_folder`."""
    return CHANGES.journal(spark, folder).has(0)


def read_current_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files present as of the last completed batch, each with the ``batch_id`` that last read it."""
    return _exclude_deleted(INGESTED_FILES.read(spark, folder))


def _record_changes(spark: SparkSession, source: str, folder: str) -> None:
    batch_id = CHANGES.journal(spark, folder).n_batches()
    file_version = struct("length", "modificationTime")
    with workspace.staging(spark):
        ingested_df = read_current_files(spark, folder).select(
            "name", file_version.alias("known")
        )
        joined_df = walk(spark, [source]).join(ingested_df, "name", "full")
        changes_df = workspace.stage(
            joined_df.filter(~file_version.eqNullSafe(col("known"))).drop(
                "known", "is_scanned"
            )
        )
        if not changes_df.isEmpty():
            CHANGES.write(
                changes_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                folder,
                batch_id,
            )


def _ingest_pending_changes(
    spark: SparkSession, folder: str, take_in: BatchHandler
) -> None:
    batch_id = INGESTED_FILES.journal(spark, folder).n_batches()
    if CHANGES.journal(spark, folder).has(batch_id):
        changes_df = CHANGES.read(spark, folder).filter(col("batch_id") == batch_id)
        with workspace.staging(spark):
            take_in(Listing.of(_exclude_deleted(changes_df)), batch_id)
        INGESTED_FILES.write(changes_df, folder, batch_id)


def _exclude_deleted(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(isnotnull("length"))
