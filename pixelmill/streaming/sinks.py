"""Helpers for starting streaming queries and upserting their output into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelmill.sources.journal import UpsertTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Accepting arbitrarily late data makes state grow without bound, so default to the disk-backed RocksDB store.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if no interval is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_upsert_stream(
    updates: DataFrame, table: UpsertTable, folder: str, interval: str | None
) -> StreamingQuery:
    """Start upserting a stream's changed rows into a table."""
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.write(batch_df, folder, batch_id)
    )
    return start(
        updates.sparkSession, writer, f"{folder}/checkpoints/{table.name}", interval
    )
