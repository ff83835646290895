"""Streaming metrics tables for training runs. Late rows are never dropped, and duplicates are counted once.

Each function starts a query that writes under ``folder``, resuming from its checkpoint if one exists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, window
from pyspark.sql.streaming import StreamingQuery

from pixelmill.functions.arrays import is_finite
from pixelmill.operators import metrics
from pixelmill.operators.history import RECENCY
from pixelmill.operators.images import has_valid_label
from pixelmill.operators.splits import TRAIN
from pixelmill.sources.catalog import SCHEMAS
from pixelmill.sources.journal import UpsertTable
from pixelmill.streaming.sinks import start_upsert_stream

PROGRESS = UpsertTable(
    "progress",
    SCHEMAS["run_history"],
    key=("run_id", "split", "metric"),
    newest=("step", *RECENCY),
)

ACCURACY = UpsertTable(
    "accuracy",
    "run_id bigint, epoch int, split string, n bigint, correct bigint, accuracy_pct double, "
    "last_scored_at timestamp",
    key=("run_id", "epoch", "split"),
    newest=("n",),
)

HOURLY_LOSS = UpsertTable(
    "hourly_loss",
    "run_id bigint, window_start timestamp, n_entries bigint, n_diverged bigint, "
    "mean_loss double, min_loss double",
    key=("run_id", "window_start"),
    newest=("n_entries",),
)


def track_progress(
    history: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the highest-step entry for each run, split and metric into :data:`PROGRESS`."""
    return start_upsert_stream(history, PROGRESS, folder, interval)


def track_accuracy(
    scores: DataFrame,
    images: DataFrame,
    sample_scores: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update :data:`ACCURACY` by joining a stream of network outputs to a static table of images.

    ``sample_scores`` is a static table representative of the stream, used only to detect skewed join keys.
    """
    columns = ["score_id", *ACCURACY.key, "image_id", "prediction", "scored_at"]
    predictions = _deduplicate_stream(
        metrics.get_valid_predictions(scores).select(*columns), "score_id"
    )
    labelled = metrics.attach_labels(
        predictions, images.filter(has_valid_label()), keys_like=sample_scores
    )
    aggregates = metrics.accuracy(
        labelled, ACCURACY.key, extra=[F.max("scored_at").alias("last_scored_at")]
    )
    return start_upsert_stream(aggregates, ACCURACY, folder, interval)


def track_hourly_loss(
    history: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update :data:`HOURLY_LOSS` with training loss statistics and divergence counts per run and UTC hour."""
    value = col("metric_value")
    hour = window("logged_at", "1 hour").start.alias("window_start")
    finite_value = when(is_finite(value), value)
    losses = history.filter((col("split") == TRAIN) & (col("metric") == "loss"))
    aggregates = (
        _deduplicate_stream(
            losses.select("entry_id", "run_id", hour, value), "entry_id"
        )
        .groupBy(*HOURLY_LOSS.key)
        .agg(
            count("*").alias("n_entries"),
            (count(value) - count(finite_value)).alias("n_diverged"),
            avg(finite_value).alias("mean_loss"),
            F.min(finite_value).alias("min_loss"),
        )
    )
    return start_upsert_stream(aggregates, HOURLY_LOSS, folder, interval)


def _deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id.

    Streaming deduplication shuffles every row, so a heavily duplicated id would skew one task. To limit
    this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
