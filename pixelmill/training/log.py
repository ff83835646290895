"""Training run artifacts: the model, its hyperparameters and its metric history.

The last two use the ``training_runs`` and ``run_history`` schemas, so they work with every report on past runs.
"""

import hashlib
import logging
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, min_by, when

from pixelmill import workspace
from pixelmill.networks.network import InputSpec, Model
from pixelmill.sources.catalog import SCHEMAS
from pixelmill.sources.models import save_model
from pixelmill.sources.runs import HISTORY_TABLE, RUN_TABLE
from pixelmill.sources.tables import create_small_dataframe, write_table

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = SCHEMAS["run_history"]


@dataclass(frozen=True)
class Run:
    """A row of ``training_runs``. The id is derived from the start time, hyperparameters and examples."""

    run_id: int
    preset: str
    started_at: datetime
    base_rate: float
    decay_steps: int | None
    decay_rate: float | None
    l2: float


class MetricLog:
    """Buffers a run's metrics and flushes them to shared storage once they exceed ``max_pending`` rows."""

    def __init__(
        self, spark: SparkSession, run_id: int = 0, max_pending: int = 100_000
    ):
        self._spark, self._run_id = spark, run_id
        self._max_pending = max_pending
        self._pending: list[tuple] = []
        self._stored: list[DataFrame] = []

    def record(
        self,
        epoch: int,
        step: int,
        split: str,
        logged_at: datetime | None = None,
        **metrics: float,
    ) -> None:
        if not metrics:
            return
        summary = ", ".join(f"{name} {value:.6g}" for name, value in metrics.items())
        logger.info("epoch %d, step %d, %s: %s", epoch, step, split, summary)
        entries = [
            (self._run_id, epoch, step, split, *metric, logged_at or now())
            for metric in metrics.items()
        ]
        self._add([(stable_id(entry), *entry) for entry in entries])

    def extend(self, other: "MetricLog") -> None:
        self._stored += other._stored
        self._add(other._pending)

    def to_frame(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            self._stored,
            create_small_dataframe(self._spark, self._pending, HISTORY_SCHEMA),
        )

    def _add(self, rows: list[tuple]) -> None:
        self._pending += rows
        if len(self._pending) > self._max_pending:
            rows = create_small_dataframe(self._spark, self._pending, HISTORY_SCHEMA)
            self._stored.append(
                write_table(rows, workspace.new_folder(self._spark, "history"))
            )
            self._pending = []


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its history with a row per ``step``, ``split`` and ``metric``, and its ``run``.

    ``improved_epochs`` lists the epochs that reached a new best validation accuracy.
    """

    model: Model
    history: DataFrame
    run: Run | None = None
    improved_epochs: tuple[int, ...] = ()

    @property
    def runs(self) -> DataFrame:
        """The run as a DataFrame, which is empty if there was no training data."""
        rows = [astuple(self.run)] if self.run else []
        return create_small_dataframe(
            self.history.sparkSession, rows, SCHEMAS["training_runs"]
        )

    def save(self, folder: str, raw_input: InputSpec | None = None) -> DataFrame:
        """Write the ``history``, ``model`` and ``run`` tables, and return the ``model`` table."""
        write_table(self.history, f"{folder}/{HISTORY_TABLE}")
        model_df = save_model(
            self.history.sparkSession, self.model, f"{folder}/model", raw_input
        )
        write_table(self.runs, f"{folder}/{RUN_TABLE}")
        return model_df

    def save_if_trained(
        self, folder: str, raw_input: InputSpec | None = None
    ) -> DataFrame | None:
        if self.run is None:
            logger.warning("nothing was trained, so no model is saved")
            return None
        return self.save(folder, raw_input)


def stable_id(*parts: object) -> int:
    """Hash ``parts`` into a 63-bit id that is deterministic across processes."""
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part if isinstance(part, bytes) else f"{part}\n".encode())
    return int.from_bytes(digest.digest()[:8], "big") >> 1


def now() -> datetime:
    return datetime.now(timezone.utc)


def get_metric_value(split: str, metric: str, first: bool = False) -> Column:
    """Aggregate history rows to a metric's value at the last step, or at the first step if ``first`` is set."""
    matches = (col("split") == split) & (col("metric") == metric)
    return (min_by if first else max_by)("metric_value", when(matches, col("step")))
