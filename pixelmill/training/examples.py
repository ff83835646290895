"""Training examples, packed and cached for repeated reads."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from pixelmill import workspace
from pixelmill.networks.arrow import pack, to_matrix
from pixelmill.operators.ordering import Keys, Ordering, get_shuffle_partitions
from pixelmill.operators.splits import head_size

# A few minutes of work for a convolutional network, which keeps task retries cheap.
MAX_ROWS_PER_TASK = 1 << 15


@dataclass(frozen=True)
class Examples:
    """Rows with a valid ``label`` and complete ``features``, along with the row count.

    A label is a class index, or a target array whose argmax is the true class. When used only for evaluation,
    ``count`` may be an upper bound.
    """

    rows: DataFrame
    count: int

    def split(
        self, first: int | Fraction, ordering: Ordering | None = None
    ) -> tuple["Examples", "Examples"]:
        """Split into the first examples and the rest, ordered by ``ordering`` if given or by ``pos`` otherwise."""
        n_head = head_size(self.count, first)
        in_head = ordering.before(n_head) if ordering else col("pos") < n_head
        head = self.rows.filter(in_head)
        tail = self.rows.filter(~in_head)
        return Examples(head, n_head), Examples(tail, self.count - n_head)

    def digest(self) -> tuple:
        """Return a fingerprint of the examples that is independent of partitioning."""
        return (
            self.count,
            self.rows.agg(F.sum(xxhash64("*").cast("decimal(38,0)"))).first()[0],
        )

    def task_count(self, min_rows: int = 1) -> int:
        """Return about one task per core, as each emits a partial sum, subject to the limits on rows per task."""
        spark = self.rows.sparkSession
        cores = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        return max(
            1,
            min(cores, math.ceil(self.count / min_rows)),
            math.ceil(self.count / MAX_ROWS_PER_TASK),
        )

    def gradient_task_count(self, min_rows: int) -> int:
        """Like :meth:`task_count`, but for model-sized sums: use the fewest full task waves on the available cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(self.count / (cores * MAX_ROWS_PER_TASK))
        return max(1, min(cores * waves, math.ceil(self.count / min_rows)))


@dataclass(frozen=True, eq=False)
class Batch:
    """A batch of examples held as NumPy arrays within a task."""

    features: np.ndarray
    labels: np.ndarray
    mask_keys: np.ndarray | None

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch, width: int) -> "Batch":
        mask_keys = (
            batch["mask_key"].to_numpy() if "mask_key" in batch.column_names else None
        )
        label_col = batch["label"]
        labels = (
            to_matrix(label_col, len(label_col[0].values or ()))
            if pa.types.is_nested(label_col.type)
            else label_col.to_numpy()
        )
        return cls(to_matrix(batch["features"], width), labels, mask_keys)

    def hits(self, logits: np.ndarray) -> int:
        classes = self.labels.argmax(1) if self.labels.ndim == 2 else self.labels
        return int((logits.argmax(1) == classes).sum())


@contextmanager
def cached_examples(df: DataFrame, column: str, width: int) -> Iterator[Examples]:
    """Cache the rows with ``column`` packed into ``features``.

    Packed pixels take one byte each and are transferred to Python in a single copy instead of value by value.
    """

    def pack_features(values: pa.Array) -> pa.Array:
        return pack(to_matrix(values, width))

    other_columns = (name for name in df.columns if name != column)
    packed_df = df.select(
        *other_columns, arrow_udf(pack_features, "binary")(column).alias("features")
    )
    with ExitStack() as stack:
        examples = Examples(
            packed_df, stack.enter_context(workspace.cached(packed_df)).count()
        )
        if examples.count > MAX_ROWS_PER_TASK * packed_df.rdd.getNumPartitions():
            examples = stack.enter_context(balanced(examples))
            packed_df.unpersist()
        yield examples


@contextmanager
def balanced(examples: Examples, tasks: int | None = None) -> Iterator[Examples]:
    """Repartition evenly and cache, using ``tasks`` partitions or enough to respect :data:`MAX_ROWS_PER_TASK`."""
    with workspace.cached(
        examples.rows.repartition(tasks or examples.task_count())
    ) as cached_df:
        yield Examples(cached_df, cached_df.count())


@contextmanager
def numbered_examples(
    df: DataFrame, column: str, width: int, order_by: Keys
) -> Iterator[Examples]:
    """Like :func:`cached_examples`, but add a ``pos`` row index in ``order_by`` order for mini-batching."""
    with ExitStack() as stack:
        with cached_examples(df, column, width) as unnumbered:
            numbered_df = Ordering(unnumbered.rows, order_by).numbered()
            cached_df = stack.enter_context(
                workspace.cached(numbered_df.select("pos", "label", "features"))
            )
            count = cached_df.count()
        yield Examples(cached_df, count)
