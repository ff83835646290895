"""Compute the loss, accuracy and gradient of models over a full dataset in one Spark job."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from pixelmill.networks.arrow import slice_batches
from pixelmill.networks.network import Model, Network
from pixelmill.networks.objective import Loss, Objective
from pixelmill.sources.models import tensors_to_dataframe
from pixelmill.training.examples import Batch, Examples
from pixelmill.training.memory import reused_memory
from pixelmill.training.stored_vectors import StoredModel
from pixelmill.training.vector_sum import AccumulateFn, sum_over_partitions

# A task that returns a model-sized gradient should process at least this many slices.
_SLICES_PER_GRADIENT = 2


@dataclass(frozen=True, eq=False)
class EvaluationResult:
    """A model's metrics over ``n`` examples. All metrics are None if there are no examples."""

    n: int
    accuracy_pct: float | None = None
    mean_loss: float | None = None
    cost: float | None = None
    gradient: np.ndarray | None = None


def evaluate_models(
    examples: Examples,
    trials: Sequence[tuple[Model | StoredModel, Objective]],
    with_gradient: bool = False,
    mask_key: Column | None = None,
) -> list[EvaluationResult]:
    """Evaluate several models with the same input size in a single pass.

    Dropout is applied only if ``mask_key`` gives each example a random key. A stored model is loaded only on the
    executors, so it has neither a ``cost`` nor a gradient: both need the penalty term that the driver adds.
    """
    spark = examples.rows.sparkSession
    first_network = trials[0][0].network
    width = first_network.input.size
    slice_rows = first_network.slice_rows
    n_tasks = (
        get_gradient_task_count(examples, first_network)
        if with_gradient
        else examples.task_count(slice_rows)
    )
    mask_columns = [] if mask_key is None else [mask_key.alias("mask_key")]
    input_df = examples.rows.select("label", "features", *mask_columns).coalesce(
        n_tasks
    )

    # Two vectors per model: (example count, correct count, total loss), then the summed gradient.
    layout = []
    for model, _ in trials:
        layout += [
            (3, np.float64),
            (
                (len(model.weights), model.weights.dtype)
                if with_gradient
                else (0, np.float64)
            ),
        ]

    with ExitStack() as stack:
        model_specs = [
            (model.network, _broadcast_model(spark, model, stack), objective.loss)
            for model, objective in trials
        ]
        totals = sum_over_partitions(
            input_df,
            n_tasks,
            layout,
            _make_evaluation_task(model_specs, width, slice_rows),
        )
    return [
        _summarise(model, objective, stats, gradient if with_gradient else None)
        for (model, objective), stats, gradient in zip(
            trials, totals[::2], totals[1::2]
        )
    ]


def get_gradient_task_count(examples: Examples, network: Network) -> int:
    """Return the number of tasks in a gradient pass, assuming the examples have at least that many partitions."""
    return examples.gradient_task_count(network.slice_rows * _SLICES_PER_GRADIENT)


def gradients(examples: Examples, model: Model, objective: Objective) -> DataFrame:
    """Return the cost gradient ``grad`` for every parameter, or an empty DataFrame if there are no examples."""
    (result,) = evaluate_models(examples, [(model, objective)], with_gradient=True)
    vector = result.gradient if result.n else model.weights
    gradient_df = tensors_to_dataframe(
        examples.rows.sparkSession, model.network.tensors(vector), "grad"
    )
    return gradient_df.filter(lit(result.n > 0))


@contextmanager
def shared_weights(spark: SparkSession, model: Model) -> Iterator[Broadcast]:
    """Broadcast a model's weights for the duration of one job. Their size is bounded by the network."""
    weights = spark.sparkContext.broadcast(model.weights)
    try:
        yield weights
    finally:
        weights.destroy()


def _broadcast_model(
    spark: SparkSession, model: Model | StoredModel, stack: ExitStack
) -> Broadcast | StoredModel:
    return (
        model
        if isinstance(model, StoredModel)
        else stack.enter_context(shared_weights(spark, model))
    )


def _make_evaluation_task(
    model_specs: Sequence[tuple[Network, Broadcast | StoredModel, Loss]],
    width: int,
    slice_rows: int,
) -> AccumulateFn:
    def accumulate(batches: Iterator[pa.RecordBatch], sums: list[np.ndarray]) -> None:
        trials = [
            (Model(network, weights.value), loss_fn)
            for network, weights, loss_fn in model_specs
        ]
        with reused_memory():
            for batch_slice in slice_batches(batches, slice_rows):
                batch = Batch.from_arrow(batch_slice, width)
                for (model, loss_fn), stats, gradient in zip(
                    trials, sums[::2], sums[1::2]
                ):
                    _accumulate_batch(model, loss_fn, batch, stats, gradient)

    return accumulate


def _accumulate_batch(
    model: Model, loss_fn: Loss, batch: Batch, stats: np.ndarray, gradient: np.ndarray
) -> None:
    if gradient.size:
        logits, backward = model.trace(batch.features, batch.mask_keys)
        losses, logit_grads = loss_fn(logits, batch.labels)
        grad_sums = model.network.tensors(gradient)
        for name, batch_grad in backward(logit_grads).items():
            grad_sums[name] += batch_grad
    else:
        logits = model.outputs(batch.features, batch.mask_keys)
        losses, _ = loss_fn(logits, batch.labels)
    stats += len(logits), batch.hits(logits), losses.sum()


def _summarise(
    model: Model | StoredModel,
    objective: Objective,
    stats: np.ndarray,
    gradient: np.ndarray | None,
) -> EvaluationResult:
    n, correct, total_loss = stats.tolist()
    if n == 0:
        return EvaluationResult(0)
    if gradient is not None:
        gradient /= n
        grads = model.network.tensors(gradient)
        tensors = model.tensors
        for name in objective.penalised:
            grads[name] += objective.decay * tensors[name]
    mean_loss = total_loss / n
    cost = (
        None if isinstance(model, StoredModel) else mean_loss + objective.penalty(model)
    )
    return EvaluationResult(int(n), 100 * correct / n, mean_loss, cost, gradient)
