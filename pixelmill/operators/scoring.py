"""Model inference on DataFrames.

The parameters are broadcast once, and each row is sent to a Python worker once for the entire forward
pass. Scoring is stateless and requires no shuffle, so it also works on streaming DataFrames.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    when,
)

from pixelmill.functions import scores
from pixelmill.networks.arrow import (
    complete_row_mask,
    slice_batches,
    to_lists,
    to_matrix,
)
from pixelmill.networks.network import Model


def apply_layers(
    df: DataFrame, model: Model, input_col: str, output_col: str = "features"
) -> DataFrame:
    """Add the flattened output of the model's last layer, with dropout disabled.

    The output is null if the input is null, has the wrong size or contains a null element.
    """
    return df.withColumn(
        output_col,
        _make_inference_udf(df.sparkSession, model, lambda outputs: outputs)(input_col),
    )


def predict(df: DataFrame, model: Model, input_col: str) -> DataFrame:
    """Add ``logits``, ``probability``, ``prediction`` and ``confidence`` (the predicted class's probability)."""
    return make_predictor(df.sparkSession, model, input_col)(df)


def make_predictor(
    spark: SparkSession, model: Model, input_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`predict` function that shares one model broadcast across DataFrames."""
    logits_udf = _make_inference_udf(spark, model, lambda outputs: outputs)
    prediction_columns = {
        "prediction": scores.argmax(col("logits")),
        "confidence": array_max("probability"),
    }

    def score(df: DataFrame) -> DataFrame:
        scored_df = df.withColumn("logits", logits_udf(input_col))
        return softmax(scored_df, "logits", model.network.n_outputs).withColumns(
            prediction_columns
        )

    return score


def softmax(
    df: DataFrame, input_col: str, n_classes: int, output_col: str = "probability"
) -> DataFrame:
    """Add class probabilities, which are null unless there is exactly one finite logit per class.

    The weights and their sum are computed in separate projections: with a single expression, the
    generated code would recompute the sum for every class.
    """
    logits = col(input_col)
    if n_classes > scores.UNROLLED_CLASSES:
        return df.withColumn(
            output_col,
            when(scores.is_valid_logits(logits, n_classes), scores.softmax(logits)),
        )
    weights = [get("_weights", k) for k in range(n_classes)]
    probabilities = array(*(weight / col("_total") for weight in weights))
    return (
        df.withColumn("_weights", array(*scores.softmax_weights(logits, n_classes)))
        .withColumn("_total", scores.total(weights))
        .withColumn(
            output_col, when(scores.is_valid_logits(logits, n_classes), probabilities)
        )
        .drop("_weights", "_total")
    )


def channel_responses(
    df: DataFrame, model: Model, input_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the mean and maximum of each output ``channel`` over all spatial positions of a group's images.

    Feature maps are reduced to two values per channel in the Python worker, before they reach the JVM.
    """
    n_channels = model.network.shapes[-1][2]

    def compute_channel_stats(outputs: np.ndarray) -> np.ndarray:
        activations = outputs.reshape(len(outputs), -1, n_channels)
        return np.hstack([activations.mean(1), activations.max(1)])

    channel = col("channel")
    return (
        df.select(
            *by,
            _make_inference_udf(df.sparkSession, model, compute_channel_stats)(
                input_col
            ).alias("figures")
        )
        .withColumn("channel", explode(sequence(lit(0), lit(n_channels - 1))))
        .groupBy(*by, channel)
        .agg(
            count("figures").alias("n_images"),
            avg(get("figures", channel)).alias("mean_response"),
            F.max(get("figures", channel + n_channels)).alias("max_response"),
        )
    )


def _make_inference_udf(
    spark: SparkSession, model: Model, postprocess: Callable
) -> Callable[[str], Column]:
    """Build an Arrow UDF that returns ``postprocess(outputs)``, holding one slice of outputs in memory at a time."""
    network = model.network
    broadcast_weights = spark.sparkContext.broadcast(model.weights)

    def run_network(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = Model(network, broadcast_weights.value)
        input_size = network.input.size
        for rows in slice_batches(batches, network.slice_rows):
            valid_mask = complete_row_mask(rows, input_size)
            results = np.empty((0, 0))
            if valid_mask.any():
                results = postprocess(
                    local_model.outputs(to_matrix(rows.filter(valid_mask), input_size))
                )
            yield to_lists(results.astype(np.float64, copy=False), valid_mask)

    return arrow_udf(run_network, "array<double>")
