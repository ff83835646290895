"""Layer operations on a DataFrame of feature maps whose shapes may differ from row to row.

A feature map is stored in ``height``, ``width``, ``channels`` and ``vals``, with element (y, x, c) at index
``(y * width + x) * channels + c``. Every operator replaces these columns and preserves all others, so
operators can be chained. None causes a shuffle. Those that depend on the layout require well-formed input.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    least,
    lit,
    tanh,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from pixelmill.functions import draws
from pixelmill.functions.arrays import all_finite, constant, let
from pixelmill.networks import kernels
from pixelmill.networks.arrow import to_lists, to_matrix
from pixelmill.networks.layers import MaxPool, PassContext, ResponseNorm, to_rows
from pixelmill.networks.network import MAX_PARAMETERS, InputSpec

SHAPE_COLUMNS = ("height", "width", "channels")

# A (weights, biases) pair.
Affine = tuple[np.ndarray, np.ndarray]

# Feature maps with the same shape are batched together, up to this many spatial positions per slice.
_SLICE_CELLS = 1 << 13


def is_well_formed() -> Column:
    """Check that all dimensions are positive and ``vals`` has exactly height * width * channels finite values."""
    expected_size = col("height").cast("double") * col("width") * col("channels")
    return (
        (least(*SHAPE_COLUMNS) > 0)
        & (array_size("vals") == expected_size)
        & all_finite(col("vals"))
    )


def relu(df: DataFrame) -> DataFrame:
    """Set negative values to 0, preserving nulls and NaNs."""
    zero = lit(0).cast("float")
    return df.withColumn(
        "vals", transform("vals", lambda v: when(v < zero, zero).otherwise(v))
    )


def tanh_activation(df: DataFrame) -> DataFrame:
    return df.withColumn("vals", transform("vals", lambda v: tanh(v)))


def bias_add(
    df: DataFrame, biases: Mapping[str, np.ndarray], by: str = "layer"
) -> DataFrame:
    """Add a per-channel bias to each feature map, using column ``by`` as the lookup key.

    Rows with no matching bias, or whose channel count differs from the bias length, are dropped.
    """
    bias_lookup = constant(
        {name: b.tolist() for name, b in biases.items()}, "map<string, array<double>>"
    )
    bias, channels = col("_bias"), col("channels")
    return (
        df.withColumn("_bias", try_element_at(bias_lookup, col(by)))
        .where(array_size(bias) == channels)
        .withColumn(
            "vals", transform("vals", lambda v, i: v + bias[i % array_size(bias)])
        )
        .drop("_bias")
    )


def dropout(
    df: DataFrame,
    key_columns: Sequence[str],
    keep: float = 0.5,
    seed: int = draws.DEFAULT_SEED,
    training: bool = True,
) -> DataFrame:
    """Keep and rescale each value with probability ``keep``, zeroing the rest. This is a no-op during inference.

    The mask depends only on the seed and ``key_columns``, such as the feature map ID and the step.
    """
    if not 0 < keep <= 1:
        raise ValueError(f"keep must lie above 0 and at most at 1, not {keep}")
    if not training:
        return df
    element_type = df.schema["vals"].dataType.elementType
    zero = lit(0).cast(element_type)

    def apply_mask(key: Column) -> Column:
        def mask_value(value: Column, index: Column) -> Column:
            rescaled = (value / keep).cast(element_type)
            return when(draws.bernoulli(key, index, keep), rescaled).otherwise(zero)

        return transform("vals", mask_value)

    return df.withColumn(
        "vals", let(draws.random_key(seed, "dropout", *key_columns), apply_mask)
    )


def flatten_features(df: DataFrame) -> DataFrame:
    """Reshape each feature map to 1x1xN. The values are already in order, so only the shape columns change."""
    return df.withColumns(
        {"height": lit(1), "width": lit(1), "channels": array_size("vals")}
    )


def max_pool(df: DataFrame, size: int = 3, stride: int = 2) -> DataFrame:
    """Take each channel's maximum over square windows, ignoring out-of-bounds positions."""
    layer = MaxPool("pool", size, stride)
    element_type = df.schema["vals"].dataType.elementType.simpleString()
    return _map_slices(
        df, lambda x, _: layer.forward(x, PassContext({}, x))[0], {}, element_type
    )


def local_response_norm(df: DataFrame, **norm_params: float) -> DataFrame:
    """Normalise by the sum of squares of neighbouring channels; see :class:`ResponseNorm` for parameters."""
    layer = ResponseNorm("norm", **norm_params)
    return _map_slices(df, lambda x, _: layer.forward(x, PassContext({}, x))[0], {})


def conv2d(df: DataFrame, *candidates: np.ndarray) -> DataFrame:
    """Cross-correlate each feature map with the ``[kh, kw, in, out]`` kernel matching its channel count.

    Uses stride 1, zero padding and no bias. The query fails if a feature map has no matching kernel.
    """

    def convolve(x, weights):
        return kernels.correlate(
            x, *_get_weights_for_size(weights, x.shape[3], "channels")
        )[0]

    return _map_slices(
        df, convolve, {kernel.shape[2]: [kernel] for kernel in candidates}
    )


def factorized_conv2d(df: DataFrame, *candidates: tuple[Affine, Affine]) -> DataFrame:
    """Apply two convolutions, typically 1xk and kx1, each followed by its bias and a ReLU.

    The pair is selected by the feature map's channel count, as in :func:`conv2d`.
    """

    def convolve(x, weights):
        tensors = _get_weights_for_size(weights, x.shape[3], "channels")
        for kernel, bias in (tensors[:2], tensors[2:]):
            x = np.maximum(kernels.correlate(x, kernel)[0] + bias, 0)
        return x

    weights_by_channels = {
        first[0].shape[2]: [*first, *second] for first, second in candidates
    }
    return _map_slices(df, convolve, weights_by_channels)


def dense(df: DataFrame, *candidates: Affine) -> DataFrame:
    """Multiply each spatial position by the ``[in, out]`` matrix matching its channel count, and add the bias.

    After :func:`flatten_features` this is a fully connected layer.
    """

    def apply_affine(x, weights):
        matrix, bias = _get_weights_for_size(weights, x.shape[3], "inputs")
        return x @ matrix + bias

    return _map_slices(
        df, apply_affine, {len(matrix): [matrix, bias] for matrix, bias in candidates}
    )


def _get_weights_for_size(
    weights: Mapping[int, list], size: int, unit: str
) -> list[np.ndarray]:
    if size not in weights:
        raise ValueError(
            f"a map has {size} {unit}, but the weights take {sorted(weights)}"
        )
    return weights[size]


def _map_slices(
    df: DataFrame,
    slice_fn: Callable,
    weights: Mapping[int, list],
    element_type: str = "double",
) -> DataFrame:
    """Apply ``slice_fn(slice, weights)`` to the feature maps in each Arrow batch, grouped by shape."""
    if (
        sum(tensor.size for tensors in weights.values() for tensor in tensors)
        > MAX_PARAMETERS
    ):
        raise ValueError(f"at most {MAX_PARAMETERS:,} weights can be broadcast")
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)
    dtype = {"float": np.float32, "double": np.float64}[element_type]
    passthrough_fields = [
        field for field in df.schema if field.name not in (*SHAPE_COLUMNS, "vals")
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spec, batch in _group_by_shape(batches):
            y = slice_fn(
                spec.arrange(to_matrix(batch["vals"], spec.size), dtype),
                broadcast_weights.value,
            )
            height, width, n, channels = y.shape
            shape_arrays = [
                np.full(n, size, np.int32) for size in (height, width, channels)
            ]
            columns = [
                *batch.select(passthrough_names).columns,
                *shape_arrays,
                to_lists(to_rows(y)),
            ]
            yield pa.record_batch(
                columns, names=[*passthrough_names, *SHAPE_COLUMNS, "vals"]
            )

    feature_schema = StructType.fromDDL(
        f"height int, width int, channels int, vals array<{element_type}>"
    )
    return df.mapInArrow(
        transform_batches, StructType(passthrough_fields + feature_schema.fields)
    ).select(*df.columns)


def _group_by_shape(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[InputSpec, pa.RecordBatch]]:
    for batch in batches:
        shapes = batch.select(SHAPE_COLUMNS).to_pandas()
        for shape, row_indices in shapes.groupby(list(SHAPE_COLUMNS)).indices.items():
            height, width, channels = map(int, shape)
            slice_rows = max(1, _SLICE_CELLS // max(1, height * width))
            for start in range(0, len(row_indices), slice_rows):
                yield InputSpec((height, width, channels)), batch.take(
                    row_indices[start : start + slice_rows]
                )
