"""Save and load models as tables with one row per tensor: ``model``, ``tensor``, ``shape``, row-major ``vals``.

Models saved by this module also store their architecture in the ``network`` column, so they can be loaded without
a separate network definition.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode, when

from pixelmill.networks import chains
from pixelmill.networks.arrow import to_lists
from pixelmill.networks.network import InputSpec, Model, Network
from pixelmill.sources.tables import write_table

# Values per row when a vector is chunked for distribution across Spark tasks.
_CHUNK_SIZE = 1 << 16


def load_model(
    model_df: DataFrame, network: Network, dtype: type = np.float64
) -> Model:
    """Build a model from a network and its stored parameters. Raises ``ValueError`` if any is missing or invalid."""
    tensors = load_tensors(model_df, network.name, network.parameter_shapes)
    return Model.from_tensors(network, tensors, dtype)


def load_saved_model(
    model_df: DataFrame, dtype: type = np.float64, raw: bool = False
) -> Model:
    """Load a model using the architecture that was saved with it.

    The model expects input in the format it was trained on or, if ``raw`` is set, the format before preprocessing.
    """
    network = load_saved_network(model_df, raw)
    if network is None:
        raise ValueError("the table does not say which layers its model has")
    return load_model(model_df, network, dtype)


def load_saved_network(model_df: DataFrame, raw: bool = False) -> Network | None:
    network_row = (
        model_df.select("network").dropna().first()
        if "network" in model_df.columns
        else None
    )
    return network_row and chains.deserialize_network(network_row.network, raw)


def load_tensors(
    model_df: DataFrame, model_name: str, shapes: Mapping[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Load and validate a model's named tensors. The data collected to the driver is bounded by ``shapes``."""
    max_size = max(map(math.prod, shapes.values()), default=0)
    table = (
        model_df.filter((col("model") == model_name) & col("tensor").isin(*shapes))
        .select("tensor", "shape", when(array_size("vals") <= max_size, col("vals")))
        .orderBy("tensor")
        .limit(len(shapes) + 1)
        .toArrow()
    )
    tensors = {}
    for name, shape, values in zip(
        table[0].to_pylist(), table[1].to_pylist(), table[2]
    ):
        expected_shape = shapes[name]
        if name in tensors:
            raise ValueError(f"model {model_name!r} stores tensor {name!r} twice")
        if (
            shape != list(expected_shape)
            or not values.is_valid
            or len(values) != math.prod(expected_shape)
        ):
            raise ValueError(
                f"tensor {name!r} of model {model_name!r} does not have the shape {expected_shape}"
            )
        tensors[name] = values.values.to_numpy(zero_copy_only=False).reshape(
            expected_shape
        )
        if not np.isfinite(tensors[name]).all():
            raise ValueError(
                f"tensor {name!r} of model {model_name!r} has values that are not finite"
            )
    if missing := sorted(shapes.keys() - tensors.keys()):
        raise ValueError(f"model {model_name!r} lacks the tensors {missing}")
    return tensors


def save_model(
    spark: SparkSession, model: Model, path: str, raw_input: InputSpec | None = None
) -> DataFrame:
    """Write a model as a table readable by :func:`load_model` and :func:`load_saved_model`, and return that table."""
    tensors = model.tensors
    columns = {
        "model": [model.network.name] * len(tensors),
        "tensor": list(tensors),
        "shape": pa.array([t.shape for t in tensors.values()], pa.list_(pa.int32())),
        "vals": pa.concat_arrays(
            [to_lists(t.reshape(1, -1)) for t in tensors.values()]
        ),
        "network": pa.array(
            [chains.serialize_network(model.network, raw_input)] * len(tensors),
            pa.string(),
        ),
    }
    return write_table(spark.createDataFrame(pa.table(columns)), path)


def tensors_to_dataframe(
    spark: SparkSession, tensors: Mapping[str, np.ndarray], value_col: str
) -> DataFrame:
    """Return one row per tensor element: ``tensor``, the row-major ``idx`` and the value in ``value_col``."""
    names, starts, chunks = zip(
        *(
            (
                name,
                start,
                to_lists(tensor.reshape(1, -1)[:, start : start + _CHUNK_SIZE]),
            )
            for name, tensor in tensors.items()
            for start in range(0, tensor.size, _CHUNK_SIZE)
        )
    )
    table = pa.table(
        {"tensor": names, "start": starts, "chunk": pa.concat_arrays(chunks)}
    )
    return (
        spark.createDataFrame(table)
        .select("tensor", "start", posexplode("chunk").alias("place", value_col))
        .select("tensor", (col("start") + col("place")).alias("idx"), value_col)
    )
