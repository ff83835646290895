"""Jobs that apply a single layer to every stored feature map."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, isnan, try_element_at

from pixelmill.functions.arrays import constant
from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks.network import Network
from pixelmill.networks.presets import CONV_BASIC, CONV_FACTORIZED
from pixelmill.operators import feature_maps
from pixelmill.sources.catalog import load, repartition_for_compute
from pixelmill.sources.models import load_tensors


def conv2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolve each feature map with the stored 5x5 kernel that matches its channel count."""
    kernels = _stored(spark, data_dir, CONV_BASIC, "conv1_w", "conv2_w").values()
    channels_match = col("channels").isin([kernel.shape[2] for kernel in kernels])
    maps = repartition_for_compute(
        _load_valid_maps(spark, data_dir).filter(channels_match)
    )
    return _select_output(feature_maps.conv2d(maps, *kernels), "height", "width")


def factorized_conv2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each feature map through the stored 1x5 and 5x1 layers that match its channel count."""
    layers = _load_layer_weights(
        spark, data_dir, CONV_FACTORIZED, "conv1", "conv2", "conv3", "conv4"
    )
    layer_pairs = [
        (layers["conv1"], layers["conv2"]),
        (layers["conv3"], layers["conv4"]),
    ]
    channels_match = col("channels").isin(
        [kernel.shape[2] for (kernel, _), _ in layer_pairs]
    )
    maps = repartition_for_compute(
        _load_valid_maps(spark, data_dir).filter(channels_match)
    )
    return _select_output(
        feature_maps.factorized_conv2d(maps, *layer_pairs), "height", "width"
    )


def bias_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each layer's stored per-channel bias to that layer's feature maps."""
    names = [name for name in CONV_BASIC.parameter_shapes if name.endswith("_b")]
    tensors = _stored(spark, data_dir, CONV_BASIC, *names)
    biases = {name.removesuffix("_b"): bias for name, bias in tensors.items()}
    return _select_output(
        feature_maps.bias_add(_load_valid_maps(spark, data_dir, "layer"), biases),
        "layer",
    )


def relu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ReLU to each feature map and count the active units."""
    relu_df = _select_output(feature_maps.relu(load(spark, data_dir, "feature_maps")))
    active_values = F.filter("out_vals", lambda v: (v > 0) & ~isnan(v))
    return relu_df.withColumn("n_active", array_size(active_values))


def tanh_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply tanh element-wise to each feature map."""
    return _select_output(
        feature_maps.tanh_activation(load(spark, data_dir, "feature_maps"))
    )


def max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 3x3 max pooling with stride 2, halving each feature map's height and width."""
    pooled_df = _select_output(
        feature_maps.max_pool(_load_valid_maps(spark, data_dir)),
        *feature_maps.SHAPE_COLUMNS,
    )
    return pooled_df.withColumnsRenamed({"height": "out_height", "width": "out_width"})


def local_response_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each activation using the sum of squares over its neighbouring channels."""
    return _select_output(
        feature_maps.local_response_norm(_load_valid_maps(spark, data_dir))
    )


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feature map into an input vector for a fully connected layer."""
    vectors = feature_maps.flatten_features(_load_valid_maps(spark, data_dir, "layer"))
    return _select_output(vectors, "layer", "channels").withColumnRenamed(
        "channels", "n_features"
    )


def flatten_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feature map and apply the stored fully connected layer that follows its source layer."""
    next_layers = {"pool2": "fc1", "fc1": "fc2", "fc2": "out"}
    layers = _load_layer_weights(spark, data_dir, CONV_BASIC, *next_layers.values())
    input_sizes = {
        layer: len(layers[next_layer][0]) for layer, next_layer in next_layers.items()
    }
    expected_size = try_element_at(
        constant(input_sizes, "map<string, int>"), col("layer")
    )
    maps = _load_valid_maps(spark, data_dir, "layer").filter(
        col("layer").isin(*next_layers)
    )
    vectors = feature_maps.flatten_features(maps).filter(
        col("channels") == expected_size
    )
    return _select_output(feature_maps.dense(vectors, *layers.values()), "layer")


def dropout(
    spark: SparkSession,
    data_dir: str,
    steps: int = 2,
    seed: int = DEFAULT_SEED,
    training: bool = True,
) -> DataFrame:
    """Apply inverted dropout with rate 0.5 to each feature map, using a new mask for each training step."""
    step = explode(constant(list(range(steps)), "array<int>"))
    maps = _load_valid_maps(spark, data_dir).withColumn("step", step)
    return _select_output(
        feature_maps.dropout(maps, ["map_id", "step"], seed=seed, training=training),
        "step",
    )


def _load_valid_maps(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    maps = load(spark, data_dir, "feature_maps").filter(feature_maps.is_well_formed())
    return maps.select("map_id", *extra, *feature_maps.SHAPE_COLUMNS, "vals")


def _select_output(maps: DataFrame, *columns: str) -> DataFrame:
    return maps.select("map_id", *columns, col("vals").alias("out_vals"))


def _stored(
    spark: SparkSession, data_dir: str, network: Network, *names: str
) -> dict[str, np.ndarray]:
    shapes = {name: network.parameter_shapes[name] for name in names}
    return load_tensors(load(spark, data_dir, "model_tensors"), network.name, shapes)


def _load_layer_weights(
    spark: SparkSession, data_dir: str, network: Network, *layers: str
) -> dict[str, feature_maps.Affine]:
    tensors = _stored(
        spark,
        data_dir,
        network,
        *(f"{name}_{suffix}" for name in layers for suffix in "wb"),
    )
    return {name: (tensors[f"{name}_w"], tensors[f"{name}_b"]) for name in layers}
