"""Preset network architectures for ten-class classification."""

from collections.abc import Sequence
from dataclasses import replace

from pixelmill.networks.layers import Conv, Dense, Dropout, MaxPool, Relu, ResponseNorm
from pixelmill.networks.network import InputSpec, Network
from pixelmill.networks.objective import Objective

N_CLASSES = 10

# A 32x32 RGB image in planar (channels-first) layout, with values between 0 and 255.
IMAGE_INPUT = InputSpec((32, 32, 3), planar=True, divisor=255)

# A 28x28 greyscale glyph as a flat, unscaled vector.
GLYPH_INPUT = InputSpec((1, 1, 784))

_IMAGE_HEAD = (
    Dense("fc1", 384),
    Relu("fc1_relu"),
    Dense("fc2", 192),
    Relu("fc2_relu"),
    Dense("out", N_CLASSES),
)

# ReLU and max pooling commute, so the first block pools first and applies ReLU to a quarter as many values.
CONV_BASIC = Network(
    "conv_basic",
    IMAGE_INPUT,
    (
        Conv("conv1", 64, (5, 5)),
        MaxPool("pool1"),
        Relu("pool1_relu"),
        ResponseNorm("norm1"),
        Conv("conv2", 64, (5, 5)),
        Relu("conv2_relu"),
        ResponseNorm("norm2"),
        MaxPool("pool2"),
        *_IMAGE_HEAD,
    ),
)

CONV_FACTORIZED = Network(
    "conv_factorized",
    IMAGE_INPUT,
    (
        Conv("conv1", 64, (1, 5)),
        Relu("conv1_relu"),
        Conv("conv2", 64, (5, 1)),
        MaxPool("pool1"),
        Relu("pool1_relu"),
        ResponseNorm("norm1"),
        Conv("conv3", 64, (1, 5)),
        Relu("conv3_relu"),
        Conv("conv4", 64, (5, 1)),
        Relu("conv4_relu"),
        ResponseNorm("norm2"),
        MaxPool("pool2"),
        *_IMAGE_HEAD,
    ),
)

# The factorized network with much stronger response normalisation over a smaller radius.
CONV_STRONG_NORM = Network(
    "conv_strong_norm",
    IMAGE_INPUT,
    tuple(
        (
            replace(layer, radius=2, bias=0.1, alpha=0.001)
            if isinstance(layer, ResponseNorm)
            else layer
        )
        for layer in CONV_FACTORIZED.layers
    ),
)

MLP = Network(
    "mlp",
    GLYPH_INPUT,
    (
        Dense("fc1", 512),
        Relu("fc1_relu"),
        Dense("fc2", 128),
        Relu("fc2_relu"),
        Dense("out", N_CLASSES),
    ),
)

# Initializer types, each taking one value: a constant, a normal with that standard deviation resampled beyond
# two standard deviations, or a normal with variance value / (fan-in + fan-out) (Glorot and Bengio, 2010).
CONSTANT = "constant"
TRUNCATED_NORMAL = "truncated_normal"
XAVIER = "xavier"


def _build_initializers(
    layers: dict[str, tuple[float, float]],
) -> dict[str, tuple[str, float]]:
    weights = {
        f"{name}_w": (TRUNCATED_NORMAL, stddev) for name, (stddev, _) in layers.items()
    }
    return weights | {
        f"{name}_b": (CONSTANT, bias) for name, (_, bias) in layers.items()
    }


# Initialization settings per layer: (weight standard deviation, bias value).
_HEAD_INIT = {"fc1": (0.04, 0.1), "fc2": (0.04, 0.1), "out": (1 / 192, 0.0)}
_BASIC_CONV_INIT = {"conv1": (0.05, 0.0), "conv2": (0.05, 0.1)}
_FACTORIZED_CONV_INIT = {**_BASIC_CONV_INIT, "conv3": (0.05, 0.0), "conv4": (0.05, 0.1)}

INITIALIZER_SPECS = {
    CONV_BASIC.name: _build_initializers(_BASIC_CONV_INIT | _HEAD_INIT),
    CONV_FACTORIZED.name: _build_initializers(_FACTORIZED_CONV_INIT | _HEAD_INIT),
}

IMAGE_NETWORKS = {
    network.name: network for network in (CONV_BASIC, CONV_FACTORIZED, CONV_STRONG_NORM)
}

# The L2 penalty covers the two hidden dense weight matrices of the image networks, and all three of the MLP.
IMAGE_OBJECTIVE = Objective(l2=0.004, penalised=("fc1_w", "fc2_w"))
MLP_OBJECTIVE = Objective(l2=0.0005, penalised=("fc1_w", "fc2_w", "out_w"))

# Learning rates, and momentum for the MLP.
IMAGE_LEARNING_RATE = 0.05
MLP_LEARNING_RATE = 0.00015
MLP_MOMENTUM = 0.98


def resize_network(
    network: Network, shape: Sequence[int] | None = None, n_classes: int = N_CLASSES
) -> Network:
    """Return a copy of the network with the given input shape (height, width, channels) and class count."""
    layers = (
        replace(layer, units=n_classes) if layer.name == "out" else layer
        for layer in network.layers
    )
    return Network(
        network.name,
        replace(network.input, shape=tuple(shape or network.input.shape)),
        tuple(layers),
    )


def get_preset_name(network: Network) -> str:
    """Return the name that identifies the network in the runs table."""
    has_dropout = any(isinstance(layer, Dropout) for layer in network.layers)
    return (
        "conv_dropout"
        if has_dropout and network.name == CONV_BASIC.name
        else network.name
    )


def with_dropout(network: Network, keep: float = 0.5) -> Network:
    """Return a copy of the network with dropout on the outputs of its hidden dense layers."""
    layers = []
    for layer in network.layers:
        if isinstance(layer, Dense) and any(
            isinstance(previous, Dense) for previous in layers
        ):
            layers.append(Dropout(f"before_{layer.name}", keep))
        layers.append(layer)
    return replace(network, layers=tuple(layers))
