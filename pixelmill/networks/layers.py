"""Neural network layers.

A layer's output shape and parameter shapes are known at planning time. Inside a task, ``forward``
takes a batch with layout (row, column, example, channel) and returns the output together with a
backward function that maps the output gradient to the input gradient.
"""

import math
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np

from pixelmill.networks import kernels

Shape = tuple[int, int, int]

# Frequency-domain convolution is faster with at least this many input channels.
SPECTRAL_CHANNELS = 16


@dataclass
class PassContext:
    """State shared by all layers during the forward and backward pass of one batch."""

    params: Mapping[str, np.ndarray]
    input: np.ndarray
    mask_keys: np.ndarray | None = None
    gradients: dict[str, np.ndarray] = field(default_factory=dict)


@dataclass(frozen=True)
class Layer:
    """Base class for named layers; by default a layer has no parameters and preserves the input shape."""

    name: str

    def output_shape(self, shape: Shape) -> Shape:
        return shape

    def parameter_shapes(self, shape: Shape) -> dict[str, tuple[int, ...]]:
        return {}

    def forward(self, x: np.ndarray, ctx: PassContext) -> tuple[np.ndarray, Callable]:
        raise NotImplementedError


@dataclass(frozen=True)
class WeightedLayer(Layer):
    """Base class for affine layers with weights ``<name>_w`` and biases ``<name>_b``."""

    units: int

    def weight_shape(self, shape: Shape) -> tuple[int, ...]:
        raise NotImplementedError

    def multiply(
        self, x: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        raise NotImplementedError

    def parameter_shapes(self, shape):
        return {
            f"{self.name}_w": self.weight_shape(shape),
            f"{self.name}_b": (self.units,),
        }

    def forward(self, x, ctx):
        y, multiply_backward = self.multiply(x, ctx.params[f"{self.name}_w"])
        y += np.tile(ctx.params[f"{self.name}_b"], (y.shape[2], 1))
        is_first_layer = x is ctx.input

        def backward(dy):
            ctx.gradients[f"{self.name}_w"], compute_input_grad = multiply_backward(dy)
            ctx.gradients[f"{self.name}_b"] = dy.sum((0, 1)).sum(0)
            return None if is_first_layer else compute_input_grad()

        return y, backward


@dataclass(frozen=True)
class Conv(WeightedLayer):
    """2D convolution (centred cross-correlation) with ``units`` output channels, stride 1 and zero padding."""

    kernel: tuple[int, int] = (5, 5)

    def output_shape(self, shape):
        return (*shape[:2], self.units)

    def weight_shape(self, shape):
        return (*self.kernel, shape[2], self.units)

    def multiply(self, x, weights):
        use_spectral = x.shape[3] >= SPECTRAL_CHANNELS
        return (kernels.correlate_spectral if use_spectral else kernels.correlate)(
            x, weights
        )


@dataclass(frozen=True)
class Dense(WeightedLayer):
    """Fully connected layer over the input flattened in row, column, channel order."""

    def output_shape(self, shape):
        return (1, 1, self.units)

    def weight_shape(self, shape):
        return (math.prod(shape), self.units)

    def multiply(self, x, weights):
        height, width, n, channels = x.shape
        x_flat = to_rows(x)

        def backward(dy):
            def compute_input_grad():
                dx = (weights @ dy[0, 0].T).reshape(height, width, channels, n)
                return np.ascontiguousarray(dx.swapaxes(2, 3))

            return x_flat.T @ dy[0, 0], compute_input_grad

        return (x_flat @ weights)[None, None], backward


@dataclass(frozen=True)
class Relu(Layer):
    """ReLU activation, ``max(x, 0)``, with gradient 0 at 0."""

    def forward(self, x, ctx):
        y = np.maximum(x, np.zeros(x.shape[2:], x.dtype))
        return y, lambda dy: dy * (y > 0)


@dataclass(frozen=True)
class Tanh(Layer):
    """Hyperbolic tangent activation."""

    def forward(self, x, ctx):
        y = np.tanh(x)
        return y, lambda dy: dy * (1 - y * y)


@dataclass(frozen=True)
class MaxPool(Layer):
    """Per-channel max pooling over square windows."""

    size: int = 3
    stride: int = 2

    def output_shape(self, shape):
        return (-(-shape[0] // self.stride), -(-shape[1] // self.stride), shape[2])

    def forward(self, x, ctx):
        return kernels.max_pool(x, self.size, self.stride)


@dataclass(frozen=True)
class ResponseNorm(Layer):
    """Local response normalisation: ``x / (bias + alpha * s) ** beta``.

    ``s`` is the sum of squares over the channels within ``radius``.
    """

    radius: int = 4
    bias: float = 1.0
    alpha: float = 0.001 / 9
    beta: float = 0.75

    def forward(self, x, ctx):
        energy = kernels.channel_sums(np.square(x), self.radius, self.alpha)
        energy += self.bias
        scale = kernels.power(energy, -self.beta, self.bias)
        y = x * scale

        def backward(dy):
            energy_term = kernels.channel_sums(
                dy * y / energy, self.radius, -2 * self.alpha * self.beta
            )
            return energy_term * x + dy * scale

        return y, backward


@dataclass(frozen=True)
class Dropout(Layer):
    """Inverted dropout: keeps each unit with probability ``keep`` and rescales it. A no-op during inference.

    The mask is derived from a hash of the example's key, so it is deterministic across partitionings and task retries.
    """

    keep: float = 0.5

    def __post_init__(self):
        if not 0 < self.keep <= 1:
            raise ValueError(
                f"layer {self.name!r} must keep a share above 0 and at most 1"
            )

    def forward(self, x, ctx):
        if ctx.mask_keys is None:
            return x, lambda dy: dy
        height, width, _, channels = x.shape
        unit_ids = np.arange(height * width * channels, dtype=np.uint64).reshape(
            height, width, 1, -1
        )
        unit_ids += zlib.crc32(self.name.encode()) << 32
        hashes = _splitmix64_finalise(
            _splitmix64_finalise(unit_ids) + ctx.mask_keys.view(np.uint64)[:, None]
        )
        mask = (hashes < self.keep * 2.0**64) / x.dtype.type(self.keep)
        return x * mask, lambda dy: dy * mask


def to_rows(x: np.ndarray) -> np.ndarray:
    """Flatten a batch to one row per example, in row, column, channel order."""
    return x.transpose(2, 0, 1, 3).reshape(x.shape[2], -1)


def _splitmix64_finalise(z: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    z = (z ^ (z >> 30)) * 0xBF58476D1CE4E5B9
    z = (z ^ (z >> 27)) * 0x94D049BB133111EB
    return z ^ (z >> 31)
