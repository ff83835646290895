"""Network definitions (sequences of layers) and models (networks with parameter values)."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np

from pixelmill.networks.layers import Layer, PassContext, Shape, to_rows

# Models are broadcast to every task. This limit keeps a model below 128 MB in double precision.
MAX_PARAMETERS = 16_000_000

# Limits on each slice a task processes: the number of examples and of values per layer output.
MAX_SLICE_ROWS = 512
MAX_SLICE_VALUES = 1 << 21


@dataclass(frozen=True)
class InputSpec:
    """The shape, channel layout and scaling used to convert a flat row to a feature map."""

    shape: Shape
    planar: bool = False
    divisor: float = 1

    @property
    def size(self) -> int:
        return math.prod(self.shape)

    def arrange(self, rows: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Reshape and scale flat examples into a slice indexed by (row, column, example, channel)."""
        height, width, channels = self.shape
        if self.planar:
            feature_maps = rows.reshape(-1, channels, height, width).transpose(
                2, 3, 0, 1
            )
        else:
            feature_maps = rows.reshape(-1, height, width, channels).transpose(
                1, 2, 0, 3
            )
        return np.divide(feature_maps, self.divisor, dtype=dtype, order="C")


@dataclass(frozen=True)
class Network:
    """A sequence of layers. ``name`` is the model name its tensors are stored under."""

    name: str
    input: InputSpec
    layers: tuple[Layer, ...]

    def __post_init__(self):
        if len({layer.name for layer in self.layers}) < len(self.layers):
            raise ValueError(f"network {self.name!r} uses a layer name twice")
        if self.n_parameters > MAX_PARAMETERS:
            raise ValueError(
                f"network {self.name!r} has {self.n_parameters:,} parameters; "
                f"at most {MAX_PARAMETERS:,} can be broadcast"
            )

    @property
    def shapes(self) -> list[Shape]:
        """The input shape, followed by the output shape of every layer."""
        return list(
            accumulate(
                self.layers,
                lambda shape, layer: layer.output_shape(shape),
                initial=self.input.shape,
            )
        )

    @property
    def n_outputs(self) -> int:
        return math.prod(self.shapes[-1])

    @property
    def parameter_shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            name: tensor_shape
            for layer, shape in zip(self.layers, self.shapes)
            for name, tensor_shape in layer.parameter_shapes(shape).items()
        }

    @property
    def n_parameters(self) -> int:
        return sum(math.prod(shape) for shape in self.parameter_shapes.values())

    @property
    def slice_rows(self) -> int:
        """The number of examples a task processes per forward pass."""
        max_layer_size = max(math.prod(shape) for shape in self.shapes)
        return max(1, min(MAX_SLICE_ROWS, MAX_SLICE_VALUES // max_layer_size))

    def through(self, layer_name: str) -> "Network":
        """Return the subnetwork up to and including the named layer."""
        return replace(self, layers=self.layers[: self._end_of(layer_name)])

    def after(self, layer_name: str) -> "Network":
        """Return the subnetwork after the named layer, with that layer's output as its input."""
        end = self._end_of(layer_name)
        return replace(
            self, input=InputSpec(self.shapes[end]), layers=self.layers[end:]
        )

    def _end_of(self, layer_name: str) -> int:
        names = [layer.name for layer in self.layers]
        if layer_name not in names:
            raise ValueError(
                f"network {self.name!r} has no layer {layer_name!r}, only {names}"
            )
        return names.index(layer_name) + 1

    def tensors(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into reshaped views, keyed by tensor name."""
        shapes = self.parameter_shapes
        parts = np.split(
            vector, list(accumulate(math.prod(s) for s in shapes.values()))
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }


@dataclass(frozen=True, eq=False)
class Model:
    """A network and its flat parameter vector, whose dtype sets the compute precision."""

    network: Network
    weights: np.ndarray

    @classmethod
    def from_tensors(
        cls,
        network: Network,
        tensors: Mapping[str, np.ndarray],
        dtype: type = np.float64,
    ) -> "Model":
        """Build a model from named tensors. Raise ``ValueError`` if any is missing or has the wrong shape."""
        model = cls(network, np.empty(network.n_parameters, dtype))
        for name, view in model.tensors.items():
            if name not in tensors:
                raise ValueError(f"network {network.name!r} needs a tensor {name!r}")
            if tensors[name].shape != view.shape:
                raise ValueError(
                    f"tensor {name!r} has shape {tensors[name].shape}, "
                    f"but network {network.name!r} needs {view.shape}"
                )
            view[...] = tensors[name]
        return model

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        return self.network.tensors(self.weights)

    def outputs(
        self, rows: np.ndarray, mask_keys: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the last layer's output for one slice. Dropout applies only if ``mask_keys`` is given."""
        context = self._start(rows, mask_keys)
        x = context.input
        for layer in self.network.layers:
            x = layer.forward(x, context)[0]
        return to_rows(x)

    def trace(
        self, rows: np.ndarray, mask_keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, Callable[[np.ndarray], dict[str, np.ndarray]]]:
        """Like :meth:`outputs`, but also return a function that backpropagates the output gradient to each tensor."""
        context = self._start(rows, mask_keys)
        x, backward_fns = context.input, []
        for layer in self.network.layers:
            x, backward_fn = layer.forward(x, context)
            backward_fns.append(backward_fn)

        def backward(grad):
            grad = InputSpec(self.network.shapes[-1]).arrange(grad, self.weights.dtype)
            # Flush negligible gradients to zero, because their subnormal products slow the CPU down.
            grad[abs(grad) < np.sqrt(np.finfo(grad.dtype).tiny)] = 0
            while backward_fns and grad is not None:
                grad = backward_fns.pop()(grad)
            return context.gradients

        return to_rows(x), backward

    def _start(self, rows: np.ndarray, mask_keys: np.ndarray | None) -> PassContext:
        return PassContext(
            self.tensors,
            self.network.input.arrange(rows, self.weights.dtype),
            mask_keys,
        )
