"""Build sequential networks from layer spec strings, and serialize the architecture saved with every model."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, fields

from pixelmill.networks.layers import (
    Conv,
    Dense,
    Dropout,
    Layer,
    MaxPool,
    Relu,
    ResponseNorm,
    Tanh,
)
from pixelmill.networks.network import InputSpec, Network

# Maps each type name to its layer class and the prefix for generated layer names.
_LAYER_TYPES = {
    "conv": (Conv, "conv"),
    "dense": (Dense, "fc"),
    "pool": (MaxPool, "pool"),
    "norm": (ResponseNorm, "norm"),
    "relu": (Relu, "relu"),
    "tanh": (Tanh, "tanh"),
    "dropout": (Dropout, "dropout"),
}


def build_classifier(
    name: str,
    input_spec: InputSpec,
    hidden_layers: Sequence[str | Layer],
    n_classes: int,
) -> Network:
    """Build a network from ``hidden_layers`` followed by a dense layer ``out`` with one logit per class.

    A layer may be a colon-separated spec of its type name and its arguments in field order: ``conv:64``,
    ``conv:64:1x5``, ``pool:3:2``, ``norm``, ``relu``, ``tanh``, ``dense:384`` or ``dropout:0.5``. These layers
    are numbered by type, as ``conv1``, ``conv2``, ``fc1`` and so on.
    """
    if len(input_spec.shape) != 3 or min(*input_spec.shape, n_classes) < 1:
        raise ValueError(
            "a picture needs a positive height, width and number of channels, and there must be a class"
        )
    layers, type_counts = [], Counter()
    for layer in hidden_layers:
        if isinstance(layer, str):
            type_name = layer.partition(":")[0]
            type_counts[type_name] += 1
            layer = _parse_layer(layer, type_counts[type_name])
        layers.append(layer)
    return Network(name, input_spec, (*layers, Dense("out", n_classes)))


def serialize_network(
    network: Network, raw_input: InputSpec | None = None
) -> str | None:
    """Serialize the network to JSON, or return None if it contains custom layer types.

    For a network trained on preprocessed rows, ``raw_input`` specifies how to convert raw rows to its input.
    """
    type_names = {
        layer_cls: type_name for type_name, (layer_cls, _) in _LAYER_TYPES.items()
    }
    if not all(type(layer) in type_names for layer in network.layers):
        return None
    layers = [
        {"kind": type_names[type(layer)], **asdict(layer)} for layer in network.layers
    ]
    input_specs = {
        "input": asdict(network.input),
        "raw_input": asdict(raw_input or network.input),
    }
    return json.dumps({"name": network.name, **input_specs, "layers": layers})


def deserialize_network(network_json: str, raw: bool = False) -> Network:
    """Rebuild a network from :func:`serialize_network` output. If ``raw`` is set, the network accepts raw rows."""

    def from_dict(cls: type, config: dict):
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )

    spec = json.loads(network_json)
    layers = (
        from_dict(_LAYER_TYPES[config.pop("kind")][0], config)
        for config in spec["layers"]
    )
    return Network(
        spec["name"],
        from_dict(InputSpec, spec["raw_input" if raw else "input"]),
        tuple(layers),
    )


def _parse_layer(spec: str, number: int) -> Layer:
    type_name, *settings = spec.split(":")
    if type_name not in _LAYER_TYPES:
        raise ValueError(f"{spec!r} is no layer; there are {', '.join(_LAYER_TYPES)}")
    layer_cls, prefix = _LAYER_TYPES[type_name]
    types = [field.type for field in fields(layer_cls)[1 : 1 + len(settings)]]
    try:
        return layer_cls(
            f"{prefix}{number}",
            *(_parse_setting(*pair) for pair in zip(settings, types, strict=True)),
        )
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"the layer {spec!r} has too few, too many or impossible settings"
        ) from error


def _parse_setting(text: str, field_type: type) -> float | tuple[int, int]:
    if field_type not in (int, float):
        height, width = text.split("x")
        return _parse_setting(height, int), _parse_setting(width, int)
    if not field_type(text) > 0:
        raise ValueError(f"{text} is not positive")
    return field_type(text)
