"""Naive reference implementations of the networks that share no numerical code with the library."""

import numpy as np
import pyarrow.parquet as pq

from pixelmill.plans.ingestion_sql import VALID_CSV_LINES
from pixelmill.sources.tables import read_table
from tests.support import read_rows, collect_rows, run_sql

LAYER_SEQUENCES = {
    "conv_basic": "conv1 pool norm conv2 norm pool fc1 fc2 out",
    "conv_factorized": "conv1 conv2 pool norm conv3 conv4 norm pool fc1 fc2 out",
}
DENSE_LAYERS = ("fc1", "fc2", "out")


def load_stored_tensors(data_dir: str, model: str) -> dict[str, np.ndarray]:
    table = pq.read_table(
        f"{data_dir}/model_tensors.parquet", filters=[("model", "=", model)]
    )
    return {
        name.as_py(): values.values.to_numpy().astype(float).reshape(shape.as_py())
        for name, shape, values in zip(table["tensor"], table["shape"], table["vals"])
    }


def load_valid_shape_images(data_dir: str) -> list[dict]:
    rows = read_rows(data_dir, "images")
    return [
        r
        for r in rows
        if r["pixels"] and len(r["pixels"]) == 3072 and None not in r["pixels"]
    ]


def load_saved_tensors(spark, folder) -> dict[str, np.ndarray]:
    rows = collect_rows(read_table(spark, f"{folder}/model"))
    return {row["tensor"]: np.reshape(row["vals"], row["shape"]) for row in rows}


def load_csv_examples(
    data_dir: str, condition: str = "true"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and labels of the valid CSV lines matching ``condition``, ordered by line id."""
    sql = f"SELECT numbers::DOUBLE[] AS x, label FROM ({VALID_CSV_LINES}) WHERE {condition} ORDER BY line_id"
    table = run_sql(sql, data_dir)
    return np.array(table["x"].to_pylist()), table["label"].to_numpy()


def convolve(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    (height, width, _), (kh, kw, _, _) = x.shape, kernel.shape
    padded = np.pad(x, [((kh - 1) // 2, kh // 2), ((kw - 1) // 2, kw // 2), (0, 0)])
    return sum(
        padded[i : i + height, j : j + width] @ kernel[i, j]
        for i, j in np.ndindex(kh, kw)
    )


def pool(x: np.ndarray) -> np.ndarray:
    def get_windows(n):
        return [slice(max(start, 0), start + 3) for start in range(-(n % 2), n - 1, 2)]

    return np.array(
        [
            [x[r, c].max((0, 1)) for c in get_windows(x.shape[1])]
            for r in get_windows(len(x))
        ]
    )


def local_response_norm(x: np.ndarray) -> np.ndarray:
    sum_squares = [
        (x[..., max(c - 4, 0) : c + 5] ** 2).sum(-1) for c in range(x.shape[-1])
    ]
    return x / (1 + 0.001 / 9 * np.stack(sum_squares, -1)) ** 0.75


def forward_pass(
    pixels: list[int], tensors: dict[str, np.ndarray], layers: list[str]
) -> list[np.ndarray]:
    """Return the output of every layer for one image."""
    x = np.reshape(pixels, (3, 32, 32)).transpose(1, 2, 0) / 255
    outputs = []
    for layer in layers:
        if layer in ("pool", "norm"):
            x = pool(x) if layer == "pool" else local_response_norm(x)
        else:
            weights = tensors[f"{layer}_w"]
            x = convolve(x, weights) if weights.ndim == 4 else x.ravel() @ weights
            x = x + tensors[f"{layer}_b"]
            x = x if layer == "out" else np.maximum(x, 0)
        outputs.append(x)
    return outputs


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def mean_cross_entropy(logits: np.ndarray, labels) -> float:
    return float(
        np.mean(np.logaddexp.reduce(logits, 1) - logits[np.arange(len(labels)), labels])
    )


def image_l2_penalty(tensors: dict[str, np.ndarray]) -> float:
    return 0.002 * sum((tensors[name] ** 2).sum() for name in ("fc1_w", "fc2_w"))


def image_cost(images: list[dict], tensors: dict[str, np.ndarray], model: str) -> float:
    logits = np.array(
        [
            forward_pass(i["pixels"], tensors, LAYER_SEQUENCES[model].split())[-1]
            for i in images
        ]
    )
    return mean_cross_entropy(logits, [i["label"] for i in images]) + image_l2_penalty(
        tensors
    )


def dense_logits(tensors, x) -> np.ndarray:
    for layer in DENSE_LAYERS[:-1]:
        x = np.maximum(x @ tensors[f"{layer}_w"] + tensors[f"{layer}_b"], 0)
    return x @ tensors["out_w"] + tensors["out_b"]


def compute_dense_loss_and_gradients(
    tensors, x, labels, l2: float, layers=DENSE_LAYERS
) -> tuple[float, float, dict]:
    """Return the mean loss, L2-regularized cost and cost gradient for a stack of dense layers."""
    inputs = []
    for layer in layers:
        inputs.append(x)
        logits = x @ tensors[f"{layer}_w"] + tensors[f"{layer}_b"]
        x = np.maximum(logits, 0)
    grad_output = (softmax(logits) - np.eye(10)[labels]) / len(labels)
    gradient = {}
    for layer, x in reversed(list(zip(layers, inputs))):
        gradient[f"{layer}_w"] = x.T @ grad_output + l2 * tensors[f"{layer}_w"]
        gradient[f"{layer}_b"] = grad_output.sum(0)
        grad_output = grad_output @ tensors[f"{layer}_w"].T * (x > 0)
    loss = mean_cross_entropy(logits, labels)
    return (
        loss,
        loss + l2 / 2 * sum((tensors[f"{n}_w"] ** 2).sum() for n in layers),
        gradient,
    )


def train_dense(tensors, x, labels, n_steps, lr, momentum, l2, layers=DENSE_LAYERS):
    """Train with Nesterov momentum; return the final tensors and the (mean loss, cost) at steps 0 to ``n_steps``."""
    velocity, history = dict.fromkeys(tensors, 0.0), []
    for step in range(n_steps + 1):
        loss, cost, gradient = compute_dense_loss_and_gradients(
            tensors, x, labels, l2, layers
        )
        history.append((loss, cost))
        if step < n_steps:
            velocity = {n: momentum * v - lr * gradient[n] for n, v in velocity.items()}
            tensors = {
                n: w + momentum * velocity[n] - lr * gradient[n]
                for n, w in tensors.items()
            }
    return tensors, history
