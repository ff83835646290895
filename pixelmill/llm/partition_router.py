"""Learned space partitioning for nearest neighbour search (Dong, Indyk, Razenshteyn and Wagner 2020).

The k-NN graph of a sample is split into balanced parts with a small edge cut. A classifier is then trained to
predict from a vector alone which parts contain its neighbours, extending the partitioning to the whole space.
Each part can be subdivided in the same way, so small samples are enough even for many partitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_SMOOTHING_STEPS = 8
_SWAP_ROUNDS = 12

# Adam (Kingma and Ba 2015): decay rates for the first and second moments, and the training schedule.
_DECAYS = (0.9, 0.999)
_STEPS, _BATCH_ROWS, _RATE = 400, 256, 0.05

# Features are scaled by the median deviation and clipped to this limit, as larger values add no information.
_MAX_FEATURE = 100.0


@dataclass(frozen=True, eq=False)
class Router:
    """A softmax classifier over parts. The last row of ``weights`` holds the biases.

    Each part is one partition, unless ``branches`` provides a router per part to subdivide it.
    In that case, partitions are numbered consecutively across the branches.
    """

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    branches: tuple["Router", ...] = ()

    @classmethod
    def undivided(cls, width: int) -> "Router":
        """Create a router with a single partition."""
        return cls(np.zeros(width), 1.0, np.zeros((width + 1, 1), np.float32))

    @classmethod
    def from_state(cls, state: Mapping) -> "Router":
        weights = np.array(state["weights"], np.float32).reshape(
            len(state["centre"]) + 1, -1
        )
        branches = tuple(map(cls.from_state, state.get("branches", ())))
        return cls(np.array(state["centre"]), state["scale"], weights, branches)

    def state(self) -> dict:
        """Return the fields with arrays flattened, for storage in a table row."""
        branches = [branch.state() for branch in self.branches]
        return {
            "centre": self.centre,
            "scale": self.scale,
            "weights": self.weights.ravel(),
            "branches": branches,
        }

    @property
    def n_parts(self) -> int:
        return self.weights.shape[1]

    @property
    def n_partitions(self) -> int:
        return sum(branch.n_parts for branch in self.branches) or self.n_parts

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition within each vector's most probable part."""
        parts = self._logits(vectors).argmax(1)
        partition_ids, offset = parts.copy(), 0
        for part, branch in enumerate(self.branches):
            member_idx = np.flatnonzero(parts == part)
            partition_ids[member_idx] = offset + branch.home(vectors[member_idx])
            offset += branch.n_parts
        return partition_ids

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        scores = self._logits(vectors)
        if self.branches:
            branch_log_probs = (
                branch._log_probabilities(vectors) for branch in self.branches
            )
            scores = np.hstack(
                [
                    part_logits[:, None] + log_probs
                    for part_logits, log_probs in zip(scores.T, branch_log_probs)
                ]
            )
        return np.argsort(-scores, axis=1, kind="stable")

    def features(self, vectors: np.ndarray) -> np.ndarray:
        scaled = ((vectors - self.centre) / self.scale).clip(
            -_MAX_FEATURE, _MAX_FEATURE
        )
        return np.hstack([scaled, np.ones((len(vectors), 1))], dtype=np.float32)

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return self.features(vectors) @ self.weights

    def _log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = self._logits(vectors)
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def train_router(
    vectors: np.ndarray, neighbours: np.ndarray, n_partitions: int, seed: int
) -> Router:
    """Partition the k-NN graph given by ``neighbours`` and train a classifier on the result.

    Each row's soft label is the distribution of partitions over itself and its neighbours, so the classifier
    learns which partitions to probe next as well as which to probe first.
    """
    centre = np.median(vectors, axis=0)
    scale = float(np.median(np.sqrt(np.square(vectors - centre).mean(1)))) or 1.0
    router = Router(
        centre, scale, np.zeros((vectors.shape[1] + 1, n_partitions), np.float32)
    )
    features = router.features(vectors)
    parts = balanced_partition(features[:, :-1], neighbours, n_partitions)
    neighbourhood_parts = np.column_stack([parts, parts[neighbours]])

    rng = np.random.default_rng(seed)
    moments = np.zeros((2, *router.weights.shape), np.float32)
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(features), size=_BATCH_ROWS)
        logits = features[batch_idx] @ router.weights
        errors = np.exp(logits - logits.max(1, keepdims=True))
        errors /= errors.sum(1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(len(batch_idx))[:, None], neighbourhood_parts[batch_idx]),
            np.float32(1 / neighbourhood_parts.shape[1]),
        )
        gradient = features[batch_idx].T @ errors / len(batch_idx)
        for moment, decay, value in zip(
            moments, _DECAYS, (gradient, np.square(gradient))
        ):
            moment += (1 - decay) * (value - moment)
        first_moment, second_moment = (
            moment / (1 - decay**step) for moment, decay in zip(moments, _DECAYS)
        )
        router.weights[...] -= (
            _RATE * (1 - step / _STEPS) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
    return router


def balanced_partition(
    vectors: np.ndarray, neighbours: np.ndarray, n_parts: int
) -> np.ndarray:
    """Assign each node of a k-NN graph to one of ``n_parts`` parts, whose sizes differ by at most one.

    Uses recursive bisection. Each cut starts from a projection onto the first principal component, is smoothed
    over the edges, and is then refined by node swaps that reduce the edge cut (Kernighan and Lin 1970).
    """
    sources = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    edges = np.stack([sources, neighbours.ravel()])
    parts = np.zeros(len(vectors), np.int64)
    stack = [(np.arange(len(vectors)), np.hstack([edges, edges[::-1]]), 0, n_parts)]
    while stack:
        nodes, edges, start, stop = stack.pop()
        parts[nodes] = start
        if stop - start == 1 or len(nodes) == 0:
            continue
        middle = (start + stop) // 2
        n_low = len(vectors) * middle // n_parts - len(vectors) * start // n_parts
        is_high = _bisect(vectors[nodes], edges, n_low)
        for side_mask, part_range in (
            (~is_high, (start, middle)),
            (is_high, (middle, stop)),
        ):
            subgraph_idx = np.cumsum(side_mask) - 1
            stack.append(
                (
                    nodes[side_mask],
                    subgraph_idx[edges[:, side_mask[edges].all(0)]],
                    *part_range,
                )
            )
    return parts


def _bisect(vectors: np.ndarray, edges: np.ndarray, n_low: int) -> np.ndarray:
    def sum_over_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], len(vectors))

    centred = (vectors - vectors.mean(0)).astype(np.float64)
    projection = centred[:, centred.var(0).argmax()]
    for _ in range(_SMOOTHING_STEPS):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    degrees = sum_over_neighbours(np.ones(len(vectors)))
    for _ in range(_SMOOTHING_STEPS):
        projection = (projection + sum_over_neighbours(projection)) / (1 + degrees)

    side = np.ones(len(vectors))
    side[np.argsort(projection, kind="stable")[:n_low]] = -1
    gains = -side * sum_over_neighbours(side)
    max_swaps = len(vectors)
    for _ in range(_SWAP_ROUNDS):
        nodes_by_gain = np.argsort(-gains, kind="stable")
        low = nodes_by_gain[side[nodes_by_gain] < 0]
        high = nodes_by_gain[side[nodes_by_gain] > 0]
        n_swaps = min(len(low), len(high), max_swaps)
        n_swaps = np.count_nonzero(gains[low[:n_swaps]] + gains[high[:n_swaps]] > 0)
        if n_swaps == 0:
            break
        new_side = side.copy()
        new_side[low[:n_swaps]], new_side[high[:n_swaps]] = 1, -1
        new_gains = -new_side * sum_over_neighbours(new_side)
        # Swaps that improve the cut individually may not do so together; in that case, retry with fewer.
        if new_gains.sum() < gains.sum():
            side, gains = new_side, new_gains
        else:
            max_swaps = n_swaps // 2
    return side > 0
