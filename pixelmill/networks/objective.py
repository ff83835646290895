"""The training objective: mean per-example loss plus an L2 penalty.

A loss function takes logits and labels and returns each example's loss and its gradient with respect to the logits.
Labels are either a class index per example or a target matrix with a weight per example and class.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pixelmill.networks.network import Model

Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Epsilon for clipping activations away from 0 (and probabilities from 1) before taking logarithms.
CLIP = 1e-10


def softmax_cross_entropy(logits: np.ndarray, labels: np.ndarray):
    """Compute the negative log of the true class's softmax probability."""
    target = _targets(labels, logits)
    log_p = _log_softmax(logits)
    return (
        -(target * log_p).sum(1),
        np.exp(log_p) * target.sum(1, keepdims=True) - target,
    )


def rectified_log_likelihood(logits: np.ndarray, labels: np.ndarray):
    """Compute the negative log of the true class's ReLU output, without normalisation."""
    target = _targets(labels, logits)
    clipped = np.maximum(logits, CLIP)
    return -(target * np.log(clipped)).sum(1), target * (logits > CLIP) / -clipped


def binary_cross_entropy(logits: np.ndarray, labels: np.ndarray):
    """Compute the binary cross-entropy summed over all softmax outputs."""
    target = _targets(labels, logits)
    p = np.exp(_log_softmax(logits))
    clipped = np.clip(p, CLIP, 1 - CLIP)
    losses = -(target * np.log(clipped) + (1 - target) * np.log(1 - clipped)).sum(1)
    grad_log_p = p * ((1 - target) / (1 - clipped) - target / clipped) * (clipped == p)
    return losses, grad_log_p - p * grad_log_p.sum(1, keepdims=True)


def _targets(labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
    if labels.ndim == 2:
        if (
            labels.shape != logits.shape
            or not (np.isfinite(labels) & (labels >= 0)).all()
        ):
            raise ValueError(
                f"a training target must hold {logits.shape[1]} finite weights, none negative"
            )
        return labels.astype(np.float64)
    target = labels[:, None] == np.arange(logits.shape[1])
    if not target.any(1).all():
        raise ValueError(f"training labels must lie in 0..{logits.shape[1] - 1}")
    return target.astype(np.float64)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(1, keepdims=True))


@dataclass(frozen=True)
class Objective:
    """Mean ``loss`` plus ``l2`` times the (optionally halved) sum of squares of the ``penalised`` tensors."""

    loss: Loss = softmax_cross_entropy
    l2: float = 0.0
    penalised: tuple[str, ...] = ()
    halved: bool = True

    @property
    def decay(self) -> float:
        """The weight decay coefficient: the penalty's gradient for a penalised weight is ``decay * weight``."""
        return self.l2 if self.halved else 2 * self.l2

    def penalty(self, model: Model) -> float:
        tensors = model.tensors
        sum_of_squares = sum(
            np.square(tensors[name]).sum(dtype=np.float64) for name in self.penalised
        )
        return float(self.decay * sum_of_squares / 2)
