"""Column expressions over an array of class scores and a zero-based label or target array.

For small class counts, softmax is unrolled per class to keep it in whole-stage code generation.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    exp,
    get,
    greatest,
    least,
    lit,
    ln,
    transform,
    when,
    zip_with,
)

from pixelmill.functions.arrays import all_finite, let
from pixelmill.networks.objective import CLIP

# Above this class count, unrolled expressions cost more to plan and execute than a loop.
UNROLLED_CLASSES = 32


def is_valid_logits(logits: Column, n_classes: int) -> Column:
    """Check whether there is exactly one finite logit per class."""
    return all_finite(logits) & (array_size(logits) == n_classes)


def argmax(scores: Column) -> Column:
    """Return the index of the maximum score, choosing the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def margin(logits: Column, label: Column) -> Column:
    """Return the maximum logit minus the true class's logit."""
    return array_max(logits).cast("double") - get(logits, label)


def softmax_weights(logits: Column, n_classes: int) -> list[Column]:
    """Return unnormalised softmax weights, subtracting the maximum logit to prevent overflow."""
    max_logit = array_max(logits).cast("double")
    return [exp(get(logits, k) - max_logit) for k in range(n_classes)]


def softmax(logits: Column) -> Column:
    """Compute softmax probabilities for any number of classes."""

    def normalise(weights: Column) -> Column:
        return let(
            _sum(weights),
            lambda weight_sum: transform(weights, lambda weight: weight / weight_sum),
        )

    return let(_exponentials(_shift_logits(logits)), normalise)


def softmax_cross_entropy(logits: Column, label: Column, n_classes: int) -> Column:
    """Compute the negative log probability of the true class. The result is finite for logits of any magnitude."""
    is_unrolled = n_classes <= UNROLLED_CLASSES
    sum_exp = (
        total(softmax_weights(logits, n_classes))
        if is_unrolled
        else _sum(_exponentials(_shift_logits(logits)))
    )
    return ln(sum_exp) + margin(logits, label)


def negative_log_likelihood(activation: Column, clip: float = CLIP) -> Column:
    """Compute the negative log of the true class's activation, which need not be a probability."""
    return -ln(when(activation < clip, clip).otherwise(activation))


def binary_cross_entropy(
    probability: Column, label: Column, clip: float = CLIP
) -> Column:
    """Compute one-vs-rest binary cross-entropy, summed over all classes."""

    def log_likelihood(p: Column, k: Column) -> Column:
        clipped = when(p < clip, clip).when(p > 1 - clip, 1 - clip).otherwise(p)
        return ln(when(k == label, clipped).when(k != label, 1 - clipped))

    return -_sum(transform(probability, log_likelihood))


def target_cross_entropy(logits: Column, target: Column) -> Column:
    """Sum :func:`softmax_cross_entropy` over all classes, weighted by a target array."""

    def weighted_loss(shifted: Column) -> Column:
        log_sum_exp = ln(_sum(_exponentials(shifted)))
        return log_sum_exp * _sum(target) - _sum(
            zip_with(shifted, target, lambda logit, weight: logit * weight)
        )

    return let(_shift_logits(logits), weighted_loss)


def target_log_likelihood(
    activations: Column, target: Column, clip: float = CLIP
) -> Column:
    """Sum :func:`negative_log_likelihood` over all classes, weighted by a target array."""
    return _sum(
        zip_with(
            activations,
            target,
            lambda a, weight: weight * negative_log_likelihood(a, clip),
        )
    )


def target_binary_entropy(
    probability: Column, target: Column, clip: float = CLIP
) -> Column:
    """Compute :func:`binary_cross_entropy` against a target array of soft labels."""

    def class_loss(p: Column, weight: Column) -> Column:
        clipped = least(greatest(p, lit(clip)), lit(1 - clip))
        return -weight * ln(clipped) - (1 - weight) * ln(1 - clipped)

    return _sum(zip_with(probability, target, class_loss))


def total(terms: list[Column]) -> Column:
    return reduce(operator.add, terms)


def _shift_logits(logits: Column) -> Column:
    return let(
        array_max(logits).cast("double"),
        lambda max_logit: transform(logits, lambda x: x - max_logit),
    )


def _exponentials(values: Column) -> Column:
    return transform(values, lambda x: exp(x))


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
