"""Tests for loss functions and training with array-valued targets."""

import math

import numpy as np
import pytest

from pixelmill.networks import objective
from pixelmill.networks.presets import CONV_BASIC
from pixelmill.operators import images
from pixelmill.sources.catalog import load
from pixelmill.sources.tables import create_small_dataframe
from pixelmill.training.examples import cached_examples
from tests.support import collect_column
from tests.test_training import INITIAL_MODEL

LOSSES = [
    objective.softmax_cross_entropy,
    objective.rectified_log_likelihood,
    objective.binary_cross_entropy,
]


def compute_losses(spark, loss_operator, rows, target_type="array<double>") -> list:
    df = create_small_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        f"id int, z array<double>, y {target_type}",
    )
    return collect_column(loss_operator(df, "z", "y", len(rows[0][0])), "loss", "id")


@pytest.mark.parametrize("target", [[1.0], [1.0, math.nan], [2.0, -1.0]])
def test_softmax_cross_entropy_rejects_invalid_targets(target):
    with pytest.raises(ValueError, match="2 finite weights"):
        objective.softmax_cross_entropy(np.zeros((1, 2)), np.array([target]))
