"""Regularisation penalties and optimiser steps on parameter tables with one row per ``tensor`` and ``idx``.

One table holds the parameters of any number of runs, so these are plain joins and aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from pixelmill.functions.arrays import is_finite
from pixelmill.operators.joins import lookup_join

PARAMETER_KEY = ("run_id", "tensor", "idx")


def squared_norms(params: DataFrame) -> DataFrame:
    """Compute the number of finite weights and their sum of squares per run and tensor."""
    weight = when(is_finite(col("weight")), col("weight"))
    return params.groupBy("run_id", "tensor").agg(
        count(weight).alias("n_weights"),
        zeroifnull(F.sum(weight * weight)).alias("sum_squares"),
    )


def l2_penalty(
    params: DataFrame, runs: DataFrame, is_penalised: Column, halved: bool = True
) -> DataFrame:
    """Compute each run's penalty: ``l2`` times the sum of squares of its penalised tensors, optionally halved.

    ``is_penalised`` may reference ``tensor`` and any column of ``runs``.
    """

    def sum_penalised(column: str) -> Column:
        return zeroifnull(F.sum(when(is_penalised, col(column)))).alias(column)

    penalty = col("l2") * col("sum_squares") / (2 if halved else 1)
    return (
        squared_norms(params)
        .join(runs, "run_id")
        .groupBy("run_id", "l2")
        .agg(sum_penalised("n_weights"), sum_penalised("sum_squares"))
        .withColumn("penalty", when(is_finite(col("l2")), penalty))
        .drop("l2")
    )


def weight_decay_terms(
    params: DataFrame, runs: DataFrame, coefficients: DataFrame
) -> DataFrame:
    """Compute the weight decay ``term`` for each tensor that has a ``coefficient`` for its run's ``model``."""
    norms = squared_norms(params).join(runs.select("run_id", "model"), "run_id")
    valid_coefficients = coefficients.select("model", "tensor", "coefficient").filter(
        col("coefficient").isNotNull()
    )
    term = col("coefficient") * col("sum_squares") / 2
    return lookup_join(norms, valid_coefficients, ["model", "tensor"]).select(
        "run_id", "tensor", "coefficient", "n_weights", term.alias("term")
    )


def sgd_step(
    params: DataFrame,
    grads: DataFrame,
    learning_rate: float,
    join_keys: Sequence[str] = PARAMETER_KEY,
) -> DataFrame:
    """Apply one gradient descent step. A weight is updated only if both it and its gradient are finite."""
    weight = col("weight")
    new_weight = when(col("updated"), weight - learning_rate * col("grad")).otherwise(
        weight
    )
    return (
        _with_gradients(params, grads, join_keys)
        .withColumn("weight", new_weight)
        .drop("grad")
    )


def nesterov_step(
    params: DataFrame,
    grads: DataFrame,
    learning_rate: float,
    momentum: float,
    join_keys: Sequence[str] = PARAMETER_KEY,
) -> DataFrame:
    """Apply one Nesterov momentum step (Sutskever et al., 2013). A null or non-finite velocity is treated as 0."""
    weight = col("weight")
    is_updated = col("updated")
    scaled_grad = learning_rate * col("grad")
    old_velocity = when(is_finite(col("velocity")), col("velocity")).otherwise(0.0)
    new_velocity = momentum * old_velocity - scaled_grad
    updates = {
        "weight": when(
            is_updated, weight + momentum * new_velocity - scaled_grad
        ).otherwise(weight),
        "velocity": when(is_updated, new_velocity).otherwise(old_velocity),
    }
    return _with_gradients(params, grads, join_keys).withColumns(updates).drop("grad")


def _with_gradients(
    params: DataFrame, grads: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join the gradients, deduplicating them on the join keys so that both operations share one shuffle."""
    joined_df = params.join(
        grads.select(*join_keys, "grad").dropDuplicates(list(join_keys)),
        list(join_keys),
        "left",
    )
    return joined_df.withColumn(
        "updated", is_finite(col("weight")) & is_finite(col("grad"))
    )
