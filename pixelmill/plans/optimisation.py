"""Jobs for parameter initialisation, regularisation, gradient computation and optimiser steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, when

from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks import presets
from pixelmill.operators import initializers, parameters
from pixelmill.plans import inputs
from pixelmill.sources.catalog import load
from pixelmill.sources.tables import write_table
from pixelmill.training import measure
from pixelmill.training.examples import Examples


def init_truncated_normal(
    spark: SparkSession,
    data_dir: str,
    model: str = "conv_basic",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate initial weights for a model's tensors that use truncated normal initialisation."""
    return _initialize_weights(spark, data_dir, presets.TRUNCATED_NORMAL, model, seed)


def init_xavier(
    spark: SparkSession, data_dir: str, model: str = "mlp", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a model's Xavier-initialised weights, scaled by each layer's fan-in and fan-out."""
    return _initialize_weights(spark, data_dir, presets.XAVIER, model, seed)


def init_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate initial values for every model's constant-initialised tensors (biases)."""
    init_specs = load(spark, data_dir, "model_tensors").filter(
        col("init_kind") == presets.CONSTANT
    )
    return initializers.fresh_parameters(init_specs)


def l2_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's L2 penalty over the weight matrices that its preset regularises."""
    tensor = col("tensor")
    is_penalised = when(
        col("preset") == presets.MLP.name, tensor.isin(*presets.MLP_OBJECTIVE.penalised)
    ).otherwise(tensor.isin(*presets.IMAGE_OBJECTIVE.penalised))
    params = load(spark, data_dir, "run_params")
    runs = load(spark, data_dir, "training_runs")
    return parameters.l2_penalty(params, runs, is_penalised)


def weight_decay_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight decay term per run and saved tensor, using each tensor's own coefficient."""
    preset = col("preset")
    model = when(preset == "conv_dropout", presets.CONV_BASIC.name).otherwise(preset)
    return parameters.weight_decay_terms(
        load(spark, data_dir, "run_params"),
        load(spark, data_dir, "training_runs").withColumn("model", model),
        load(spark, data_dir, "model_tensors").withColumnRenamed(
            "weight_decay", "coefficient"
        ),
    )


def gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-parameter gradients of the stored MLP's cost over all CSV examples."""
    model = inputs.load_stored_model(spark, data_dir, presets.MLP)
    examples = Examples(
        inputs.load_csv_examples(spark, data_dir),
        load(spark, data_dir, "csv_lines").count(),
    )
    return measure.gradients(examples, model, presets.MLP_OBJECTIVE)


def conv_gradients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the factorized model's gradients over all training images and report magnitudes per tensor.

    Per-parameter gradients are written to the `gradients` table.
    """
    output_dir = inputs.create_output_folder(spark, output)
    model = inputs.load_stored_model(spark, data_dir, presets.CONV_FACTORIZED)
    images = inputs.load_valid_training_images(spark, data_dir).withColumnRenamed(
        "pixels", "features"
    )
    examples = Examples(images, load(spark, data_dir, "images").count())
    grads = measure.gradients(examples, model, presets.IMAGE_OBJECTIVE)
    saved_grads = write_table(grads, f"{output_dir}/gradients")
    grad = col("grad")
    return saved_grads.groupBy("tensor").agg(
        count("*").alias("n_params"),
        sqrt(F.sum(grad * grad)).alias("grad_norm"),
        avg(F.abs(grad)).alias("mean_abs_grad"),
        F.max(F.abs(grad)).alias("max_abs_grad"),
    )


def sgd_step(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: float = presets.IMAGE_LEARNING_RATE,
) -> DataFrame:
    """Apply pending gradients to every run's saved weights with SGD and write the `parameters` table."""
    params = load(spark, data_dir, "run_params")
    grads = load(spark, data_dir, "run_grads")
    return _write_updated_parameters(
        parameters.sgd_step(params, grads, rate), output
    ).drop("new_velocity")


def nesterov_step(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: float = presets.MLP_LEARNING_RATE,
    momentum: float = presets.MLP_MOMENTUM,
) -> DataFrame:
    """Apply pending gradients with Nesterov momentum and write the `parameters` table."""
    params = load(spark, data_dir, "run_params")
    grads = load(spark, data_dir, "run_grads")
    return _write_updated_parameters(
        parameters.nesterov_step(params, grads, rate, momentum), output
    )


def _initialize_weights(
    spark: SparkSession, data_dir: str, kind: str, model: str, seed: int
) -> DataFrame:
    tensor_filter = (col("model") == model) & (col("init_kind") == kind)
    init_specs = load(spark, data_dir, "model_tensors").filter(tensor_filter)
    return initializers.fresh_parameters(init_specs, seed).drop("model")


def _write_updated_parameters(
    updated_params: DataFrame, output: str | None
) -> DataFrame:
    """Write the `parameters` table with the input column names so that the next optimiser step can read it."""
    saved_params = write_table(
        updated_params,
        f"{inputs.create_output_folder(updated_params.sparkSession, output)}/parameters",
    )
    return saved_params.withColumnsRenamed(
        {"weight": "new_weight", "velocity": "new_velocity"}
    )
