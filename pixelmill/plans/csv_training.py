"""Jobs that train the MLP classifier on CSV rows using exact full-batch gradient descent."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from pixelmill import workspace
from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks.layers import Relu
from pixelmill.networks.objective import Objective, rectified_log_likelihood
from pixelmill.networks.presets import (
    GLYPH_INPUT,
    MLP,
    MLP_MOMENTUM,
    MLP_OBJECTIVE,
    MLP_LEARNING_RATE,
    N_CLASSES,
    resize_network,
    with_dropout,
)
from pixelmill.operators import metrics, scoring
from pixelmill.operators.ordering import Ordering
from pixelmill.operators.splits import CSV_TRAIN_FRACTION
from pixelmill.plans import inputs
from pixelmill.sources.labeled_csv import GLYPH_CSV, CsvLayout
from pixelmill.sources.tables import create_small_dataframe, write_table
from pixelmill.training.examples import Examples, cached_examples
from pixelmill.training.full_batch import Descent, cost_by_update, fit_full_batch
from pixelmill.training.measure import evaluate_models

EPOCHS = 15

# Hyperparameter grid: the sweep tries every combination of learning rate and L2 strength.
SWEEP_RATES = (0.00005, 0.00015, 0.0005)
SWEEP_L2 = (0.0005, 0.004)


def fit_mlp(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    epochs: int = EPOCHS,
    rate: float = MLP_LEARNING_RATE,
    l2: float = MLP_OBJECTIVE.l2,
    momentum: float = MLP_MOMENTUM,
    features: int = GLYPH_INPUT.size,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Split the CSV rows 80/20, train the MLP, and return per-class metrics on the test set.

    Writes the tables `model`, `history`, `predictions`, `confusion_matrix` and `report`. The report includes
    overall accuracy and macro averages. `features` and `classes` set the network's input and output sizes.
    """
    model = inputs.fresh_model(
        spark, data_dir, resize_network(MLP, (1, 1, features), classes), seed
    )
    config = Descent(model, replace(MLP_OBJECTIVE, l2=l2), rate, momentum)
    return _train_and_evaluate(spark, data_dir, config, output, seed, epochs)


def fit_mlp_relu_output(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    epochs: int = EPOCHS,
    rate: float = MLP_LEARNING_RATE,
    l2: float = MLP_OBJECTIVE.l2,
    momentum: float = MLP_MOMENTUM,
) -> DataFrame:
    """Train as in `fit_mlp`, but pass ReLU outputs directly to a log-likelihood loss.

    This loss does not penalise incorrect class scores, and zero outputs receive no gradient, so
    poor accuracy is expected. The job exists to measure that degradation.
    """
    network = replace(MLP, layers=(*MLP.layers, Relu("out_relu")))
    objective = replace(MLP_OBJECTIVE, loss=rectified_log_likelihood, l2=l2)
    config = Descent(
        inputs.fresh_model(spark, data_dir, network, seed), objective, rate, momentum
    )
    return _train_and_evaluate(spark, data_dir, config, output, seed, epochs)


def compare_regularizers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, epochs: int = EPOCHS
) -> DataFrame:
    """Compare train/test accuracy gaps with L2, dropout, both and neither, from the same initial weights."""
    base_model = inputs.fresh_model(spark, data_dir, MLP, seed)
    dropout_model = replace(base_model, network=with_dropout(MLP))
    variants = {
        "none": (base_model, Objective()),
        "l2": (base_model, MLP_OBJECTIVE),
        "dropout": (dropout_model, Objective()),
        "both": (dropout_model, MLP_OBJECTIVE),
    }
    configs = [
        Descent(*variant, MLP_LEARNING_RATE, MLP_MOMENTUM)
        for variant in variants.values()
    ]
    with _cached_csv_examples(spark, data_dir) as examples:
        train, test = _random_split(examples, seed)
        fits = fit_full_batch(train, configs, epochs, id_column="line_id", seed=seed)
        trained_models = [(fit.model, Objective()) for fit in fits]
        results = zip(
            variants,
            evaluate_models(train, trained_models),
            evaluate_models(test, trained_models),
        )
    rows = [
        (
            name,
            train_eval.n,
            test_eval.n,
            train_eval.accuracy_pct,
            test_eval.accuracy_pct,
        )
        for name, train_eval, test_eval in results
        if train_eval.n
    ]
    schema = (
        "variant string, n_train bigint, n_test bigint, "
        "train_accuracy_pct double, test_accuracy_pct double"
    )
    gap = col("train_accuracy_pct") - col("test_accuracy_pct")
    return create_small_dataframe(spark, rows, schema).withColumn("gap", gap)


def sweep_mlp_settings(
    spark: SparkSession, data_dir: str, output: str | None = None, epochs: int = EPOCHS
) -> DataFrame:
    """Fine-tune the stored MLP over a grid of learning rates and L2 strengths, sharing each pass over the data.

    The run with the lowest holdout loss is written to `model` and `history`.
    """
    output_dir = inputs.create_output_folder(spark, output)
    stored_model = inputs.load_stored_model(spark, data_dir, MLP)
    configs = [
        Descent(stored_model, replace(MLP_OBJECTIVE, l2=l2), rate, MLP_MOMENTUM)
        for l2 in SWEEP_L2
        for rate in SWEEP_RATES
    ]
    with _cached_csv_examples(spark, data_dir) as examples:
        train, holdout = examples.split(
            CSV_TRAIN_FRACTION, Ordering(examples.rows, ["line_id"])
        )
        fits = fit_full_batch(train, configs, epochs)
        trained_models = [
            (fit.model, config.objective) for fit, config in zip(fits, configs)
        ]
        results = zip(
            configs,
            evaluate_models(train, trained_models),
            evaluate_models(holdout, trained_models),
        )
    rows = [
        (
            index,
            config.rate,
            config.objective.l2,
            holdout_eval.n,
            train_eval.cost,
            holdout_eval.mean_loss,
        )
        for index, (config, train_eval, holdout_eval) in enumerate(results)
        if train_eval.n
    ]
    if rows:
        best_index = np.argsort([holdout_loss for *_, holdout_loss in rows])[0]
        fits[best_index].save(output_dir)
    schema = (
        "setting int, rate double, l2 double, n_holdout bigint, "
        "train_cost double, holdout_loss double"
    )
    return create_small_dataframe(spark, rows, schema)


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    updates: int = EPOCHS,
    stop_after: int = 7,
) -> DataFrame:
    """Train the stored MLP in two runs that share state only through saved `checkpoints`.

    State is checkpointed after each update. If rerun with the same `output` after a crash, the job also
    resumes from the last complete checkpoint. The result always matches that of an uninterrupted run.
    """
    output_dir = inputs.create_output_folder(spark, output)
    config = Descent(
        inputs.load_stored_model(spark, data_dir, MLP),
        MLP_OBJECTIVE,
        MLP_LEARNING_RATE,
        MLP_MOMENTUM,
    )
    with _cached_csv_examples(spark, data_dir) as examples:
        for target_updates in (min(stop_after, updates), updates):
            (fit,) = fit_full_batch(
                examples,
                [config],
                target_updates,
                checkpoints=f"{output_dir}/checkpoints",
            )
    fit.save(output_dir)
    return cost_by_update(fit, examples.count)


def _train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    descent: Descent,
    output: str | None,
    seed: int,
    epochs: int,
) -> DataFrame:
    output_dir = inputs.create_output_folder(spark, output)
    n_classes = descent.model.network.n_outputs
    with _cached_csv_examples(
        spark,
        data_dir,
        CsvLayout(descent.model.network.input.size, n_classes=n_classes),
    ) as examples:
        train, test = _random_split(examples, seed)
        (fit,) = fit_full_batch(train, [descent], epochs, log_every=5)
        scored_df = scoring.predict(test.rows, fit.model, "features")
        predictions = write_table(
            scored_df.select("line_id", "label", "prediction"),
            f"{output_dir}/predictions",
        )
        class_counts = workspace.checkpoint(examples.rows.groupBy("label").count())
    fit.save(output_dir)
    write_table(
        metrics.confusion_matrix(predictions, n_classes=n_classes),
        f"{output_dir}/confusion_matrix",
    )
    write_table(
        metrics.classification_report(predictions, n_classes=n_classes),
        f"{output_dir}/report",
    )
    return (
        metrics.per_class_metrics(predictions, n_classes=n_classes)
        .join(class_counts, "label", "left")
        .withColumns({"n_rows": zeroifnull("count"), "n_test": col("support")})
        .select(
            "label",
            "n_rows",
            "n_test",
            "n_predicted",
            "n_correct",
            "precision",
            "recall",
            "f1",
        )
    )


@contextmanager
def _cached_csv_examples(
    spark: SparkSession, data_dir: str, layout: CsvLayout = GLYPH_CSV
) -> Iterator[Examples]:
    with workspace.staging(spark):
        examples_df = inputs.load_csv_examples(spark, data_dir, layout).select(
            "line_id", "label", "features"
        )
        with cached_examples(examples_df, "features", layout.n_features) as examples:
            yield examples


def _random_split(examples: Examples, seed: int) -> tuple[Examples, Examples]:
    return examples.split(
        CSV_TRAIN_FRACTION, Ordering.random(examples.rows, "line_id", seed, "split")
    )
