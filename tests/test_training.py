"""Test distributed training against serial reference runs, and training jobs on learnable data."""

import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, spark_partition_id

from pixelmill.networks.layers import Dense, Relu
from pixelmill.networks.network import InputSpec, Model, Network
from pixelmill.networks.objective import Objective, softmax_cross_entropy
from pixelmill.networks.presets import MLP
from pixelmill.plans import csv_training, inputs, optimisation
from pixelmill.sources.tables import (
    list_complete_versions,
    read_table,
    create_small_dataframe,
)
from pixelmill.training import examples as example_sets
from pixelmill.training.examples import balanced, cached_examples, numbered_examples
from pixelmill.training.log import MetricLog
from pixelmill.training.vector_sum import sum_over_partitions
from tests import brute_force, made_up
from tests.support import collect_column, collect_rows

SMALL_NETWORK = Network(
    "small", InputSpec((1, 1, 10)), (Dense("fc1", 16), Relu("relu"), Dense("out", 10))
)
LAYERS = ("fc1", "out")
OBJECTIVE = Objective(l2=0.01, penalised=("fc1_w", "out_w"))
X = np.random.default_rng(0).normal(size=(203, 10))
LABELS = X.argmax(1)
INITIAL_MODEL = Model(
    SMALL_NETWORK, np.random.default_rng(1).normal(0, 0.3, SMALL_NETWORK.n_parameters)
)


@pytest.fixture(scope="module")
def examples(spark):
    df = create_small_dataframe(
        spark, list(zip(range(len(X)), LABELS, X)), "id int, label int, x array<double>"
    )
    with numbered_examples(df, "x", 10, ["id"]) as numbered:
        yield numbered


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory, small_dir):
    """Write a four-class dataset to the batch file and image tables, plus rows that must be filtered out."""
    classes = [1, 3, 6, 8]
    labels_by_file = {
        "data_batch_10": classes * 10,
        "data_batch_9": [*classes * 10, -1],
        "test_batch": classes * 5,
    }
    labels_by_file["scratch"] = [0] * 9
    batch_file_rows = [
        row[:4] for row in made_up.make_batch_file_cases() if row[4] != "ok"
    ]
    image_rows = [(-1, "data_batch_1", 0, None, 3, None)]
    for file_id, (name, labels) in enumerate(labels_by_file.items(), 100):
        pixels = made_up.generate_pixels(labels, file_id)
        batch_file_rows.append(
            (file_id, name, made_up.START_TIME, made_up.make_batch_file(pixels, labels))
        )
        image_rows += [
            (1000 * file_id + i, name, i, pixels[i], label, None)
            for i, label in enumerate(labels)
        ]
    tables = {"batch_files": batch_file_rows, "images": image_rows}
    return made_up.write_tables(tmp_path_factory.mktemp("learnable"), small_dir, tables)


def get_metric_by_step(fit_result, split, metric):
    metric_df = fit_result.history.where(f"split = '{split}' AND metric = '{metric}'")
    return {row["step"]: row["metric_value"] for row in collect_rows(metric_df, "step")}


def read_saved_costs(spark, output_dir):
    costs_df = read_table(spark, f"{output_dir}/history").where("metric = 'cost'")
    return {row["step"]: row["metric_value"] for row in collect_rows(costs_df, "step")}


def read_saved_split(spark, data_dir, output_dir):
    """Return the training examples, test examples and test predictions of a completed CSV job."""
    rows = collect_rows(read_table(spark, f"{output_dir}/predictions"), "line_id")
    test_filter = f"line_id IN {tuple(row['line_id'] for row in rows)}"
    train, test = (
        brute_force.load_csv_examples(data_dir, condition)
        for condition in (f"NOT {test_filter}", test_filter)
    )
    return train, test, [row["prediction"] for row in rows]


@pytest.mark.parametrize("collect_bytes", [1, 1 << 30])
def test_sums_vectors_with_direct_and_tree_aggregation(spark, collect_bytes):
    def accumulate(arrow_batches, vectors):
        for batch in arrow_batches:
            vectors[0] += batch.num_rows
            vectors[1][batch["id"].to_numpy()] = 1

    layout = [(1, np.int64), (300_000, np.float32)]
    ids_df = spark.range(0, 300_000, 3, numPartitions=34)
    count, id_mask = sum_over_partitions(ids_df, 34, layout, accumulate, collect_bytes)
    assert count[0] == 100_000 and (id_mask == np.tile([1, 0, 0], 100_000)).all()


def test_example_partitions_are_balanced_and_bounded_in_size(
    spark, examples, monkeypatch
):
    def get_partition_sizes(example_set):
        return collect_column(
            example_set.rows.groupBy(spark_partition_id()).count(), "count"
        )

    with balanced(examples.split(123)[1]) as validation:
        assert (
            len(get_partition_sizes(validation)) >= 8
            and max(get_partition_sizes(validation)) <= 2 * 80 / 8
        )
    monkeypatch.setattr(example_sets, "MAX_ROWS_PER_TASK", 50)
    with cached_examples(
        spark.range(1000, numPartitions=1).select(array("id").alias("x")), "x", 1
    ) as large_set:
        assert large_set.count == 1000 and max(get_partition_sizes(large_set)) <= 50


def test_metric_log_spills_to_shared_storage(spark):
    log = MetricLog(spark, max_pending=3)
    for step in range(9):
        log.record(0, step, "train", cost=float(step))
    assert log.to_frame().inputFiles()
    assert collect_column(log.to_frame(), "metric_value", "step") == list(range(9))


def test_dense_gradients_match_brute_force(spark, awkward_dir):
    stored_tensors = brute_force.load_stored_tensors(awkward_dir, "mlp")
    expected = brute_force.compute_dense_loss_and_gradients(
        stored_tensors, *brute_force.load_csv_examples(awkward_dir), 0.0005
    )[2]
    actual = (
        optimisation.gradients(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("idx")
    )
    assert len(actual) == 468_874
    for name, rows in actual.groupby("tensor"):
        np.testing.assert_allclose(
            rows["grad"], expected[name].ravel(), rtol=1e-9, atol=1e-12
        )


def test_resume_training_skips_incomplete_checkpoint(spark, medium_dir, tmp_path):
    stored_tensors = brute_force.load_stored_tensors(medium_dir, "mlp")
    checkpoint_dir = f"{tmp_path}/checkpoints"
    x, labels = brute_force.load_csv_examples(medium_dir)
    _, expected = brute_force.train_dense(
        stored_tensors, x, labels, 15, 0.00015, 0.98, 0.0005
    )
    csv_training.resume_training(spark, medium_dir, str(tmp_path), updates=4)
    complete_versions = list_complete_versions(spark, checkpoint_dir)
    # Simulate a crash during the fifth checkpoint write: a corrupt file and no _SUCCESS marker.
    (incomplete_dir := Path(checkpoint_dir, "v000005-00000000")).mkdir()
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    rows = collect_rows(
        csv_training.resume_training(spark, medium_dir, str(tmp_path)), "updates_done"
    )
    np.testing.assert_allclose(
        [(row["mean_loss"], row["cost"]) for row in rows], expected, rtol=1e-9
    )
    assert len(list(Path(checkpoint_dir).glob("*/_SUCCESS"))) == 15
    assert (
        complete_versions.items()
        <= list_complete_versions(spark, checkpoint_dir).items()
    )


def test_hyperparameter_sweep_matches_serial_runs_and_saves_best_model(
    spark, awkward_dir, tmp_path
):
    stored_tensors = brute_force.load_stored_tensors(awkward_dir, "mlp")
    x, labels = brute_force.load_csv_examples(awkward_dir)
    rows = collect_rows(
        csv_training.sweep_mlp_settings(spark, awkward_dir, str(tmp_path), epochs=3),
        "setting",
    )
    param_grid = [
        (rate, l2) for l2 in (0.0005, 0.004) for rate in (0.00005, 0.00015, 0.0005)
    ]
    assert [(row["rate"], row["l2"]) for row in rows] == param_grid
    saved_bias = (
        read_table(spark, f"{tmp_path}/model").where("tensor = 'out_b'").first().vals
    )
    for row in rows:
        trained_tensors, costs = brute_force.train_dense(
            stored_tensors, x[:20], labels[:20], 3, row["rate"], 0.98, row["l2"]
        )
        holdout_loss = brute_force.compute_dense_loss_and_gradients(
            trained_tensors, x[20:], labels[20:], 0
        )[0]
        actual = (row["n_holdout"], row["train_cost"], row["holdout_loss"])
        assert actual == pytest.approx((6, costs[-1][1], holdout_loss), rel=1e-9)
        if row["holdout_loss"] == min(r["holdout_loss"] for r in rows):
            assert saved_bias == pytest.approx(trained_tensors["out_b"], rel=1e-9)


def test_fit_mlp_learns_and_reports_test_metrics(spark, medium_dir, tmp_path):
    labels = brute_force.load_csv_examples(medium_dir)[1]
    report = (
        csv_training.fit_mlp(spark, medium_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .sort_values("label")
    )
    n_test = len(labels) - 4 * len(labels) // 5
    n_correct = report["n_correct"].sum()
    assert report["n_rows"].tolist() == np.bincount(labels).tolist()
    assert report["n_test"].sum() == report["n_predicted"].sum() == n_test
    assert n_correct >= 0.55 * n_test
    assert list(read_saved_costs(spark, tmp_path)) == [0, 5, 10, 15]
    assert (
        sum(collect_column(read_table(spark, f"{tmp_path}/confusion_matrix"), "n"))
        == n_test
    )
    macro_metrics = (
        read_table(spark, f"{tmp_path}/report").where("scope = 'macro'").first()
    )
    assert macro_metrics.accuracy == n_correct / n_test


def test_fit_mlp_matches_serial_run_on_training_split(spark, awkward_dir, tmp_path):
    csv_training.fit_mlp(spark, awkward_dir, str(tmp_path), seed=7, epochs=3)
    train, (test_x, _), predictions = read_saved_split(spark, awkward_dir, tmp_path)
    initial_tensors = inputs.fresh_model(spark, awkward_dir, MLP, seed=7).tensors
    expected, _ = brute_force.train_dense(
        initial_tensors, *train, 3, 0.00015, 0.98, 0.0005
    )
    for name, values in brute_force.load_saved_tensors(spark, tmp_path).items():
        np.testing.assert_allclose(values, expected[name], atol=1e-6)
    assert predictions == brute_force.dense_logits(expected, test_x).argmax(1).tolist()


def test_fit_mlp_relu_output_reduces_rectified_log_likelihood_cost(
    spark, awkward_dir, tmp_path
):
    report_df = csv_training.fit_mlp_relu_output(
        spark, awkward_dir, str(tmp_path), epochs=5
    )
    assert sum(collect_column(report_df, "n_predicted")) == 6
    (x, labels), (test_x, _), predictions = read_saved_split(
        spark, awkward_dir, tmp_path
    )
    trained_tensors = brute_force.load_saved_tensors(spark, tmp_path)
    true_class_scores = brute_force.dense_logits(trained_tensors, x)[
        np.arange(len(x)), labels
    ]
    l2_penalty = 0.00025 * sum(
        (trained_tensors[f"{layer}_w"] ** 2).sum() for layer in brute_force.DENSE_LAYERS
    )
    initial_cost, final_cost = read_saved_costs(spark, tmp_path).values()
    assert (
        initial_cost
        > final_cost
        == pytest.approx(
            l2_penalty - np.log(np.maximum(true_class_scores, 1e-10)).mean(), rel=1e-4
        )
    )
    assert (
        predictions
        == np.maximum(brute_force.dense_logits(trained_tensors, test_x), 0)
        .argmax(1)
        .tolist()
    )


def test_every_regulariser_beats_chance_on_test_split(spark, medium_dir):
    both, dropout, l2, baseline = collect_rows(
        csv_training.compare_regularizers(spark, medium_dir), "variant"
    )
    for row in (both, dropout, l2, baseline):
        assert row["test_accuracy_pct"] > 45
        assert row["gap"] == row["train_accuracy_pct"] - row["test_accuracy_pct"]
    assert dropout["train_accuracy_pct"] < baseline["train_accuracy_pct"]
