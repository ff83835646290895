"""Compare every job that has reference SQL against DuckDB on realistic, edge-case and empty tables."""

import pytest

from pixelmill.plans import (
    activations,
    activations_sql,
    evaluation,
    evaluation_sql,
    inference,
    inference_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    optimisation,
    optimisation_sql,
    preparation,
    preparation_sql,
    progress,
    progress_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

REFERENCE_SQL_BY_JOB = {
    ingestion.read_labeled_csv: ingestion_sql.CSV_EXAMPLES,
    ingestion.validate_csv_files: ingestion_sql.CSV_FILE_AUDIT,
    preparation.to_channels_last: preparation_sql.INTERLEAVED_PIXELS,
    preparation.scale_pixels: preparation_sql.SCALED_PIXELS,
    preparation.one_hot: preparation_sql.ONE_HOT_TARGETS,
    preparation.check_shape: preparation_sql.SHAPE_STATUS,
    preparation.concat_shards: preparation_sql.LOAD_POSITIONS,
    preparation.split_at: preparation_sql.VALIDATION_SPLIT,
    preparation.split_sizes: preparation_sql.SPLIT_SIZES,
    preparation.take_range: preparation_sql.TEST_SLICES,
    preparation.assign_batches: preparation_sql.BATCH_ASSIGNMENTS,
    activations.bias_add: activations_sql.BIASED_MAPS,
    activations.relu: activations_sql.RECTIFIED_MAPS,
    activations.tanh_activation: activations_sql.TANH_MAPS,
    activations.max_pool: activations_sql.POOLED_MAPS,
    activations.local_response_norm: activations_sql.NORMALISED_MAPS,
    activations.flatten_features: activations_sql.FLAT_VECTORS,
    activations.flatten_dense: activations_sql.DENSE_OUTPUTS,
    evaluation.attach_labels: evaluation_sql.LABELLED_SCORES,
    evaluation.softmax: evaluation_sql.PROBABILITIES,
    evaluation.argmax: evaluation_sql.PREDICTIONS,
    evaluation.softmax_cross_entropy: evaluation_sql.CROSS_ENTROPIES,
    evaluation.negative_log_likelihood: evaluation_sql.RECTIFIED_LOG_LOSSES,
    evaluation.binary_cross_entropy: evaluation_sql.BINARY_CROSS_ENTROPIES,
    evaluation.mean_loss: evaluation_sql.MEAN_LOSSES,
    evaluation.regularized_cost: evaluation_sql.REGULARIZED_COSTS,
    evaluation.accuracy: evaluation_sql.ACCURACIES,
    evaluation.batched_accuracy: evaluation_sql.FULL_BATCH_ACCURACIES,
    evaluation.running_accuracy: evaluation_sql.RUNNING_ACCURACIES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_COUNTS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORTS,
    evaluation.worst_errors: evaluation_sql.WORST_ERRORS,
    progress.write_history: progress_sql.MEASUREMENTS,
    progress.exponential_decay: progress_sql.LEARNING_RATES,
    progress.sample_progress: progress_sql.DOWNSAMPLED_LOG,
    progress.learning_curve: progress_sql.LEARNING_CURVES,
    progress.early_stopping: progress_sql.STOPPING_POINTS,
    progress.overfitting_gap: progress_sql.OVERFITTING_GAPS,
    progress.run_leaderboard: progress_sql.LEADERBOARD,
    progress.run_results: progress_sql.RUN_RESULTS,
    optimisation.init_constant: optimisation_sql.CONSTANT_PARAMETERS,
    optimisation.l2_penalty: optimisation_sql.L2_PENALTIES,
    optimisation.weight_decay_terms: optimisation_sql.WEIGHT_DECAY_TERMS,
    optimisation.sgd_step: optimisation_sql.SGD_PARAMETERS,
    optimisation.nesterov_step: optimisation_sql.MOMENTUM_PARAMETERS,
    inference.predict_csv_rows: inference_sql.CSV_PREDICTIONS,
    inference.dense: inference_sql.FIRST_LAYER_OUTPUTS,
    inference.holdout_accuracy_by_class: inference_sql.HOLDOUT_ACCURACIES,
    live.stream_ingest_csv: ingestion_sql.CSV_EXAMPLES,
    live.stream_accuracy: live_sql.CURRENT_ACCURACIES,
    live.stream_history_upsert: live_sql.CURRENT_PROGRESS,
    live.stream_loss_windows: live_sql.HOURLY_LOSSES,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(result_df, expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
