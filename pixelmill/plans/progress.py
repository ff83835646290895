"""Jobs that save, downsample and summarise the metric log of past runs.

The input may also be the output of a training job, or a folder with any number of such outputs.
"""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import history
from pixelmill.plans.inputs import create_output_folder
from pixelmill.sources.catalog import load


def write_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the log by measurement key, write it to the `history` table and read it back."""
    history_df = load(spark, data_dir, "run_history")
    return history.write_history(
        history_df, f"{create_output_folder(spark, output)}/history"
    )


def exponential_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's learning rate at every logged step."""
    history_df = load(spark, data_dir, "run_history")
    runs_df = load(spark, data_dir, "training_runs")
    return history.learning_rates(history_df, runs_df)


def sample_progress(
    spark: SparkSession, data_dir: str, steps: int = 5000, epochs: int = 6
) -> DataFrame:
    """Downsample the log at the given step and epoch intervals, and at the end of each epoch."""
    sampled_df = history.sample_progress(
        load(spark, data_dir, "run_history"), {"step": steps, "epoch": epochs}
    )
    return sampled_df.select("cadence", *history.MEASUREMENT, "metric_value")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train, validation and test accuracy by epoch for every run."""
    return history.learning_curve(load(spark, data_dir, "run_history"))


def early_stopping(
    spark: SparkSession, data_dir: str, patience: int = 3, min_delta: float = 0.0
) -> DataFrame:
    """Find each run's early-stopping epoch and best epoch, based on validation accuracy."""
    return history.early_stopping(
        load(spark, data_dir, "run_history"), patience, min_delta
    )


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's train-validation accuracy gap and its drop from peak validation accuracy."""
    return history.overfitting_gap(load(spark, data_dir, "run_history"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each preset by their best validation accuracy."""
    history_df = load(spark, data_dir, "run_history")
    runs_df = load(spark, data_dir, "training_runs")
    return history.leaderboard(
        history_df, runs_df.select("run_id", "preset", "base_rate", "l2")
    ).select(
        "run_id",
        "preset",
        "place",
        "best_epoch",
        "best_pct",
        "test_pct",
        "base_rate",
        "l2",
    )


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's training time, final accuracies and time to best validation accuracy."""
    history_df = load(spark, data_dir, "run_history")
    runs_df = load(spark, data_dir, "training_runs")
    return history.run_results(
        history_df, runs_df.select("run_id", "preset", "started_at")
    ).drop("started_at")
