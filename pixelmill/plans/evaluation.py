"""Evaluation jobs that compare logits logged by past runs with ground-truth image labels.

Logits are valid if they contain one finite value for each of the `classes` (ten by default).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, desc, get, greatest, lit, when

from pixelmill.functions import scores
from pixelmill.networks.presets import N_CLASSES
from pixelmill.operators import metrics, scoring
from pixelmill.operators.batches import BATCH_SIZE
from pixelmill.operators.ordering import get_latest_records, range_blocks
from pixelmill.plans.optimisation import l2_penalty
from pixelmill.sources.catalog import load

EVALUATION_KEY = ("run_id", "epoch", "split")
RUN_SPLIT_KEY = ("run_id", "split")
OUTCOME_COLUMNS = ("label", "prediction")
SCORING_ORDER = ("image_id", "score_id")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged scores to their image labels, dropping scores with no matching image."""
    columns = ["score_id", *EVALUATION_KEY, "image_id", "logits"]
    labelled = metrics.attach_labels(
        load(spark, data_dir, "eval_scores"), load(spark, data_dir, "images")
    )
    return labelled.select(*columns, "label").dropDuplicates(["score_id"])


def softmax(spark: SparkSession, data_dir: str, classes: int = N_CLASSES) -> DataFrame:
    """Convert logged logits to class probabilities, or null for invalid logits."""
    eval_scores = _load_distinct_scores(spark, data_dir, "logits")
    return scoring.softmax(eval_scores, "logits", classes).drop("logits")


def argmax(spark: SparkSession, data_dir: str, classes: int = N_CLASSES) -> DataFrame:
    """Return the predicted class and its logit, or null for invalid logits."""
    return _load_distinct_scores(
        spark,
        data_dir,
        "image_id",
        _when_logits_valid(scores.argmax(col("logits")), classes).alias("prediction"),
        _when_logits_valid(array_max("logits"), classes).alias("top_logit"),
    )


def softmax_cross_entropy(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Compute the softmax cross-entropy of every scored image."""
    return _load_labelled_predictions(spark, data_dir, classes, "label", _loss(classes))


def negative_log_likelihood(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Compute the negative log of the true class's ReLU activation for every scored image."""
    activation = greatest(get("logits", "label").cast("double"), lit(0.0))
    scored = _load_labelled_predictions(
        spark, data_dir, classes, "label", activation.alias("activation")
    )
    return scored.withColumn("loss", scores.negative_log_likelihood(col("activation")))


def binary_cross_entropy(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Compute the binary cross-entropy, summed over the classes, of every scored image."""
    eval_scores = load(spark, data_dir, "eval_scores")
    images = load(spark, data_dir, "images")
    scored = scoring.softmax(
        metrics.get_labelled_predictions(eval_scores, images, classes),
        "logits",
        classes,
    )
    loss = scores.binary_cross_entropy(col("probability"), col("label"))
    return metrics.deduplicate_scores(scored, "label", loss.alias("loss"))


def mean_loss(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Compute the mean cross-entropy per run, epoch and split."""
    return metrics.mean_loss(
        _load_labelled_predictions(
            spark, data_dir, classes, *EVALUATION_KEY, _loss(classes)
        ),
        EVALUATION_KEY,
    )


def regularized_cost(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Compute mean loss plus L2 penalty for the latest scored epoch of each run and split."""
    latest_losses = get_latest_records(
        mean_loss(spark, data_dir, classes), RUN_SPLIT_KEY, ["epoch"]
    )
    costs = metrics.regularized_cost(latest_losses, l2_penalty(spark, data_dir))
    return costs.select(*RUN_SPLIT_KEY, "epoch", "mean_loss", "penalty", "cost")


def accuracy(spark: SparkSession, data_dir: str, classes: int = N_CLASSES) -> DataFrame:
    """Compute accuracy per run, epoch and split, as both exact and floored percentages."""
    accuracies = metrics.accuracy(
        _load_labelled_predictions(
            spark, data_dir, classes, *EVALUATION_KEY, *OUTCOME_COLUMNS
        ),
        EVALUATION_KEY,
    )
    return accuracies.withColumn(
        "whole_pct", metrics.percentage("correct", "n", floor=True)
    )


def batched_accuracy(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Compute accuracy like a fixed-size batch loop: correct predictions in full batches divided by total rows."""
    scored, block = _load_predictions_with_blocks(spark, data_dir, classes)
    return metrics.batched_accuracy(
        scored, SCORING_ORDER, EVALUATION_KEY, batch_size, block=block
    )


def running_accuracy(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    classes: int = N_CLASSES,
) -> DataFrame:
    """Compute cumulative correct predictions after each batch as a percentage of the full evaluation set."""
    scored, block = _load_predictions_with_blocks(spark, data_dir, classes)
    return metrics.running_accuracy(
        scored, SCORING_ORDER, EVALUATION_KEY, batch_size, block=block
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Compute the confusion matrix for the latest scored epoch of each run and split."""
    scored = _load_labelled_predictions(
        spark, data_dir, classes, *EVALUATION_KEY, *OUTCOME_COLUMNS
    )
    counts = metrics.confusion_matrix(
        scored, RUN_SPLIT_KEY, latest_of="epoch", n_classes=classes
    )
    return counts.select(*RUN_SPLIT_KEY, *OUTCOME_COLUMNS, "epoch", "n")


def classification_report(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Report precision, recall, F1 and accuracy for the latest scored epoch of each run and split."""
    scored = _load_labelled_predictions(
        spark, data_dir, classes, *EVALUATION_KEY, *OUTCOME_COLUMNS
    )
    return metrics.classification_report(
        scored, RUN_SPLIT_KEY, latest_of="epoch", n_classes=classes
    )


def worst_errors(
    spark: SparkSession, data_dir: str, top: int = 10, classes: int = N_CLASSES
) -> DataFrame:
    """List each run's top misclassifications, ranked by the margin between predicted and true class logits."""
    margin = scores.margin(col("logits"), col("label")).alias("margin")
    scored = _load_labelled_predictions(
        spark,
        data_dir,
        classes,
        "run_id",
        "epoch",
        "image_id",
        *OUTCOME_COLUMNS,
        margin
    )
    top_errors = metrics.worst_errors(
        scored, [desc("margin"), "score_id"], ["run_id"], top
    )
    return top_errors.select(
        "run_id", "place", "score_id", "epoch", "image_id", *OUTCOME_COLUMNS, "margin"
    )


def approx_loss_quantiles(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Estimate the p50, p90 and p99 per-image loss for each run and split."""
    scored = _load_labelled_predictions(
        spark, data_dir, classes, *RUN_SPLIT_KEY, _loss(classes)
    )
    return metrics.loss_quantiles(
        scored, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, RUN_SPLIT_KEY
    )


def approx_missed_images(
    spark: SparkSession, data_dir: str, classes: int = N_CLASSES
) -> DataFrame:
    """Estimate, per split and class, how many images were evaluated and how many any run misclassified."""
    scored = _load_labelled_predictions(
        spark, data_dir, classes, "split", "image_id", *OUTCOME_COLUMNS
    )
    return metrics.approx_misclassified_counts(scored, ["split", "label"])


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, classes: int, *columns: str | Column
) -> DataFrame:
    eval_scores = load(spark, data_dir, "eval_scores")
    images = load(spark, data_dir, "images")
    return metrics.deduplicate_scores(
        metrics.get_labelled_predictions(eval_scores, images, classes), *columns
    )


def _load_distinct_scores(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    eval_scores = load(spark, data_dir, "eval_scores")
    return eval_scores.select("score_id", *columns).dropDuplicates(["score_id"])


def _load_predictions_with_blocks(
    spark: SparkSession, data_dir: str, classes: int
) -> tuple[DataFrame, Column]:
    """Return predictions and their range block column, sampling bounds from raw scores so the join runs only once."""
    block = range_blocks(
        load(spark, data_dir, "eval_scores"), [*EVALUATION_KEY, *SCORING_ORDER]
    )
    return (
        _load_labelled_predictions(
            spark, data_dir, classes, *EVALUATION_KEY, "image_id", *OUTCOME_COLUMNS
        ),
        block,
    )


def _loss(classes: int) -> Column:
    return scores.softmax_cross_entropy(col("logits"), col("label"), classes).alias(
        "loss"
    )


def _when_logits_valid(value: Column, classes: int) -> Column:
    return when(scores.is_valid_logits(col("logits"), classes), value)
