"""Evaluation metrics for rows that have a ``label`` and a ``prediction`` or a loss.

``by`` lists the grouping columns, so the same operator computes metrics per run, epoch, split or class.
Every metric is partially aggregated before the shuffle, which keeps skewed groups cheap.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

from pixelmill.functions import scores
from pixelmill.networks.presets import N_CLASSES
from pixelmill.operators.batches import BATCH_SIZE
from pixelmill.operators.images import has_valid_label
from pixelmill.operators.joins import lookup_join
from pixelmill.operators.ordering import Keys, get_latest_records, with_running_totals

MACRO = "macro"

# Quantile rank error is at most 1/2000; distinct count error is about 0.8% (2**14 HLL registers).
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def attach_labels(
    df: DataFrame,
    labels_df: DataFrame,
    on: str = "image_id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the ``label`` of its example, dropping unmatched rows.

    ``keys_like`` is required for streaming input; see :func:`~pixelmill.operators.joins.lookup_join`.
    """
    return lookup_join(df, labels_df.select(on, "label"), [on], keys_like=keys_like)


def get_valid_predictions(
    scores_df: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Keep the logged outputs that have one finite logit per class and add their ``prediction``."""
    logits = col("logits")
    return scores_df.filter(scores.is_valid_logits(logits, n_classes)).withColumn(
        "prediction", scores.argmax(logits)
    )


def get_labelled_predictions(
    scores_df: DataFrame, images: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the valid predictions whose image has a valid ``label``. Duplicates are kept."""
    labelled_df = images.filter(has_valid_label(n_classes))
    return attach_labels(
        get_valid_predictions(scores_df, n_classes), labelled_df, keys_like=scores_df
    )


def deduplicate_scores(scores_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``score_id`` and the given columns, and drop duplicate rows.

    Duplicates are exact copies, so deduplication can run last, when only a few columns remain.
    """
    return scores_df.select("score_id", *columns).distinct()


def is_correct() -> Column:
    return col("prediction") == col("label")


def percentage(
    numerator: Column | str, denominator: Column | str, floor: bool = False
) -> Column:
    """Return the percentage, or null if ``denominator`` is 0. With ``floor``, round down to an integer."""
    pct = try_divide(try_multiply(numerator, lit(100)), denominator)
    return F.floor(pct).cast("int") if floor else pct


def accuracy(
    predictions: DataFrame,
    by: Sequence[str] = (),
    floor: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n``, ``correct`` and ``accuracy_pct``, followed by any ``extra`` aggregates."""
    n = count("*")
    correct = count_if(is_correct())
    return predictions.groupBy(*by).agg(
        n.alias("n"),
        correct.alias("correct"),
        percentage(correct, n, floor).alias("accuracy_pct"),
        *extra,
    )


def batched_accuracy(
    predictions: DataFrame,
    order_by: Keys,
    by: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
    drop_last: bool = True,
    floor: bool = False,
    block: Column | None = None,
) -> DataFrame:
    """Compute accuracy in fixed-size batches. Rows skipped by ``drop_last`` still count in the denominator."""
    numbered_df = with_running_totals(predictions, by, order_by, block)
    group_size = col("group_size")
    is_scored = col("pos") < (
        group_size - group_size % batch_size if drop_last else group_size
    )
    n = count("*")
    correct = count_if(is_scored & is_correct())
    return numbered_df.groupBy(*by).agg(
        n.alias("n"),
        count_if(is_scored).alias("n_scored"),
        correct.alias("correct"),
        percentage(correct, n, floor).alias("accuracy_pct"),
    )


def running_accuracy(
    predictions: DataFrame,
    order_by: Keys,
    by: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
    floor: bool = False,
    block: Column | None = None,
) -> DataFrame:
    """Return the cumulative correct count as a percentage of the group size after each full or partial batch."""
    correct_flag = when(is_correct(), 1).otherwise(0)
    totals_df = with_running_totals(
        predictions, by, order_by, block, earlier_hits=(F.sum, correct_flag)
    )
    pos = col("pos")
    running_correct = zeroifnull("earlier_hits") + correct_flag
    batch_rows = (pos % batch_size + 1).cast("int")
    return totals_df.filter(
        (batch_rows == batch_size) | (pos == col("group_size") - 1)
    ).select(
        *by,
        F.floor(pos / batch_size).alias("batch_id"),
        batch_rows.alias("batch_rows"),
        running_correct.alias("correct_so_far"),
        percentage(running_correct, "group_size", floor).alias("running_pct"),
    )


def mean_loss(
    losses: DataFrame, by: Sequence[str] = (), column: str = "loss"
) -> DataFrame:
    return losses.groupBy(*by).agg(
        count("*").alias("n"), avg(column).alias("mean_loss")
    )


def loss_quantiles(
    losses: DataFrame,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    column: str = "loss",
) -> DataFrame:
    """Compute ``n`` and approximate each named quantile, using one mergeable sketch per group."""
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    quantile_columns = (estimates[i].alias(name) for i, name in enumerate(quantiles))
    return losses.groupBy(*by).agg(count("*").alias("n"), *quantile_columns)


def approx_misclassified_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate how many distinct images were scored, and how many were misclassified at least once."""

    def approx_distinct(ids: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(ids, _SKETCH_BITS))

    image_id = col("image_id")
    return predictions.groupBy(*by).agg(
        count("*").alias("n_scores"),
        approx_distinct(image_id).alias("images_scored"),
        approx_distinct(when(~is_correct(), image_id)).alias("images_missed"),
    )


def regularized_cost(
    mean_losses: DataFrame, penalties: DataFrame, on: str = "run_id"
) -> DataFrame:
    """Add the ``penalty`` and the ``cost``, which is the mean loss plus that penalty."""
    joined_df = mean_losses.join(penalties.select(on, "penalty"), on)
    return joined_df.withColumn("cost", col("mean_loss") + col("penalty"))


def worst_errors(
    predictions: DataFrame, order_by: Keys, by: Sequence[str], top_n: int
) -> DataFrame:
    """Return each group's first ``top_n`` errors, ranked as ``place``. Tasks shuffle only their local top N."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        predictions.filter(~is_correct())
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
    )


def confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str] = (),
    latest_of: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Return the count ``n`` for every ``label`` and ``prediction`` pair, including zero counts.

    With ``latest_of``, each group counts only its rows with the highest value of that column.
    """
    classes = sequence(lit(0), lit(n_classes - 1))
    grid = flatten(
        transform(
            classes,
            lambda label: transform(classes, lambda pred: _empty_cell(label, pred)),
        )
    )
    grouped_df = _confusion_cells(predictions, by, latest_of, n_classes)
    cells = grouped_df.select("*", inline(concat("cells", grid))).drop("cells")
    valid_cells = cells.filter(col("prediction").between(0, n_classes - 1))
    return valid_cells.groupBy(cells.columns[:-1]).agg(F.sum("n").alias("n"))


def per_class_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    latest_of: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Compute ``support``, ``n_predicted``, ``n_correct``, precision, recall and F1 per ``label``.

    A ratio with a zero denominator is null.
    """
    diagonal = transform(
        sequence(lit(0), lit(n_classes - 1)), lambda label: _empty_cell(label, label)
    )
    is_actual, is_predicted = (
        col(column) == col("_class") for column in ("label", "prediction")
    )
    conditions = {
        "support": is_actual,
        "n_predicted": is_predicted,
        "n_correct": is_actual & is_predicted,
    }
    return (
        _confusion_cells(predictions, by, latest_of, n_classes)
        .select(*by, inline(concat("cells", diagonal)))
        .withColumn("_class", explode(array_distinct(array("label", "prediction"))))
        .filter(col("_class").between(0, n_classes - 1))
        .groupBy(*by, "_class")
        .agg(
            *(
                F.sum(when(cond, col("n")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumnRenamed("_class", "label")
        .withColumns(
            {
                "precision": try_divide("n_correct", "n_predicted"),
                "recall": try_divide("n_correct", "support"),
                "f1": try_divide(
                    2 * col("n_correct"), col("n_predicted") + col("support")
                ),
            }
        )
    )


def classification_report(
    predictions: DataFrame,
    by: Sequence[str] = (),
    latest_of: str | None = None,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Return one row per class, plus a ``macro`` row with macro averages (ignoring nulls) and overall accuracy."""
    is_macro = grouping("label") == 1
    return (
        per_class_metrics(predictions, by, latest_of, n_classes)
        .groupingSets([[*by, "label"], [*by]], *by, "label")
        .agg(
            when(is_macro, MACRO).otherwise(col("label").cast("string")).alias("scope"),
            F.sum("support").alias("support"),
            *(avg(metric).alias(metric) for metric in ("precision", "recall", "f1")),
            when(is_macro, try_divide(F.sum("n_correct"), F.sum("support"))).alias(
                "accuracy"
            ),
        )
        .drop("label")
    )


def _confusion_cells(
    predictions: DataFrame, by: Sequence[str], latest_of: str | None, n_classes: int
) -> DataFrame:
    """Return one row per group with an array of its non-zero ``cells`` (at most ``n_classes`` squared)."""
    keys = [*by, latest_of] if latest_of else list(by)
    cells = (
        predictions.filter(has_valid_label(n_classes))
        .groupBy(*keys, "label", "prediction")
        .agg(count("*").alias("n"))
        .groupBy(*keys)
        .agg(collect_list(struct("label", "prediction", "n")).alias("cells"))
    )
    return get_latest_records(cells, by, [latest_of]) if latest_of else cells


def _empty_cell(label: Column, prediction: Column) -> Column:
    return struct(
        label.alias("label"),
        prediction.alias("prediction"),
        lit(0).cast("bigint").alias("n"),
    )
