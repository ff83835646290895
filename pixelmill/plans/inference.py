"""Batch inference jobs that apply stored models to images and CSV rows."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from pixelmill import workspace
from pixelmill.functions import names, scores
from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks.presets import (
    CONV_BASIC,
    CONV_FACTORIZED,
    IMAGE_NETWORKS,
    IMAGE_OBJECTIVE,
    MLP,
    N_CLASSES,
)
from pixelmill.operators import metrics, scoring, splits
from pixelmill.operators.ordering import Ordering
from pixelmill.plans.inputs import (
    load_csv_examples,
    create_output_folder,
    load_stored_model,
    load_valid_images,
)
from pixelmill.sources import labeled_csv
from pixelmill.sources.catalog import load, repartition_for_compute
from pixelmill.sources.tables import write_table

ImageModel = Literal["conv_basic", "conv_factorized", "conv_strong_norm"]


def predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: ImageModel | None = None,
    parameters: str | None = None,
) -> DataFrame:
    """Classify every image with a stored model and write the `predictions` table.

    `parameters` is the path of a model table, such as a training job's output, that overrides the input model table.
    If `model` is not set, use the architecture saved in the table, falling back to `conv_basic`.
    """
    network = IMAGE_NETWORKS[model or CONV_BASIC.name]
    classifier = load_stored_model(
        spark, data_dir, network, parameters, own_chain=model is None
    )
    scored = scoring.predict(
        repartition_for_compute(load(spark, data_dir, "images")), classifier, "pixels"
    )
    predictions = scored.select("image_id", "label", "prediction", "probability")
    return write_table(
        predictions, f"{create_output_folder(spark, output)}/predictions"
    )


def predict_csv_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: str | None = None,
) -> DataFrame:
    """Classify valid CSV lines into the `predictions` table and write rejected lines to `quarantine`.

    `parameters` may point to any saved model. Lines are validated against its input size and class count.
    """
    classifier = load_stored_model(spark, data_dir, MLP, parameters, own_chain=True)
    layout = labeled_csv.CsvLayout(
        classifier.network.input.size, n_classes=classifier.network.n_outputs
    )
    output_dir = create_output_folder(spark, output)
    with workspace.staging(spark):
        lines = load(spark, data_dir, "csv_lines")
        scored = scoring.predict(
            labeled_csv.read_labeled_csv(repartition_for_compute(lines), layout),
            classifier,
            "features",
        )
        predictions = scored.select("line_id", "label", "prediction", "probability")
        saved_predictions = write_table(predictions, f"{output_dir}/predictions")
        write_table(
            labeled_csv.get_rejected_lines(lines, saved_predictions, layout),
            f"{output_dir}/quarantine",
        )
    return saved_predictions


def apply_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: ImageModel = "conv_factorized",
    through: str = "fc2_relu",
    parameters: str | None = None,
) -> DataFrame:
    """Extract every image's activations at the layer named by `through` and write the `features` table."""
    feature_extractor = load_stored_model(
        spark, data_dir, IMAGE_NETWORKS[model].through(through), parameters
    )
    features = scoring.apply_layers(
        repartition_for_compute(load(spark, data_dir, "images")),
        feature_extractor,
        "pixels",
    )
    path = f"{create_output_folder(spark, output)}/features"
    return write_table(features.select("image_id", "features"), path)


def dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MLP's first-layer pre-activations for every valid CSV line."""
    layer = load_stored_model(spark, data_dir, MLP.through("fc1"))
    projected = scoring.apply_layers(
        load_csv_examples(spark, data_dir), layer, "features", "out_vals"
    )
    return projected.select("line_id", "out_vals")


def conv_block_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the first convolution block's activations by filter and class."""
    block = load_stored_model(spark, data_dir, CONV_BASIC.through("norm1"))
    return scoring.channel_responses(
        load_valid_images(spark, data_dir), block, "pixels", ["label"]
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, loss and cost of the basic and factorized models on the train, validation and test splits."""
    shard = col("shard")
    images = load_valid_images(spark, data_dir).filter(
        names.is_training(shard) | names.is_test(shard)
    )
    model_outputs = []
    for network in (CONV_BASIC, CONV_FACTORIZED):
        model = load_stored_model(spark, data_dir, network)
        name = network.name
        images = scoring.apply_layers(images, model, "pixels", name)
        model_outputs.append(
            struct(
                lit(name).alias("model"),
                lit(IMAGE_OBJECTIVE.penalty(model)).alias("penalty"),
                col(name).alias("logits"),
            )
        )
    logits, mean_loss = col("logits"), avg("loss")
    scored = (
        splits.assign_image_splits(workspace.checkpoint(images.drop("pixels")))
        .select("split", "label", inline(array(*model_outputs)))
        .withColumn("prediction", scores.argmax(logits))
        .withColumn(
            "loss", scores.softmax_cross_entropy(logits, col("label"), N_CLASSES)
        )
    )
    extra_aggs = [
        mean_loss.alias("mean_loss"),
        (mean_loss + F.max("penalty")).alias("cost"),
    ]
    return metrics.accuracy(scored, ["model", "split"], extra=extra_aggs)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic and factorized models on each test image and count the outcomes per class."""
    images = load_valid_images(spark, data_dir).filter(names.is_test(col("shard")))
    for name, network in {"basic": CONV_BASIC, "factorized": CONV_FACTORIZED}.items():
        images = scoring.apply_layers(
            images, load_stored_model(spark, data_dir, network), "pixels", name
        )
    basic_pred, factorized_pred = (
        scores.argmax(col(name)) for name in ("basic", "factorized")
    )
    basic_correct = basic_pred == col("label")
    factorized_correct = factorized_pred == col("label")
    return images.groupBy("label").agg(
        count("*").alias("n"),
        count_if(basic_correct & factorized_correct).alias("both_right"),
        count_if(basic_correct & ~factorized_correct).alias("only_basic"),
        count_if(~basic_correct & factorized_correct).alias("only_factorized"),
        count_if(~basic_correct & ~factorized_correct).alias("both_wrong"),
        count_if(basic_pred == factorized_pred).alias("same_prediction"),
    )


def holdout_accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored MLP's per-class accuracy on the holdout set, the last 20% of valid CSV lines."""
    examples = load_csv_examples(spark, data_dir)
    sort_keys = ["file_name", "line_no", "line_id"]
    ordering = Ordering(workspace.checkpoint(examples.select(*sort_keys)), sort_keys)
    holdout = examples.filter(~splits.is_in_head(ordering, splits.CSV_TRAIN_FRACTION))
    scored = scoring.predict(
        holdout, load_stored_model(spark, data_dir, MLP), "features"
    )
    return metrics.per_class_metrics(scored).select(
        "label",
        col("support").alias("n"),
        col("n_correct").alias("correct"),
        metrics.percentage("n_correct", "support").alias("accuracy_pct"),
    )


def sampled_accuracy(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the stored `conv_basic` model's accuracy on a uniform random sample to avoid scoring every image."""
    images = load_valid_images(spark, data_dir)
    image_ids = workspace.checkpoint(images.select("image_id"))
    ordering = Ordering.random(image_ids, "image_id", seed, "sample")
    sample = images.filter(splits.is_in_head(ordering, sample_size))
    scored = scoring.predict(
        sample, load_stored_model(spark, data_dir, CONV_BASIC), "pixels"
    )
    return metrics.accuracy(scored).select(
        lit(ordering.count).cast("bigint").alias("n_images"),
        col("n").alias("n_sampled"),
        "accuracy_pct",
    )
