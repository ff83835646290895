"""Shared helpers for loading job inputs and creating output directories."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelmill import workspace
from pixelmill.functions import names
from pixelmill.networks.network import Model, Network
from pixelmill.operators import initializers
from pixelmill.operators.images import has_valid_label, has_valid_shape
from pixelmill.sources import catalog, tables
from pixelmill.sources.labeled_csv import GLYPH_CSV, CsvLayout, read_labeled_csv
from pixelmill.sources.models import load_model, load_saved_network


def create_output_folder(spark: SparkSession, output: str | None) -> str:
    return tables.make_folder(spark, output or workspace.new_folder(spark, "output"))


def get_checkpoint_path(output: str | None) -> str | None:
    """Return a training job's checkpoint path. Only runs with an explicit ``output`` can be resumed."""
    return output and f"{output}/checkpoints"


def load_stored_model(
    spark: SparkSession,
    data_dir: str,
    network: Network,
    model_path: str | None = None,
    own_chain: bool = False,
) -> Model:
    """Load a model with parameters from ``model_tensors``, or from the table at ``model_path`` if given.

    If ``own_chain`` is set, any architecture saved with the parameters overrides ``network``.
    """
    if model_path is None:
        tensors = catalog.load(spark, data_dir, "model_tensors")
    elif model_path.endswith(".parquet"):
        tensors = spark.read.parquet(model_path)
    else:
        tensors = tables.read_table(spark, model_path)
    return load_model(
        tensors, (own_chain and load_saved_network(tensors, raw=True)) or network
    )


def fresh_model(
    spark: SparkSession,
    data_dir: str,
    network: Network,
    seed: int,
    template_name: str | None = None,
) -> Model:
    """Initialise a float32 model using the initialisers in ``model_tensors``, falling back to built-in defaults.

    Regardless of shape, each tensor uses the initialiser of the tensor with the same name in the model
    ``template_name``, which defaults to the network's name.
    """
    init_specs = initializers.default_recipes(spark, network, template_name)
    if catalog.has_table(spark, data_dir, "model_tensors"):
        tensors = catalog.load(spark, data_dir, "model_tensors")
        init_specs = initializers.borrowed_recipes(
            init_specs, tensors, template_name or network.name
        )
    return initializers.fresh_model(init_specs, network, seed, np.float32)


def load_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load images with a valid shape and label, repartitioned for scoring."""
    images = catalog.repartition_for_compute(catalog.load(spark, data_dir, "images"))
    return images.filter(has_valid_label() & has_valid_shape()).drop("taken_at")


def load_valid_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_valid_images(spark, data_dir).filter(names.is_training(col("shard")))


def load_csv_examples(
    spark: SparkSession, data_dir: str, layout: CsvLayout = GLYPH_CSV
) -> DataFrame:
    """Load and parse the valid CSV lines."""
    return read_labeled_csv(
        catalog.repartition_for_compute(catalog.load(spark, data_dir, "csv_lines")),
        layout,
    )
