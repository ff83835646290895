"""A ``pyspark.ml`` estimator and model for network training and scoring."""

import pyspark.ml as ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasSeed,
    HasStepSize,
    HasValidationIndicatorCol,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from pixelmill.functions.draws import DEFAULT_SEED
from pixelmill.networks.network import Model, Network
from pixelmill.networks.objective import Objective
from pixelmill.networks.presets import IMAGE_LEARNING_RATE
from pixelmill.operators import initializers, scoring
from pixelmill.operators.batches import BATCH_SIZE
from pixelmill.training.examples import cached_examples, numbered_examples
from pixelmill.training.full_batch import Descent, fit_full_batch
from pixelmill.training.mini_batch import fit_by_epochs
from pixelmill.training.replicas import MiniBatchSettings


class NetworkClassifier(
    ml.Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    HasValidationIndicatorCol,
):
    """Estimator that trains a network from scratch on an array column for ``maxIter`` epochs.

    Every row must have complete features and a valid label, either a class index or a target array.
    ``idCol`` must be unique; it makes the result independent of partitioning. Rows where
    ``validationIndicatorCol`` is true are held out from training and evaluated after every epoch.
    """

    idCol = Param(
        Params._dummy(),
        "idCol",
        "column that identifies a row",
        TypeConverters.toString,
    )
    batchSize = Param(
        Params._dummy(), "batchSize", "rows per step; 0 for all", TypeConverters.toInt
    )
    momentum = Param(
        Params._dummy(), "momentum", "for batchSize 0 only", TypeConverters.toFloat
    )
    decayRate = Param(
        Params._dummy(),
        "decayRate",
        "factor on the rate per decaySteps",
        TypeConverters.toFloat,
    )
    decaySteps = Param(
        Params._dummy(), "decaySteps", "steps per decayRate", TypeConverters.toInt
    )
    replicas = Param(
        Params._dummy(),
        "replicas",
        "tasks that train at once; 0 for all",
        TypeConverters.toInt,
    )
    patience = Param(
        Params._dummy(),
        "patience",
        "epochs without gain before stopping",
        TypeConverters.toInt,
    )

    _MINI_BATCH_ONLY = (
        "decayRate",
        "decaySteps",
        "replicas",
        "patience",
        "validationIndicatorCol",
    )

    def __init__(self, network: Network, objective: Objective | None = None, **params):
        super().__init__()
        self.network = network
        self.objective = objective or Objective()
        self._setDefault(idCol="id", batchSize=BATCH_SIZE, momentum=0.0)
        self._setDefault(maxIter=10, stepSize=IMAGE_LEARNING_RATE, seed=DEFAULT_SEED)
        self._setDefault(
            decayRate=1.0,
            decaySteps=1,
            replicas=0,
            patience=0,
            validationIndicatorCol="",
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        get_param = self.getOrDefault
        n_features = self.network.input.size
        seed = self.getSeed()
        learning_rate = self.getStepSize()
        epochs = self.getMaxIter()
        if get_param("batchSize") and get_param("momentum"):
            raise ValueError("momentum is only supported with batchSize 0")
        if not get_param("batchSize") and (
            unsupported_params := list(filter(self.isSet, self._MINI_BATCH_ONLY))
        ):
            raise ValueError(
                f"{', '.join(unsupported_params)} cannot be used with batchSize 0"
            )
        init_specs = initializers.default_recipes(dataset.sparkSession, self.network)
        model = initializers.fresh_model(init_specs, self.network, seed)
        validation_col = self.getValidationIndicatorCol()
        has_array_labels = isinstance(
            dataset.schema[self.getLabelCol()].dataType, ArrayType
        )
        examples_df = dataset.select(
            col(get_param("idCol")).alias("id"),
            col(self.getLabelCol())
            .cast("array<double>" if has_array_labels else "int")
            .alias("label"),
            col(self.getFeaturesCol()).alias("values"),
            (
                col(validation_col).eqNullSafe(True) if validation_col else lit(False)
            ).alias("held_out"),
        )
        with (
            numbered_examples(
                examples_df.filter("NOT held_out"), "values", n_features, ["id"]
            ) as train,
            cached_examples(
                examples_df.filter("held_out"), "values", n_features
            ) as validation,
        ):
            if get_param("batchSize"):
                mini_batch_args = map(
                    get_param,
                    ("decayRate", "decaySteps", "batchSize", "seed", "replicas"),
                )
                settings = MiniBatchSettings(
                    self.objective, learning_rate, *mini_batch_args
                )
                result = fit_by_epochs(
                    model,
                    train,
                    settings,
                    epochs,
                    validation,
                    patience=get_param("patience"),
                    drop_last=False,
                )
            else:
                descent = Descent(
                    model, self.objective, learning_rate, get_param("momentum")
                )
                (result,) = fit_full_batch(
                    train, [descent], epochs, id_column="pos", seed=seed
                )
        return self._copyValues(NetworkModel(result.model, result.history))


class NetworkModel(ml.Model, HasFeaturesCol):
    """Fitted model that scores rows with :func:`~pixelmill.operators.scoring.predict`.

    ``prediction`` is cast to double, as the ``pyspark.ml`` evaluators expect.
    """

    def __init__(self, model: Model, history: DataFrame | None = None):
        super().__init__()
        self.model, self.history = model, history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = scoring.predict(dataset, self.model, self.getFeaturesCol())
        return scored_df.withColumn("prediction", col("prediction").cast("double"))
