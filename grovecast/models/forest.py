"""Random forest models bundled with their categorical encoder, with save and load support.

Bagging, binning, split criterion and hyperparameters are the same for every dataset size. MLlib
holds all nodes in one process and shuffles a histogram per node from every task, so it is used only
for small datasets. Larger forests are trained and stored as a table of branches, and use different
random draws than MLlib.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from threading import Lock

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.functions.numeric import clamp
from grovecast.models.design import Design
from grovecast.models.encoder import FEATURES, Encoder
from grovecast.models.growing import BinnedExamples
from grovecast.models.stored_forest import StoredForestModel
from grovecast.operators.splitting import DEFAULT_SEED
from grovecast.storage import exists, materialize, read_json, store, write_json

# A deep tree has about one node per row, so above this row count the forest is stored in a table.
MAX_ROWS_IN_MEMORY = 20_000

_MAX_ROWS_PER_TASK = 500_000
_LEVELS_PER_CHECKPOINT = 4
_MANIFEST = "forest.json"
_SCORE = "_score"

# Tells the classifier that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: tree count, maximum depth and maximum bins per numeric feature."""

    num_trees: int
    max_depth: int
    max_bins: int


class ForestLearner(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Random forest estimator for any dataset size, usable in Spark ML pipelines and tuners."""

    classify = Param(
        Params._dummy(), "classify", "the label is 0 or 1", TypeConverters.toBoolean
    )
    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "most splits above a leaf", TypeConverters.toInt
    )
    maxBins = Param(
        Params._dummy(), "maxBins", "most bins of a number", TypeConverters.toInt
    )

    def _fit(self, dataset: DataFrame) -> Model:
        n_rows = dataset.count()
        if n_rows <= MAX_ROWS_IN_MEMORY:
            return self.fit_in_memory(dataset)
        return self.fit_stored(self.binned(dataset, n_rows))

    def fit_in_memory(self, examples: DataFrame) -> Model:
        """Fit an MLlib random forest, which must fit in the memory of a single process."""
        classify = self.getOrDefault(self.classify)
        param_names = (
            "featuresCol",
            "labelCol",
            "numTrees",
            "maxDepth",
            "maxBins",
            "seed",
        )
        estimator = (RandomForestClassifier if classify else RandomForestRegressor)(
            **{name: self.getOrDefault(name) for name in param_names},
            featureSubsetStrategy="sqrt" if classify else "onethird",
            # Without the node ID cache, the partial trees are sent to every task at every level.
            cacheNodeIds=True,
            checkpointInterval=_LEVELS_PER_CHECKPOINT,
        )
        return estimator.fit(examples)

    def binned(
        self, examples: DataFrame, n_rows: int, encoder: Encoder | None = None
    ) -> BinnedExamples:
        """Bin examples for ``fit_stored``. No feature vector is needed if ``encoder`` is given."""
        label = self.getLabelCol()
        max_bins = self.getOrDefault(self.maxBins)
        if self.getOrDefault(self.classify):
            valid_label = F.when(F.col(label).isin(0, 1), F.col(label))
            error = F.raise_error(f"Every {label} must be 0 or 1")
            examples = examples.withColumn(label, valid_label.otherwise(error))
        features = encoder or self.getFeaturesCol()
        return BinnedExamples.prepare(examples, features, label, n_rows, max_bins)

    def fit_stored(self, examples: BinnedExamples) -> StoredForestModel:
        """Fit a forest whose branches are kept in shared storage."""
        params = map(
            self.getOrDefault, (self.classify, self.numTrees, self.maxDepth, self.seed)
        )
        return StoredForestModel.grow(examples, *params)._set(
            featuresCol=self.getFeaturesCol()
        )


def build_forest_learner(
    design: Design, settings: ForestSettings, seed: int = DEFAULT_SEED
) -> ForestLearner:
    """Build an estimator that learns the design's label from the ``features`` vector."""
    return ForestLearner()._set(
        labelCol=design.label,
        classify=design.classify,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=seed,
    )


@dataclass(frozen=True)
class Forest:
    """A fitted forest with everything needed to score raw feature columns.

    ``model`` is None if the training set was empty.
    """

    design: Design
    encoder: Encoder
    label_range: tuple[float, float]
    model: (
        RandomForestRegressionModel
        | RandomForestClassificationModel
        | StoredForestModel
        | None
    )

    @property
    def num_trees(self) -> int:
        """The number of trees, or 0 if there is no model."""
        return self.model.getNumTrees if self.model else 0

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, preceded by the class 1 ``probability`` for classifiers.

        Both are null where an input is missing. Scoring does not modify the model. A large stored
        forest scans the input more than once; for streaming input the forest is broadcast instead.
        """
        model = self.model
        encoder = self.encoder
        score = F.col(_SCORE)
        if model is None:
            scored = encoder.checked(rows).withColumn(
                _SCORE, F.lit(None).cast("double")
            )
        elif isinstance(model, StoredForestModel):
            scored = model.with_mean_vote(rows, encoder, _SCORE)
        elif self.design.classify:
            unused = {model.rawPredictionCol: "", model.predictionCol: ""}
            scored = model.transform(
                encoder.encode(rows), {model.probabilityCol: _SCORE, **unused}
            )
            score = vector_to_array(score)[1]
        else:
            scored = model.transform(
                encoder.encode(rows), {model.predictionCol: _SCORE}
            )
        if self.design.classify:
            # Round so that equal vote counts tie exactly, regardless of summation order.
            score = F.round(score, 12)

        scored = scored.withColumn(
            _SCORE, F.when(self.encoder.has_every_input(), score)
        ).select(
            *rows.columns,
            clamp(F.col(_SCORE), *self.label_range).alias(self.design.score),
        )
        if self.design.classify:
            scored = scored.withColumn(
                "prediction", (F.col("probability") > 0.5).cast("double")
            )
        return scored

    def importances(self) -> dict[str, float]:
        """Return each input's normalized impurity-based feature importance, averaged over trees.

        Importances are summed over an input's vector slots, and are uniform if there are no splits.
        """
        widths = self.encoder.widths
        slot_importances = (
            self.model.featureImportances.toArray() if self.model else np.zeros(1)
        )
        if not slot_importances.any():
            return dict.fromkeys(widths, 1 / len(widths))
        by_input = np.split(slot_importances, np.cumsum(list(widths.values()))[:-1])
        return {name: float(values.sum()) for name, values in zip(widths, by_input)}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, categorical encodings and feature order to a new directory."""
        if exists(spark, path):
            raise FileExistsError(path)
        if self.model:
            self.model.save(f"{path}/trees")
        manifest = {
            "design": asdict(self.design),
            "encoder": asdict(self.encoder),
            "label_range": self.label_range,
            "num_trees": self.num_trees,
            "stored": isinstance(self.model, StoredForestModel),
        }
        write_json(spark, f"{path}/{_MANIFEST}", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest."""
        manifest = read_json(spark, f"{path}/{_MANIFEST}")
        design = Design(**manifest["design"])
        model_cls = (
            RandomForestClassificationModel
            if design.classify
            else RandomForestRegressionModel
        )
        if manifest.get("stored"):
            model_cls = StoredForestModel
        return cls(
            design.using(design.inputs),
            Encoder(**manifest["encoder"]),
            tuple(manifest["label_range"]),
            model_cls.load(f"{path}/trees") if manifest["num_trees"] else None,
        )


def store_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Store training rows, partitioned and sorted by all columns.

    Bagging samples each partition in row order, so this makes a seed yield the same sample for any
    input partitioning. Partitions are few and large because each task builds and shuffles a
    histogram for every node being split.
    """
    return store(_arranged(rows, n_rows), "training-set")


def repartition_if_oversized(stored: DataFrame, n_rows: int) -> DataFrame:
    """Repartition stored rows if the scan packs their small files into too few partitions.

    MLlib's tree learners expand each row from a few bytes on disk to one integer per vector slot.
    """
    if n_rows <= stored.rdd.getNumPartitions() * _MAX_ROWS_PER_TASK:
        return stored
    return materialize(_arranged(stored, n_rows))


def _arranged(rows: DataFrame, n_rows: int) -> DataFrame:
    n_partitions = math.ceil(
        max(2, math.sqrt(n_rows / 20_000), n_rows / _MAX_ROWS_PER_TASK)
    )
    return rows.repartition(n_partitions, *rows.columns).sortWithinPartitions(
        *rows.columns
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows in shared storage with their fitted encoder, reusable across forests."""

    design: Design
    encoder: Encoder
    label_range: tuple[float, float]
    n_rows: int
    rows: DataFrame
    _whole: "TrainingSet | None" = field(default=None, compare=False)
    _binned: dict[int, BinnedExamples] = field(
        default_factory=dict, init=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, compare=False)

    @classmethod
    def prepare(cls, rows: DataFrame, design: Design) -> "TrainingSet":
        """Store the rows and fit the encoder.

        The rows must have no missing inputs or labels, and are scanned twice.
        """
        label = F.col(design.label).cast("double")
        n_rows, min_label, max_label = rows.agg(
            F.count("*"), F.min(label), F.max(label)
        ).first()
        stored = store_deterministically(
            rows.select(*design.inputs, design.label), n_rows
        )
        encoder = Encoder.fit(
            stored, design.inputs, design.max_categories, design.refuse_unseen
        )
        return cls(
            design, encoder, (min_label or 0.0, max_label or 0.0), n_rows, stored
        )

    def using(self, inputs: Sequence[str]) -> "TrainingSet":
        """Return a view restricted to ``inputs``. All subsets share the stored rows and binning."""
        design = self.design.using(inputs)
        encoder = self.encoder.using(inputs)
        return replace(self, design=design, encoder=encoder, _whole=self._whole or self)

    @cached_property
    def examples(self) -> DataFrame:
        """The feature vector and the label of every row."""
        label_name = self.design.label
        metadata = _BINARY_LABEL_METADATA if self.design.classify else None
        label = F.col(label_name).cast("double").alias(label_name, metadata=metadata)
        return self.encoder.encode(self.rows).select(FEATURES, label)

    @property
    def is_small(self) -> bool:
        """Whether a forest trained on these rows fits in the memory of a single process."""
        return self.n_rows <= MAX_ROWS_IN_MEMORY

    def fit(self, settings: ForestSettings, seed: int = DEFAULT_SEED) -> Forest:
        """Fit a forest. Concurrent jobs do not affect the result."""
        learner = build_forest_learner(self.design, settings, seed)
        if self.is_small:
            model = learner.fit_in_memory(self.examples) if self.n_rows else None
        else:
            model = learner.fit_stored(self._binned_for(learner, settings.max_bins))
        return Forest(self.design, self.encoder, self.label_range, model)

    def fit_depths(
        self, family: Sequence[ForestSettings], seed: int = DEFAULT_SEED
    ) -> list[Forest]:
        """Fit forests that differ only in depth, sharing computation. Results match ``fit``."""
        if len({(settings.num_trees, settings.max_bins) for settings in family}) > 1:
            raise ValueError(f"{family} differ in more than their depth")
        if self.is_small or len(family) < 2:
            return [self.fit(settings, seed) for settings in family]
        first = family[0]
        depths = [settings.max_depth for settings in family]
        binned = self._binned_for(
            build_forest_learner(self.design, first, seed), first.max_bins
        )
        params = self.design.classify, first.num_trees, depths, seed
        models = StoredForestModel.grow_each(binned, *params)
        return [
            Forest(self.design, self.encoder, self.label_range, model)
            for model in models
        ]

    def _binned_for(self, learner: ForestLearner, max_bins: int) -> BinnedExamples:
        full_set = self._whole
        with self._binning:
            if max_bins not in self._binned:
                if full_set and (
                    columns := full_set.encoder.columns_of(list(self.encoder.widths))
                ):
                    binned = full_set._binned_for(learner, max_bins).using(
                        columns, self.n_rows
                    )
                else:
                    binned = learner.binned(self.rows, self.n_rows, self.encoder)
                self._binned[max_bins] = binned
            return self._binned[max_bins]


def fit_forest(
    rows: DataFrame, design: Design, settings: ForestSettings, seed: int = DEFAULT_SEED
) -> Forest:
    """Fit a categorical encoder and a forest on rows with no missing inputs or labels."""
    return TrainingSet.prepare(rows, design).fit(settings, seed)
