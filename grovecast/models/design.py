"""Defines a model's input columns, label and evaluation metric."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecast.operators.metrics import rmse, roc_auc
from grovecast.storage import materialize, store

# Tree training stores one integer per slot per row, so much wider vectors are impractical.
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class Design:
    """A model's input columns, in feature vector order, and its label.

    Inputs are numeric, boolean, categorical string or fixed-length array columns. The label is 0
    or 1 if ``classify`` is set, and continuous otherwise. Fitting fails if the categorical inputs
    have more than ``max_categories`` values in total. Unseen categories are encoded as zeros, or
    raise an error during scoring if ``refuse_unseen`` is set.
    """

    inputs: tuple[str, ...]
    label: str
    classify: bool = False
    max_categories: int = MAX_CATEGORIES
    refuse_unseen: bool = False

    @property
    def score(self) -> str:
        """The name of the model output column used to compute the metric."""
        return "probability" if self.classify else "prediction"

    def using(self, inputs: Iterable[str]) -> "Design":
        """Return a copy of this design with the given input columns."""
        return replace(self, inputs=tuple(inputs))

    def examples(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Store the inputs, label and ``extra_columns`` of every row for reuse across fits."""
        return store(
            df.select(*dict.fromkeys([*self.inputs, self.label, *extra_columns])),
            "examples",
        )

    def measure(
        self, scored_df: DataFrame, group_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return each group's ``metric``: ROC AUC for classification, RMSE for regression."""
        if self.classify:
            auc_df = roc_auc(scored_df, self.label, self.score, group_keys)
            return auc_df.select(*group_keys, F.col("auc").alias("metric"))
        return scored_df.groupBy(*group_keys).agg(
            rmse(self.label, self.score).alias("metric")
        )

    def metric(self, scored_df: DataFrame) -> float | None:
        """Return the overall metric, or None if undefined. Evaluates ``scored_df`` only once."""
        scores = scored_df.select(self.label, self.score)
        return (
            self.measure(materialize(scores) if self.classify else scores)
            .first()
            .metric
        )

    def loss(self, metric: float | None) -> float:
        """Convert a metric to a sort key: lower is better, and an undefined metric sorts last."""
        if metric is None:
            return float("inf")
        return -metric if self.classify else metric
