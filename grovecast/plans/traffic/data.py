"""Traffic data loading, validation rules and congestion model configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.functions.text import null_if_empty
from grovecast.models.design import Design
from grovecast.models.forest import ForestSettings
from grovecast.models.tuning import settings_grid
from grovecast.operators.temporal import with_time_features
from grovecast.sources.quarantine import OK
from grovecast.sources.tables import read_table

ROADWAY_KEYS = ("x", "y", "direction")
SLOT_KEYS = (*ROADWAY_KEYS, "week_day", "half_hour")
MEAN_LEVELS = {"slot": SLOT_KEYS, "roadway": ROADWAY_KEYS}
NUMERIC_FEATURES = ("x", "y", "half_hour")
CATEGORIES = ("direction", "week_day")

MODEL_SPEC = Design(inputs=(*NUMERIC_FEATURES, *CATEGORIES), label="congestion")
# The twelve hyperparameter combinations searched by cross-validation.
PARAM_GRID = settings_grid(
    max_bins=(16, 24), max_depth=(16, 24, 30), num_trees=(20, 30)
)
# Random forest hyperparameters used when there is no grid search.
FOREST_SETTINGS = ForestSettings(num_trees=20, max_depth=16, max_bins=24)


def with_features(df: DataFrame) -> DataFrame:
    """Add ``observed_at``, ``week_day`` and ``half_hour``, all null if ``time`` fails to parse."""
    return with_time_features(df, "time", "observed_at")


def _has_roadway() -> Column:
    return F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("direction") != "")


def filter_scorable(df: DataFrame) -> DataFrame:
    """Keep rows that have a roadway and a valid timestamp, and add their time features."""
    return with_features(df.filter(_has_roadway())).filter(
        F.col("observed_at").isNotNull()
    )


def filter_trainable(df: DataFrame) -> DataFrame:
    """Keep scorable rows that also have a ``congestion`` label."""
    return filter_scorable(df.filter(F.col("congestion").isNotNull()))


def with_status(df: DataFrame, *, needs_target: bool = True) -> DataFrame:
    """Add the time features and a ``status``: ``ok`` or the row's first validation error."""
    is_target_missing = F.col("congestion").isNull() if needs_target else F.lit(False)
    status = (
        F.when(F.col("observed_at").isNull(), "bad_time")
        .when(~_has_roadway().eqNullSafe(True), "missing_feature")
        .when(is_target_missing, "missing_target")
        .otherwise(OK)
    )
    return with_features(df).withColumns(
        {"direction": null_if_empty(F.col("direction")), "status": status}
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training rows, which are labelled with congestion."""
    return read_table(spark, data_dir, "traffic_train")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scoring rows, whose congestion is to be predicted."""
    return read_table(spark, data_dir, "traffic_score")
