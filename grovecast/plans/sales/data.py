"""Loading, validation, feature preparation and model configuration for sales data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.functions.text import null_if_empty
from grovecast.models.design import Design
from grovecast.models.forest import ForestSettings
from grovecast.operators.temporal import with_calendar_features
from grovecast.sources.quarantine import OK
from grovecast.sources.tables import read_table

NAMES = ("country", "store", "product")
CATEGORIES = ("store", "product")

# Model features, in vector order. Country and year are prepared but not used by the model.
MODEL_SPEC = Design(
    inputs=(*CATEGORIES, "day_of_week", "month", "day_of_month", "is_year_end"),
    label="num_sold",
)
# Default random forest hyperparameters.
FOREST_SETTINGS = ForestSettings(num_trees=30, max_depth=30, max_bins=60)


def with_features(sales: DataFrame) -> DataFrame:
    """Add ``sold_on`` and the five calendar features, all null if the date cannot be parsed."""
    return with_calendar_features(sales, "date", "sold_on")


def _has_categories() -> Column:
    return (F.col("store") != "") & (F.col("product") != "")


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Add the calendar features and keep rows with a valid date."""
    return with_features(sales).filter(F.col("sold_on").isNotNull())


def filter_scorable(sales: DataFrame) -> DataFrame:
    """Keep rows usable for scoring: those with a valid date, a store and a product."""
    return filter_valid_dates(sales.filter(_has_categories()))


def filter_required_fields(sales: DataFrame) -> DataFrame:
    """Keep rows with a store, a product and ``num_sold``, without validating the date."""
    return sales.filter(_has_categories() & F.col("num_sold").isNotNull())


def filter_trainable(sales: DataFrame) -> DataFrame:
    """Keep rows usable for training: scorable rows with a non-null ``num_sold``."""
    return filter_valid_dates(filter_required_fields(sales))


def with_status(sales: DataFrame, *, needs_target: bool = True) -> DataFrame:
    """Add the features and a ``status`` column: ``ok`` or the row's first validation error."""
    is_missing_target = F.col("num_sold").isNull() if needs_target else F.lit(False)
    status = (
        F.when(F.col("sold_on").isNull(), "bad_date")
        .when(~_has_categories().eqNullSafe(True), "missing_feature")
        .when(is_missing_target, "missing_target")
        .otherwise(OK)
    )
    normalized_columns = {name: null_if_empty(F.col(name)) for name in NAMES}
    return with_features(sales).withColumns({**normalized_columns, "status": status})


def aggregate_by_date_string(sales: DataFrame, *keys: str) -> DataFrame:
    """Count rows and sum units by ``keys`` and date string, so dates are parsed once per group."""
    return sales.groupBy(*keys, "date").agg(
        F.count("*").alias("n_rows"), F.sum("num_sold").alias("total_sold")
    )


def aggregate_by_month(daily_totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_date_string`` totals by year and month, skipping invalid dates."""
    return (
        filter_valid_dates(daily_totals)
        .groupBy("year", "month")
        .agg(F.sum("total_sold").alias("total_sold"))
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales training table."""
    return read_table(spark, data_dir, "retail_train")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales scoring table."""
    return read_table(spark, data_dir, "retail_score")
