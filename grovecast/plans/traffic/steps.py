"""Individual traffic pipeline steps, exposed as DataFrames for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.operators import encoding, profiling
from grovecast.operators.baselines import predict_by_means
from grovecast.operators.metrics import rmse
from grovecast.operators.ordering import top_rows
from grovecast.plans.traffic import data


def _select_time_feature(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return data.with_features(data.history(spark, data_dir)).select(
        "row_id", "time", column
    )


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw time string and parsed wall-clock timestamp."""
    return _select_time_feature(spark, data_dir, "observed_at")


def weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw time string and weekday name."""
    return _select_time_feature(spark, data_dir, "week_day")


def half_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw time string and half-hour bucket."""
    return _select_time_feature(spark, data_dir, "half_hour")


def labelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with congestion renamed to ``label``, MLlib's default label column."""
    return data.history(spark, data_dir).withColumnRenamed("congestion", "label")


def blinded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the congestion label so the reports can be replayed as scoring requests."""
    return data.history(spark, data_dir).drop("congestion")


def reports_heading(
    spark: SparkSession, data_dir: str, direction: str = "NB"
) -> DataFrame:
    """Filter reports by an exact string match on direction."""
    return data.history(spark, data_dir).filter(F.col("direction") == direction)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` reports by ``row_id``, with their features."""
    return data.with_features(data.history(spark, data_dir).orderBy("row_id").limit(n))


def most_congested(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` reports by congestion, breaking ties by ascending ``row_id``."""
    return top_rows(
        data.history(spark, data_dir), n, [F.desc_nulls_last("congestion"), "row_id"]
    )


def roadway_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the x, y and direction columns."""
    return profiling.value_counts(data.history(spark, data_dir), data.ROADWAY_KEYS)


def roadway_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the x, y and direction columns."""
    return profiling.distinct_values(data.history(spark, data_dir), data.ROADWAY_KEYS)


def one_hot_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's direction and its one-hot encoding, skipping missing directions."""
    reports = data.history(spark, data_dir).filter(F.col("direction") != "")
    vectors = encoding.build_feature_vectors(reports, reports, ["direction"])
    return vectors.rows.select("row_id", "direction", vectors.dense().alias("one_hot"))


def roadway_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the roadway-mean baseline for each half-hour bucket.

    This is the residual error left for the time features to explain.
    """
    reports = data.filter_trainable(data.history(spark, data_dir))
    return (
        predict_by_means(reports, reports, "congestion", {"roadway": data.ROADWAY_KEYS})
        .groupBy("half_hour")
        .agg(F.count("*").alias("n_rows"), rmse("congestion").alias("rmse"))
    )
