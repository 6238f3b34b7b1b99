"""Reports that show which channels carry information about the state, without fitting a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.functions.numeric import finite_or_null
from grovecast.operators import correlation, metrics, moments, sketches
from grovecast.operators.reshape import (
    unpivot_as_doubles,
    literal_at,
    with_placeholder_rows,
)
from grovecast.operators.sequences import SEQUENCE
from grovecast.operators.skew import lookup_join
from grovecast.plans.sensor import data
from grovecast.sources.schemas import CHANNELS


def _readings_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    states = data.get_consistent_states(data.labels(spark, data_dir))
    return lookup_join(data.load_readings(spark, data_dir), states, [SEQUENCE], "inner")


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each channel with the state per reading, so longer sequences have more weight."""
    return data.compute_channel_correlation(
        data.load_readings(spark, data_dir), data.labels(spark, data_dir)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise channel correlations to identify redundant channels."""
    matrix = correlation.correlation_matrix(
        data.load_readings(spark, data_dir), CHANNELS
    )
    return matrix.withColumnsRenamed({"column_a": "channel_a", "column_b": "channel_b"})


def stats_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel statistics by state, exposing variance differences that correlation misses."""
    states = data.get_consistent_states(data.labels(spark, data_dir))
    sequence_moments = (
        moments.joined_moments(
            data.load_readings(spark, data_dir), states, SEQUENCE, CHANNELS, "state"
        )
        .filter(F.col("n") > 0)
        .withColumns(
            {"channel": F.col("column_name"), "state": F.col("min_y").cast("int")}
        )
    )
    padded = with_placeholder_rows(sequence_moments, channel=CHANNELS, state=(0, 1))
    return moments.merge_moments(padded, ["channel", "state"]).select(
        "channel",
        "state",
        F.col("n").alias("n_values"),
        *[F.col(f"{stat}_x").alias(f"{stat}_value") for stat in ("mean", "min", "max")],
        moments.stddev_x().alias("std_value"),
    )


def _auc_per_channel(df: DataFrame) -> DataFrame:
    scores = unpivot_as_doubles(df, CHANNELS, keep=["state"]).withColumn(
        "score", finite_or_null("value")
    )
    padded = with_placeholder_rows(scores, column_no=range(len(CHANNELS)))
    return metrics.roc_auc(padded, "state", "score", ["column_no"]).select(
        literal_at(CHANNELS, "column_no").alias("channel"),
        "n_positive",
        "n_negative",
        "auc",
    )


def reading_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each channel as a predictor of a reading's state."""
    return _auc_per_channel(_readings_with_state(spark, data_dir))


def peak_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each channel's per-sequence maximum, simulating a threshold alarm."""
    peaks = (
        data.load_readings(spark, data_dir)
        .groupBy(SEQUENCE)
        .agg(*[F.max(finite_or_null(channel)).alias(channel) for channel in CHANNELS])
    )
    return _auc_per_channel(
        peaks.join(data.get_consistent_states(data.labels(spark, data_dir)), SEQUENCE)
    )


def auc_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each channel's ROC AUC to within 0.002 by binning instead of ranking."""
    estimates = metrics.binned_roc_auc(
        _readings_with_state(spark, data_dir), "state", CHANNELS
    )
    return estimates.withColumnRenamed("column_name", "channel")


def bin_edges(
    spark: SparkSession, data_dir: str, n_bins: int = data.FOREST_SETTINGS.max_bins
) -> DataFrame:
    """Compute equal-frequency bin edges for each channel, defaulting to the model's bin count."""
    edges = sketches.bin_edges(data.load_readings(spark, data_dir), CHANNELS, n_bins)
    return edges.withColumnRenamed("column_name", "channel")
