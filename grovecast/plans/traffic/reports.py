"""Reports on the traffic data and on the features derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.models.forecast import format_submission
from grovecast.operators import correlation, encoding
from grovecast.operators.baselines import predict_by_means
from grovecast.operators.ordering import lower_percentiles
from grovecast.operators.reshape import union_datasets
from grovecast.operators.splitting import DEFAULT_SEED, with_role_and_fold
from grovecast.operators.temporal import TIME_FEATURES
from grovecast.plans.traffic import data
from grovecast.sources.csv_files import write_csv
from grovecast.storage import materialize, make_scratch_path


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekday and time of day in the same way for every training and scoring row."""
    training = data.history(spark, data_dir)
    scoring = data.requests(spark, data_dir)
    return data.with_features(union_datasets(training, scoring, "congestion")).select(
        "dataset",
        "row_id",
        *data.ROADWAY_KEYS,
        F.col("congestion").alias("label"),
        "observed_at",
        *TIME_FEATURES,
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid training and scoring rows as feature vectors, using training category indices."""
    training = data.history(spark, data_dir)
    scoring = data.requests(spark, data_dir)
    combined = data.filter_scorable(union_datasets(training, scoring, "congestion"))
    vectors = encoding.build_feature_vectors(
        combined, data.filter_scorable(training), data.MODEL_SPEC.inputs
    )
    return vectors.rows.select(
        "dataset",
        "row_id",
        vectors.dense().alias("features"),
        vectors.has_unseen().alias("has_unseen"),
    )


def congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congestion at the model's granularity: roadway, weekday and half hour."""
    return (
        data.filter_trainable(data.history(spark, data_dir))
        .groupBy(*data.SLOT_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("congestion").alias("mean_congestion"),
            F.min("congestion").alias("min_congestion"),
            F.max("congestion").alias("max_congestion"),
        )
    )


def congestion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each roadway's p10, p50 and p90 congestion, as a range around its forecasts.

    Congestion has low cardinality, so counting values is exact and cheaper than a quantile sketch.
    """
    training = data.filter_trainable(data.history(spark, data_dir))
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    quantiles = lower_percentiles(
        training, data.ROADWAY_KEYS, "congestion", percentiles
    )
    return quantiles.withColumnRenamed("n_values", "n_rows")


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate congestion with each numeric feature and with every direction and weekday."""
    training = data.filter_trainable(data.history(spark, data_dir))
    return correlation.feature_correlation(
        training, data.NUMERIC_FEATURES, data.CATEGORIES, "congestion"
    )


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the role and fold the traffic jobs assign to each ``row_id``; duplicates share them."""
    row_counts = (
        data.history(spark, data_dir)
        .groupBy("row_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return with_role_and_fold(row_counts, "row_id", seed)


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Predict congestion from historical means and export it as a baseline for the random forest.

    ``basis`` records which mean was used, in fallback order: the scoring row's ``slot`` (roadway,
    weekday and half hour), its ``roadway``, then ``overall``. The CSV is written to a new directory.
    """
    predictions = materialize(
        predict_by_means(
            data.filter_trainable(data.history(spark, data_dir)),
            data.with_features(data.requests(spark, data_dir)),
            "congestion",
            data.MEAN_LEVELS,
        ).select("row_id", "prediction", "basis", "n_history")
    )
    write_csv(
        format_submission(predictions, "row_id", "congestion"),
        output_path or make_scratch_path(spark, "traffic-baseline"),
        single_file=single_file,
    )
    return predictions.withColumnRenamed("prediction", "congestion")
