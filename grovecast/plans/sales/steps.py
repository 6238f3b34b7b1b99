"""Individual steps of the sales job, exposed as DataFrames for inspecting intermediate results."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.models.encoder import FEATURES, Encoder
from grovecast.models.forecast import format_submission
from grovecast.operators.baselines import predict_by_means
from grovecast.operators.splitting import split_train_holdout, assign_role
from grovecast.operators.temporal import CALENDAR_FEATURES
from grovecast.plans.sales import data, jobs
from grovecast.sources.csv_files import export_predictions, read_csv, write_csv
from grovecast.storage import make_scratch_path

_MEAN_LEVELS = {"pair": data.CATEGORIES}


def _select_date_feature(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return data.with_features(data.history(spark, data_dir)).select(
        "row_id", "date", column
    )


def years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date string and year."""
    return _select_date_feature(spark, data_dir, "year")


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date string and month."""
    return _select_date_feature(spark, data_dir, "month")


def days_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date string and day of the month."""
    return _select_date_feature(spark, data_dir, "day_of_month")


def weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date string and ISO weekday (Monday is 1)."""
    return _select_date_feature(spark, data_dir, "day_of_week")


def year_end_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date string and year-end flag (28 December through 1 January)."""
    return _select_date_feature(spark, data_dir, "is_year_end")


def prepared_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring rows with all five calendar features appended."""
    score_df = data.requests(spark, data_dir)
    return data.with_features(score_df).select(*score_df.columns, *CALENDAR_FEATURES)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw training rows."""
    return data.history(spark, data_dir).agg(F.count("*").alias("n_rows"))


def row_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's train/holdout assignment in the sales jobs."""
    return data.history(spark, data_dir).select(
        "row_id", assign_role("row_id").alias("role")
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature vector passed to the model for each trainable row."""
    sales = data.filter_trainable(data.history(spark, data_dir))
    encoded = Encoder.fit(sales, data.MODEL_SPEC.inputs).encode(sales)
    return encoded.select(
        "row_id", vector_to_array(F.col(FEATURES)).alias(FEATURES), "num_sold"
    )


def months_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals, sorted and numbered in the order of the CSV report."""
    monthly_totals = data.aggregate_by_month(
        data.aggregate_by_date_string(data.history(spark, data_dir))
    )
    return jobs.with_line_numbers(monthly_totals).orderBy("line_no")


def daily_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write total units sold per day as a single sorted CSV file, and read it back."""
    daily_totals = (
        data.filter_valid_dates(
            data.aggregate_by_date_string(data.history(spark, data_dir))
        )
        .groupBy("sold_on")
        .agg(F.sum("total_sold").alias("total_sold"))
    )
    output_path = output_path or make_scratch_path(spark, "sales-days")
    write_csv(daily_totals, output_path, single_file=True, order_by=["sold_on"])
    return read_csv(spark, output_path, daily_totals.schema, quoted_line_breaks=False)


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scoring row from its store-product mean, in submission format."""
    sales = data.filter_trainable(data.history(spark, data_dir))
    predictions = predict_by_means(
        sales, data.requests(spark, data_dir), "num_sold", _MEAN_LEVELS
    )
    return format_submission(predictions, "row_id", "num_sold")


def exported_mean_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Export ``mean_forecast`` to a path named after its holdout RMSE, and read it back.

    This is the baseline for any random forest results in the same output directory.
    """
    sales = data.filter_trainable(data.history(spark, data_dir)).withColumn(
        "role", assign_role("row_id")
    )
    holdout_rmse = data.MODEL_SPEC.metric(
        predict_by_means(*split_train_holdout(sales), "num_sold", _MEAN_LEVELS)
    )
    predictions = mean_forecast(spark, data_dir)
    output_dir = output_dir or make_scratch_path(spark, "sales-means")
    path = export_predictions(
        predictions, output_dir, holdout_rmse, single_file=single_file
    )
    return read_csv(spark, path, predictions.schema, quoted_line_breaks=False)
