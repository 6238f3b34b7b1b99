"""Exploratory reports on the sales data, its features and group-mean baselines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grovecast.models.selection import contiguous_runs
from grovecast.operators import baselines, encoding, ordering, profiling
from grovecast.operators.metrics import mae, rmse
from grovecast.operators.reshape import literal_at, stack_columns, union_datasets
from grovecast.operators.splitting import DEFAULT_SEED, N_FOLDS, assign_fold
from grovecast.operators.temporal import CALENDAR_FEATURES
from grovecast.plans.sales import data


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each country, store and product, including nulls and empty strings."""
    return profiling.value_counts(data.history(spark, data_dir), data.NAMES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct countries and stores in code point order."""
    return profiling.collect_distinct_values(
        data.history(spark, data_dir), ["country", "store"]
    )


def store_rows(
    spark: SparkSession, data_dir: str, store: str = "Quillo's Corner"
) -> DataFrame:
    """Return all rows for one store. The name is matched as a literal, so it needs no escaping."""
    return data.history(spark, data_dir).filter(F.col("store") == store)


def top_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` rows by units sold, breaking ties by ascending ``row_id``."""
    order_by = [F.desc_nulls_last("num_sold"), "row_id"]
    return ordering.top_rows(data.history(spark, data_dir), n, order_by)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by year and month, excluding rows without a valid date."""
    return data.aggregate_by_month(
        data.aggregate_by_date_string(data.history(spark, data_dir))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the same five calendar features for every training and scoring row."""
    combined = union_datasets(
        data.history(spark, data_dir), data.requests(spark, data_dir), "num_sold"
    )
    return data.with_features(combined).select(
        "dataset", "row_id", *data.NAMES, "num_sold", *CALENDAR_FEATURES
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid training and scoring rows as sparse vectors, fitting on training data only."""
    train_df = data.history(spark, data_dir)
    score_df = data.requests(spark, data_dir)
    combined = data.filter_scorable(union_datasets(train_df, score_df, "num_sold"))
    vectors = encoding.build_feature_vectors(
        combined, data.filter_scorable(train_df), data.MODEL_SPEC.inputs
    )
    indices, values = vectors.sparse()
    return vectors.rows.select(
        "dataset",
        "row_id",
        F.lit(vectors.n_features).alias("n_features"),
        indices.alias("slots"),
        values.alias("entries"),
        vectors.has_unseen().alias("has_unseen"),
    )


def fold_category_index(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit store and product codes for each fold, and report values unseen in its training rows."""
    df = data.history(spark, data_dir).withColumn("fold", assign_fold("row_id", seed))
    return encoding.build_fold_category_codes(df, data.CATEGORIES, N_FOLDS)


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each product's units sold vary with each calendar feature.

    ``lift`` is the mean for a feature value divided by the product's overall mean.
    """
    daily_totals = data.aggregate_by_date_string(
        data.filter_required_fields(data.history(spark, data_dir)), "product"
    )
    feature_values = {
        name: [F.col(name).cast("int").alias("feature_value")]
        for name in CALENDAR_FEATURES
    }
    effects = (
        data.filter_valid_dates(daily_totals)
        .select(
            "product", "n_rows", "total_sold", stack_columns("feature", feature_values)
        )
        .groupBy("product", "feature", "feature_value")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total_sold").alias("total_sold"))
    )
    # Each window partition has one row per calendar value, so popular products cause no skew.
    window = Window.partitionBy("product", "feature")
    product_mean = F.sum("total_sold").over(window) / F.sum("n_rows").over(window)
    mean = F.col("total_sold") / F.col("n_rows")
    return effects.withColumns(
        {"mean_sold": mean, "lift": F.try_divide(mean, product_mean)}
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a group-mean baseline fitted on earlier years, reporting error by year and store.

    Each prediction is the mean for the store, product and weekday, falling back to the global mean.
    """
    sales = data.filter_trainable(data.history(spark, data_dir))
    weight = F.col("n_rows")
    return (
        baselines.predict_from_earlier_years(
            sales, "num_sold", [*data.CATEGORIES, "day_of_week"]
        )
        .groupBy("year", "store")
        .agg(
            F.sum(weight).alias("n_rows"),
            F.sum(weight * F.col("is_fallback").cast("int")).alias("n_fallback"),
            rmse("num_sold", weight=weight).alias("rmse"),
            mae("num_sold", weight=weight).alias("mae"),
        )
    )


def feature_subset_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each contiguous feature subset with a group-mean baseline, before fitting a forest.

    The means are computed on earlier years and evaluated on the latest year.
    """
    subsets = contiguous_runs(data.MODEL_SPEC.inputs)
    subset_metrics = baselines.evaluate_feature_subsets(
        data.filter_trainable(data.history(spark, data_dir)), "num_sold", subsets
    )
    return subset_metrics.select(
        literal_at([subset[0] for subset in subsets], "subset_no").alias(
            "first_feature"
        ),
        literal_at([subset[-1] for subset in subsets], "subset_no").alias(
            "last_feature"
        ),
        "n_groups",
        "n_unmatched",
        "rmse",
    )
