"""Evaluation metrics for regression and binary classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grovecast.functions.numeric import total, weighted_mean
from grovecast.operators.ordering import RANGE_ID, assign_ranges_by_bounds, prefix_sum
from grovecast.operators.reshape import with_placeholder_rows
from grovecast.operators.sketches import approx_quantiles


def rmse(
    label: str, prediction: str = "prediction", weight: Column | None = None
) -> Column:
    """Return an aggregate for the root mean squared error, null if there are no predictions."""
    error = F.col(prediction).cast("double") - F.col(label)
    return F.sqrt(weighted_mean(error * error, F.lit(1) if weight is None else weight))


def mae(
    label: str, prediction: str = "prediction", weight: Column | None = None
) -> Column:
    """Return an aggregate for the mean absolute error, null if there are no predictions."""
    error = F.col(prediction).cast("double") - F.col(label)
    return weighted_mean(F.abs(error), F.lit(1) if weight is None else weight)


def _class_counts(label: str, weight: Column) -> list[Column]:
    return [
        total(F.when(F.col(label) == 1, weight)).alias("n_positive"),
        total(F.when(F.col(label) == 0, weight)).alias("n_negative"),
    ]


def _count_concordant_pairs(
    buckets_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Aggregate score buckets, in ascending order, into one row per key.

    ``wins`` counts concordant pairs, where the positive outranks the negative: those within each
    bucket, plus those formed with the negatives of all lower buckets.
    """
    cross_bucket_pairs = F.col("n_positive").cast("double") * prefix_sum(
        "n_negative", keys, [order_by]
    )
    return (
        buckets_df.withColumn("wins", F.col("wins") + cross_bucket_pairs)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
        )
    )


def _aggregate_tied_scores(
    scored_df: DataFrame, label: str, score: str, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Aggregate to one row per key and score, counting each tied pair as half concordant."""
    weight = F.when(F.col(score).isNotNull(), weight)
    ties_df = scored_df.groupBy(*keys, score).agg(*_class_counts(label, weight))
    return ties_df.withColumn("wins", F.col("n_positive") * (F.col("n_negative") / 2))


def _auc_from_counts() -> Column:
    return F.try_divide(
        "wins", F.col("n_positive").cast("double") * F.col("n_negative")
    )


def roc_auc(
    scored_df: DataFrame,
    label: str,
    score: str,
    keys: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Return the exact ROC AUC for each group, null if either class is missing.

    AUC is the fraction of positive-negative pairs where the positive scores higher, with ties
    counting as half. Null scores are skipped. Tied scores are aggregated before the shuffle, and
    distinct scores are ranked within quantile ranges, so no task sorts a whole group. Computing the
    quantiles takes an extra pass over the scores; unbalanced ranges do not affect the result.
    """
    n_ranges = max(
        int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2
    )
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    bounds = scored_df.approxQuantile(score, probabilities, 0.25 / n_ranges)
    ties_df = _aggregate_tied_scores(
        scored_df, label, score, keys, F.lit(1) if weight is None else weight
    )
    ranges_df = _count_concordant_pairs(
        assign_ranges_by_bounds(ties_df, F.col(score), bounds), [*keys, RANGE_ID], score
    )
    return _count_concordant_pairs(ranges_df, keys, RANGE_ID).select(
        *keys,
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_positive", "n_negative")
        ],
        _auc_from_counts().alias("auc"),
    )


def binned_roc_auc(
    df: DataFrame, label: str, columns: Sequence[str], n_bins: int = 1000
) -> DataFrame:
    """Estimate each column's ROC AUC in one pass, shuffling only sketches.

    Each class's finite values are split into equal-frequency bins, each represented by its median.
    This shifts a class's distribution by at most half a bin, so even with spikes and ties the error
    is bounded by ``1 / n_bins`` plus the sketches' small rank errors.
    """
    midpoints = [(i + 0.5) / n_bins for i in range(n_bins)]
    bins_df = (
        approx_quantiles(df, columns, midpoints, keys=[label])
        .repartition("column_name")
        .select(
            label,
            "column_name",
            "n_values",
            F.explode_outer("quantiles").alias("middle"),
        )
    )
    # Each bin is weighted by its full class count, so the counts are divided by n_bins below.
    ties_df = _aggregate_tied_scores(
        bins_df, label, "middle", ["column_name"], F.col("n_values")
    )
    return _count_concordant_pairs(ties_df, ["column_name"], "middle").select(
        "column_name",
        *[
            F.expr(f"{name} div {n_bins}").alias(name)
            for name in ("n_positive", "n_negative")
        ],
        _auc_from_counts().alias("auc_estimate"),
    )


def threshold_curve(scored_df: DataFrame, label: str, probability: str) -> DataFrame:
    """Count true and false positives at each threshold from 0 to 100 percent."""
    rounded_pct = F.round(F.col(probability) * 100).cast("int")
    max_threshold_met = rounded_pct - (F.col(probability) < rounded_pct / 100).cast(
        "int"
    )
    binned_df = scored_df.select(
        label, F.coalesce(max_threshold_met, F.lit(0)).alias("threshold_pct")
    )
    counts_df = (
        with_placeholder_rows(binned_df, threshold_pct=range(101))
        .groupBy("threshold_pct")
        .agg(*_class_counts(label, F.lit(1)))
    )
    global_window = Window.partitionBy()
    cumulative_window = global_window.orderBy(F.desc("threshold_pct"))
    return counts_df.select(
        "threshold_pct",
        F.sum("n_positive").over(global_window).alias("n_positive"),
        F.sum("n_negative").over(global_window).alias("n_negative"),
        F.sum("n_positive").over(cumulative_window).alias("true_positives"),
        F.sum("n_negative").over(cumulative_window).alias("false_positives"),
    )
