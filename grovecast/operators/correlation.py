"""Pearson correlations for screening features against a target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecast.functions.numeric import total
from grovecast.operators.moments import (
    joined_moments,
    pair_moments,
    pairwise_moments,
    pearson,
    merge_moments,
)
from grovecast.operators.reshape import (
    unpivot_as_strings,
    unpivot_as_doubles,
    literal_at,
    with_placeholder_rows,
)
from grovecast.storage import materialize


def label_correlation(
    df: DataFrame,
    labels_df: DataFrame,
    join_key: str,
    columns: Sequence[str],
    label: str,
) -> DataFrame:
    """Correlate each column with a label stored in another table.

    Each row is paired with every label row sharing its join key. ``joined_rows`` is the row count
    of that left join, and ``n_pairs`` counts the pairs with a finite value and a label.
    """
    moments_df = with_placeholder_rows(
        joined_moments(df, labels_df, join_key, columns, label), column_name=columns
    )
    merged_df = merge_moments(
        moments_df, ["column_name"], total("joined_rows").alias("joined_rows")
    )
    return merged_df.select(
        "column_name", "joined_rows", F.col("n").alias("n_pairs"), pearson().alias("r")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair of columns over the rows where both values are finite."""
    return pairwise_moments(df, columns).select(
        "column_a", "column_b", F.col("n").alias("n_pairs"), pearson().alias("r")
    )


def feature_correlation(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    target: str,
) -> DataFrame:
    """Correlate numeric features and one-hot category indicators with the target.

    Indicator columns are never built: their moments come from each value's row count and target
    mean. Requires at least one feature of each type, and no nulls in the features or target.
    """
    moments_df = materialize(
        unpivot_as_doubles(df, numeric_cols, keep=[*categorical_cols, target])
        .groupBy(*categorical_cols, "column_no")
        .agg(*pair_moments(F.col("value"), F.col(target).cast("double")))
        .withColumn("feature", literal_at(numeric_cols, "column_no"))
    )
    numeric_moments_df = merge_moments(moments_df, ["feature"])

    group_moments_df = moments_df.filter(F.col("feature") == numeric_cols[0])
    overall = merge_moments(group_moments_df, []).first()
    value_count = F.sum("n")
    proportion = F.try_divide(value_count, F.lit(overall.n))
    indicator_moments_df = (
        unpivot_as_strings(group_moments_df, categorical_cols, keep=["n", "mean_y"])
        .groupBy(F.concat_ws("=", "column_name", "value").alias("feature"))
        .agg(
            F.lit(overall.n).alias("n"),
            proportion.alias("mean_x"),
            (value_count * (1 - proportion)).alias("sxx"),
            (value_count == overall.n).cast("double").alias("min_x"),
            F.lit(1.0).alias("max_x"),
            *[
                F.lit(overall[name]).alias(name)
                for name in ("mean_y", "syy", "min_y", "max_y")
            ],
            F.sum(F.col("n") * (F.col("mean_y") - F.lit(overall.mean_y))).alias("sxy"),
        )
    )
    return numeric_moments_df.unionByName(indicator_moments_df).select(
        "feature",
        F.col("n").alias("n_rows"),
        F.col("mean_x").alias("mean_value"),
        pearson().alias("r"),
    )
