"""Data profiling: counts, statistics and distinct values. Each operator scans its input once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.functions.numeric import finite_or_null, total
from grovecast.operators.reshape import (
    unpivot_as_strings,
    unpivot_as_doubles,
    literal_at,
    with_placeholder_rows,
)


def row_counts(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count a table's rows, distinct rows, distinct keys and rows containing a null."""
    has_null = F.expr(" OR ".join(f"`{name}` IS NULL" for name in table.columns))
    distinct_df = table.groupBy(*table.columns).agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        total("_copies").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct(*key).alias("n_keys"),
        total(F.when(has_null, F.col("_copies"))).alias("n_rows_with_null"),
    )


def summary_aggregates(value: Column) -> list[Column]:
    """Return aggregates for min, max, mean and sample standard deviation (exactly 0 if constant)."""
    min_value, max_value = F.min(value), F.max(value)
    stddev = F.stddev_samp(value) * (min_value < max_value).cast("int")
    return [
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.avg(value).alias("mean_value"),
        stddev.alias("std_value"),
    ]


def _aggregate_per_column(
    table: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Unpivot numeric columns and aggregate ``value`` to one row per ``column_no``."""
    values_df = unpivot_as_doubles(table, columns).withColumn(
        "is_null", F.col("value").isNull()
    )
    padded_df = with_placeholder_rows(values_df, column_no=range(len(columns)))
    return padded_df.groupBy("column_no").agg(*aggregates)


def numeric_profile(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, non-finite and finite values, and summarize the finite ones."""
    value = finite_or_null("value")
    return _aggregate_per_column(
        table,
        columns,
        literal_at(columns, "column_no").alias("column_name"),
        F.count_if("is_null").alias("n_null"),
        (F.count("value") - F.count(value)).alias("n_nonfinite"),
        F.count(value).alias("n_finite"),
        *summary_aggregates(value),
    ).drop("column_no")


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column, including nulls and empty strings."""
    values_df = unpivot_as_strings(table, columns)
    return values_df.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def distinct_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct value, including null."""
    return unpivot_as_strings(table, columns).distinct()


def collect_distinct_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect each categorical column's distinct values into a sorted array.

    Values are deduplicated first, so array size depends on cardinality rather than row count.
    For high-cardinality columns, use ``distinct_values``, which stays distributed.
    """
    values_df = distinct_values(table, columns).withColumn(
        "_is_null", F.col("value").isNull()
    )
    return (
        with_placeholder_rows(values_df, column_name=columns)
        .groupBy("column_name")
        .agg(
            F.sort_array(F.collect_list("value")).alias("distinct_values"),
            F.count("value").alias("n_values"),
            (F.count_if("_is_null") > 0).alias("has_null"),
        )
    )


def measure_drift(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's finite values in scoring data with those seen in training."""
    train_profile = {
        row.column_name: row for row in numeric_profile(training_df, columns).collect()
    }

    def get_train_stat(statistic: str, data_type: str = "double") -> Column:
        return literal_at(
            [train_profile[name][statistic] for name in columns], "column_no"
        ).cast(data_type)

    value = finite_or_null("value")
    *_, mean, stddev = summary_aggregates(value)
    return _aggregate_per_column(
        scoring_df,
        columns,
        literal_at(columns, "column_no").alias("column_name"),
        get_train_stat("n_finite", "bigint").alias("n_train"),
        F.count(value).alias("n_score"),
        get_train_stat("mean_value").alias("train_mean"),
        mean.alias("score_mean"),
        get_train_stat("std_value").alias("train_std"),
        stddev.alias("score_std"),
        F.count_if(
            ~value.between(get_train_stat("min_value"), get_train_stat("max_value"))
        ).alias("n_outside"),
    ).drop("column_no")
