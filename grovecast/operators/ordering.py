"""Running totals, ranks and percentiles over groups that are too large for one task.

A plain window sorts each group in a single task. These operators instead range-partition the rows,
sort each range independently, and combine only the per-range totals in a single task.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grovecast.storage import materialize

RANGE_ID = "_range"


def assign_balanced_ranges(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Partition rows into balanced ranges, numbered in sort order in column ``RANGE_ID``.

    The source partition ID breaks ties, so even heavily duplicated rows are split up. The range
    bounds are sampled, so a result that is read more than once must be materialized.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*order_by, "_origin")
    return partitioned_df.select(*df.columns, F.spark_partition_id().alias(RANGE_ID))


def assign_ranges_by_bounds(
    df: DataFrame, value: Column, bounds: Iterable[float]
) -> DataFrame:
    """Bucketize ``value`` into column ``RANGE_ID`` by inclusive lower bounds, without a shuffle.

    Values below all bounds are in range 0. Null and NaN are in the last range.
    """
    if not (lower_bounds := sorted(set(filter(math.isfinite, bounds)))):
        return df.withColumn(RANGE_ID, F.lit(0))
    infinity = F.lit(math.inf)
    filled_df = df.withColumn(
        "_place", F.nanvl(F.coalesce(value.cast("double"), infinity), infinity)
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds, math.inf],
        inputCol="_place",
        outputCol=RANGE_ID,
    )
    return bucketizer.transform(filled_df).select(
        *df.columns, F.col(RANGE_ID).cast("int")
    )


def prefix_sum(
    value: Column | str, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Return a window sum over the group's preceding rows, or 0. For groups of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _with_prefix_sum_and_total(
    df: DataFrame, value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the sum over the group's preceding rows, ``_before``, and the group total, ``_total``.

    Supports groups of any size. Group keys must not be null.
    """

    def build_window_sums(
        summand: Column, sort_columns: Sequence[Column | str]
    ) -> list[Column]:
        return [
            prefix_sum(summand, keys, sort_columns).alias("_before"),
            F.sum(summand).over(Window.partitionBy(*keys)).alias("_total"),
        ]

    partitioned_df = materialize(assign_balanced_ranges(df, *keys, *order_by))
    range_totals_df = partitioned_df.groupBy(*keys, RANGE_ID).agg(
        F.sum(value).alias("_sum")
    )
    offsets_df = range_totals_df.select(
        *keys, RANGE_ID, *build_window_sums(F.col("_sum"), [RANGE_ID])
    )
    preceding_sum = F.col("_before") + prefix_sum(value, [*keys, RANGE_ID], order_by)
    return partitioned_df.join(offsets_df, [*keys, RANGE_ID]).select(
        *df.columns, preceding_sum.alias("_before"), "_total"
    )


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group. Supports groups of any size."""
    summed_df = _with_prefix_sum_and_total(df, value, keys, order_by)
    return summed_df.select(*df.columns, F.col("_before").alias(output_column))


def with_row_index(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based row index per group in the given order. Supports groups of any size."""
    return with_prefix_sum(df, output_column, F.lit(1), keys, order_by)


def lower_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``n_values`` and exact percentiles, computed from its value counts.

    Percentile p is the non-null value at one-based rank ceil(n * p / 100) in ascending order.
    """
    counts_df = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()

    def compute_percentile(percent: int) -> Column:
        reaches_rank = (F.col("_before") + F.col("count")) * 100 >= F.col(
            "_total"
        ) * percent
        return F.min(F.when(reaches_rank, F.col(value)))

    return (
        _with_prefix_sum_and_total(counts_df, F.col("count"), keys, [value])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_values"),
            *[
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ],
        )
    )


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows in the given order, with their one-based rank in ``place``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), *df.columns)
