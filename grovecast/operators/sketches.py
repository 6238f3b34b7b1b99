"""Approximate distinct counts and quantiles of many columns in one pass, shuffling only sketches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.functions.numeric import finite_or_null, total
from grovecast.operators.reshape import stack_columns, with_placeholder_rows

# Counts are exact up to 2**14 distinct values, with a standard error of 0.8% beyond that.
_THETA_BITS = 14
# Bounds the normalized rank error of a quantile to 0.0002, with 99% confidence.
_KLL_SIZE = 16_384
_MERGE_BUCKETS = 512


def _build_sketches(
    df: DataFrame,
    values: Mapping[str, Column],
    sketch_agg: Callable[[Column], Column],
    merge_agg: Callable[[str], Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_values`` and a ``sketch`` per key and ``column_name``.

    Sketches are merged in two stages, since one task could not merge those of a million input tasks.
    """
    aggregates = {
        name: [F.count(value).alias("n_values"), sketch_agg(value).alias("sketch")]
        for name, value in values.items()
    }
    partial_df = (
        df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*keys, "_lane")
        .agg(stack_columns("column_name", aggregates))
    )
    return (
        with_placeholder_rows(partial_df, column_name=list(values))
        .groupBy(*keys, "column_name")
        .agg(total("n_values").alias("n_values"), merge_agg("sketch").alias("sketch"))
    )


def distinct_estimates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's number of distinct non-null values.

    A theta sketch depends only on the set of values, not on their order or duplicates. Values are
    hashed first because the sketch would skip empty strings.
    """
    sketches_df = _build_sketches(
        table,
        {name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns},
        lambda value: F.theta_sketch_agg(value, _THETA_BITS),
        lambda sketch: F.theta_union_agg(sketch, _THETA_BITS),
    )
    estimate = F.theta_sketch_estimate("sketch").alias("distinct_estimate")
    return sketches_df.select("column_name", "n_values", estimate)


def approx_quantiles(
    table: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return approximate ``quantiles`` of each column's finite values, null if there are none."""
    sketches_df = _build_sketches(
        table,
        {name: finite_or_null(name) for name in columns},
        lambda value: F.kll_sketch_agg_double(value, _KLL_SIZE),
        lambda sketch: F.kll_merge_agg_double(sketch, _KLL_SIZE),
        keys,
    )
    ranks = F.split(F.lit(",".join(map(str, probabilities))), ",").cast("array<double>")
    quantiles = F.when(
        F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    return sketches_df.withColumn("quantiles", quantiles).drop("sketch")


def bin_edges(table: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Estimate the edges that split each column's finite values into equal-frequency bins."""
    return (
        approx_quantiles(table, columns, [i / n_bins for i in range(1, n_bins)])
        .select(
            "column_name", "n_values", F.posexplode("quantiles").alias("place", "edge")
        )
        .select(
            "column_name", (F.col("place") + 1).alias("edge_no"), "n_values", "edge"
        )
    )
