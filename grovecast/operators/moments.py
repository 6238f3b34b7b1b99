"""Mergeable bivariate moments for computing correlations and standard deviations.

A row of moments summarizes ``n`` pairs (x, y) by their means, ranges and centred sums of products.
Partial results merge into the moments of the whole table. Readings can therefore be pre-aggregated
before a join or shuffle, and a stream can maintain its statistics without retaining its rows.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.functions.numeric import (
    clamp,
    finite_or_null,
    total,
    weighted_comoment,
    weighted_mean,
)
from grovecast.operators.labels import join_by_key
from grovecast.sources.tables import create_small_dataframe

MOMENTS_SCHEMA = (
    "n bigint, mean_x double, sxx double, min_x double, max_x double, "
    "mean_y double, syy double, min_y double, max_y double, sxy double"
)


def marginal_moments(value: Column, variable: str) -> list[Column]:
    """Return aggregates for the moments of variable ``x`` or ``y``, ignoring nulls."""
    n = F.count(value)
    return [
        F.try_divide(F.sum(value), n).alias(f"mean_{variable}"),
        (F.var_pop(value) * n).alias(f"s{variable}{variable}"),
        F.min(value).alias(f"min_{variable}"),
        F.max(value).alias(f"max_{variable}"),
    ]


def pair_moments(x: Column, y: Column) -> list[Column]:
    """Return aggregates for the moments of two double columns, over rows where neither is null."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return [
        F.count(x).alias("n"),
        *marginal_moments(x, "x"),
        *marginal_moments(y, "y"),
        F.regr_sxy(x, y).alias("sxy"),
    ]


def merge_moments(
    moments_df: DataFrame, keys: Sequence[str], *other_aggregates: Column
) -> DataFrame:
    """Merge partial moments into one row per key, ignoring the moments of rows with no pairs."""
    n = F.col("n")

    def if_nonempty(name: str) -> Column:
        return F.expr(f"CASE WHEN n > 0 THEN {name} END")

    def merge_centred_sums(a: str, b: str) -> Column:
        between_group_sum = weighted_comoment(
            if_nonempty(f"mean_{a}"), if_nonempty(f"mean_{b}"), n
        )
        return (F.sum(if_nonempty(f"s{a}{b}")) + between_group_sum).alias(f"s{a}{b}")

    def merge_marginals(variable: str) -> list[Column]:
        return [
            weighted_mean(if_nonempty(f"mean_{variable}"), n).alias(f"mean_{variable}"),
            merge_centred_sums(variable, variable),
            F.min(if_nonempty(f"min_{variable}")).alias(f"min_{variable}"),
            F.max(if_nonempty(f"max_{variable}")).alias(f"max_{variable}"),
        ]

    return moments_df.groupBy(*keys).agg(
        total(n).alias("n"),
        *merge_marginals("x"),
        *merge_marginals("y"),
        merge_centred_sums("x", "y"),
        *other_aggregates,
    )


def pearson() -> Column:
    """Compute the Pearson correlation from moments; null if x or y is constant or missing."""
    both_vary = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return F.when(
        both_vary, clamp(F.try_divide("sxy", F.sqrt("sxx") * F.sqrt("syy")), -1.0, 1.0)
    )


def stddev_x() -> Column:
    """Compute the sample standard deviation of x from moments; null with fewer than two pairs."""
    sum_of_squares = F.when(F.col("min_x") < F.col("max_x"), F.col("sxx")).otherwise(
        0.0
    )
    return F.when(F.col("n") > 1, F.sqrt(F.try_divide(sum_of_squares, F.col("n") - 1)))


def joined_moments(
    df: DataFrame, labels_df: DataFrame, key: str, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute the moments of ``df`` left-joined to ``labels_df`` without a row-level join.

    Both sides are pre-aggregated to one row per key, so skew on either side cannot cause a join
    explosion. Returns, per key and ``column_name``, the key's ``joined_rows`` count and the
    moments of (finite value, label).
    """

    def build_aggregates(name: str, variable: str) -> list[Column]:
        value = finite_or_null(name)
        return [
            F.count(value).alias(f"n_{variable}"),
            *marginal_moments(value, variable),
        ]

    x_moments = [
        F.struct(F.lit(name).alias("column_name"), *build_aggregates(name, "x"))
        for name in columns
    ]
    left_df = df.groupBy(key).agg(
        F.count("*").alias("_n_rows"), F.array(*x_moments).alias("_x")
    )
    right_df = labels_df.groupBy(key).agg(
        F.count("*").alias("_n_labels"), *build_aggregates(label, "y")
    )
    joined_df = join_by_key(left_df, right_df, key, "left").select("*", F.inline("_x"))
    # Within a key the join is a Cartesian product of values and labels, so their covariance is 0.
    return joined_df.withColumns(
        {
            "joined_rows": F.col("_n_rows") * F.coalesce("_n_labels", F.lit(1)),
            "n": F.col("n_x") * F.coalesce("n_y", F.lit(0)),
            "sxx": F.col("sxx") * F.col("n_y"),
            "syy": F.col("syy") * F.col("n_x"),
            "sxy": F.lit(0.0),
        }
    ).drop("_x", "_n_rows", "_n_labels", "n_x", "n_y")


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the moments of each pair of columns, over the rows where both are finite.

    Each task aggregates its rows with a few matrix products per Arrow batch. This is far cheaper
    than one row, or one set of aggregates, for each of the many column pairs.
    """
    pairs = list(combinations(columns, 2))
    names_a, names_b = (list(names) for names in zip(*pairs))
    a, b = np.triu_indices(len(columns), k=1)
    key_schema = "column_a string, column_b string"
    field_names = [
        field.split()[0] for field in f"{key_schema}, {MOMENTS_SCHEMA}".split(",")
    ]

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.vstack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(values)
            medians = np.vstack(
                [np.median(v[m]) if m.any() else 0 for v, m in zip(values, is_finite)]
            )
            centred = np.where(is_finite, values - medians, 0.0)
            mask = is_finite.astype(float)

            # Entry [i, j] summarizes column i over the rows where column j is also finite.
            n, sums = mask @ mask.T, centred @ mask.T
            mean_offsets = sums / np.maximum(n, 1)
            sum_of_squares = (centred * centred) @ mask.T - sums * mean_offsets
            sum_of_products = centred @ centred.T - sums * mean_offsets.T
            max_inputs, min_inputs = np.where(is_finite, values, -np.inf), np.where(
                is_finite, values, np.inf
            )
            minima = np.column_stack(
                [min_inputs.min(1, where=m, initial=np.inf) for m in is_finite]
            )
            maxima = np.column_stack(
                [max_inputs.max(1, where=m, initial=-np.inf) for m in is_finite]
            )

            marginals = (medians + mean_offsets, sum_of_squares, minima, maxima)
            x = [matrix[a, b] for matrix in marginals]
            y = [matrix[b, a] for matrix in marginals]
            moments = [n[a, b].astype(np.int64), *x, *y, sum_of_products[a, b]]
            yield pa.record_batch([names_a, names_b, *moments], names=field_names)

    doubles_df = df.select(*[F.col(name).cast("double") for name in columns])
    partial_df = doubles_df.mapInArrow(
        compute_batch_moments, f"{key_schema}, {MOMENTS_SCHEMA}"
    )
    pairs_df = create_small_dataframe(df.sparkSession, pairs, key_schema)
    return merge_moments(
        partial_df.unionByName(pairs_df, allowMissingColumns=True), pairs_df.columns
    )
