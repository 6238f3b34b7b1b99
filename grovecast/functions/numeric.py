"""Numeric expressions for data with missing or invalid values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null so aggregates skip them."""
    return F.expr(
        f"CASE WHEN abs(double(`{col_name}`)) < double('inf') THEN double(`{col_name}`) END"
    )


def all_finite(col_names: Sequence[str]) -> Column:
    """Return whether all given double columns are non-null and finite. Never returns null."""
    condition = " AND ".join(f"abs(`{name}`) < double('inf')" for name in col_names)
    return F.expr(f"coalesce({condition}, false)")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]`` to correct for rounding error, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean ignoring nulls, or null if total weight is 0."""
    return F.try_divide(
        F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight))
    )


def weighted_comoment(a: Column, b: Column, weight: Column) -> Column:
    """Aggregate function: sum ``weight * (a - mean a) * (b - mean b)``, using weighted means.

    Weighted deviations of ``a`` sum to zero, so ``b`` can be centred on any constant. Using its
    unweighted mean lets ``regr_sxy`` compute the result in one pass and avoids the catastrophic
    cancellation of raw sums of squares for values far from zero. ``a`` and ``b`` must be null in
    the same rows.
    """
    return F.regr_sxy(weight * a, b) - weighted_mean(a, weight) * F.regr_sxy(weight, b)
