"""Split conformal prediction intervals, calibrated on holdout residuals."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.operators.ordering import with_row_index


def _error_scale() -> Column:
    """Return ``max(prediction, 1)``, used to normalize errors as they grow with the prediction."""
    return F.greatest("prediction", F.lit(1.0))


def conformal_margin(holdout: DataFrame, label: str, coverage: float) -> float | None:
    """Return the scaled error at rank ``ceil(coverage * (n + 1))`` of n, or None if rank > n."""
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie between 0 and 1, not at {coverage}")
    errors = holdout.select(
        (F.abs(F.col(label) - F.col("prediction")) / _error_scale()).alias("error")
    )
    # Use Fraction so that floating-point error cannot shift the rank: 0.9 * 10 is exactly 9.
    rank = math.ceil(Fraction(str(coverage)) * (errors.count() + 1))
    ranked = with_row_index(errors, "position", [], ["error"])
    return ranked.filter(F.col("position") == rank - 1).agg(F.min("error")).first()[0]


def with_prediction_interval(scored: DataFrame, margin: float | None) -> DataFrame:
    """Add ``margin`` and the unclipped ``lower_bound`` and ``upper_bound`` of each prediction."""
    half_width = F.col("margin") * _error_scale()
    return scored.withColumn("margin", F.lit(margin).cast("double")).withColumns(
        {
            "lower_bound": F.col("prediction") - half_width,
            "upper_bound": F.col("prediction") + half_width,
        }
    )
