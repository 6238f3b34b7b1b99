"""Time series in long format: one row per reading, with sequence, subject, step and channels.

Most sequences are short, but their length is unbounded. Every operator with fixed-width output
therefore handles long sequences without collecting them in a single task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.functions.numeric import all_finite, finite_or_null
from grovecast.operators.ordering import (
    RANGE_ID,
    assign_balanced_ranges,
    lower_percentiles,
    prefix_sum,
    with_row_index,
)
from grovecast.operators.profiling import summary_aggregates
from grovecast.operators.reshape import unpivot_as_doubles, literal_at
from grovecast.operators.skew import lookup_join, apply_by_group_size
from grovecast.storage import materialize

SEQUENCE = "sequence"
_SORT_COLUMNS = ("step", "subject")
_ZERO_MEAN_TOLERANCE = 1e-9


def _collect_sorted_readings(channels: Sequence[str]) -> Column:
    """Collect a group's readings sorted by step, subject and channels, nulls first and NaN last.

    Readings are collected as structs because a list per channel would drop nulls and lose alignment.
    """
    return F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS, *channels))).alias(
        "_readings"
    )


def _packed_columns(channels: Sequence[str]) -> list[Column]:
    first_reading = F.col("_readings")[0]
    return [
        first_reading["subject"].alias("subject"),
        first_reading["step"].alias("step"),
        F.size("_readings").cast("bigint").alias("n_readings"),
        F.col("_readings.step").alias("steps"),
        *[F.col(f"_readings.{name}") for name in channels],
    ]


def has_every_step(steps: Column, n_steps: int) -> Column:
    """Check whether an array of steps is exactly 0, 1, ..., ``n_steps`` - 1."""
    return steps == F.sequence(F.lit(0), F.lit(n_steps - 1))


def pack_readings(readings_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return one row per sequence, with its first subject and step and an array per channel.

    Readings are not padded, truncated or deduplicated. A long sequence is range-partitioned and
    sorted across the cluster, but still becomes a single row, which Spark limits to 2 GB.
    ``pack_segments`` has no such limit.
    """
    order_by = [*_SORT_COLUMNS, *channels]

    def pack_large_groups(df: DataFrame) -> DataFrame:
        chunks_df = (
            assign_balanced_ranges(df, SEQUENCE, *order_by)
            .groupBy(SEQUENCE, RANGE_ID)
            .agg(_collect_sorted_readings(channels))
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct(RANGE_ID, "_readings")))[
            "_readings"
        ]
        return chunks_df.groupBy(SEQUENCE).agg(
            F.flatten(sorted_chunks).alias("_readings")
        )

    collected_df = apply_by_group_size(
        readings_df.select(SEQUENCE, *order_by),
        SEQUENCE,
        small=lambda df: df.groupBy(SEQUENCE).agg(_collect_sorted_readings(channels)),
        large=pack_large_groups,
    )
    return collected_df.select(SEQUENCE, *_packed_columns(channels))


def pack_segments(
    readings_df: DataFrame, channels: Sequence[str], length: int
) -> DataFrame:
    """Pack sequences of any size into one row per ``segment`` of up to ``length`` readings."""
    order_by = [*_SORT_COLUMNS, *channels]

    def build_segments(indexed_df: DataFrame) -> DataFrame:
        segment = F.floor(F.col("_position") / length).alias("segment")
        collected_df = indexed_df.groupBy(SEQUENCE, segment).agg(
            _collect_sorted_readings(channels)
        )
        return collected_df.select(SEQUENCE, "segment", *_packed_columns(channels))

    row_index = prefix_sum(F.lit(1), [SEQUENCE], order_by)
    return apply_by_group_size(
        readings_df.select(SEQUENCE, *order_by),
        SEQUENCE,
        small=lambda df: build_segments(df.withColumn("_position", row_index)),
        large=lambda df: build_segments(
            with_row_index(df, "_position", [SEQUENCE], order_by)
        ),
    )


def get_first_readings(readings_df: DataFrame) -> DataFrame:
    """Return the ``subject`` and ``step`` of each sequence's first reading."""
    first_df = readings_df.groupBy(SEQUENCE).agg(
        F.min(F.struct(*_SORT_COLUMNS)).alias("first")
    )
    return first_df.select(SEQUENCE, "first.subject", "first.step")


def owners(readings_df: DataFrame) -> DataFrame:
    """Return the minimum ``subject`` and the row count for each sequence."""
    return readings_df.groupBy(SEQUENCE).agg(
        F.min("subject").alias("subject"), F.count("*").alias("n_readings")
    )


def pack_fixed_width(
    readings_df: DataFrame, channels: Sequence[str], n_steps: int
) -> DataFrame:
    """Return one row per sequence, with an array of ``n_steps`` values per channel if complete.

    A sequence ``is_complete`` if, after deduplication, it has exactly the steps from 0 to
    ``n_steps`` - 1, once each, and all ``channels`` are finite. Deduplication compares all columns,
    even those not in ``channels``. Incomplete sequences get null arrays; they are never padded or
    truncated.
    """
    all_channels = [
        name for name in readings_df.columns if name not in (SEQUENCE, *_SORT_COLUMNS)
    ]

    def pack_small_groups(df: DataFrame) -> DataFrame:
        collected_df = df.groupBy(SEQUENCE).agg(
            F.min("subject").alias("subject"),
            F.bool_and(all_finite(channels)).alias("_finite"),
            _collect_sorted_readings(all_channels),
        )
        # Duplicates are adjacent after sorting.
        deduplicated = F.filter(
            "_readings", lambda row, i: ~row.eqNullSafe(F.get("_readings", i - 1))
        )
        # With at most n_steps readings, a sequence with duplicates is incomplete either way.
        candidate_readings = F.when(
            F.size("_readings") > n_steps, deduplicated
        ).otherwise(F.col("_readings"))
        is_complete = F.col("_finite") & has_every_step(
            F.col("_distinct.step"), n_steps
        )
        # explode() blocks predicate pushdown, so deduplication is evaluated only once.
        return (
            collected_df.withColumn("_distinct", F.explode(F.array(candidate_readings)))
            .withColumn("is_complete", is_complete)
            .select(
                SEQUENCE,
                "subject",
                "is_complete",
                *[
                    F.expr(f"if(is_complete, _distinct.`{name}`, NULL) AS `{name}`")
                    for name in channels
                ],
            )
        )

    def pack_large_groups(df: DataFrame) -> DataFrame:
        # A long sequence can only be complete if all of its extra rows are duplicates.
        counts_df = materialize(owners(df.distinct()))
        within_limit = F.col("n_readings") <= n_steps
        candidates_df = lookup_join(
            df, counts_df.filter(within_limit).select(SEQUENCE), [SEQUENCE], "left_semi"
        )
        oversized_df = counts_df.filter(~within_limit).select(
            SEQUENCE, "subject", F.lit(False).alias("is_complete")
        )
        return pack_small_groups(candidates_df.distinct()).unionByName(
            oversized_df, allowMissingColumns=True
        )

    return apply_by_group_size(
        readings_df, SEQUENCE, small=pack_small_groups, large=pack_large_groups
    )


def audit_readings(
    readings_df: DataFrame, channels: Sequence[str], n_steps: int
) -> DataFrame:
    """Count, per sequence, each type of data quality issue that makes it incomplete."""
    step_counts = [f"count_if(step = {step})" for step in range(n_steps)]
    issue_counts = {
        "n_missing_steps": F.expr(" + ".join(f"int({n} = 0)" for n in step_counts)),
        "n_conflicting_steps": F.expr(" + ".join(f"int({n} > 1)" for n in step_counts)),
        "n_stray": F.count("*") - F.count_if(F.col("step").between(0, n_steps - 1)),
        "n_nonfinite": F.count_if(~all_finite(channels)),
    }

    def count_issues(df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        return distinct_df.groupBy(SEQUENCE).agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_readings"),
            *[count.alias(name) for name, count in issue_counts.items()],
            F.count_distinct("subject").alias("n_subjects"),
        )

    counts_df = apply_by_group_size(
        readings_df, SEQUENCE, small=count_issues, large=count_issues
    )
    return counts_df.withColumn(
        "is_complete", reduce(add, map(F.col, issue_counts)) == 0
    )


def summarize_channels(readings_df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Summarize the finite values per sequence and channel, including the exact lower median."""
    keys = [SEQUENCE, "column_no"]
    value = F.col("value")
    statistics = [
        F.count(value).alias("n_values"),
        *summary_aggregates(value),
        F.sqrt(F.avg(value * value)).alias("rms_value"),
    ]

    def summarize_small_groups(df: DataFrame) -> DataFrame:
        channel_values = F.array(
            *[F.collect_list(finite_or_null(name)) for name in channels]
        )
        median_index = ((F.size("_sorted") - 1) / 2).cast("int")
        return (
            df.groupBy(SEQUENCE)
            .agg(F.posexplode(channel_values).alias("column_no", "_values"))
            .withColumn("_sorted", F.sort_array("_values"))
            .withColumn("median_value", F.get("_sorted", median_index))
            .select(*keys, "median_value", F.explode_outer("_sorted").alias("value"))
            .groupBy(*keys)
            .agg(*statistics, F.max("median_value").alias("median_value"))
        )

    def summarize_large_groups(df: DataFrame) -> DataFrame:
        values_df = unpivot_as_doubles(df, channels, keep=[SEQUENCE]).withColumn(
            "value", finite_or_null("value")
        )
        medians_df = lower_percentiles(
            values_df, keys, "value", {"median_value": 50}
        ).drop("n_values")
        return values_df.groupBy(*keys).agg(*statistics).join(medians_df, keys, "left")

    # Round near-zero means to 0, because floating-point error depends on summation order.
    mean = F.when(F.abs("mean_value") <= _ZERO_MEAN_TOLERANCE, 0.0).otherwise(
        F.col("mean_value")
    )
    summary_df = apply_by_group_size(
        readings_df.select(SEQUENCE, *channels),
        SEQUENCE,
        small=summarize_small_groups,
        large=summarize_large_groups,
    )
    return summary_df.select(
        SEQUENCE,
        literal_at(channels, "column_no").alias("channel"),
        "n_values",
        "min_value",
        "max_value",
        mean.alias("mean_value"),
        "rms_value",
        "median_value",
        "std_value",
    )
