"""Array expressions that Spark does not provide, composed from built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas do not recompute it per element."""
    return F.transform(F.array(value), body)[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, in a logarithmic number of passes."""

    def add_shifted(acc: Column, level: Column) -> Column:
        offset = F.pow(F.lit(2), level).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    def scan(values: Column) -> Column:
        max_level = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_level), values, add_shifted)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. They are computed as
    cumulative sums of the gap and match lengths. The pattern must not match the empty string.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        )
        lengths = F.zip_with(
            gaps.otherwise(matches), matches, lambda a, b: F.length(a) + F.length(b)
        )
        return F.zip_with(matches, cumulative_sums(lengths), build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)
