"""Strict parsing of numeric strings.

Spark's casts are lenient: they trim tabs and accept ``NaN``, ``1d`` or hexadecimal floats. This
module validates the format with regular expressions and uses casts only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grovecast.functions.numeric import is_finite

# An ASCII integer without whitespace, and an ASCII decimal with optional surrounding spaces.
# Possessive quantifiers prevent backtracking, keeping matching linear on long invalid input.
INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"

# Supported field types, from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")


def null_if_empty(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def narrowest_type(text: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest compatible type, or null for empty text."""
    # Failed casts are slow, so only cast values that are almost certain to convert.
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    is_integer = ~text.contains(".") & text.rlike(rf"\A{INTEGER_PATTERN}\z")
    is_decimal = text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(
        text.try_cast("double")
    )
    type_index = F.coalesce(
        F.when(is_integer, (~fits_int).cast("int")), F.when(is_decimal, 2), F.lit(3)
    )
    return F.when(text != "", type_index)
