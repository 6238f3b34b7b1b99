"""Fuzz tests comparing strict parsing with a Python reference on randomly mutated strings."""

import math
import re
from datetime import date, datetime
from random import Random

from pyspark.sql import functions as F

from grovecast.functions import calendar, text
from grovecast.sources.tables import create_small_dataframe
from tests import awkward

_FUZZ_FRAGMENTS = [
    *"0123456789" * 2,
    *",.-+eE :\t\r\ndfx_٣",
    "",
    "",
    "99999999999",
    "e400",
    "sequence",
]


def _mutate_strings(originals: list[str], n_samples: int) -> list[str]:
    rng, samples = Random(5), set()
    while len(samples) < n_samples:
        value = rng.choice(originals)
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(_FUZZ_FRAGMENTS)
                + value[pos + rng.randrange(2) :]
            )
        samples.add(value)
    return sorted(samples)


def _evaluate_expression(spark, expression, samples: list[str]) -> dict:
    df = create_small_dataframe(spark, zip(samples), "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


def _parse_with_pattern(target_type, pattern: str, value: str):
    try:
        return target_type(*map(int, re.fullmatch(pattern, value, re.ASCII).groups()))
    except (AttributeError, ValueError):
        return None


def _parse_integer(field: str, bits: int) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]+", field) and -(2 ** (bits - 1)) <= int(field) < 2 ** (
        bits - 1
    ):
        return int(field)
    return None


def _parse_float(field: str) -> float | None:
    try:
        value = float(field)
    except ValueError:
        return None
    return (
        value
        if set(field) <= set("0123456789+-.eE ") and math.isfinite(value)
        else None
    )


def _reference_parse_line(line: str) -> tuple:
    fields = line.split(",")
    if "sequence" in line or len(fields) < 16:
        return ("header" if "sequence" in line else "short",)
    keys = list(map(_parse_integer, fields, (64, 64, 32)))
    values = list(map(_parse_float, fields[3:16]))
    if None in keys + values:
        return ("bad_key" if None in keys else "bad_value",)
    return (*keys, *values, "ok")


def test_parse_date_matches_reference(spark):
    samples = _mutate_strings(awkward.VALID_DATES, 4000)
    pattern = r"(\d{4})-(\d\d?)-(\d\d?)"
    expected = {value: _parse_with_pattern(date, pattern, value) for value in samples}
    assert _evaluate_expression(spark, calendar.parse_date, samples) == expected


def test_parse_timestamp_matches_reference(spark):
    samples = _mutate_strings(awkward.VALID_TIMES, 4000)
    pattern = r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)"
    expected = {
        value: _parse_with_pattern(datetime, pattern, value) for value in samples
    }
    assert _evaluate_expression(spark, calendar.parse_timestamp, samples) == expected


def test_type_inference_matches_reference(spark):
    def infer_type(field: str) -> int | None:
        parsed_values = [
            _parse_integer(field, 32),
            _parse_integer(field, 64),
            _parse_float(field),
            field,
        ]
        return (
            [value is not None for value in parsed_values].index(True)
            if field
            else None
        )

    samples = _mutate_strings(
        ["7", "-2147483648", "9223372036854775807", "-1.5E+03", "1.7e308"], 4000
    )
    assert _evaluate_expression(spark, text.narrowest_type, samples) == {
        s: infer_type(s) for s in samples
    }
