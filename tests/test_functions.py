"""Test column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from grovecast.functions import numeric, text
from grovecast.operators.temporal import with_calendar_features, with_time_features
from grovecast.sources.tables import create_small_dataframe
from tests import awkward


def _make_text_df(spark, values):
    return create_small_dataframe(spark, zip(values), "text string")


def test_half_hour_bucket_advances_after_minute_thirty(spark):
    expected = {
        "2024-01-01 00:00:00": ("Mon", 0.0),
        "2024-01-02 08:30:00": ("Tue", 8.0),
        "2024-01-03 08:30:59": ("Wed", 8.0),
        "2024-01-04 08:31:00": ("Thu", 8.5),
        "2024-01-05 23:59:59": ("Fri", 23.5),
        # This timestamp falls in a daylight saving time gap in the session time zone.
        "1991-04-07 02:20:00": ("Sun", 2.0),
    }
    rows = with_time_features(_make_text_df(spark, expected), "text", "at").collect()
    assert {row.text: (row.week_day, row.half_hour) for row in rows} == expected
    assert all(row.at == datetime.fromisoformat(row.text) for row in rows)


def test_weekday_and_year_end(spark):
    expected = {
        "2017-01-01": (7, True),
        "2017-1-2": (1, False),
        "2017-12-25": (1, False),
        "2017-12-27": (3, False),
        "2017-12-28": (4, True),
        "2017-12-31": (7, True),
        "2018-01-28": (7, False),
        "2018-12-01": (6, False),
        "2020-02-29": (6, False),
    }
    rows = with_calendar_features(
        _make_text_df(spark, expected), "text", "day"
    ).collect()
    assert {row.text: (row.day_of_week, row.is_year_end) for row in rows} == expected
    assert all(row.day == date(row.year, row.month, row.day_of_month) for row in rows)


@pytest.mark.parametrize(
    ("derive", "texts"),
    [
        (with_time_features, awkward.INVALID_TIMES),
        (with_calendar_features, awkward.INVALID_DATES),
    ],
)
def test_unparseable_text_yields_nulls_without_dropping_rows(spark, derive, texts):
    rows = derive(_make_text_df(spark, texts), "text", "parsed").drop("text").collect()
    assert len(rows) == len(texts)
    assert {value for row in rows for value in row} == {None}


def test_accepts_timestamp_and_date_columns(spark):
    typed_df = create_small_dataframe(
        spark,
        [(datetime(2024, 3, 10, 2, 31, 0, 5), date(2021, 1, 1))],
        "at timestamp_ntz, on date",
    )
    row = with_calendar_features(
        with_time_features(typed_df, "at", "at"), "on", "on"
    ).first()
    assert (row.week_day, row.half_hour, row.day_of_week, row.is_year_end) == (
        "Sun",
        2.5,
        5,
        True,
    )


def test_narrowest_type(spark):
    expected = {
        "int": ["0", "+5", "007", "-2147483648"],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", " 5", "2.", "-.5", "1.5E-03 "],
        "string": [" ", "NaN", "1e999", "1d", "\t5", "5\n", '"5"', "9" * 400],
    }
    values = [value for group in expected.values() for value in group]
    df = _make_text_df(spark, [*values, ""]).withColumn(
        "type", text.narrowest_type(F.col("text"))
    )
    actual = dict(df.collect())
    assert actual.pop("") is None
    assert all(
        value in expected[text.FIELD_TYPES[type_idx]]
        for value, type_idx in actual.items()
    )


def test_finite_and_clamp(spark):
    values = [None, math.nan, math.inf, -math.inf, -2.0, 0.5, 2.0]
    df = create_small_dataframe(spark, zip(values), "value double")
    clamped = df.select(
        numeric.clamp(numeric.finite_or_null("value"), -1.0, 1.0)
    ).collect()
    assert [row[0] for row in clamped] == [None, None, None, None, -1.0, 0.5, 1.0]


def test_weighted_comoment_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    b = rng.normal(size=200)
    weights = rng.integers(1, 999, 200)
    rows = zip((a + 1e8).tolist(), (a + b - 1e8).tolist(), weights.tolist())
    df = create_small_dataframe(
        spark, rows, "a double, b double, weight bigint"
    ).repartition(4)
    actual = df.agg(numeric.weighted_comoment(*map(F.col, df.columns))).first()[0]
    expected = np.cov(a, a + b, fweights=weights, ddof=0)[0, 1] * weights.sum()
    assert actual == pytest.approx(expected, rel=1e-5)
