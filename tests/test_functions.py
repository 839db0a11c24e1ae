"""Date readings, strict id parsing and Java double text."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replyclock.functions import (
    clean_delimiters,
    date_status,
    epoch_millis,
    epoch_millis_or_zero,
    epoch_seconds,
    epoch_time,
    is_blank,
    is_long_text,
    java_double_text,
    long_or_zero,
    parse_integer,
    record_field,
    shortest_java_text,
)

DATES = [
    ("2020-01-01T00:00:10.900", 1577836810, 1577836810900, "valid"),
    ("2020-02-29T00:00:00.000", 1582934400, 1582934400000, "valid"),
    ("oops", None, None, "malformed"),
    ("", None, None, "missing"),
    ("   ", None, None, "missing"),
    ("\t", None, None, "missing"),
    (None, None, None, "missing"),
    ("2020-01-01T00:00:10", None, None, "malformed"),
    ("2020-13-01T00:00:10.000", None, None, "malformed"),
    ("2020-01-32T00:00:10.000", None, None, "malformed"),
    ("2021-02-29T00:00:00.000", None, None, "malformed"),
    ("2020-01-01T24:00:00.000", None, None, "malformed"),
    ("2020-01-01T00:00:10.900Z", None, None, "malformed"),
    ("2020-01-01T00:00:10.900+03:00", None, None, "malformed"),
    ("2020-01-01T00:00:10.900000", None, None, "malformed"),
    (" 2020-01-01T00:00:10.900 ", None, None, "malformed"),
    ("2020-01-01 00:00:10.900", None, None, "malformed"),
    ("2020-01-01T00:00:10.900\n", None, None, "malformed"),
    ("0000-00-00T00:00:00.000", None, None, "malformed"),
]


def test_date_readings(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DATES], "d string")
    rows = df.select(
        epoch_seconds("d"), epoch_millis("d"), epoch_millis_or_zero("d"), date_status("d")
    ).collect()
    for (text, secs, millis, status), row in zip(DATES, rows):
        assert tuple(row) == (secs, millis, millis or 0, status), text


def test_epoch_time_options(spark):
    df = spark.createDataFrame([("2020-01-01T00:00:10.900",), ("oops",), (" ",), (None,)], "d string")
    got = [
        tuple(r)
        for r in df.select(
            epoch_time("d", "seconds", "drop", "drop"),
            epoch_time("d", "millis", "zero", "zero"),
            epoch_time("d", "millis", "drop", "zero"),
            epoch_time("d", "millis", "zero", "drop"),
        ).collect()
    ]
    assert got == [
        (1577836810, 1577836810900, 1577836810900, 1577836810900),
        (None, 0, 0, None),
        (None, 0, None, 0),
        (None, 0, None, 0),
    ]
    with pytest.raises(ValueError):
        epoch_time("d", "minutes", "drop", "drop")


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("\t\n",), ("a",), (" a ",)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, True, True, False, False]


IDS = [
    ("12", 12), ("+7", 7), ("-1", -1), ("007", 7),
    (" 12 ", None), ("12 ", None), ("1.5", None), ("12.0", None), ("", None), (None, None),
    ("x", None), ("1e3", None), ("12L", None), ("-", None), ("+", None), ("12\n", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808), ("٣", None),
]


def test_strict_ids(spark):
    df = spark.createDataFrame([(t,) for t, _ in IDS], "t string")
    rows = df.select(parse_integer("t"), is_long_text("t"), long_or_zero("t")).collect()
    for (text, want), row in zip(IDS, rows):
        assert tuple(row) == (want, want is not None, 0 if want is None else want), text


def test_int_columns_respect_range(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648",)], "t string")
    assert [r[0] for r in df.select(parse_integer("t", "int")).collect()] == [2147483647, None, -2147483648]


def test_clean_and_split(spark):
    df = spark.createDataFrame([("a\tb\u0001c\rd\ne",)], "s string")
    assert df.select(clean_delimiters("s")).first()[0] == "a b c d e"
    rec = spark.createDataFrame([("12\tx\u0001y",)], "value string")
    assert tuple(rec.select(record_field("value", 0), record_field("value", 2), record_field("value", 5)).first()) == ("12", "y", None)


JAVA = [
    (90.25, "90.25"), (5.0, "5.0"), (1577836800.0, "1.5778368E9"), (1e7, "1.0E7"),
    (9999999.5, "9999999.5"), (0.001, "0.001"), (1e-4, "1.0E-4"), (1e23, "1.0E23"),
    (132.1, "132.1"), (2 / 3, "0.6666666666666666"), (-2.5, "-2.5"), (0.0, "0.0"),
    (-0.0, "-0.0"), (123456789012.345, "1.23456789012345E11"), (float("inf"), "Infinity"),
]


@pytest.mark.parametrize("value,text", JAVA)
def test_shortest_java_text(value, text):
    assert shortest_java_text(value) == text


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_text_reads_back(value):
    text = shortest_java_text(value)
    assert float(text.replace("E", "e")) == value or (value == 0 and math.copysign(1, value) < 0)
    assert "." in text


def test_java_double_text_methods_agree(spark):
    values = [v for v, _ in JAVA if math.isfinite(v)] + [47.333333333333336, 25642462.854723077]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    python = [r[0] for r in df.select(java_double_text("x", method="python")).collect()]
    auto = [r[0] for r in df.select(java_double_text("x")).collect()]
    assert python == [shortest_java_text(v) for v in values]
    assert auto == python
    nulls = spark.createDataFrame([(None,)], "x double")
    assert nulls.select(java_double_text("x", method="python")).first()[0] is None
