"""The column rules agree with a plain-Python reading of their definitions."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.functions import amount_category, is_blank, is_plain_decimal, parse_date, parse_number

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def py_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMERAL.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def py_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not ISO.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,$naN\tx", max_size=10),
    st.sampled_from(["1e3", " 250.00", "-0", "1,250.00", "12.5.0", "NaN", "Infinity", "5d", "1e999", ".5", "5.", "+7"]),
)
date_text = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
        st.integers(1000, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " ", "\t"]),
    ),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(number_text, min_size=50, max_size=200))
def test_parse_number_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [py_number(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(date_text, min_size=50, max_size=200))
def test_parse_date_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [py_date(v) for v in values]


def test_blank_plain_decimal_and_bands(spark):
    rows = [(None,), ("",), ("   ",), ("\t",), (" 12.50 ",), ("1e3",), ("-5.00",), ("-.5",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(is_blank("s"), is_plain_decimal("s")).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, False, False, False]
    assert [r[1] for r in got] == [None, False, False, False, True, False, True, False]
    amounts = spark.createDataFrame([(9999.99,), (10000.0,), (99999.99,), (100000.0,), (None,)], "a double")
    assert [r[0] for r in amounts.select(amount_category("a")).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]
