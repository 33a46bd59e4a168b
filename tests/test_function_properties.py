"""Column functions against plain-Python versions on generated values, one DataFrame per batch."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tremorlake.functions import (
    cast_magnitude, derive_region, derive_year, leading_decimal, leading_integer,
)

SETTINGS = settings(max_examples=8, deadline=None)


def fixed(x, digits):
    if x is None:
        return "N/A"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        x = 0.0
    q = Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return f"{q:f}"


_WS = "\t\n\x0b\x0c\r                  　﻿"


def lead_int(text):
    if text is None:
        return None
    m = re.match(r"[+-]?[0-9]+", text.lstrip(_WS))
    if not m:
        return None
    v = int(m.group(0))
    return v if -2 ** 31 <= v < 2 ** 31 else None


def lead_dec(text):
    if text is None:
        return None
    m = re.match(r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", text.lstrip(_WS), re.ASCII)
    if not m:
        return None
    v = float(m.group(0))
    return None if math.isinf(v) else v


def region(place):
    if place is None:
        return None
    if "," in place:
        place = place.rsplit(",", 1)[1].lstrip(" \t\n\x0b\x0c\r")
    return place.strip(" ")


def magnitude(text):
    if text is None or not re.fullmatch(
            r"[ \t\n\x0b\x0c\r]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0b\x0c\r]*",
            text):
        return None
    return float(text.strip(" \t\n\x0b\x0c\r"))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


doubles = st.one_of(
    st.floats(),
    st.sampled_from([float("nan"), float("inf"), float("-inf")]),
    st.floats(min_value=1e13, max_value=1e17),
    st.floats(min_value=-10, max_value=10),
    st.integers(-100000, 100000).map(lambda n: n / 1000),
    st.integers(-4000, 4000).map(lambda n: n / 8),
    st.none())


texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+-.eE xy,\t 　﻿")), max_size=12),
    st.from_regex(r"\s?[+-]?[0-9]{1,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,4})?[a-z]?", fullmatch=True),
    st.text(max_size=8))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=300))
def test_number_prefixes(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", leading_integer(F.col("t")).alias("i"), leading_decimal(F.col("t")).alias("d")).collect():
        assert r.i == lead_int(r.t), r
        assert _same(r.d, lead_dec(r.t)), r


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=300))
def test_cast_magnitude(spark, values):
    df = spark.createDataFrame([(v,) for v in values + ["NaN", " -Infinity\t", "4.5d", "nan"]], "t string")
    for r in df.select("t", cast_magnitude(F.col("t")).alias("m")).collect():
        assert _same(r.m, magnitude(r.t)), r


places = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,\t\n 　_éE\r\x0b")), max_size=15))


@SETTINGS
@given(st.lists(places, min_size=1, max_size=300))
def test_region_and_year(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    for r in df.select("p", derive_region(F.col("p")).alias("r"), derive_year(F.col("p")).alias("y")).collect():
        assert r.r == region(r.p), r
        assert r.y == (None if r.p is None else r.p[:4]), r
