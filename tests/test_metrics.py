"""RMSE, the error histogram, snapping and error quantiles."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions.numeric import snap_toward_integer

PAIRS = [(5.0, 4.5), (3.0, 4.0), (1.0, 3.5), (5.0, 2.0), (1.0, 5.0), (4.0, 4.0)]


def _scored(spark, pairs):
    return spark.createDataFrame(pairs, "stars double, prediction double")


def test_snap_golden(spark):
    df = spark.createDataFrame([(v,) for v in [3.02, 3.3, 3.5, 3.98, 4.0, -0.3]], "v double")
    got = [r[0] for r in df.select(snap_toward_integer(F.col("v"), 0.05)).collect()]
    assert got == pytest.approx([3.0, 3.25, 3.55, 4.0, 4.0, -0.25])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-10, max_value=10, allow_nan=False), min_size=1, max_size=30))
def test_snap_moves_at_most_par_and_never_crosses_an_integer(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, s in df.select("v", snap_toward_integer(F.col("v"), 0.05).alias("s")).collect():
        assert abs(s - v) <= 0.05 + 1e-12
        assert math.floor(v) <= s <= math.ceil(v)
