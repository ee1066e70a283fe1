"""Opening-hours parsing, per-business hours features and global fills."""

from __future__ import annotations

import pytest

from starforge.operators import hours as H
from tests.builders import GOLDEN_BUSINESSES, by_id, table


def test_golden_hours_features(spark):
    df = table(spark, "businesses", GOLDEN_BUSINESSES)
    got = by_id(H.hours_features(df))
    assert got["b1"]["opening_time"] == pytest.approx(9.1)
    assert got["b1"]["closing_time"] == 22.0 and got["b1"]["days_open"] == 3
    assert (got["b3"]["opening_time"], got["b3"]["closing_time"], got["b3"]["days_open"]) == (0.0, 0.0, 1)
    # Both tie branches: all tied values late -> largest; otherwise smallest.
    assert got["b4"]["closing_time"] == 2.0 and got["b4"]["opening_time"] == 18.0
    assert got["b5"]["closing_time"] == 22.0 and got["b5"]["opening_time"] == 7.0
    for bid in ("b2", "b6"):
        assert (got[bid]["opening_time"], got[bid]["closing_time"], got[bid]["days_open"]) == (None, None, None)


def test_golden_fills_and_filled_features(spark):
    df = table(spark, "businesses", GOLDEN_BUSINESSES)
    features = H.hours_features(df)
    fills = H.collect_fills(H.hours_fill_values(features))
    assert fills.opening_fill == pytest.approx(34.1 / 6)
    assert fills.opening_fill_present_only == pytest.approx(8.525)
    assert fills.closing_fill == 22.0
    assert fills.days_open_fill == 2.0
    filled = by_id(H.filled_hours_features(features, fills))
    assert filled["b2"]["opening_time_f"] == pytest.approx(34.1 / 6)
    assert filled["b6"]["closing_time_f"] == 22.0 and filled["b6"]["days_open_f"] == 2.0
    # A real 0.0 is kept, not replaced by the fill.
    assert filled["b3"]["opening_time_f"] == 0.0 and filled["b3"]["closing_time_f"] == 0.0


def test_malformed_entries_and_entry_rows(spark):
    rows = [{"business_id": "m1", "hours": {"Monday": "closed", "Tuesday": "", "Wednesday": "9:00am-5:00pm",
                                            "Thursday": "10-18", "Friday": "9:30-22:0"}}]
    df = table(spark, "businesses", rows)
    entries = {r["day"]: (r["open_time"], r["close_time"]) for r in H.hours_entries(df).collect()}
    assert entries == {"Monday": (None, None), "Tuesday": (None, None), "Wednesday": (None, None),
                       "Thursday": (10.0, 18.0), "Friday": (9.3, 22.0)}
    got = by_id(H.hours_features(df))["m1"]
    assert got["days_open"] == 5
    assert got["opening_time"] == pytest.approx((10.0 + 9.3) / 2)
    assert got["closing_time"] == 22.0  # 18 and 22 tie, both late -> the larger


def test_decimal_hours(spark):
    rows = [{"business_id": "d1", "hours": {"Monday": "9:30-22:45", "Tuesday": "10-18", "Friday": "x-y"}}]
    got = by_id(H.hours_features(table(spark, "businesses", rows), decimal_hours=True))["d1"]
    assert got["opening_time"] == pytest.approx((9.5 + 10.0) / 2)
    assert got["closing_time"] == 22.75  # 22.75 and 18 tie, both late -> the larger


def test_closing_fill_ignores_zero_and_null(spark):
    rows = [{"business_id": f"z{i}", "hours": h} for i, h in enumerate(
        [{"Monday": "0:0-0:0"}, {"Monday": "0:0-0:0"}, {"Monday": "8:0-17:0"}, None, {"Monday": "8:0-2:0"}])]
    fills = H.collect_fills(H.hours_fill_values(H.hours_features(table(spark, "businesses", rows))))
    assert fills.closing_fill == 2.0  # 17 and 2 tie once zeros are left out; 2 <= 6 -> smallest
