"""Attribute flags, price levels, meal and WiFi flags, the Alcohol text and
coordinates on the golden businesses and on awkward values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starforge.functions import attributes as A
from starforge.functions.numeric import or_zero
from tests.builders import GOLDEN_BUSINESSES, by_id, table


def _features(spark, rows):
    df = table(spark, "businesses", rows)
    attrs = F.col("attributes")
    return by_id(df.select("business_id", *[c.alias(n) for n, c in A.attribute_columns(attrs).items()],
                           A.alcohol_value(attrs).alias("alcohol"),
                           or_zero(F.col("latitude")).alias("lat_f"),
                           or_zero(F.col("longitude")).alias("long_f")))


def test_golden_attribute_features(spark):
    got = _features(spark, GOLDEN_BUSINESSES)
    expect = {  # price_range, restaurants_price_range, takeout, lunch, wifi
        "b1": (3.0, 3.0, 1.0, 1.0, 1.0), "b2": (2.0, 0.0, 0.0, 0.0, 0.0),
        "b3": (2.0, None, 0.0, 0.0, 0.0), "b4": (2.0, None, 0.0, 0.0, 0.0),
        "b5": (1.0, 1.0, 0.0, 0.0, 0.0), "b6": (2.0, None, 0.0, 0.0, 1.0),
    }
    for bid, (pr, rpr, takeout, lunch, wifi) in expect.items():
        row = got[bid]
        assert (row["price_range"], row["restaurants_price_range"], row["takeout"], row["lunch"],
                row["wifi"]) == (pr, rpr, takeout, lunch, wifi), bid
    assert got["b1"]["card_accepted"] == 1.0 and got["b1"]["delivery"] == 0.0
    assert got["b1"]["dinner"] == 1.0 and got["b1"]["breakfast"] == 0.0 and got["b1"]["brunch"] == 0.0
    assert got["b6"]["by_appointment_only"] == 1.0
    assert {b: got[b]["alcohol"] for b in got} == {
        "b1": "full_bar", "b2": "0.0", "b3": "false", "b4": "false", "b5": "false", "b6": "false"}
    assert got["b2"]["lat_f"] == 0.0 and got["b2"]["long_f"] == 0.0


def test_flag_values_are_matched_exactly(spark):
    rows = [{"business_id": f"x{i}", "attributes": {"HasTV": v}} for i, v in
            enumerate(["True", "true", "TRUE", " True", "False", "None", None, "yes"])]
    got = _features(spark, rows)
    assert [got[f"x{i}"]["has_tv"] for i in range(8)] == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_meal_and_wifi_text_rules(spark):
    meals = ["{'lunch': True}", "{'lunch': true}", "{'lunch': False}", "None", "{'dinner': True, 'lunch': True}"]
    wifi = ["free", "'free'", "u'paid'", "Free", " free", "paid"]
    rows = [{"business_id": f"m{i}", "attributes": {"GoodForMeal": m}} for i, m in enumerate(meals)]
    rows += [{"business_id": f"w{i}", "attributes": {"WiFi": w}} for i, w in enumerate(wifi)]
    got = _features(spark, rows)
    assert [got[f"m{i}"]["lunch"] for i in range(5)] == [1.0, 0.0, 0.0, 0.0, 1.0]
    assert [got[f"w{i}"]["wifi"] for i in range(6)] == [1.0, 0.0, 0.0, 0.0, 0.0, 1.0]


def test_price_text_that_is_not_a_number(spark):
    rows = [{"business_id": "p1", "attributes": {"RestaurantsPriceRange2": "None"}},
            {"business_id": "p2", "attributes": {"RestaurantsPriceRange2": "4"}}]
    got = _features(spark, rows)
    assert (got["p1"]["price_range"], got["p1"]["restaurants_price_range"]) == (2.0, None)
    assert (got["p2"]["price_range"], got["p2"]["restaurants_price_range"]) == (4.0, 4.0)


def test_nan_coordinates_become_zero(spark):
    rows = [{"business_id": "c1", "latitude": float("nan"), "longitude": -71.5}]
    got = _features(spark, rows)
    assert got["c1"]["lat_f"] == 0.0 and got["c1"]["long_f"] == -71.5
    assert not math.isnan(got["c1"]["lat_f"])


def test_only_plain_numbers_are_read(spark):
    from pyspark.sql import functions as F

    from starforge.functions.numeric import plain_number
    texts = {"2": 2.0, " 3 ": 3.0, "-1.5": -1.5, ".5": 0.5, "2d": None, "10f": None, "NaN": None, "Infinity": None,
             "": None, "1e3": None, "None": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_number(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == texts
