"""Features read from the ``attributes`` map of a business.

Each builder takes the map column and returns a Column, so the whole set is
one projection with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.numeric import plain_number

# Yes/no flags: output column and the attribute key it reads.
FLAG_KEYS = {
    "card_accepted": "BusinessAcceptsCreditCards",
    "takeout": "RestaurantsTakeOut",
    "reservations": "RestaurantsReservations",
    "delivery": "RestaurantsDelivery",
    "wheelchair_accessible": "WheelchairAccessible",
    "outdoor_seating": "OutdoorSeating",
    "has_tv": "HasTV",
    "good_for_kids": "GoodForKids",
    "good_for_groups": "RestaurantsGoodForGroups",
    "by_appointment_only": "ByAppointmentOnly",
}

# Meals and the literal text searched for in the GoodForMeal attribute.
MEAL_PATTERNS = {
    "breakfast": "'breakfast': True",
    "lunch": "'lunch': True",
    "dinner": "'dinner': True",
    "brunch": "'brunch': True",
}

PRICE_KEY = "RestaurantsPriceRange2"
DEFAULT_PRICE = 2.0
WIFI_OFFERED = ("free", "paid")   # exact values counted as offering Wi-Fi
ALCOHOL_KEY_ABSENT = "false"     # Alcohol text when the key is missing
ALCOHOL_MAP_NULL = "0.0"         # Alcohol text when there is no map at all


def flag(attrs: Column, key: str) -> Column:
    """1.0 when the value, lower-cased, is exactly ``true``; else 0.0."""
    return F.when(F.lower(attrs.getItem(key)) == F.lit("true"), F.lit(1.0)).otherwise(F.lit(0.0))


def price_value(attrs: Column) -> Column:
    """The price level as a number; NULL when absent or not numeric."""
    return plain_number(attrs.getItem(PRICE_KEY))


def price_range(attrs: Column) -> Column:
    """Price level, or 2.0 when the map or key is missing or not numeric."""
    return F.coalesce(price_value(attrs), F.lit(DEFAULT_PRICE))


def restaurants_price_range(attrs: Column) -> Column:
    """Price level with three states: the value, NULL for an absent or
    non-numeric key, 0.0 when the map itself is NULL."""
    return F.when(attrs.isNull(), F.lit(0.0)).otherwise(price_value(attrs))


def meal_flag(attrs: Column, meal: str) -> Column:
    """1.0 when GoodForMeal contains ``'<meal>': True`` literally."""
    text = attrs.getItem("GoodForMeal")
    return F.when(text.contains(MEAL_PATTERNS[meal]), F.lit(1.0)).otherwise(F.lit(0.0))


def wifi_flag(attrs: Column) -> Column:
    """1.0 when WiFi is exactly ``free`` or ``paid``; quoted forms do not count."""
    return F.when(attrs.getItem("WiFi").isin(*WIFI_OFFERED), F.lit(1.0)).otherwise(F.lit(0.0))


def alcohol_value(attrs: Column) -> Column:
    """Raw Alcohol text; ``false`` for a missing key, ``0.0`` for a NULL map."""
    return (F.when(attrs.isNull(), F.lit(ALCOHOL_MAP_NULL))
            .otherwise(F.coalesce(attrs.getItem("Alcohol"), F.lit(ALCOHOL_KEY_ABSENT))))


def attribute_columns(attrs: Column) -> dict[str, Column]:
    """Every attribute feature, keyed by output column name."""
    cols: dict[str, Column] = {name: flag(attrs, key) for name, key in FLAG_KEYS.items()}
    cols.update({meal: meal_flag(attrs, meal) for meal in MEAL_PATTERNS})
    cols["price_range"] = price_range(attrs)
    cols["restaurants_price_range"] = restaurants_price_range(attrs)
    cols["wifi"] = wifi_flag(attrs)
    return cols
