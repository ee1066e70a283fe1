"""Small hand-built tables for unit tests.  Every row here is made up for
the tests; ids are short readable labels, not real identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.schemas import SCHEMAS

_DEFAULTS = {
    "businesses": {"name": "n", "address": "a", "city": "c", "state": "s", "postal_code": "p",
                   "latitude": 1.0, "longitude": 2.0, "stars": 3.0, "review_count": 5, "is_open": 1},
    "reviewers": {"name": "x", "review_count": 3, "useful": 0, "funny": 0, "cool": 0, "fans": 0,
                  "average_stars": 3.0, "compliment_note": 0, "compliment_hot": 0, "elite": ""},
}


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the table's declared schema; missing fields take a
    default (or NULL)."""
    schema = SCHEMAS[name]
    defaults = _DEFAULTS.get(name, {})
    data = [tuple(r.get(f.name, defaults.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


# Six businesses covering both price defaults, meal text, quoted WiFi,
# overnight closing, both closing-time tie branches, empty and NULL maps,
# and categories with and without spaces after the commas.
GOLDEN_BUSINESSES = [
    {"business_id": "b1", "attributes": {"RestaurantsPriceRange2": "3", "BusinessAcceptsCreditCards": "True",
                                         "RestaurantsTakeOut": "true", "RestaurantsDelivery": "False",
                                         "WiFi": "free", "Alcohol": "full_bar",
                                         "GoodForMeal": "{'breakfast': False, 'lunch': True, 'dinner': True, 'brunch': False}"},
     "hours": {"Monday": "9:30-22:0", "Tuesday": "10:0-22:0", "Wednesday": "8:0-23:0"},
     "categories": "Food, Bars"},
    {"business_id": "b2", "attributes": None, "hours": None, "categories": None,
     "latitude": None, "longitude": None},
    {"business_id": "b3", "attributes": {"WiFi": "no", "HasTV": "None"}, "hours": {"Monday": "0:0-0:0"},
     "categories": "Bars,Food"},
    {"business_id": "b4", "attributes": {}, "hours": {"Friday": "18:0-23:0", "Saturday": "18:0-2:0"},
     "categories": "Bars, Food, Cafes"},
    {"business_id": "b5", "attributes": {"WiFi": "u'free'", "RestaurantsPriceRange2": "1"},
     "hours": {"Monday": "7:0-17:0", "Tuesday": "7:0-22:0"}, "categories": "Food"},
    {"business_id": "b6", "attributes": {"WiFi": "paid", "ByAppointmentOnly": "TRUE"}, "hours": {},
     "categories": ""},
]


def by_id(df: DataFrame, key: str = "business_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
