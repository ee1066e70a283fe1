"""Business feature jobs: attributes, location, opening hours and categories.

Each job reads the business table with its declared schema and returns one
DataFrame.  Attribute, location and hours features are computed inside the
business row (no shuffle).  Category counts aggregate tokens with partial
aggregation, and the vocabulary is a top-k, not a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import attributes as A
from starforge.functions import hours as H
from starforge.functions.numeric import or_zero
from starforge.operators import categories as cat_ops
from starforge.operators import hours as hours_ops
from starforge.plans import features as feat
from starforge.sources.readers import read_table


def _businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "businesses")


def attribute_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 flags for the yes/no attributes; case-insensitive ``true`` only."""
    attrs = F.col("attributes")
    return _businesses(spark, tables_dir).select(
        "business_id", *[A.flag(attrs, key).alias(name) for name, key in A.FLAG_KEYS.items()])


def price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two price features, each with its own default for a missing value."""
    attrs = F.col("attributes")
    return _businesses(spark, tables_dir).select(
        "business_id", A.price_range(attrs).alias("price_range"),
        A.restaurants_price_range(attrs).alias("restaurants_price_range"))


def meal_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals a business is good for, searched in the GoodForMeal text."""
    attrs = F.col("attributes")
    return _businesses(spark, tables_dir).select(
        "business_id", *[A.meal_flag(attrs, meal).alias(meal) for meal in A.MEAL_PATTERNS])


def wifi_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.0 when WiFi is literally ``free`` or ``paid``."""
    return _businesses(spark, tables_dir).select(
        "business_id", A.wifi_flag(F.col("attributes")).alias("wifi"))


def alcohol_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw Alcohol text with the two default strings (not a model feature)."""
    return _businesses(spark, tables_dir).select(
        "business_id", A.alcohol_value(F.col("attributes")).alias("alcohol"))


def coordinates_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude with NULL or NaN replaced by 0.0."""
    return _businesses(spark, tables_dir).select(
        "business_id", or_zero(F.col("latitude")).alias("lat_f"),
        or_zero(F.col("longitude")).alias("long_f"))


def hours_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hours entry split into opening and closing times (``9:30`` is 9.3)."""
    return hours_ops.hours_entries(_businesses(spark, tables_dir))


def mean_opening_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean opening time over the listed days."""
    return hours_ops.hours_features(_businesses(spark, tables_dir)).select("business_id", "opening_time")


def closing_time_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent closing time, with the late/early tie rule."""
    return hours_ops.hours_features(_businesses(spark, tables_dir)).select("business_id", "closing_time")


def days_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed days; NULL without hours."""
    return _businesses(spark, tables_dir).select(
        "business_id", H.days_open(F.col("hours")).alias("days_open"))


def hours_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global fills for missing opening time, closing time and days open."""
    return hours_ops.hours_fill_values(hours_ops.hours_features(_businesses(spark, tables_dir)))


def filled_hours_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-business hours features with the global fills where missing."""
    businesses = _businesses(spark, tables_dir)
    per_business = hours_ops.hours_features(businesses)
    fills = hours_ops.collect_fills(hours_ops.hours_fill_values(per_business))
    return hours_ops.filled_hours_features(per_business, fills)


def decimal_hours_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing times read as H + M/60 hours."""
    return hours_ops.hours_features(_businesses(spark, tables_dir), decimal_hours=True).select(
        "business_id", "opening_time", "closing_time")


def category_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business's categories as trimmed tokens with their position."""
    return cat_ops.category_tokens(_businesses(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each category token occurs over all businesses."""
    return cat_ops.category_counts(category_tokens(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens, ranked, ties by category."""
    return cat_ops.top_categories(category_counts(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens estimated with a bounded-memory sketch."""
    return cat_ops.approx_top_categories(category_tokens(spark, tables_dir))


def _multi_hot(spark: SparkSession, tables_dir: str, trim: bool) -> DataFrame:
    businesses = _businesses(spark, tables_dir)
    vocabulary = cat_ops.collect_vocabulary(
        cat_ops.top_categories(cat_ops.category_counts(cat_ops.category_tokens(businesses))))
    return cat_ops.category_multi_hot(businesses, vocabulary, trim=trim)


def category_multi_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership in the top ten categories, matching untrimmed pieces."""
    return _multi_hot(spark, tables_dir, trim=False)


def category_multi_hot_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership in the top ten categories, matching trimmed pieces."""
    return _multi_hot(spark, tables_dir, trim=True)


def business_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40-column business feature row, vocabulary and fills over all businesses."""
    businesses = _businesses(spark, tables_dir)
    artefacts = feat.compute_artefacts(businesses)
    return feat.business_feature_table(
        businesses, read_table(spark, tables_dir, "checkins"), read_table(spark, tables_dir, "tips"),
        read_table(spark, tables_dir, "photos"), artefacts)
