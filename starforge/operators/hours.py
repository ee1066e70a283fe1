"""Opening-hours tables, global fill values and filled features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import hours as H


def hours_entries(businesses: DataFrame) -> DataFrame:
    """One row per hours entry: ``business_id, day, open_time, close_time``.

    Times are read the legacy way (``9:30`` is 9.3); unreadable sides are NULL.
    """
    entries = businesses.select("business_id", F.explode("hours").alias("day", "value"))
    return entries.select(
        "business_id", "day",
        H.legacy_time(H.side(F.col("value"), 0)).alias("open_time"),
        H.legacy_time(H.side(F.col("value"), 1)).alias("close_time"),
    )


def hours_features(businesses: DataFrame, decimal_hours: bool = False) -> DataFrame:
    """``business_id, opening_time, closing_time, days_open`` per business."""
    out = H.with_hours_features(businesses.select("business_id", "hours"), decimal_hours=decimal_hours)
    return out.select("business_id", "opening_time", "closing_time", "days_open")


@dataclass(frozen=True)
class HoursFills:
    """Global stand-ins for a business without usable hours."""

    opening_fill: float | None
    opening_fill_present_only: float | None
    closing_fill: float | None
    days_open_fill: float | None


def hours_fill_values(features: DataFrame) -> DataFrame:
    """One row of fill values over all businesses of :func:`hours_features`.

    ``opening_fill`` divides the sum of known opening times by the number of
    all businesses (biased low on purpose, matching the established feature);
    ``opening_fill_present_only`` is the true mean.  ``closing_fill`` is the
    most frequent non-zero closing time, ties broken as for one business.
    ``days_open_fill`` is the mean number of listed days.

    One pass: businesses are grouped by closing time (partial aggregation
    leaves one row per distinct time per task), and a single global
    aggregate over the groups gives all four values.  Among the groups with
    the top count, ``max(struct(n, value))`` picks the latest time and
    ``max(struct(n, -value))`` the earliest, so no join is needed.
    """
    close = F.col("closing_time")
    groups = features.groupBy("closing_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("opening_time").alias("open_sum"), F.count("opening_time").alias("open_n"),
        F.sum("days_open").alias("days_sum"), F.count("days_open").alias("days_n"))
    usable = close.isNotNull() & (close != F.lit(0.0))
    latest = F.max(F.when(usable, F.struct(F.col("rows").alias("n"), close.alias("v"))))
    earliest = F.max(F.when(usable, F.struct(F.col("rows").alias("n"), (-close).alias("v"))))
    totals = groups.agg(
        F.sum("rows").alias("rows"), F.sum("open_sum").alias("open_sum"),
        F.sum("open_n").alias("open_n"), F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        latest["v"].alias("latest"), (-earliest["v"]).alias("earliest"))
    return totals.select(
        F.try_divide(F.coalesce(F.col("open_sum"), F.lit(0.0)), F.col("rows").cast("double")).alias("opening_fill"),
        F.try_divide(F.col("open_sum"), F.col("open_n").cast("double")).alias("opening_fill_present_only"),
        F.when(F.col("earliest") > F.lit(H.LATE_CLOSING_HOUR), F.col("latest"))
        .otherwise(F.col("earliest")).alias("closing_fill"),
        F.try_divide(F.col("days_sum").cast("double"), F.col("days_n").cast("double")).alias("days_open_fill"),
    )


def collect_fills(fills: DataFrame) -> HoursFills:
    """Bring the one-row fill table to the Spark driver (four numbers)."""
    row = fills.first()
    return HoursFills(row["opening_fill"], row["opening_fill_present_only"],
                      row["closing_fill"], row["days_open_fill"])


def filled_hours_features(features: DataFrame, fills: HoursFills) -> DataFrame:
    """Per-business hours features with the global fills where missing.

    A real 0.0 is a value and is kept.
    """
    def lit(v):
        return F.lit(v).cast("double")

    return features.select(
        "business_id",
        F.coalesce(F.col("opening_time"), lit(fills.opening_fill)).alias("opening_time_f"),
        F.coalesce(F.col("closing_time"), lit(fills.closing_fill)).alias("closing_time_f"),
        F.coalesce(F.col("days_open").cast("double"), lit(fills.days_open_fill)).alias("days_open_f"),
    )
