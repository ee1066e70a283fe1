"""Check-in, tip and photo counts per business.

Counts are aggregated before any join, so the hot business key is reduced
by partial (map-side) aggregation and the joins only ever see one row per
business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import join_aggregate


def checkin_slots(checkins: DataFrame) -> DataFrame:
    """``(business_id, checkin_slots)``: entries in the business's slot map.

    Rows repeated for a business are identical copies, so the maximum over
    them is the count of any one.
    """
    return (checkins.groupBy("business_id")
            .agg(F.max(F.coalesce(F.size("time"), F.lit(0))).cast("bigint").alias("checkin_slots")))


def tip_photo_counts(tips: DataFrame, photos: DataFrame) -> DataFrame:
    """Tips and photos per business id found in either table.

    One union and one aggregation instead of two aggregations and a full
    outer join.
    """
    tagged = (tips.select("business_id", F.lit(1).alias("t"), F.lit(0).alias("p"))
              .unionByName(photos.select("business_id", F.lit(0).alias("t"), F.lit(1).alias("p"))))
    return tagged.groupBy("business_id").agg(
        F.sum("t").cast("bigint").alias("tips"), F.sum("p").cast("bigint").alias("photos"))


def activity_counts(businesses: DataFrame, checkins: DataFrame, tips: DataFrame,
                    photos: DataFrame) -> DataFrame:
    """Check-in slots, tips and photos for every business; 0 when none."""
    counts = tip_photo_counts(tips, photos)
    base = businesses.select("business_id")
    out = join_aggregate(base, checkin_slots(checkins), "business_id", "left")
    out = join_aggregate(out, counts, "business_id", "left")
    return out.select(
        "business_id",
        F.coalesce("checkin_slots", F.lit(0)).cast("bigint").alias("checkin_slots"),
        F.coalesce("tips", F.lit(0)).cast("bigint").alias("tips"),
        F.coalesce("photos", F.lit(0)).cast("bigint").alias("photos"),
    )
