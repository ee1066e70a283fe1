"""What surrounds each business: density, rivals, ratings nearby and the
distance to the nearest other one.

Positions fall into grid cells as high as the search radius, so a business
meets only the cells its radius touches.  A crowded cell is cut into pieces
that different tasks compare.  Businesses with nobody in reach search again
with a wider radius.  They lie at least the last radius apart, so few of them
share a wider cell, and each round compares a bounded number of them with any
other business.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.categories import pieces
from starforge.operators.joins import join_aggregate
from starforge.plans.modeling import materialize
from starforge.sources.readers import read_table

EARTH_KM = 6371.0
NEAR_KM = 2.0
WIDEN = 8
PIECE_ROWS = 4096
CELL = ["band", "column"]
# Cells are chosen for a little more than the radius, so rounding loses nobody.
MARGIN = 1 + 1e-6


def positioned(businesses: DataFrame) -> DataFrame:
    """Businesses with a position on Earth, as degrees and as a point ``x, y,
    z`` of the unit sphere, and their distinct categories."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return businesses.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        "business_id", "latitude", "longitude", "stars",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
        F.array_distinct(F.filter(pieces(F.col("categories"), trim=True), lambda c: c != "")).alias("labels"))


def _columns(band: Column, height: float) -> Column:
    """Cells around the Earth in a band; fewer toward the poles."""
    middle = F.radians((band + 0.5) * height - 90)
    return F.greatest(F.lit(1), F.floor(F.cos(middle) * (360 / height))).cast("bigint")


def _column(longitude: Column, columns: Column) -> Column:
    return F.floor((longitude + 180) / 360 * columns)


def in_cells(places: DataFrame, height: float) -> DataFrame:
    """Each place with the ``band, column`` it lies in."""
    staged = places.withColumn("band", F.floor((F.col("latitude") + 90) / height))
    columns = _columns(F.col("band"), height)
    return staged.withColumn("column", F.pmod(_column(F.col("longitude"), columns), columns))


def reached_cells(places: DataFrame, height: float) -> DataFrame:
    """Each place once for every cell within ``height`` degrees of it, across
    the date line and the poles too."""
    reach = height * MARGIN
    north = F.col("latitude") + 90
    staged = places.withColumn("band", F.explode(F.sequence(F.floor((north - reach) / height),
                                                            F.floor((north + reach) / height))))
    # Longitudes that a circle of this radius spans; all of them around a pole.
    span = (F.when(F.abs("latitude") + reach >= 90, F.lit(180.0)).otherwise(
        F.degrees(F.asin(math.sin(math.radians(min(reach, 90.0))) / F.cos(F.radians("latitude")))) * MARGIN))
    columns = _columns(F.col("band"), height)
    first, last = _column(F.col("longitude") - span, columns), _column(F.col("longitude") + span, columns)
    return (staged.withColumn("column", F.explode(F.sequence(first, F.least(last, first + columns - 1))))
            .withColumn("column", F.pmod(F.col("column"), columns)))


def compare(askers: DataFrame, others: DataFrame, radius_km: float, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``business_id, neighbours, rivals, mean_stars, nearest_km`` for the
    askers with another business at most ``radius_km`` away."""
    height = math.degrees(radius_km / EARTH_KM)
    placed = in_cells(others, height)
    cut = placed.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / piece_rows).alias("pieces"))
    placed = join_aggregate(placed, cut, CELL, "inner").select(
        *CELL, F.pmod(F.xxhash64("business_id"), "pieces").alias("piece"),
        *[F.col(c).alias(f"other_{c}") for c in ("business_id", "stars", "x", "y", "z", "labels")])
    asking = (join_aggregate(reached_cells(askers, height), cut, CELL, "inner")
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1))))
    chord = F.sqrt(sum((F.col(c) - F.col(f"other_{c}")) * (F.col(c) - F.col(f"other_{c}")) for c in "xyz"))
    km = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), chord / 2))
    pairs = (asking.drop("stars").join(placed, [*CELL, "piece"]).where("business_id != other_business_id")
             .withColumn("km", km).where(F.col("km") <= radius_km))
    return pairs.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("neighbours"),
        F.count_if(F.arrays_overlap("labels", "other_labels")).alias("rivals"),
        F.avg("other_stars").alias("mean_stars"), F.min("km").alias("nearest_km"))


def surroundings(businesses: DataFrame, near_km: float = NEAR_KM, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``business_id, neighbours, rivals, mean_stars, nearest_km`` per business;
    all NULL without a position.

    ``neighbours`` are the other businesses at most ``near_km`` away, and
    ``rivals`` those of them that share a category.  ``nearest_km`` has no
    limit.
    """
    spark = businesses.sparkSession
    places = materialize(spark, positioned(businesses), "positions")
    near = materialize(spark, compare(places, places, near_km, piece_rows), "neighbours")
    nearest, found, radius = near.select("business_id", "nearest_km"), near, near_km
    alone = places
    while radius < math.pi * EARTH_KM:
        alone = materialize(spark, alone.join(found.select("business_id"), "business_id", "left_anti"), "alone")
        if alone.isEmpty():
            break
        radius *= WIDEN
        found = materialize(spark, compare(alone, places, radius, piece_rows), "farther")
        nearest = nearest.unionByName(found.select("business_id", "nearest_km"))
    known = places.select("business_id", F.lit(0).cast("bigint").alias("none"))
    out = businesses.select("business_id")
    for more in (known, near.drop("nearest_km"), nearest):
        out = join_aggregate(out, more, "business_id", "left")
    return out.select("business_id", F.coalesce("neighbours", "none").alias("neighbours"),
                      F.coalesce("rivals", "none").alias("rivals"), "mean_stars", "nearest_km")


def neighbourhood_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours within 2 km, how many of them are rivals, their mean stars,
    and the distance to the nearest other business."""
    return surroundings(read_table(spark, tables_dir, "businesses"))
