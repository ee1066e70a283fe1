"""Activity counts and referential checks of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators import activity as act
from starforge.operators import integrity
from starforge.operators.joins import join_aggregate
from starforge.sources.readers import read_table


def checkin_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-in slot entries per business; 0 without a check-in record."""
    businesses = read_table(spark, tables_dir, "businesses").select("business_id")
    slots = act.checkin_slots(read_table(spark, tables_dir, "checkins"))
    return join_aggregate(businesses, slots, "business_id", "left").select(
        "business_id", F.coalesce("checkin_slots", F.lit(0)).cast("bigint").alias("checkin_slots"))


def tip_photo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips and photos per business id found in either table, known or not."""
    return act.tip_photo_counts(read_table(spark, tables_dir, "tips"),
                                read_table(spark, tables_dir, "photos"))


def activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-in slots, tips and photos for every business, 0 for none."""
    return act.activity_counts(*(read_table(spark, tables_dir, t)
                                 for t in ("businesses", "checkins", "tips", "photos")))


# Fact id columns checked against a dimension: source name, table, column.
ORPHAN_SOURCES = [
    ("checkins.business_id", "checkins", "business_id"),
    ("tips.business_id", "tips", "business_id"),
    ("tips.user_id", "tips", "user_id"),
    ("photos.business_id", "photos", "business_id"),
    ("ratings.user_id", "ratings", "user_id"),
    ("ratings.business_id", "ratings", "business_id"),
    ("holdout_pairs.user_id", "holdout_pairs", "user_id"),
    ("holdout_pairs.business_id", "holdout_pairs", "business_id"),
]


def orphan_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids per fact id column that match no dimension row."""
    dims = {"business_id": read_table(spark, tables_dir, "businesses"),
            "user_id": read_table(spark, tables_dir, "reviewers")}
    parts = [integrity.orphan_counts(source, read_table(spark, tables_dir, table), col,
                                     dims[col], col)
             for source, table, col in ORPHAN_SOURCES]
    return integrity.union_all(parts)


def unknown_id_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout pairs whose reviewer, business, both or either is unknown."""
    return integrity.unknown_id_pairs(*(read_table(spark, tables_dir, t)
                                        for t in ("holdout_pairs", "reviewers", "businesses")))


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent ids of each fact id column with their share
    of the column's rows: the skew the joins on that column must absorb.

    Per source: ids are counted with partial aggregation, the top ids are a
    bounded top-k, and the share divides by the column's row total.  Ties
    rank by id.
    """
    parts = []
    for source, table, col in ORPHAN_SOURCES:
        facts = read_table(spark, tables_dir, table)
        counts = facts.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        order = [F.col("rows").desc(), F.col("id").asc()]
        best = counts.orderBy(*order).limit(top)
        total = counts.agg(F.sum("rows").alias("total"))
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        # ``total`` is a single-row aggregate; a stacked union and a window
        # over at most ``top`` + 1 rows attach it without a join.
        stacked = ranked.select("rank", "id", "rows", F.lit(None).cast("bigint").alias("total")) \
            .unionByName(total.select(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("id"),
                                      F.lit(None).cast("bigint").alias("rows"), "total"))
        with_total = stacked.withColumn("total", F.max("total").over(Window.partitionBy(F.lit(0))))
        parts.append(with_total.where(F.col("rank").isNotNull()).select(
            F.lit(source).alias("source"), "rank", "id", F.col("rows").cast("bigint"),
            (F.col("rows") / F.col("total")).alias("share")))
    return integrity.union_all(parts)
