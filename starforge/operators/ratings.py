"""Rating validity, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_STARS = 1.0
MAX_STARS = 5.0
REASON_NULL = "stars_null"
REASON_RANGE = "stars_out_of_range"


def invalid_reason(stars: Column) -> Column:
    """NULL for a valid star value, else why it is invalid."""
    return (F.when(stars.isNull(), F.lit(REASON_NULL))
            .when((stars < F.lit(MIN_STARS)) | (stars > F.lit(MAX_STARS)), F.lit(REASON_RANGE)))


def is_valid(stars: Column) -> Column:
    """A plain range predicate, so the Parquet scan can push it down."""
    return stars.isNotNull() & (stars >= F.lit(MIN_STARS)) & (stars <= F.lit(MAX_STARS))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose stars is a number between 1 and 5 inclusive."""
    return ratings.where(is_valid(F.col("stars")))


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Invalid rows with a ``reason`` column."""
    return (ratings.withColumn("reason", invalid_reason(F.col("stars")))
            .where(F.col("reason").isNotNull()))


def distinct_reviews(ratings: DataFrame) -> DataFrame:
    """One row per review_id.

    Rows sharing a review_id are identical copies, so dropping rows equal
    in every column keeps exactly one per id.  All columns are grouping
    keys, which plans as a hash aggregate with partial aggregation: a
    review delivered many times collapses before the shuffle.
    (``dropDuplicates(["review_id"])`` would need a sort-based aggregate to
    carry the other string columns.)
    """
    return ratings.distinct()


def clean_ratings(ratings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid ratings, one row per review_id, projected to ``columns``
    (which must include review_id) before de-duplication."""
    valid = valid_ratings(ratings)
    if columns is not None:
        valid = valid.select(*columns)
    return distinct_reviews(valid)
