"""Ingest jobs: read a source with its declared schema, check or clean it,
write the clean table, and return the written table read back.

Key checks run before anything is written, so a bad source never leaves a
half-clean table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.ratings import clean_ratings, quarantined_ratings
from starforge.sources.schemas import SCHEMAS


class KeyViolation(ValueError):
    """A dimension key is NULL or repeated."""


def require_unique_key(df: DataFrame, key: str) -> None:
    """Fail when ``key`` is NULL or repeated.

    One partially aggregated count per key; at most one offending key is
    brought back to report.
    """
    bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if bad:
        value, n = bad[0][key], bad[0]["n"]
        what = "NULL" if value is None else f"repeated ({n} rows)"
        raise KeyViolation(f"{key} {value!r} is {what}")


def write_table(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def read_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def ingest_dimension(spark: SparkSession, source: DataFrame, key: str, name: str,
                     out_path: str) -> DataFrame:
    """Check a dimension's key, then write it unchanged."""
    require_unique_key(source, key)
    write_table(source, out_path)
    return read_written(spark, out_path, name)


def ingest_checkins(spark: SparkSession, source: DataFrame, out_path: str) -> DataFrame:
    """One row per business_id; repeated rows are identical copies."""
    write_table(source.dropDuplicates(["business_id"]), out_path)
    return read_written(spark, out_path, "checkins")


def ingest_tips(spark: SparkSession, source: DataFrame, out_path: str) -> DataFrame:
    """Drop rows equal in every column (tips have no id)."""
    write_table(source.distinct(), out_path)
    return read_written(spark, out_path, "tips")


def ingest_ratings(spark: SparkSession, source: DataFrame, out_path: str,
                   quarantine_path: str) -> DataFrame:
    """Quarantine invalid stars with a reason, collapse copies by review_id,
    write the clean ratings.  Every input row is kept or quarantined."""
    write_table(quarantined_ratings(source), quarantine_path)
    write_table(clean_ratings(source), out_path)
    return read_written(spark, out_path, "ratings")


def ingest_pairs(spark: SparkSession, source: DataFrame, out_path: str) -> DataFrame:
    """Write the pairs to score unchanged, repeats included."""
    write_table(source, out_path)
    return read_written(spark, out_path, "holdout_pairs")
