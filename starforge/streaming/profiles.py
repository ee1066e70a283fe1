"""Reviewer rating profiles maintained incrementally from the rating stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import join_dimension, keep_known
from starforge.plans.outputs import output_path
from starforge.sources.readers import read_table
from starforge.streaming.common import batch_upsert_writer, latest_per_key, read_stream, run_to_end
from starforge.streaming.ratings import valid_unique_ratings

_STATE_COLUMNS = ["n_ratings", "min_stars", "max_stars", "sq_dev_sum"]


def running_profiles(ratings: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Streaming per-user count, min, max and squared-deviation sum of valid,
    de-duplicated ratings of known users and businesses.  The reviewer and
    business tables are static lookups joined to each micro-batch."""
    rated = valid_unique_ratings(ratings)
    rated = join_dimension(rated, reviewers.select("user_id", "average_stars"), "user_id", "inner")
    rated = keep_known(rated, businesses, "business_id")
    dev = F.pow(F.col("stars") - F.col("average_stars"), 2)
    return rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"), F.sum(dev).alias("sq_dev_sum"))


def start_profiles(profiles: DataFrame, updates_path: str, checkpoint_path: str,
                   available_now: bool = True):
    writer = (profiles.writeStream.outputMode("update")
              .foreachBatch(batch_upsert_writer(updates_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def read_profiles(spark: SparkSession, updates_path: str) -> DataFrame:
    latest = latest_per_key(spark, updates_path, "user_id", _STATE_COLUMNS)
    return latest.withColumn("mean_sq_dev", F.col("sq_dev_sum") / F.col("n_ratings"))


def stream_user_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer profiles, updated as ratings stream in."""
    root = output_path(spark, tables_dir, "stream", "profiles")
    profiles = running_profiles(read_stream(spark, tables_dir, "ratings"),
                                read_table(spark, tables_dir, "reviewers"),
                                read_table(spark, tables_dir, "businesses"))
    start_profiles(profiles, f"{root}/updates", f"{root}/checkpoint")
    return read_profiles(spark, f"{root}/updates")
