"""Streaming rating ingestion: validate, quarantine, drop repeated
deliveries, append to the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.ratings import invalid_reason, is_valid
from starforge.plans.outputs import output_path
from starforge.sources.schemas import RATINGS
from starforge.streaming.common import read_stream, run_to_end


def valid_unique_ratings(stream: DataFrame) -> DataFrame:
    """Valid ratings with repeated review_ids dropped.

    The stream keeps one state entry per review id seen (in the
    state store, partitioned by review id across tasks), so a copy is
    dropped however late it comes and no row is ever discarded for being
    late: the tables promise nothing about arrival order.
    """
    return stream.where(is_valid(F.col("stars"))).dropDuplicates(["review_id"])


def quarantine(stream: DataFrame) -> DataFrame:
    """Invalid ratings with the reason they were rejected."""
    return (stream.withColumn("reason", invalid_reason(F.col("stars")))
            .where(F.col("reason").isNotNull()))


def ingest_rating_stream(spark: SparkSession, stream: DataFrame, clean_path: str,
                         quarantine_path: str, checkpoint_path: str,
                         available_now: bool = True):
    """Start (and with ``available_now`` drain) the clean and quarantine
    streams; both append through the file sink's exactly-once commit log."""
    clean = (valid_unique_ratings(stream).writeStream.format("parquet")
             .option("path", clean_path).option("checkpointLocation", f"{checkpoint_path}/clean")
             .outputMode("append"))
    bad = (quarantine(stream).writeStream.format("parquet")
           .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint_path}/quarantine")
           .outputMode("append"))
    if available_now:
        clean, bad = clean.trigger(availableNow=True), bad.trigger(availableNow=True)
    queries = [clean.start(), bad.start()]
    if available_now:
        for q in queries:
            run_to_end(q)
    return queries


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(RATINGS).parquet(clean_path)


def stream_ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the rating table as a stream and return the clean table."""
    root = output_path(spark, tables_dir, "stream", "ratings")
    ingest_rating_stream(spark, read_stream(spark, tables_dir, "ratings"), f"{root}/clean",
                         f"{root}/quarantine", f"{root}/checkpoint")
    return read_clean(spark, f"{root}/clean")
