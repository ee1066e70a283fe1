"""Running tip and photo counts per business from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.outputs import output_path
from starforge.streaming.common import batch_upsert_writer, latest_per_key, read_stream, run_to_end


def running_counts(tips: DataFrame, photos: DataFrame) -> DataFrame:
    """Streaming aggregate of tips and photos per business_id (every row counts)."""
    tagged = (tips.select("business_id", F.lit(1).alias("t"), F.lit(0).alias("p"))
              .unionByName(photos.select("business_id", F.lit(0).alias("t"), F.lit(1).alias("p"))))
    return tagged.groupBy("business_id").agg(
        F.sum("t").cast("bigint").alias("tips"), F.sum("p").cast("bigint").alias("photos"))


def start_counts(counts: DataFrame, updates_path: str, checkpoint_path: str,
                 available_now: bool = True):
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_upsert_writer(updates_path))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        run_to_end(query)
    return query


def read_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    return latest_per_key(spark, updates_path, "business_id", ["tips", "photos"])


def stream_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips and photos per business id, kept current as both tables stream in."""
    root = output_path(spark, tables_dir, "stream", "activity")
    counts = running_counts(read_stream(spark, tables_dir, "tips"), read_stream(spark, tables_dir, "photos"))
    start_counts(counts, f"{root}/updates", f"{root}/checkpoint")
    return read_counts(spark, f"{root}/updates")
