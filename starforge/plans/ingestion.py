"""Ingest jobs over a tables folder: read each source with its declared
schema, check or clean it, write the clean table and return it read back.

Sources are Parquet, or JSON lines or headered CSV with ``layout``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.ratings import invalid_reason
from starforge.plans.outputs import new_output_path
from starforge.session import fresh_work_path
from starforge.sources import ingest
from starforge.sources.readers import read_source
from starforge.sources.schemas import SCHEMAS


def ingest_reviewers(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """Reviewers unchanged; a NULL or repeated user_id fails the job."""
    return ingest.ingest_dimension(spark, read_source(spark, tables_dir, "reviewers", layout), "user_id",
                                   "reviewers", new_output_path(spark, tables_dir, "clean", "reviewers"))


def ingest_businesses(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """Businesses with string maps kept; a NULL or repeated business_id fails."""
    return ingest.ingest_dimension(spark, read_source(spark, tables_dir, "businesses", layout), "business_id",
                                   "businesses", new_output_path(spark, tables_dir, "clean", "businesses"))


def ingest_checkins(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """One check-in row per business_id."""
    return ingest.ingest_checkins(spark, read_source(spark, tables_dir, "checkins", layout),
                                  new_output_path(spark, tables_dir, "clean", "checkins"))


def ingest_tips(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """Tips without rows delivered twice."""
    return ingest.ingest_tips(spark, read_source(spark, tables_dir, "tips", layout),
                              new_output_path(spark, tables_dir, "clean", "tips"))


def ingest_photos(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """Photos unchanged; a NULL or repeated photo_id fails the job."""
    return ingest.ingest_dimension(spark, read_source(spark, tables_dir, "photos", layout), "photo_id",
                                   "photos", new_output_path(spark, tables_dir, "clean", "photos"))


def ingest_ratings(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """Valid ratings, one per review_id; invalid rows go to quarantine."""
    return ingest.ingest_ratings(spark, read_source(spark, tables_dir, "ratings", layout),
                                 new_output_path(spark, tables_dir, "clean", "ratings"),
                                 new_output_path(spark, tables_dir, "quarantine", "ratings"))


def ingest_holdout_pairs(spark: SparkSession, tables_dir: str, layout: str = "parquet") -> DataFrame:
    """The pairs to score, unchanged, repeats included."""
    return ingest.ingest_pairs(spark, read_source(spark, tables_dir, "holdout_pairs", layout),
                               new_output_path(spark, tables_dir, "clean", "holdout_pairs"))


# The layout in which the platform exports each source.
EXPORT_LAYOUTS = {"reviewers": "json", "businesses": "json", "checkins": "json", "tips": "json", "photos": "json",
                  "ratings": "csv", "holdout_pairs": "csv"}
_DIMENSION_KEYS = {"reviewers": "user_id", "businesses": "business_id", "photos": "photo_id"}


def _clean(spark: SparkSession, source: DataFrame, name: str, path: str, quarantine_path: str) -> DataFrame:
    if name in _DIMENSION_KEYS:
        return ingest.ingest_dimension(spark, source, _DIMENSION_KEYS[name], name, path)
    if name == "ratings":
        return ingest.ingest_ratings(spark, source, path, quarantine_path)
    steps = {"checkins": ingest.ingest_checkins, "tips": ingest.ingest_tips, "holdout_pairs": ingest.ingest_pairs}
    return steps[name](spark, source, path)


def _contents(clean: DataFrame) -> DataFrame:
    """One row: ``loaded`` rows, NULL cells, and cells with "" or an empty map."""
    nulls, empties = [], [F.lit(0)]
    for field in clean.schema.fields:
        column = F.col(field.name)
        nulls.append(column.isNull().cast("long"))
        if isinstance(field.dataType, (T.StringType, T.MapType)):
            size = F.length(column) if isinstance(field.dataType, T.StringType) else F.size(column)
            empties.append(F.coalesce((size == 0).cast("long"), F.lit(0)))

    def total(cells: list) -> F.Column:
        return F.coalesce(F.sum(reduce(lambda a, b: a + b, cells)), F.lit(0)).cast("long")

    return clean.agg(F.count(F.lit(1)).alias("loaded"), total(nulls).alias("null_values"), total(empties).alias("empty_values"))


def load_exports(spark: SparkSession, tables_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Load the platform's exports into the seven clean tables and report what
    each source delivered.

    ``tables_dir`` holds reviewers, businesses, checkins, tips and photos as
    JSON lines (``<name>.json``), and ratings and holdout_pairs as headered
    CSV (``<name>.csv``).  The clean tables are written to
    ``<clean_dir>/<name>.parquet``, a new folder by default, which the other
    jobs can read; invalid ratings go with their reason to ``quarantine`` in
    the same folder.

    One row per source: ``rows_read`` = ``quarantined`` + ``repeated`` +
    ``loaded``, and the clean table's NULL and empty cells.  A malformed JSON
    line, or a NULL or repeated reviewer, business or photo id, fails the job.
    """
    clean_dir = clean_dir or new_output_path(spark, tables_dir, "loaded")
    reports = []
    for name, layout in EXPORT_LAYOUTS.items():
        # Text is parsed once; the checks and counts read columns.
        staged = fresh_work_path(spark, "stage", name)
        read_source(spark, tables_dir, name, layout).write.parquet(staged)
        source = spark.read.schema(SCHEMAS[name]).parquet(staged)
        clean = _clean(spark, source, name, f"{clean_dir}/{name}.parquet", f"{clean_dir}/quarantine/{name}.parquet")
        invalid = F.count_if(invalid_reason(F.col("stars")).isNotNull()) if name == "ratings" else F.lit(0)
        read = source.agg(F.count(F.lit(1)).alias("rows_read"), invalid.cast("long").alias("quarantined"))
        # Two frames of one row each.
        reports.append((name, *read.first(), *_contents(clean).first()))
    rows = [(name, read, quarantined, read - quarantined - loaded, loaded, nulls, empties)
            for name, read, quarantined, loaded, nulls, empties in reports]
    return spark.createDataFrame(rows, "source string, rows_read long, quarantined long, repeated long, loaded long, "
                                       "null_values long, empty_values long")
