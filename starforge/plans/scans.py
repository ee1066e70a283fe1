"""Round trips through the original export layouts.

The original exports are JSON lines (one object per line) and headered
CSV.  These jobs write a table in that layout and read it back with the
declared-schema readers, so the readers are exercised on whole tables:
maps stay maps, NaN stays NaN, and CSV columns are found by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.outputs import new_output_path
from starforge.sources.readers import read_json_lines, read_pairs_csv, read_table
from starforge.sources.schemas import BUSINESSES


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses written as JSON lines and read back with the declared schema."""
    path = new_output_path(spark, tables_dir, "export", "business_json")
    read_table(spark, tables_dir, "businesses").write.json(path)
    return read_json_lines(spark, path, BUSINESSES)


def ratings_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout pairs written as headered CSV (columns reordered) and read back
    by name, with stars as a double."""
    path = new_output_path(spark, tables_dir, "export", "pairs_csv")
    pairs = read_table(spark, tables_dir, "holdout_pairs")
    pairs.select("stars", "business_id", "user_id").write.option("header", "true").csv(path)
    return read_pairs_csv(spark, path)
