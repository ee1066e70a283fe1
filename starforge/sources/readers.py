"""Readers for the source tables, always with a declared schema.

Tables are Parquet files or folders named ``<table>.parquet`` below a tables
folder.  The JSON-lines and headered CSV layouts of the original exports are
read by :func:`read_json_lines` and :func:`read_pairs_csv`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select only what they use.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines (one object per line) with a declared schema.

    Malformed lines fail the read instead of turning into NULL rows.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered ``user_id,business_id,stars`` CSV of rating pairs.

    Columns are selected by name and ``stars`` is cast to a double, so extra
    columns and column order do not matter.
    """
    raw = spark.read.option("header", "true").option("mode", "FAILFAST").csv(path)
    cols = [F.col("user_id").cast("string"), F.col("business_id").cast("string")]
    if "stars" in raw.columns:
        cols.append(F.expr("try_cast(stars as double)").alias("stars"))
    else:
        cols.append(F.lit(None).cast("double").alias("stars"))
    return raw.select(*cols)


def read_source(spark: SparkSession, tables_dir: str, name: str, layout: str = "parquet") -> DataFrame:
    """A source table as it was delivered, with its declared columns.

    ``layout`` is ``parquet``, ``json`` (JSON lines) or ``csv`` (headered,
    columns found by name), which is also the ending of the file or folder.
    A CSV value that does not read as its column's type is NULL; tables with
    map columns have no CSV form.
    """
    if layout == "parquet":
        return read_table(spark, tables_dir, name)
    path, schema = f"{tables_dir.rstrip('/')}/{name}.{layout}", SCHEMAS[name]
    if layout == "json":
        return read_json_lines(spark, path, schema)
    if layout != "csv" or any(isinstance(f.dataType, T.MapType) for f in schema.fields):
        raise ValueError(f"{name} cannot be read as {layout}")
    # Quotes inside quoted texts are doubled.  A null mark that no text holds keeps quoted empty texts apart from missing ones.
    raw = (spark.read.option("header", "true").option("mode", "FAILFAST").option("multiLine", "true")
           .option("escape", '"').option("nullValue", "\0").csv(path))
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def tables_fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """A short digest of the given tables' files: paths, sizes and
    modification times.

    Used to key saved artefacts (models, vocabularies) to the exact inputs
    they were computed from.  Files are listed with the ``binaryFile``
    source on any file system Spark can read; the content column is never
    selected, so no data is read, and each table is reduced to one row
    (file count, bytes, newest time and an order-free hash of the files).
    """
    digest = hashlib.sha256()
    for name in sorted(names):
        path = table_path(tables_dir, name)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .select("path", "length", "modificationTime"))
        row = files.agg(
            F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"),
            F.max("modificationTime").cast("string").alias("newest"),
            F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)).alias("h"),
        ).first()
        digest.update(f"{path}|{row['n']}|{row['bytes']}|{row['newest']}|{row['h']}".encode())
    return digest.hexdigest()[:16]
