"""From raw documents to tokens: quality selection, language identification,
near-duplicate removal, benchmark decontamination and byte-level BPE.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame`` over what
the stage before it kept.  All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import stages
from starforge.llm.components import stored

STAGES = [
    ("quality", stages.keep_good_quality),
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("tokens", stages.encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table; each stage's result
    is written to the shared work folder and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
