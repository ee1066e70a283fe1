"""Corpus stages: each takes documents and returns those it keeps, with
their columns.  A null text counts as an empty one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import byte_bpe, decontamination, language, quality, simhash
from starforge.llm.components import stored
from starforge.llm.queries import BYTE_RANKS, held_out, read_table, tokenizer_file


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards the good ones."""
    weight, key = _unused(docs, "log_weight"), _unused(docs, "resampling_key")
    scored, share = quality.scored(docs, read_table(spark, tables_dir, "labels"), weight=weight, key=key)
    rows = stored(scored, "scored")
    return rows.where(F.col(key) >= quality.threshold(rows, share, weight, key)).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the models know; models learn from the
    labelled documents themselves."""
    models = language.train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return docs.where(~language.identify("text", models).getField("rejected"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each near-duplicate group.

    Of rows that repeat an id one stays.  Rows without an id belong to no
    group and all stay.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null")
    return (named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the digest of the text that decoding
    them gives back."""
    ranks = tokenizer_file(BYTE_RANKS)
    coded = docs.select("doc_id", byte_bpe.round_trip(spark, "text", ranks).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2("coded.bytes", 256).alias("decoded_sha256"))
