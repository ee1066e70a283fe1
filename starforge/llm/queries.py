"""The operators of this package as jobs over a folder of tables: functions
of ``(spark, tables_dir)``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label).  Tokenizer
files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (alignment, byte_bpe, decontamination, embeddings, html_text, language, phrases, quality,
                           simhash, token_counts, token_files, top_products, toxicity)
from starforge.session import fresh_work_path

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3
END_ID = 1
QUERY_STEP = 50


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of the documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled rest."""
    docs = read_table(spark, tables_dir, "documents")
    models = language.train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out().alias("held_out"), language.identify("text", models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.entropy",
                        "found.rejected")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    coded = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.round_trip(spark, "text", ranks).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("coded.bytes", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs.where(~held_out()).join(labels, "doc_id"))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity("text", model).alias("score")).select(
        "*", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to match the texts labelled good."""
    return quality.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                   output_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to compact files, and describe the
    documents as the files give them back."""
    from starforge.llm.components import stored

    path = output_dir or fresh_work_path(spark, "llm", "token_files")
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    id_type = token_files.smallest_type(tokenizer)
    ids = token_files.token_bytes(spark, "text", tokenizer, END_ID, id_type)
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), ids.alias("ids"))
    token_files.write_blocks(stored(docs, "token_ids"), path, id_type)
    return token_files.read_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens."""
    count = token_counts.token_count(spark, "text", tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together most against chance."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
                           tokenizer_file(PIECE_MODEL, tokenizer_dir))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors of highest inner product with every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
