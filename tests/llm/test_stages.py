"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from starforge.llm import queries, stages

ITEM = "name the third planet that was found beyond the belt of small stones near the old red star"


def sentence(rng: random.Random, words: int = 60) -> str:
    return " ".join(rng.choices(["kato", "miru", "neso", "lape", "tomi", "ruka", "sone", "pela"], k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [sentence(rng) for _ in range(120)]
    junk = [" ".join(rng.choices(["$$$", "###", "%%%", "&&&"], k=60)) for _ in range(30)]
    texts = dict(enumerate([*good, *junk]))
    texts |= {200: good[3], 201: good[3] + " ka", 202: f"{good[4]} {ITEM} {good[5]}", 203: None, 204: ""}
    # Columns named as the stages' own working columns must pass through.
    rows = [(k, t, "xx", f"s{k % 3}", k, 1.5, "mine", "keep") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, log_weight double, "
                                "first string, component_id string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 120), 0) for k in range(0, 150, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = stages.keep_good_quality(spark, docs, folder)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns
    assert not kept & set(range(120, 150)) and len(kept & set(range(120))) >= 110
    known = stages.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    assert {r.doc_id for r in known.collect()} == set(range(120)) | {200, 201, 202}
    single = stages.keep_one_of_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns
    ids = {r.doc_id for r in single.collect()}
    assert 3 in ids and 200 not in ids and 203 in ids and 204 not in ids and set(range(120)) <= ids
    clean = stages.drop_benchmark_leaks(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {202}


def test_repeated_and_missing_ids(spark, folder):
    docs = spark.createDataFrame([(1, "ka to"), (1, "ka to"), (None, "mi ru"), (None, "mi ru"), (2, "ka to")], "doc_id long, text string")
    left = stages.keep_one_of_near_duplicates(spark, docs, folder).collect()
    assert sorted(map(tuple, left), key=str) == [(1, "ka to"), (None, "mi ru"), (None, "mi ru")]


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 100 <= len(rows) <= 121
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(len(r.ids) == r.n_tokens > 0 for r in rows)
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.collect() == []


def test_held_out_quarter(spark):
    share = spark.range(4000).withColumnRenamed("id", "doc_id").where(queries.held_out()).count() / 4000
    assert 0.2 < share < 0.3
