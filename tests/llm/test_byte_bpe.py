"""Byte-level BPE against the tiktoken library and exact round trips."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = ["", " ", "a", "  two  spaces ", "tab\tand\r\nline ends\n\n\n", "naïve café 東京 🙂🙂", "a" * 5000, "it's WE'LL 12345",
             "\x1c\x1d odd\x1f separators  　", "<|endoftext|>", "word " * 3000, "\0"]


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as lines:
        return byte_bpe.read_ranks(lines)


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.Vocabulary(ranks)


def test_encoder_equals_the_library(ranks, library):
    encoder = byte_bpe.TextEncoder(ranks)
    for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS)):
        assert ids.tolist() == library.encode_ordinary(text), text[:30]

    @settings(max_examples=150, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
    def any_text(text):
        assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)

    any_text()


def test_appends_and_edits_equal_encoding_afresh(vocabulary):
    table = byte_bpe.PrefixTable(vocabulary, b"internationali")
    table.append(b"sation of the unbelievable")
    assert table.tokens() == vocabulary.merge(b"internationalisation of the unbelievable")
    table.replace(5, 8, b"-xyz-")
    expected = b"inter-xyz-ionalisation of the unbelievable"
    assert table.data == expected
    assert table.tokens() == vocabulary.merge(expected)


def test_an_edit_leaves_far_entries_alone(vocabulary):
    table = byte_bpe.PrefixTable(vocabulary, b"the cat sat on the mat. " * 100)
    assert table.replace(10, 11, b"x") < 1000
    assert table.tokens() == vocabulary.merge(table.data)


def test_columns_round_trip_with_odd_rows(spark, library):
    rows = [(k, t, "x") for k, t in enumerate(ODD_TEXTS)] + [(99, None, None), (1, ODD_TEXTS[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = docs.select("doc_id", "text", byte_bpe.encode(spark, "text", RANKS).alias("codes"))
    for row in coded.select("*", byte_bpe.decode(spark, "codes", RANKS).alias("back")).collect():
        assert row.codes == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert coded.limit(0).collect() == []


def test_round_trip_takes_one_worker(spark, library):
    docs = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, None]], "text string")
    coded = docs.select("text", byte_bpe.round_trip(spark, "text", RANKS).alias("coded")).select("text", "coded.*")
    for row in coded.collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    plan = coded.selectExpr("size(ids)", "sha2(bytes, 256)")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
