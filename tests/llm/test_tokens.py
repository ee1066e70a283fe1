"""Token counts and token files against the libraries they stand for."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import token_counts, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, WORDS = f"{FOLDER}/piece_bpe_32k.model", f"{FOLDER}/word_bpe_49k.json"
ODD_TEXTS = ["", " ", "  two  spaces ", "tab\tand\r\nline ends\n\n", "naïve CAFÉ 東京 🙂", "a" * 5000, "it's WE'LL 12,345.",
             "\x1c\x1d odd\x1f  　x", "<|endoftext|> </s> <s>", "word " * 3000, "ΣΑΣ ΟΔΟΣ", "é İ ﬁ ½", "▁ ▁▁a"]
any_text = st.text(st.characters(exclude_categories=["Cs"]), max_size=50)


@pytest.fixture(scope="module")
def pieces():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def words():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(WORDS)


def test_counts_equal_the_library(pieces):
    counter = token_counts.TokenCounter(PIECES)
    assert counter.counts(ODD_TEXTS) == [len(pieces.encode(t)) for t in ODD_TEXTS]

    @settings(max_examples=300, deadline=None)
    @given(any_text | st.text("ab ▁.\n", max_size=12))
    def same(text):
        assert counter.counts([text]) == [len(pieces.encode(text))]

    same()


def test_word_ids_equal_the_library(words):
    tokenizer = token_files.WordTokenizer(WORDS)
    for text in ODD_TEXTS:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == words.encode(text, add_special_tokens=False).ids, text[:30]

    @settings(max_examples=250, deadline=None)
    @given(any_text | st.text("aİKß.,!)\u0307 ", max_size=12))
    def same(text):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == words.encode(text, add_special_tokens=False).ids

    same()


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 300)))
def test_packed_values_come_back(values):
    control, data = token_files.pack(np.array(values, dtype=np.uint32))
    assert len(control) == -(-len(values) // 4)
    assert token_files.unpack(control, data, len(values)).tolist() == values


def test_count_column_with_odd_rows(spark, pieces):
    rows = [(k, t) for k, t in enumerate([*ODD_TEXTS, None, ODD_TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counted = docs.select("text", token_counts.token_count(spark, "text", PIECES).alias("n"))
    assert all(r.n == len(pieces.encode(r.text or "")) for r in counted.collect())
    assert counted.limit(0).collect() == []


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_files_give_back_every_document(spark, words, tmp_path, id_type):
    texts = dict(enumerate([*ODD_TEXTS, None] * 60))
    docs = spark.createDataFrame(list(texts.items())[::-1], "doc_id long, text string").repartition(5)
    ids = docs.select("doc_id", token_files.token_bytes(spark, "text", WORDS, 1, id_type).alias("ids"))
    token_files.write_blocks(ids, str(tmp_path), id_type)
    start = 0
    for row in token_files.read_blocks(spark, str(tmp_path)).orderBy("doc_id").collect():
        expected = [*words.encode(texts.pop(row.doc_id) or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)
    assert not texts


def test_files_of_an_empty_table(spark, tmp_path):
    token_files.write_blocks(spark.createDataFrame([], "doc_id long, ids binary"), str(tmp_path), "<u2")
    assert token_files.read_blocks(spark, str(tmp_path)).collect() == []
