"""The jobs over a folder of small made-up tables: columns, types and values
against the tokenizer libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash

from starforge.llm import byte_bpe, queries
from tests.llm.test_simhash import groups_by_brute_force

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ITEM = "which river flows through the old town before it meets the cold northern sea"
TEXTS = {7: "Two words", 1: None, 2: "", 3: f"Notes. {ITEM}? More notes.", 12: "naïve café 東京 🙂", 5: "two WORDS", 30: "a b " * 6000}
VECTORS = {0: [1.0, 0.0], 50: [0.99, 0.05], 3: [0.0, 1.0], 4: None, 6: [0.0, 0.0], 100: [-1.0, 0.2], 8: [2.0, 0.01]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": (list(TEXTS.items()), "doc_id long, text string"),
        "benchmark": ([(1, ITEM), (2, None)], "item_id long, text string"),
        "embeddings": ([(k, v, "same") for k, v in VECTORS.items()], "vec_id long, embedding array<float>, label string"),
        "pages": ([(1, "u", "<html><body><article><p>Caf&eacute; &amp; bar near the old harbour opens at noon and serves "
                            "soup until the last boat has left.</p></article></body></html>"), (2, "v", None)],
                  "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def result(df, types: dict[str, str], key: str) -> dict:
    """Rows by their key, once the first columns have the names and types given."""
    assert dict(df.dtypes[:len(types)]) == types and df.columns[:len(types)] == list(types)
    rows = df.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: tuple(r)[:len(types)] for r in rows}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_byte_bpe_round_trip(spark, folder):
    import tiktoken

    with open(f"{TOKENIZERS}/{queries.BYTE_RANKS}", "rb") as lines:
        library = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(lines), special_tokens={})
    ids = {k: library.encode_ordinary(t or "") for k, t in TEXTS.items()}
    assert result(queries.byte_bpe_round_trip(spark, folder, TOKENIZERS), {
        "doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, "doc_id") == {
        k: (k, len(ids[k]), sha256(",".join(map(str, ids[k])).encode()), sha256((t or "").encode())) for k, t in TEXTS.items()}


def test_token_id_files(spark, folder):
    from tokenizers import Tokenizer

    library, expected, start = Tokenizer.from_file(f"{TOKENIZERS}/{queries.WORD_TOKENIZER}"), {}, 0
    for k in sorted(TEXTS):
        ids = np.array([*library.encode(TEXTS[k] or "", add_special_tokens=False).ids, queries.END_ID], dtype="<u4")
        expected[k] = (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert result(queries.token_id_files(spark, folder, TOKENIZERS), {
        "doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"}, "doc_id") == expected


def test_document_token_counts(spark, folder):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/{queries.PIECE_MODEL}")
    sizes = {k: len(library.encode(t or "")) for k, t in TEXTS.items()}
    assert max(sizes.values()) > queries.TOKEN_LIMIT
    assert result(queries.document_token_counts(spark, folder, TOKENIZERS), {
        "doc_id": "bigint", "n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean"}, "doc_id") == {
        k: (k, len((t or "").encode()), sizes[k], sizes[k] > queries.TOKEN_LIMIT) for k, t in TEXTS.items()}


def test_near_duplicate_documents(spark, folder):
    prints = {}
    for k, text in TEXTS.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[k] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = groups_by_brute_force(list(TEXTS), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert group[7] == 5 and group[2] == 1
    assert result(queries.near_duplicate_documents(spark, folder), {
        "doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"}, "doc_id") == {
        k: (k, f"{prints[k]:016x}", group[k]) for k in TEXTS}


def test_benchmark_leaks(spark, folder):
    rows = queries.benchmark_leaks(spark, folder)
    assert rows.columns == ["doc_id", "item_id", "coverage", "longest", "tiles"]
    assert [tuple(r) for r in rows.collect()] == [(3, 1, 1.0, len(ITEM.split()), 1)]


def test_page_texts(spark, folder):
    text = "Café & bar near the old harbour opens at noon and serves soup until the last boat has left."
    assert result(queries.page_texts(spark, folder), {
        "page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}, "page_id") == {
        1: (1, "u", text, len(text)), 2: (2, "v", "", 0)}


def test_near_duplicate_embeddings(spark, folder):
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v in VECTORS.items() if v and any(v)}

    def linked(a, b):
        return a != b and a in unit and b in unit and unit[a] @ unit[b] >= 0.98

    group = groups_by_brute_force(list(VECTORS), linked)
    assert result(queries.near_duplicate_embeddings(spark, folder), {
        "vec_id": "bigint", "n_links": "bigint", "component_id": "bigint", "kept": "boolean"}, "vec_id") == {
        k: (k, sum(linked(k, other) for other in VECTORS), group[k], group[k] == k) for k in VECTORS}


def test_highest_products(spark, folder):
    whole = {k: np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int) for k, v in VECTORS.items() if v}
    expected = set()
    for query in (0, 50, 100):
        ranked = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(ranked, 1)}
    rows = queries.highest_products(spark, folder).select("query_id", "rank", "vec_id", "score")
    assert dict(rows.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}
    assert {tuple(r) for r in rows.collect()} == expected
