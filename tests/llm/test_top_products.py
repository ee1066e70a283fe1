"""Exact top products against multiplying everything."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import top_products as search
from starforge.llm.top_products import TopProducts, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_hand(rows, k=5):
    whole = {}
    for key, vector, *_ in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            whole[key] = [math.floor(256 * float(np.float32(x))) for x in vector]
    out = set()
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items()
                        if i != query and len(v) == len(whole[query]))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def made_up_rows():
    draw = np.random.default_rng(11)
    centres = draw.standard_normal((12, 16))
    rows = []
    for k in range(900):
        near = centres[k % 12] + (0.02 if k % 3 else 1.0) * draw.standard_normal(16)
        rows.append((k, (near * draw.choice([0.1, 1.0, 5.0])).tolist(), 0, "x"))
    copies = [(1000 + k, rows[50][1], 0, "x") for k in range(300)]
    odd = [(2000, None, 0, "x"), (2050, [0.0] * 16, 0, "x"), (2001, [None] * 16, 0, "x"), (2100, [float("nan")] * 16, 0, "x"),
           (2002, [float("inf")] + [1.0] * 15, 0, "x"), (2150, [1.0, -2.0], 0, "x"), (2003, [3.0, 4.0], 0, "x"), (2004, [], 0, "x"),
           (2200, [30000.0] * 16, 0, "x"), (2005, [30000.5] * 15 + [-1.0], 0, "x")]
    return rows + copies + odd


@pytest.mark.parametrize("block", [20, 32768])
def test_equals_all_products(spark, block, monkeypatch):
    monkeypatch.setattr(search, "SEED_VECTORS", 40)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = top_products(table, table.where("vec_id % 50 = 0"), block=block)
    assert {tuple(r) for r in found.collect()} == by_hand(rows)


def test_each_way_of_searching_finds_the_same():
    draw = np.random.default_rng(2)
    vectors = np.repeat(draw.standard_normal((60, 24)), 10, axis=0) + 0.001 * draw.standard_normal((600, 24))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1)[:, None] * draw.uniform(0.97, 1, (600, 1)))
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths)
    queries = TopProducts(np.arange(600)[::7], vectors[::7], 3)
    used = []
    plain = queries._by_coordinate
    queries._by_coordinate = lambda *a: used.append(plain(*a)) or used[-1]
    for part in np.array_split(order, 2):
        queries.search(part, vectors[part], lengths[part])
    assert any(u.any() for u in used)
    products = vectors[::7] @ vectors.T
    products[np.arange(len(queries.ids)), queries.ids] = -np.inf
    assert np.array_equal(queries.found, np.argsort(-products, axis=1, kind="stable")[:, :3])


def test_long_vectors_are_multiplied_as_integers(spark):
    """Products beyond 2^53 differ by one, which doubles cannot tell."""
    big = 2.0 ** 21
    rows = [(0, [big, big], 0, ""), (1, [big, big], 0, ""), (2, [big, big + 1 / 4], 0, ""), (3, [1e30, 1.0], 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = top_products(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 2 * 2 ** 58 + 64 * 2 ** 29), (1, 2 * 2 ** 58)]


def test_empty_tables(spark):
    table = spark.createDataFrame(made_up_rows()[:60], SCHEMA)
    assert top_products(table.limit(0), table.limit(0)).collect() == []
    assert top_products(table, table.limit(0)).collect() == []
    found = top_products(table.where(F.col("vec_id") == 50), table).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(k, 1, 50) for k in range(60) if k != 50]
