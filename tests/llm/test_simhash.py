"""SimHash fingerprints and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import simhash
from starforge.llm.components import connected


def groups_by_brute_force(ids: list, linked) -> dict:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(v >> k & 1 for v in values) > len(values))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one two", "Ä b c d e Ä b c", "x " * 3000, "a\x1cb c d e f"])
def test_fingerprint(text):
    assert simhash.simhash(text) == plain_fingerprint(text)


@pytest.mark.parametrize("tile", [3, 4096])
def test_links_connect_what_brute_force_connects(spark, tile):
    random.seed(5)
    prints = {0}
    while len(prints) < 120:
        base = random.choice(sorted(prints)) if random.random() < 0.7 else random.getrandbits(64)
        prints.add(base ^ sum({1 << random.randrange(64) for _ in range(random.randrange(6))}))
    values = dict(enumerate(sorted(prints)))
    rows = [(k, int(np.uint64(v).astype(np.int64))) for k, v in values.items()]
    table = spark.createDataFrame(rows, "id long, fingerprint long")
    expected = groups_by_brute_force(list(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    actual = {r.node: r.component for r in connected(simhash.links(table, 3, tile)).collect()}
    assert {k: actual.get(k, k) for k in values} == expected


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(200))
    rows = [(5, text), (3, text), (9, text.upper()), (4, None), (8, ""), (7, "something else entirely"), (None, text), (7, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("x")).withColumn("id", F.lit(1))
    groups = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(groups, key=str) == sorted(
        [(5, 3), (3, 3), (9, 3), (4, 4), (8, 4), (7, 7), (None, 3), (7, 7)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected(chain).collect()} == {0}
