"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.embeddings import near_duplicates
from tests.llm.test_simhash import groups_by_brute_force

SCHEMA = "vec_id long, embedding array<float>, label string"


@pytest.mark.parametrize("tile", [4, 1024])
def test_links_equal_all_pairs(spark, tile):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 24))
    vectors = [(centres[k % 6] + 0.12 * draw.standard_normal(24)).astype(np.float32) for k in range(90)]
    vectors += vectors[:10] + [v * 4 for v in vectors[10:15]]
    labels = ["a" if k % 7 else "b" for k in range(len(vectors))]
    unit = [v.astype(float) / np.linalg.norm(v.astype(float)) for v in vectors]

    def linked(a, b):
        return a != b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98

    ids = range(len(vectors))
    root = groups_by_brute_force(list(ids), linked)
    table = spark.createDataFrame([(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))], SCHEMA)
    rows = near_duplicates(table, tile=tile).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {
        k: (sum(linked(k, j) for j in ids), root[k], root[k] == k) for k in ids}


def test_odd_rows_stand_alone(spark):
    same = [1.0, 2.0, 3.0]
    rows = [(1, same, "a"), (2, same, "a"), (3, same, None), (4, None, "a"), (5, [0.0] * 3, "a"), (6, [0.0] * 3, "a"),
            (7, [1.0, float("nan"), 3.0], "a"), (8, [1.0, None, 3.0], "a"), (9, [float("inf"), 2.0, 3.0], "a"),
            (10, [], "a"), (11, [1.0, 2.0], "a"), (12, [1e30, 2e30, 3e30], "a"), (13, same, "b")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("bucket", F.lit("x"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(table).collect()}
    assert found == {k: (2, 1) if k in (1, 2, 12) else (0, k) for k in range(1, 14)}
    assert near_duplicates(table.limit(0)).collect() == []
