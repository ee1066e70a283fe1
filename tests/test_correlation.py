"""Correlations of all pairs against a plain calculation per pair."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np

from starforge.operators.correlation import pair_correlations
from starforge.plans import training
from starforge.plans.features import MODEL_FEATURES
from tests.conftest import assert_same_rows


def by_pair(rows, names):
    out = []
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        both = [(r[i], r[j]) for r in rows if all(x is not None and math.isfinite(x) for x in (r[i], r[j]))]
        x, y = np.array(both, dtype=float).reshape(-1, 2).T
        varied = len(set(x.tolist())) > 1 and len(set(y.tolist())) > 1
        out.append((a, b, len(both), float(round(np.corrcoef(x, y)[0, 1], 6)) if varied else None))
    return out


def test_equals_each_pair_by_itself(spark):
    """Columns with gaps, a constant, one that is constant only beside another,
    one that is always missing, and large values far from zero."""
    draw = np.random.default_rng(4)
    names = ["a", "b", "gaps", "constant", "partly", "missing", "large"]
    rows = []
    for k in range(400):
        a = float(draw.normal())
        gap = [None, float("nan"), float("inf"), 2 * a + float(draw.normal())][k % 4]
        rows.append((a, float(draw.integers(0, 2)), gap, 0.1, 7.0 if k % 4 == 3 else a, None, 1e9 + 1000 * a + k % 5))
    schema = ", ".join(f"{n} double" for n in names)
    found = pair_correlations(spark.createDataFrame(rows, schema).repartition(5), names)
    assert_same_rows(found.collect(), by_pair(rows, names))
    assert pair_correlations(spark.createDataFrame([], schema), names).where("n = 0 and correlation is null").count() == 21


def test_job_covers_every_pair_of_features(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = training.feature_correlations(spark, tables)
    names = [*MODEL_FEATURES, "stars"]
    rows = training.build_training_features(training.Tables(spark, tables)).select(*names).collect()
    assert found.columns == ["feature_a", "feature_b", "n", "correlation"]
    assert_same_rows(found.collect(), by_pair(rows, names))
