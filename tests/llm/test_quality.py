"""Importance resampling on made-up good and bad texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import quality


def test_kth_highest_is_exact_with_ties(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(0, 100, 3000), np.full(500, 7.5), [1e9, -1e9]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    ordered = np.sort(values)[::-1]
    for k in (1, 2, 700, 1500, len(values), len(values) + 5):
        assert quality.kth_highest(df, "x", k, bins=16, enough=50) == ordered[min(k, len(values)) - 1]
    assert quality.kth_highest(df, "x", 0) == float("inf")
    assert quality.kth_highest(df.limit(0), "x", 3) == float("inf")


def test_ratios_of_equal_corpora_are_zero_and_absent_grams_weigh_little():
    raw = np.array([1000, 500, 3, 0])
    assert np.allclose(quality.log_ratios(raw * 0, raw), 0)
    assert np.allclose(quality.log_ratios(raw * 9 + 9, raw), 0)
    ratios = quality.log_ratios(np.array([100, 0, 0, 0]), raw, mix=0.5)
    assert ratios[0] > 0 > ratios[1] >= np.log(0.5)


def table(spark):
    rng = random.Random(2)
    good = [f"the {rng.choice(['red', 'old', 'tall'])} house stands by the {rng.choice(['sea', 'road', 'hill'])} and "
            f"people {rng.choice(['like', 'know', 'paint'])} it every year" for _ in range(80)]
    bad = [" ".join(rng.choice(["$$$", "click", "###", "win!!!", "%%%", "free"]) for _ in range(25)) for _ in range(40)]
    rows = [(k, t, int(k < 80)) for k, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k % 2] + [(5000, 1), (3, None)], "doc_id long, quality int")
    return spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string"), labels


def test_good_documents_are_drawn_and_bad_ones_are_not(spark):
    docs, labels = table(spark)
    kept = {r.doc_id for r in quality.resample(docs, labels).collect()}
    assert not any(k >= 80 for k in kept) and len(kept) >= 70
    assert {r.doc_id for r in quality.resample(docs.repartition(7), labels).collect()} == kept
    assert quality.resample(docs, labels, keep=10).count() == 10


def test_odd_rows(spark):
    docs, labels = table(spark)
    odd = docs.union(spark.createDataFrame([(200, None), (201, ""), (None, "the old house"), (202, "free " * 50_000)], docs.schema))
    kept = {r.doc_id for r in quality.resample(odd.withColumn("n", F.lit(0)), labels).collect()}
    assert 202 not in kept
    assert quality.resample(docs.limit(0), labels).collect() == []
    assert quality.resample(docs, labels.limit(0)).count() > 0
