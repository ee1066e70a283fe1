"""Grid search and forward selection find a planted signal in made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from starforge.plans import tuning


def _planted(spark, n=400):
    df = spark.range(n).select(
        F.col("id").cast("string").alias("review_id"),
        (F.col("id") % 5).cast("double").alias("signal"),
        ((F.col("id") * 7919) % 13).cast("double").alias("noise_a"),
        ((F.col("id") * 104729) % 17).cast("double").alias("noise_b"))
    return df.withColumn("label", F.col("signal") + F.lit(1.0))


def test_grid_search_reports_every_setting(spark):
    data = _planted(spark)
    out = tuning.grid_search(data, ["signal", "noise_a", "noise_b"],
                             {"max_depth": [1, 3], "max_iter": [3]}, num_folds=2, parallelism=2)
    rows = out.orderBy("rank").collect()
    assert len(rows) == 2 and [r["rank"] for r in rows] == [1, 2]
    assert rows[0]["mean_mse"] <= rows[1]["mean_mse"]


def test_grid_search_tells_searched_settings_apart(spark):
    out = tuning.grid_search(_planted(spark), ["signal", "noise_a"], {"min_instances_per_node": [1, 50], "max_iter": [2]},
                             num_folds=2, parallelism=2)
    assert {r.min_instances_per_node for r in out.collect()} == {1, 50}


def test_tree_counts_from_one_fit_equal_separate_fits(spark):
    rows = [(f"r{k}", float(k % 7) + (k % 3), float(k % 7), float(k % 11)) for k in range(300)]
    train = spark.createDataFrame(rows, "review_id string, label double, x double, y double")
    grid = {"max_depth": [1, 2], "subsampling_rate": [0.8]}
    together = tuning.grid_search(train, ["x", "y"], grid | {"max_iter": [4, 1, 2]}, num_folds=2).collect()
    apart = [row for size in (1, 2, 4) for row in tuning.grid_search(train, ["x", "y"], grid | {"max_iter": [size]}, num_folds=2).collect()]
    assert len(together) == 6 and [r["rank"] for r in together] == [1, 2, 3, 4, 5, 6]
    assert {tuple(r)[:5]: round(r.mean_mse, 9) for r in together} == {tuple(r)[:5]: round(r.mean_mse, 9) for r in apart}
