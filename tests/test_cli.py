"""The command line lists the jobs and runs one."""

from __future__ import annotations

import tempfile

from starforge.__main__ import jobs, main


def test_jobs_are_discovered():
    names = set(jobs())
    for expected in ("business_feature_table", "training_table", "rating_prediction_job",
                     "stream_ingest_ratings", "grid_search_tuning", "json_scan", "feature_null_report"):
        assert expected in names
    assert "saved_or_fitted" not in names and "default_model_dir" not in names


def test_runs_a_job_and_writes_parquet(spark, data_root):
    out = tempfile.mkdtemp(prefix="starforge-cli-") + "/top"
    assert main(["top_categories", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert main(["no_such_job", "x"]) == 2
