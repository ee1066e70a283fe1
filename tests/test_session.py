"""The work folder is the shared folder named in spark.checkpoint.dir."""

from __future__ import annotations

from starforge.plans.outputs import output_path
from starforge.session import fresh_work_path, work_dir


def test_work_folder_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert work_dir(spark) == configured
    assert spark.sparkContext.getCheckpointDir()
    a, b = fresh_work_path(spark, "stage", "x"), fresh_work_path(spark, "stage", "x")
    assert a != b and a.startswith(configured)
    out1 = output_path(spark, "/data/one", "predictions")
    out2 = output_path(spark, "/data/two", "predictions")
    assert out1 != out2 and out1 == output_path(spark, "/data/one/", "predictions")
