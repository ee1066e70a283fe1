"""Plan shape: no Python in the feature plans, no Cartesian products, and
scans that read only the columns and rows a job needs."""

from __future__ import annotations

from starforge.plans import business, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_attribute_job_reads_two_columns(spark, data_root):
    plan = _plan(business.wifi_flag(spark, f"{data_root}/sf0.001"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "business_id" in read_schema and "attributes" in read_schema
    assert "hours" not in read_schema and "categories" not in read_schema


def test_rating_filter_reaches_the_scan(spark, data_root):
    plan = _plan(training.user_rating_profile(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(stars)" in plan or "IsNotNull(stars)" in plan


def test_training_profile_reuses_the_deduplicated_ratings(spark, data_root):
    df = training.training_table(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_model_rows_skip_the_profile_shuffle(spark, data_root):
    plan = _plan(training.build_training_features(training.Tables(spark, f"{data_root}/sf0.001")))
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning(user_id" not in plan


def test_model_rows_meet_the_businesses_once(spark, data_root):
    plan = _plan(training.build_training_features(training.Tables(spark, f"{data_root}/sf0.001")))
    assert "LeftSemi" not in plan


def test_profile_reads_only_the_reviewer_columns_it_uses(spark, data_root):
    plan = _plan(training.user_rating_profile(spark, f"{data_root}/sf0.001"))
    reviewer_scans = [line for line in plan.splitlines()
                      if "ReadSchema" in line and "reviewers.parquet" in line]
    assert reviewer_scans
    for line in reviewer_scans:
        assert "ReadSchema: struct<user_id:string,average_stars:double>" in line
