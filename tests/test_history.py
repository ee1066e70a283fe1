"""Totals over earlier rows only."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from starforge.plans.history import known_before
from tests.builders import table
from tests.conftest import assert_same_rows


def test_the_future_changes_nothing(spark):
    draw = random.Random(4)
    start = datetime(2020, 3, 29)

    def moment():
        return start + timedelta(minutes=draw.randint(0, 300))

    rated = spark.createDataFrame(
        [(f"r{i}", draw.choice("uuv"), draw.choice("bbc"), moment(), float(draw.randint(1, 5))) for i in range(120)],
        "review_id string, user_id string, business_id string, rated_at timestamp_ntz, stars double")
    tips = table(spark, "tips", [{"business_id": draw.choice("bbcd"), "tip_at": moment()} for _ in range(60)])
    cut = F.lit(start + timedelta(minutes=150)).cast("timestamp_ntz")
    whole = known_before(rated, tips)
    assert whole.where("business_n > 0 and pair_n > 0 and tips > 0").count() > 50
    early = known_before(rated.where(F.col("rated_at") < cut), tips.where(F.col("tip_at") < cut))
    assert_same_rows(early.collect(), whole.where(F.col("rated_at") < cut).collect())
    for long_history in (20, 50):  # all histories are cut into hours, or some
        assert_same_rows(known_before(rated, tips, long_history).collect(), whole.collect())


def test_rows_move_once_for_businesses_and_once_for_users(spark):
    rated = spark.range(100).selectExpr("string(id) review_id", "string(id % 7) user_id", "string(id % 5) business_id",
                                        "timestamp_ntz '2020-01-01' + make_dt_interval(id) rated_at", "double(id % 5 + 1) stars")
    found = known_before(rated, table(spark, "tips", []))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tip_at" not in line]) == 2
