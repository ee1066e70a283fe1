"""What was known at the time of each rating.

Features taken over all ratings let a model see the future of the row it
learns from.  These are taken over earlier rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.joins import hot_keys
from starforge.operators.running import sums_before
from starforge.plans import features as feat
from starforge.plans.modeling import materialize
from starforge.plans.training import Tables

HISTORIES = {"user": ["user_id"], "business": ["business_id"], "pair": ["user_id", "business_id"]}
# Rows of a reviewer or business from which they are sorted hour by hour.
LONG_HISTORY = 10_000


def in_hours(rows: DataFrame, key: str, events: DataFrame, long_history: int) -> tuple[DataFrame, Column | None]:
    """``rows`` and the hour of each row whose key has a long history among
    ``events``, NULL for others; no column where no history is long."""
    long = hot_keys(events.select(key), key, long_history)
    if long.isEmpty():
        return rows, None
    flag = f"long_{key}"
    rows = rows.join(F.broadcast(long.select(key, F.lit(True).alias(flag))), key, "left")
    return rows, F.when(F.col(flag), F.date_trunc("hour", "rated_at"))


def known_before(rated: DataFrame, tips: DataFrame, long_history: int = LONG_HISTORY) -> DataFrame:
    """``rated`` (``review_id, user_id, business_id, rated_at, stars``) with the
    number and mean of earlier stars per user, business and pair of both, and
    the business's number of earlier tips.

    Only strictly earlier moments count.  Tips are events among those of their
    business, so that one pass over a business's time gives both.  Pairs follow
    users, whose rows already lie together.
    """
    base = rated.withColumns({"n": F.lit(1).cast("bigint"), "tips": F.lit(0).cast("bigint")})
    told = tips.groupBy("business_id", F.col("tip_at").alias("rated_at")).agg(F.count(F.lit(1)).alias("tips"))

    def with_history(rows: DataFrame, name: str, hour: Column | None, *more: str, same_rows: DataFrame | None = None) -> DataFrame:
        out = sums_before(rows, HISTORIES[name], "rated_at", hour, ["n", "stars", *more], same_rows, some_whole=True)
        return out.withColumns({f"{name}_n": F.col("before_n"),
                                f"{name}_mean": F.try_divide("before_stars", "before_n")}).drop("before_n", "before_stars")

    events = base.unionByName(told, allowMissingColumns=True)
    events, hour = in_hours(events, "business_id", rated.select("business_id").unionAll(tips.select("business_id")), long_history)
    out = with_history(events, "business", hour, "tips").where("review_id is not null")
    out, hour = in_hours(out, "user_id", rated, long_history)
    same_rows = None if hour is None else in_hours(base, "user_id", rated, long_history)[0]
    for name in ("user", "pair"):
        out = with_history(out, name, hour, same_rows=same_rows)
    return out.select(*rated.columns, *[f"{name}_{c}" for name in HISTORIES for c in ("n", "mean")],
                      F.col("before_tips").alias("tips"))


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every training rating, what earlier ratings and tips told about its
    reviewer and business."""
    t = Tables(spark, tables_dir)
    rated = feat.training_ratings(t.ratings, t.reviewers, t.businesses, more=("rated_at",))
    rated = materialize(spark, rated.select("review_id", "user_id", "business_id", "rated_at", "stars"), "history")
    return known_before(rated, t.tips)
