"""Referential checks of fact tables against the dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import join_aggregate, known_keys, with_known_flag


def orphan_counts(source: str, facts: DataFrame, id_col: str, dim: DataFrame,
                  dim_key: str) -> DataFrame:
    """One row ``source, rows, orphan_rows, orphan_ids`` for one id column.

    Fact rows are first counted per id (partial aggregation collapses a hot
    id), so the join to the dimension sees one row per distinct id.
    """
    per_id = facts.groupBy(F.col(id_col).alias(dim_key)).agg(F.count(F.lit(1)).alias("n"))
    # No id repeats on either side, so there is no hot key to split.
    flagged = join_aggregate(per_id, known_keys(dim, dim_key, "known"), dim_key).withColumn(
        "known", F.coalesce("known", F.lit(False)))
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(~F.col("known"), F.lit(1))).cast("bigint").alias("orphan_ids"),
    ).select(F.lit(source).alias("source"), "rows", "orphan_rows", "orphan_ids")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def pair_known_status(pairs: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """The pairs with ``known_user`` and ``known_business`` flags."""
    out = with_known_flag(pairs, reviewers, "user_id", "known_user")
    return with_known_flag(out, businesses, "business_id", "known_business")


def unknown_id_pairs(pairs: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """One row counting pairs whose user, business, both or either is unknown.

    Pairs are counted per distinct (user, business) first, so repeated rows
    and the hot business collapse before the dimension joins.
    """
    per_pair = pairs.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = pair_known_status(per_pair, reviewers, businesses)
    u, b, n = ~F.col("known_user"), ~F.col("known_business"), F.col("n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return flagged.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("pairs"),
        total(u).alias("unknown_user"),
        total(b).alias("unknown_business"),
        total(u & b).alias("unknown_both"),
        total(u | b).alias("unknown_either"),
    )
