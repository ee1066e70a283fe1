"""Activity counts, the training and scoring joins, and reviewer profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators import activity as act
from starforge.operators import integrity
from starforge.plans import features as feat
from tests.builders import GOLDEN_BUSINESSES, by_id, table


def _activity(spark):
    checkins = table(spark, "checkins", [
        {"business_id": "b1", "time": {"Fri-18": 3, "Fri-19": 1, "Sat-12": 7}},
        {"business_id": "b1", "time": {"Fri-18": 3, "Fri-19": 1, "Sat-12": 7}},  # delivered twice
        {"business_id": "b3", "time": {}},
        {"business_id": "b9", "time": {"Mon-1": 1}}])
    tips = table(spark, "tips", [{"business_id": b, "user_id": "u1", "compliment_count": 0}
                                 for b in ("b1", "b1", "b3", "b9")])
    photos = table(spark, "photos", [{"photo_id": "p1", "business_id": "b4", "caption": ""}])
    return checkins, tips, photos


def test_activity_counts_golden(spark):
    checkins, tips, photos = _activity(spark)
    businesses = table(spark, "businesses", GOLDEN_BUSINESSES)
    got = by_id(act.activity_counts(businesses, checkins, tips, photos))
    assert set(got) == {"b1", "b2", "b3", "b4", "b5", "b6"}
    assert (got["b1"]["checkin_slots"], got["b1"]["tips"], got["b1"]["photos"]) == (3, 2, 0)
    assert (got["b3"]["checkin_slots"], got["b3"]["tips"]) == (0, 1)
    assert got["b4"]["photos"] == 1 and got["b2"]["tips"] == 0
    counts = by_id(act.tip_photo_counts(tips, photos))
    assert counts["b9"] == {"business_id": "b9", "tips": 1, "photos": 0}
    assert counts["b4"] == {"business_id": "b4", "tips": 0, "photos": 1}


def _ratings(spark):
    reviewers = table(spark, "reviewers", [{"user_id": "u1", "average_stars": 4.0},
                                           {"user_id": "u2", "average_stars": 3.0}])
    ratings = table(spark, "ratings", [
        {"review_id": f"r{i}", "user_id": u, "business_id": b, "stars": s}
        for i, (u, b, s) in enumerate([("u1", "b1", 5.0), ("u1", "b3", 2.0), ("u1", "b9", 1.0),
                                       ("u2", "b1", 3.0), ("u9", "b1", 4.0)])]
        + [{"review_id": "r0", "user_id": "u1", "business_id": "b1", "stars": 5.0},  # a copy
           {"review_id": "rx", "user_id": "u1", "business_id": "b1", "stars": 0.0},  # invalid
           {"review_id": "ry", "user_id": "u2", "business_id": "b1", "stars": None}])
    return reviewers, ratings


def test_training_rows_and_profiles_golden(spark):
    reviewers, ratings = _ratings(spark)
    businesses = table(spark, "businesses", GOLDEN_BUSINESSES)
    rows = feat.training_ratings(ratings, reviewers, businesses)
    assert sorted(r["review_id"] for r in rows.collect()) == ["r0", "r1", "r3"]
    prof = by_id(feat.training_profiles(ratings, reviewers, businesses), "user_id")
    assert prof["u1"] == {"user_id": "u1", "n_ratings": 2, "min_stars": 2.0, "max_stars": 5.0,
                          "sq_dev_sum": 5.0, "mean_sq_dev": 2.5}
    assert prof["u2"] == {"user_id": "u2", "n_ratings": 1, "min_stars": 3.0, "max_stars": 3.0,
                          "sq_dev_sum": 0.0, "mean_sq_dev": 0.0}


def test_scoring_table_keeps_every_pair(spark):
    reviewers, ratings = _ratings(spark)
    businesses = table(spark, "businesses", GOLDEN_BUSINESSES)
    checkins, tips, photos = _activity(spark)
    artefacts = feat.compute_artefacts(businesses)
    bf = feat.business_feature_table(businesses, checkins, tips, photos, artefacts)
    pairs = table(spark, "holdout_pairs", [{"user_id": u, "business_id": b, "stars": 4.0}
                                           for u, b in [("u1", "b1"), ("u9", "b1"), ("u1", "b9"), ("u1", "b1")]])
    out = feat.scoring_table(pairs, reviewers, bf, feat.training_profiles(ratings, reviewers, businesses))
    rows = out.collect()
    assert len(rows) == 4
    unknown_business = [r for r in rows if r["business_id"] == "b9"][0]
    assert all(unknown_business[c] is None for c in feat.BUSINESS_COLUMNS)
    unknown_user = [r for r in rows if r["user_id"] == "u9"][0]
    assert unknown_user["average_stars"] is None and unknown_user["n_ratings"] is None
    assert unknown_user["business_stars"] == 3.0


def test_business_feature_table_golden(spark):
    businesses = table(spark, "businesses", GOLDEN_BUSINESSES)
    checkins, tips, photos = _activity(spark)
    artefacts = feat.compute_artefacts(businesses)
    assert artefacts.vocabulary == ["Food", "Bars", "Cafes"]
    got = by_id(feat.business_feature_table(businesses, checkins, tips, photos, artefacts))
    assert list(got["b1"]) == ["business_id", *feat.BUSINESS_COLUMNS]
    assert got["b1"]["restaurants_takeout"] == got["b1"]["takeout"] == 1.0
    assert got["b2"]["opening_time_f"] == pytest.approx(34.1 / 6)
    assert got["b1"]["checkin_slots"] == 3 and got["b4"]["photos"] == 1


def test_unknown_pairs_and_orphans(spark):
    reviewers, ratings = _ratings(spark)
    businesses = table(spark, "businesses", GOLDEN_BUSINESSES)
    pairs = table(spark, "holdout_pairs", [{"user_id": u, "business_id": b, "stars": 3.0}
                                           for u, b in [("u1", "b1"), ("u9", "b1"), ("u9", "b9"),
                                                        ("u1", "b9"), ("u9", "b9")]])
    row = integrity.unknown_id_pairs(pairs, reviewers, businesses).first().asDict()
    assert row == {"pairs": 5, "unknown_user": 3, "unknown_business": 3, "unknown_both": 2, "unknown_either": 4}
    orphans = integrity.orphan_counts("ratings.user_id", ratings, "user_id", reviewers, "user_id").first()
    assert (orphans["rows"], orphans["orphan_rows"], orphans["orphan_ids"]) == (8, 1, 1)


def test_salted_join_equals_plain_join(spark):
    from starforge.operators.joins import hot_keys, join_dimension, salted_join
    # One key carries most of the fact rows; one fact key has no dimension row.
    fact = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("k0")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("v"))
    fact = fact.unionByName(spark.createDataFrame([("missing", 1)], "key string, v long"))
    dim = spark.range(50).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                 (F.col("id") * 10).alias("w"))
    fact = fact.unionByName(spark.createDataFrame([(None, 5)] * 3, "key string, v long"))
    hot = hot_keys(fact, "key", 500)
    assert [tuple(r) for r in hot.collect()] == [("k0", 3)]
    for how in ("inner", "left"):
        plain = sorted((tuple(r) for r in fact.join(dim, "key", how).collect()), key=str)
        salted = sorted((tuple(r) for r in salted_join(fact, dim, "key", how, hot).collect()), key=str)
        forced = sorted((tuple(r) for r in join_dimension(fact, dim, "key", how, max_broadcast_bytes=0,
                                                          hot_key_rows=500).collect()), key=str)
        assert salted == plain and forced == plain


def test_salts_do_not_depend_on_row_order(spark):
    from starforge.operators.joins import row_salt
    fact = spark.range(500).select(F.lit("k").alias("key"), "id")
    there = {r.id: r.salt for r in fact.withColumn("salt", row_salt(fact, "key", F.lit(7))).collect()}
    moved = fact.repartition(5).orderBy(F.desc("id"))
    assert {r.id: r.salt for r in moved.withColumn("salt", row_salt(moved, "key", F.lit(7))).collect()} == there
    assert set(there.values()) == set(range(7))


def test_equal_rows_of_a_hot_key_are_spread(spark):
    """A key whose rows are all equal goes to many pieces, and the join stays the same."""
    from starforge.operators.joins import hot_keys, numbered, row_salt, salted_join

    fact = spark.range(4000).selectExpr("if(id < 3000, 'hot', string(id)) as key", "1.0D as stars")
    dim = spark.createDataFrame([("hot", 1), ("3500", 2)], "key string, value int")
    sizes = numbered(fact).where("key = 'hot'").groupBy(row_salt(numbered(fact), "key", F.lit(6)).alias("piece")).count().collect()
    assert len(sizes) == 6 and max(r["count"] for r in sizes) < 700
    joined = salted_join(numbered(fact), dim, "key", "left", hot_keys(fact, "key", 500)).select("key", "stars", "value")
    assert joined.exceptAll(fact.join(dim, "key", "left")).count() == 0 and joined.count() == 4000
