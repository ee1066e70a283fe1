"""Streaming jobs: the final result equals the batch job's, and a stop and
restart with the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

from starforge.operators.activity import tip_photo_counts
from starforge.operators.ratings import clean_ratings
from starforge.plans.features import training_profiles
from starforge.sources.readers import read_table
from starforge.streaming import activity, profiles, ratings
from tests.builders import table


def _rows(df, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` contiguous chunks in arrival (row) order, as
    a source would deliver them over time."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    numbered = df.coalesce(1).withColumn("_n", F.row_number().over(
        Window.orderBy(F.monotonically_increasing_id())))
    total = numbered.count()
    paths = []
    for i in range(parts):
        lo, hi = i * total // parts, (i + 1) * total // parts
        path = f"{folder}/part{i}"
        numbered.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_of(spark, name, folder):
    from starforge.sources.schemas import SCHEMAS
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(f"{folder}/in")


def _move_in(spark, part: str, folder: str, name: str, index: int):
    from starforge.sources.schemas import SCHEMAS
    spark.read.schema(SCHEMAS[name]).parquet(part).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/staging{index}")
    import glob
    import os
    import shutil
    os.makedirs(f"{folder}/in", exist_ok=True)
    for f in glob.glob(f"{folder}/staging{index}/*.parquet"):
        shutil.copy(f, f"{folder}/in/{index:03d}-{os.path.basename(f)}")


def test_rating_stream_restart_matches_batch(spark, data_root):
    src = read_table(spark, f"{data_root}/odd", "ratings")
    work = tempfile.mkdtemp(prefix="starforge-stream-")
    parts = _split(src, f"{work}/split", 3)
    out = {k: f"{work}/{k}" for k in ("clean", "quarantine", "checkpoint")}
    _move_in(spark, parts[0], work, "ratings", 0)
    _move_in(spark, parts[1], work, "ratings", 1)
    ratings.ingest_rating_stream(spark, _stream_of(spark, "ratings", work), out["clean"],
                                 out["quarantine"], out["checkpoint"])
    # Restart after more data arrived, then once more with nothing new.
    _move_in(spark, parts[2], work, "ratings", 2)
    for _ in range(2):
        ratings.ingest_rating_stream(spark, _stream_of(spark, "ratings", work), out["clean"],
                                     out["quarantine"], out["checkpoint"])
    clean = ratings.read_clean(spark, out["clean"])
    assert _rows(clean) == _rows(clean_ratings(src))
    quarantined = spark.read.parquet(out["quarantine"])
    assert quarantined.count() == src.where("stars IS NULL OR stars < 1 OR stars > 5").count()


def test_activity_stream_restart_matches_batch(spark, data_root):
    tips_src = read_table(spark, f"{data_root}/odd", "tips")
    photos_src = read_table(spark, f"{data_root}/odd", "photos")
    work = tempfile.mkdtemp(prefix="starforge-stream-")
    tip_parts = _split(tips_src, f"{work}/tsplit", 2)
    photo_parts = _split(photos_src, f"{work}/psplit", 2)
    tdir, pdir = f"{work}/tips", f"{work}/photos"
    for run in range(2):
        _move_in(spark, tip_parts[run], tdir, "tips", run)
        _move_in(spark, photo_parts[run], pdir, "photos", run)
        counts = activity.running_counts(_stream_of(spark, "tips", tdir), _stream_of(spark, "photos", pdir))
        activity.start_counts(counts, f"{work}/updates", f"{work}/checkpoint")
    got = activity.read_counts(spark, f"{work}/updates")
    assert _rows(got) == _rows(tip_photo_counts(tips_src, photos_src))


def test_profile_stream_ignores_repeats_and_matches_batch(spark):
    reviewers = table(spark, "reviewers", [{"user_id": "u1", "average_stars": 4.0},
                                           {"user_id": "u2", "average_stars": 3.0}])
    businesses = table(spark, "businesses", [{"business_id": "b1"}, {"business_id": "b3"}])
    from datetime import datetime
    t = datetime(2020, 1, 1)
    rows = [("r1", "u1", "b1", 5.0), ("r2", "u1", "b3", 2.0), ("r1", "u1", "b1", 5.0),
            ("r3", "u2", "b1", 3.0), ("r4", "u9", "b1", 4.0), ("r5", "u1", "b9", 1.0), ("r6", "u2", "b1", None)]
    ratings_df = table(spark, "ratings", [{"review_id": r, "user_id": u, "business_id": b, "stars": s,
                                           "rated_at": t} for r, u, b, s in rows])
    work = tempfile.mkdtemp(prefix="starforge-stream-")
    parts = _split(ratings_df, f"{work}/split", 2)
    for run in range(2):
        _move_in(spark, parts[run], work, "ratings", run)
        prof = profiles.running_profiles(_stream_of(spark, "ratings", work), reviewers, businesses)
        profiles.start_profiles(prof, f"{work}/updates", f"{work}/checkpoint")
    got = profiles.read_profiles(spark, f"{work}/updates")
    assert _rows(got.select("user_id", "n_ratings", "min_stars", "max_stars", "sq_dev_sum", "mean_sq_dev")) == \
        _rows(training_profiles(ratings_df, reviewers, businesses))


def test_profile_stream_with_shuffled_lookups(spark):
    """With broadcasting disabled the static lookups are shuffle-joined to
    the stream; the result is unchanged."""
    spark.conf.set("spark.starforge.join.maxBroadcastBytes", "0")
    try:
        test_profile_stream_ignores_repeats_and_matches_batch(spark)
    finally:
        spark.conf.unset("spark.starforge.join.maxBroadcastBytes")
