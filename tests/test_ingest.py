"""Ingest checks, rating quarantine and the readers of the original layouts."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from starforge.operators.ratings import clean_ratings, quarantined_ratings
from starforge.plans import ingestion
from starforge.sources import ingest
from starforge.sources.readers import read_json_lines, read_table
from starforge.sources.schemas import BUSINESSES
from tests.builders import table


def _out():
    return tempfile.mkdtemp(prefix="starforge-ingest-")


def test_dimension_key_violations_fail(spark):
    repeated = table(spark, "reviewers", [{"user_id": "u1"}, {"user_id": "u1"}, {"user_id": "u2"}])
    with pytest.raises(ingest.KeyViolation, match="repeated"):
        ingest.ingest_dimension(spark, repeated, "user_id", "reviewers", f"{_out()}/r")
    nulls = table(spark, "reviewers", [{"user_id": None}, {"user_id": "u2"}])
    with pytest.raises(ingest.KeyViolation, match="NULL"):
        ingest.ingest_dimension(spark, nulls, "user_id", "reviewers", f"{_out()}/r")


def test_every_rating_is_kept_or_quarantined(spark):
    rows = [{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5.0},
            {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 5.0},
            {"review_id": "r2", "user_id": "u", "business_id": "b", "stars": None},
            {"review_id": "r3", "user_id": "u", "business_id": "b", "stars": 0.0},
            {"review_id": "r4", "user_id": "u", "business_id": "b", "stars": 1.0},
            {"review_id": "r5", "user_id": "u", "business_id": "b", "stars": 5.5}]
    ratings = table(spark, "ratings", rows)
    out = _out()
    clean = ingest.ingest_ratings(spark, ratings, f"{out}/clean", f"{out}/quarantine")
    assert sorted(r["review_id"] for r in clean.collect()) == ["r1", "r4"]
    reasons = {r["review_id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {"r2": "stars_null", "r3": "stars_out_of_range", "r5": "stars_out_of_range"}
    assert clean_ratings(ratings).count() + quarantined_ratings(ratings).count() == 5


def test_tips_drop_exact_copies_only(spark):
    tips = table(spark, "tips", [{"business_id": "b", "user_id": "u", "text": t, "compliment_count": 0}
                                 for t in ["hi", "hi", "hi ", None, None, ""]])
    assert ingest.ingest_tips(spark, tips, f"{_out()}/t").count() == 4


def test_json_lines_keep_maps_and_fail_on_bad_lines(spark):
    folder = _out()
    good = f"{folder}/business.json"
    with open(good, "w") as f:
        f.write(json.dumps({"business_id": "b1", "attributes": {"HasTV": "True"}, "hours": {}}) + "\n")
        f.write(json.dumps({"business_id": "b2", "attributes": None}) + "\n")
    df = read_json_lines(spark, good, BUSINESSES)
    rows = {r["business_id"]: r for r in df.collect()}
    assert rows["b1"]["attributes"] == {"HasTV": "True"} and rows["b1"]["hours"] == {}
    assert rows["b2"]["attributes"] is None
    bad = f"{folder}/bad.json"
    with open(bad, "w") as f:
        f.write('{"business_id": "b1"}\n{not json\n')
    with pytest.raises(Exception):
        read_json_lines(spark, bad, BUSINESSES).collect()


def test_fingerprint_follows_file_changes(spark):
    from starforge.sources.readers import tables_fingerprint
    folder = _out()
    table(spark, "photos", [{"photo_id": "p1", "business_id": "b1", "caption": ""}]) \
        .write.parquet(f"{folder}/photos.parquet")
    first = tables_fingerprint(spark, folder, ["photos"])
    assert tables_fingerprint(spark, folder, ["photos"]) == first
    table(spark, "photos", [{"photo_id": "p1", "business_id": "b1", "caption": "changed"},
                            {"photo_id": "p2", "business_id": "b2", "caption": ""}]) \
        .write.mode("overwrite").parquet(f"{folder}/photos.parquet")
    assert tables_fingerprint(spark, folder, ["photos"]) != first


@pytest.mark.parametrize("name, layout", [("businesses", "json"), ("tips", "json"), ("checkins", "json"),
                                          ("holdout_pairs", "csv"), ("photos", "csv")])
def test_every_layout_gives_the_same_clean_table(spark, data_root, name, layout):
    tables, folder = f"{data_root}/sf0.001", _out()
    source = read_table(spark, tables, name)
    # Columns of a CSV may come in any order.
    source.select(*reversed(source.columns)).write.format(layout).option("header", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").save(f"{folder}/{name}.{layout}")
    job = getattr(ingestion, f"ingest_{name}")
    clean, expected = job(spark, folder, layout), job(spark, tables)
    assert clean.schema == expected.schema
    assert sorted(map(str, clean.collect())) == sorted(map(str, expected.collect()))


def test_maps_have_no_csv_form(spark):
    with pytest.raises(ValueError, match="businesses"):
        ingestion.ingest_businesses(spark, "unused", "csv")


def _exports(spark, folder, **texts):
    """A complete set of small exports; ``texts`` replaces files by name."""
    made = {"reviewers": '{"user_id": "u1", "name": ""}\n{"user_id": "u2", "name": null, "elite": "a\\nb"}\n',
            "businesses": '{"business_id": "b1", "attributes": {}, "hours": {"Monday": "9:0-17:0"}, "latitude": "NaN"}\n',
            "checkins": '{"business_id": "b1", "time": {"Mon-1": 2}}\n' * 3,
            "tips": '{"business_id": "b1", "user_id": "u1", "text": "said \\"hi\\""}\n' * 2,
            "photos": '{"photo_id": "p1", "business_id": "b1", "caption": "Café"}\n',
            "ratings": 'stars,review_id,user_id,rated_at,business_id\n'
                       '5.0,r1,"u,""1""",2020-01-01T00:00:00.000,"line\nbreak"\n' * 1
                       + '5.0,r1,"u,""1""",2020-01-01T00:00:00.000,"line\nbreak"\n,r2,u1,,""\n0.0,r3,u1,,b1\n',
            "holdout_pairs": "business_id,stars,user_id\nb1,4.0,u1\nb1,4.0,u1\n"} | texts
    for name, text in made.items():
        with open(f"{folder}/{name}.{ingestion.EXPORT_LAYOUTS[name]}", "w", newline="") as f:
            f.write(text)
    return folder


def test_exports_load_with_books_that_balance(spark):
    """Small exports made up for this test."""
    out = f"{_out()}/clean"
    found = {r.source: tuple(r)[1:] for r in ingestion.load_exports(spark, _exports(spark, _out()), out).collect()}
    assert found == {"reviewers": (2, 0, 0, 2, 20, 1), "businesses": (1, 0, 0, 1, 10, 1), "checkins": (3, 0, 2, 1, 0, 0),
                     "tips": (2, 0, 1, 1, 2, 0), "photos": (1, 0, 0, 1, 1, 0), "ratings": (4, 2, 1, 1, 0, 0),
                     "holdout_pairs": (2, 0, 0, 2, 0, 0)}
    rating = spark.read.parquet(f"{out}/ratings.parquet").first()
    assert (rating.user_id, rating.business_id, rating.stars) == ('u,"1"', "line\nbreak", 5.0)
    refused = {r.review_id: (r.business_id, r.reason) for r in spark.read.parquet(f"{out}/quarantine/ratings.parquet").collect()}
    assert refused == {"r2": ("", "stars_null"), "r3": ("b1", "stars_out_of_range")}


def test_broken_exports_fail(spark):
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        ingestion.load_exports(spark, _exports(spark, _out(), tips='{"business_id": "b1"\n'))
    with pytest.raises(ingest.KeyViolation):
        ingestion.load_exports(spark, _exports(spark, _out(), photos='{"photo_id": null}\n'))
