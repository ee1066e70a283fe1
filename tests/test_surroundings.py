"""Surroundings against comparing all businesses, near the poles, the date
line and at equal positions too."""

from __future__ import annotations

import math
import random

import pytest

from starforge.plans.surroundings import surroundings
from tests.builders import table
from tests.conftest import assert_same_rows


def km(a, b):
    p, q = math.radians(a["latitude"]), math.radians(b["latitude"])
    turn = math.radians(a["longitude"] - b["longitude"])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def by_hand(rows):
    placed = [r for r in rows if r["latitude"] is not None and abs(r["latitude"]) <= 90]
    labels = {r["business_id"]: {c.strip() for c in (r["categories"] or "").split(",")} - {""} for r in placed}
    for r in rows:
        if r not in placed:
            yield r["business_id"], None, None, None, None
            continue
        others = [(km(r, o), o) for o in placed if o is not r]
        near = [o for d, o in others if d <= 2]
        yield (r["business_id"], len(near), sum(bool(labels[r["business_id"]] & labels[o["business_id"]]) for o in near),
               sum(o["stars"] for o in near) / len(near) if near else None, min((d for d, _ in others), default=None))


CENTRES = [(48.0, 11.0), (0.0, 180.0), (10.0, -179.999), (89.995, 40.0), (-90.0, 0.0), (51.0, 0.0)]


@pytest.mark.parametrize("piece_rows", [4096, 3])
def test_equals_comparing_all(spark, piece_rows):
    draw = random.Random(5)
    rows = []
    for i in range(90):
        lat, lon = draw.choice(CENTRES)
        lat = max(-90.0, min(90.0, lat + draw.choice([0, draw.gauss(0, 0.01), draw.gauss(0, 0.5)])))
        lon = (lon + draw.choice([0, draw.gauss(0, 0.02), draw.gauss(0, 20)]) + 180) % 360 - 180
        rows.append({"business_id": f"b{i:02}", "latitude": lat, "longitude": lon, "stars": float(draw.randint(1, 5)),
                     "categories": draw.choice([None, "", ",", "Bars, Food", "Food ,Cafes", "bars", "Shops,"])})
    rows += [{"business_id": "none", "latitude": None, "longitude": 1.0, "stars": 3.0, "categories": "Food"},
             {"business_id": "nan", "latitude": math.nan, "longitude": 1.0, "stars": 3.0, "categories": "Food"},
             {"business_id": "far", "latitude": 95.0, "longitude": 1.0, "stars": 3.0, "categories": "Food"}]
    found = surroundings(table(spark, "businesses", rows), piece_rows=piece_rows).collect()
    assert_same_rows(found, list(by_hand(rows)))


def test_a_single_business_has_no_nearest(spark):
    only = table(spark, "businesses", [{"business_id": "b1"}])
    assert [tuple(r) for r in surroundings(only).collect()] == [("b1", 0, 0, None, None)]
    assert surroundings(only.limit(0)).count() == 0
