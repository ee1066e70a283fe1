"""Similar businesses with many small blocks against one large block."""

from __future__ import annotations

import random

from starforge.plans import similarity
from tests.conftest import assert_same_rows


def test_blocks_change_nothing(spark, monkeypatch):
    """One reviewer rates everything, and all rate one business."""
    draw = random.Random(6)
    rated = [("busy", f"b{i:02}", float(draw.randint(1, 5))) for i in range(40)]
    rated += [(f"u{i}", "b00", float(draw.randint(1, 5))) for i in range(60)]
    rated += [(f"u{draw.randrange(60)}", f"b{draw.randrange(40):02}", float(draw.randint(1, 5))) for _ in range(500)]
    frame = spark.createDataFrame(rated, "user_id string, business_id string, stars double")
    whole = similarity.similar(frame, k=5).collect()
    assert len(whole) > 150
    monkeypatch.setattr(similarity, "PRODUCTS_TOGETHER", 7)
    assert_same_rows(similarity.similar(frame, k=5, block_businesses=6).collect(), whole)


def test_without_spread_there_is_no_similarity(spark):
    rated = [(f"u{i}", b, 4.0) for i in range(5) for b in "abc"]
    frame = spark.createDataFrame(rated, "user_id string, business_id string, stars double")
    assert similarity.similar(frame).count() == 0
    assert similarity.similar(frame.limit(0)).count() == 0
