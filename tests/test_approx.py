"""The approximate queries against exact answers on the real tables, within
their stated error bounds."""

from __future__ import annotations

import math

import pytest

from starforge.plans import business


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_categories_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {r["category"]: r["n"] for r in business.category_counts(spark, d).collect()}
    total = sum(exact.values())
    approx = business.approx_top_categories(spark, d).orderBy("rank").collect()
    assert len(approx) == min(10, len(exact))
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))
    for r in approx:
        assert abs(r["n_est"] - exact[r["category"]]) <= 0.005 * total
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    must = {c for c, n in exact.items() if n > tenth + 0.01 * total}
    assert must <= {r["category"] for r in approx}
    keys = [(-r["n_est"], r["category"]) for r in approx]
    assert keys == sorted(keys)
