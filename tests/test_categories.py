"""Category tokens, counts, the ranked vocabulary and multi-hot encoding."""

from __future__ import annotations

import unicodedata

from starforge.operators import categories as C
from tests.builders import GOLDEN_BUSINESSES, by_id, table


def test_golden_vocabulary_and_multi_hot(spark):
    df = table(spark, "businesses", GOLDEN_BUSINESSES)
    top = C.top_categories(C.category_counts(C.category_tokens(df)))
    assert [(r["rank"], r["category"], r["n"]) for r in top.orderBy("rank").collect()] == [
        (1, "Food", 4), (2, "Bars", 3), (3, "Cafes", 1)]
    vocab = C.collect_vocabulary(top)
    plain = by_id(C.category_multi_hot(df, vocab))
    trimmed = by_id(C.category_multi_hot(df, vocab, trim=True))

    def bits(row):
        return tuple(row[f"business_cat_{i}"] for i in range(1, 11))

    expect_plain = {"b1": (1, 0, 0), "b2": (0, 0, 0), "b3": (1, 1, 0), "b4": (0, 1, 0), "b5": (1, 0, 0), "b6": (0, 0, 0)}
    expect_trim = {"b1": (1, 1, 0), "b2": (0, 0, 0), "b3": (1, 1, 0), "b4": (1, 1, 1), "b5": (1, 0, 0), "b6": (0, 0, 0)}
    for bid in expect_plain:
        assert bits(plain[bid]) == expect_plain[bid] + (0,) * 7
        assert bits(trimmed[bid]) == expect_trim[bid] + (0,) * 7


def test_tokens_keep_case_form_empty_pieces_and_repeats(spark):
    nfd = unicodedata.normalize("NFD", "Cafés")
    rows = [{"business_id": "t1", "categories": "Bars,\tbars , Bars,"},
            {"business_id": "t2", "categories": f"Cafés, {nfd} "}]
    tokens = [(r["business_id"], r["position"], r["category"])
              for r in C.category_tokens(table(spark, "businesses", rows)).collect()]
    assert sorted(tokens) == [("t1", 1, "Bars"), ("t1", 2, "bars"), ("t1", 3, "Bars"), ("t1", 4, ""),
                              ("t2", 1, "Cafés"), ("t2", 2, nfd)]
    counts = {r["category"]: r["n"] for r in C.category_counts(C.category_tokens(
        table(spark, "businesses", rows))).collect()}
    assert counts == {"Bars": 2, "bars": 1, "": 1, "Cafés": 1, nfd: 1}


def test_top_k_ties_break_by_code_point(spark):
    rows = [{"business_id": f"k{i}", "categories": c} for i, c in
            enumerate(["b", "a", "B", "c", "c", "Z", "y", "x", "w", "v", "u", "t"])]
    top = C.top_categories(C.category_counts(C.category_tokens(table(spark, "businesses", rows))))
    assert [r["category"] for r in top.orderBy("rank").collect()] == \
        ["c", "B", "Z", "a", "b", "t", "u", "v", "w", "x"]


def test_approx_top_matches_exact_counts_within_bound(spark):
    rows = [{"business_id": f"a{i}", "categories": ", ".join(
        ["Food"] * (1 + i % 3) + ["Bars"] * (i % 2) + [f"rare{i}"])} for i in range(300)]
    tokens = C.category_tokens(table(spark, "businesses", rows))
    exact = {r["category"]: r["n"] for r in C.category_counts(tokens).collect()}
    total = sum(exact.values())
    approx = C.approx_top_categories(tokens).orderBy("rank").collect()
    assert len(approx) == 10
    for r in approx:
        assert abs(r["n_est"] - exact[r["category"]]) <= 0.005 * total
    assert {"Food", "Bars"} <= {r["category"] for r in approx}
