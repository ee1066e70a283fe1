"""Language models on two small made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from starforge.llm import language

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne", "so"], "bb": ["sch", "ung", "ein", "ber", "acht", "orf"]}


def made_up(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(4)
    rows = [(made_up(lang, 30, rng), lang) for lang in SYLLABLES for _ in range(80)] + [(None, "aa"), ("ka to", None), ("", "bb")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_probabilities_of_next_letters_sum_to_one():
    letters = "abc "
    counts = {"x": {"   a": 4, "  ab": 3, "  a ": 1, " abc": 2, " ab ": 1, "abc ": 2}}
    models = language.kneser_ney(["x"], counts)
    for context in ("   ", "  a", " ab", "abc", "cab"):
        codes = np.array([[ord(c) for c in context + letter] for letter in letters], dtype=np.uint64).ravel()
        at = np.arange(len(letters)) * 4 + 3
        p = np.tile(models.base, (len(at), 1))
        for n in range(1, 5):
            if n > 1:
                row, found = models._find(n - 1, language._gram_hashes(codes, at - 1, n - 1))
                p *= np.where(found[:, None], models.backoff[n - 1][row], 1)
            row, found = models._find(n, language._gram_hashes(codes, at, n))
            p += np.where(found[:, None], models.share[n][row], 0)
        # One unit of the base probability is kept for letters never seen.
        assert 0.8 < p.sum() <= 1 + 1e-9, context


def test_unseen_texts_get_their_language(spark, models):
    rng = random.Random(9)
    texts = [(made_up(lang, size, rng), lang) for lang in SYLLABLES for size in (2, 5, 50, 5000)]
    rows = spark.createDataFrame(texts, "text string, lang string").select("lang", language.identify("text", models).alias("found"))
    for row in rows.collect():
        assert row.found.lang == row.lang and 0.5 < row.found.score <= 1 and not row.found.rejected


def test_texts_without_letters_and_strange_ones_are_rejected(spark, models):
    texts = [None, "", "123 456 !?", "½ ² ①", "жзщ йцук фывапролдж ячсмитьбю " * 20]
    found = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", language.identify("text", models).alias("f"))
    for row in found.collect():
        assert row.f.rejected and 0 <= row.f.score <= 1
        assert (row.f.lang == language.UNKNOWN) == (row.k < 4)


def test_nothing_to_learn_from(spark):
    none = language.train(spark.createDataFrame([], "text string, lang string"))
    row = spark.createDataFrame([("some text",)], "text string").select(language.identify("text", none).alias("f")).first()
    assert row.f.lang == language.UNKNOWN


def test_copies_do_not_fill_the_sample(spark):
    """One text in a third of the rows is drawn no more often than others."""
    rows = spark.range(30_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id)) as text", "'aa' as lang")
    for seed in ("", "x", "yy"):
        drawn = language.sample_by_language(rows.selectExpr("doc_id", f"concat(text, '{seed}') as text", "lang"), 900)
        assert 700 < drawn.count() < 1100


def test_limits_follow_each_language():
    """A language of naturally higher entropy keeps its long texts, and few long texts don't set a limit."""
    rows = [("aa", 1.0, 100)] * 50 + [("bb", 3.0, 100)] * 50 + [("bb", 2.0, 5000)] * 3 + [("cc", 1.5, 100)] * 2
    limits = language.rejection_limits(pd.DataFrame(rows, columns=["lang", "entropy", "size"]), ["aa", "bb", "cc"])
    long = limits[:, -1] - 4 / 2 ** (0.5 * (limits.shape[1] - 1))
    assert np.allclose(long, [2.2, 3.3, 3.3])
