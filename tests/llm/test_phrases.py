"""Collocations against plain counting.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starforge.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string"


def by_counting(rows, least, percent, reported, longest=5):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    count[lang, tuple(words[at:at + size])] += 1
    candidates = {key: a for key, a in count.items() if a >= least and len(key[1]) > 1}
    out = defaultdict(list)
    for (lang, words), a in candidates.items():
        longer = [b for (other, w), b in candidates.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * b >= percent * a for b in longer):
            continue
        score, _, l, r = min((1000 * a * total[lang] // (count[lang, words[:k]] * count[lang, words[k:]]), k,
                              count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words)))
        out[lang].append((-score, -a, " ".join(words).encode(), l, r, total[lang]))
    return {(lang, rank, phrase.decode(), -a, l, r, n, -score) for lang, rows in out.items()
            for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:reported], 1)}


def made_up_rows():
    draw = random.Random(5)
    vocabulary = ["New", "york", "city", "the", "of", "Ünder", "été", "a|b", "x\x1cy", "日本"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! ", "\r\n"]
    rows = []
    for k in range(150):
        words = [draw.choice(vocabulary) if draw.random() < 0.7 else "in New York City" for _ in range(draw.randrange(40))]
        rows.append((k, "".join(w + draw.choice(marks) for w in words), draw.choice(["en", "fr", None, "und"])))
    return rows + [(0, rows[3][1], "en")] * 5 + [(None, None, "en"), (151, "", None), (152, " \t.,", "xx")]


@pytest.mark.parametrize("bits", [64, 6])
def test_equals_plain_counting(spark, bits):
    """With 6 bits most fingerprints stand for several phrases."""
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"doc_id": "doc"}).repartition(3)
    for percent, reported in ((100, 2000), (60, 7)):
        found = collocations(table, least=12, covered_percent=percent, reported=reported, fingerprint_bits=bits)
        assert {tuple(r) for r in found.collect()} == by_counting(rows, 12, percent, reported)


def test_empty_table_and_counts_beyond_64_bits(spark):
    from starforge.llm.phrases import score_phrases

    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    big = 10 ** 14
    phrases = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, 3 * big), ("en", "a b", 2, big - 1)],
                                    "lang string, phrase string, length int, n long")
    totals = spark.createDataFrame([("en", 7 * big)], "lang string, n long")
    assert score_phrases(phrases, totals).first().score == 1000 * (big - 1) * 7 * big // (big * 3 * big)
