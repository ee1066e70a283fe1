"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the letters in its
words.  All models share sorted arrays of n-gram hashes, one per length;
beside each hash stand the discounted probability and the back-off weight in
every language, so one binary search serves them all.  A text gets the
language of lowest cross-entropy per letter.  It is rejected when even that
is above what texts of its length in known languages reach.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.pieces import byte_batches, resident

ORDER = 4
SAMPLE_PER_LANGUAGE = 1000
FEWEST_CALIBRATING = 20
REMEMBERED_PIECES = 250_000
UNKNOWN = "und"
RESULT = "lang string, score double, entropy double, rejected boolean"

_LETTERS = regex.compile(r"\p{L}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PAD = " "


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of padded words, and the position of every letter
    and word end in them."""
    text = (_PAD * (ORDER - 1)).join(["", *[w + _PAD for w in words]])
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    starts = np.cumsum(lengths + ORDER - 1) - lengths
    return codes, np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _gram_hashes(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(at), dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        out = (out + codes[at - back] + np.uint64(1)) * _BASE
        out ^= out >> np.uint64(31)
    return out


@dataclass
class LanguageModels:
    """``grams[n]``: sorted hashes of the n-grams; ``share[n]`` and
    ``backoff[n]``: a row per hash, a column per language.  ``limits``: the
    rejection limits, a row per language."""

    languages: list[str]
    grams: dict[int, np.ndarray]
    share: dict[int, np.ndarray]
    backoff: dict[int, np.ndarray]
    base: np.ndarray
    limits: np.ndarray = field(default_factory=lambda: np.full((1, 1), np.inf))

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Nats needed for each word (a row) in each language (a column)."""
        codes, at = _codes(words)
        p = np.tile(self.base, (len(at), 1))
        for n in range(1, ORDER + 1):
            if n > 1:
                # The back-off weight belongs to the n-1 characters before this one.
                row, found = self._find(n - 1, _gram_hashes(codes, at - 1, n - 1))
                p *= np.where(found[:, None], self.backoff[n - 1][row], 1)
            row, found = self._find(n, _gram_hashes(codes, at, n))
            p += np.where(found[:, None], self.share[n][row], 0)
        ends = np.cumsum([len(w) + 1 for w in words])
        costs = np.cumsum(-np.log(p), axis=0)[ends - 1]
        costs[1:] -= costs[:-1].copy()
        return costs

    def _find(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.minimum(np.searchsorted(self.grams[n], hashes), len(self.grams[n]) - 1)
        return row, self.grams[n][row] == hashes

    def limit(self, language: np.ndarray, letters: np.ndarray) -> np.ndarray:
        size = np.log2(np.maximum(letters, 1)).astype(int)
        rows, columns = self.limits.shape
        return self.limits[np.minimum(language, rows - 1), np.minimum(size, columns - 1)]


def kneser_ney(languages: list[str], counts: dict[str, dict[str, int]]) -> LanguageModels:
    """Models from counts of n-grams of length ``ORDER`` per language.

    The longest n-grams use their counts; shorter ones the number of
    different characters seen before them.  The discount is estimated from
    the n-grams seen once and twice.
    """
    tables: dict[int, list[dict[str, int]]] = {ORDER: [counts[name] for name in languages]}
    for n in range(ORDER - 1, 0, -1):
        tables[n] = []
        for longer in tables[n + 1]:
            seen: dict[str, int] = {}
            for gram in longer:
                seen[gram[1:]] = seen.get(gram[1:], 0) + 1
            tables[n].append(seen)
    grams, share, backoff = {}, {}, {}
    alphabet = max(2, len(set().union(*tables[1])) + 1)
    base = np.zeros(len(languages))
    for n in range(1, ORDER + 1):
        # Word starts are contexts without being n-grams that occur.
        contexts = [{gram[:-1] for gram in longer} for longer in tables.get(n + 1, [])]
        names = sorted(set().union(*tables[n], *contexts))
        codes = np.frombuffer("".join(names).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
        hashes = _gram_hashes(codes, np.arange(len(names)) * n + n - 1, n)
        order = np.argsort(hashes)
        row = dict(zip(names, np.argsort(order)))
        grams[n] = hashes[order]
        share[n] = np.zeros((len(names), len(languages)))
        backoff[n] = np.ones((len(names), len(languages)))
        for k, table in enumerate(tables[n]):
            once = sum(c == 1 for c in table.values())
            twice = sum(c == 2 for c in table.values())
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total: dict[str, int] = {}
            kinds: dict[str, int] = {}
            for gram, count in table.items():
                total[gram[:-1]] = total.get(gram[:-1], 0) + count
                kinds[gram[:-1]] = kinds.get(gram[:-1], 0) + 1
            for gram, count in table.items():
                share[n][row[gram], k] = (count - discount) / total[gram[:-1]]
            for context, size in kinds.items():
                weight = discount * size / total[context]
                if n == 1:
                    base[k] = weight / alphabet
                else:
                    backoff[n - 1][rows_before[context], k] = weight
        rows_before = row
    base[base == 0] = 1 / alphabet
    return LanguageModels(languages, grams, share, backoff, base)


class TextScorer:
    """Cross-entropies of whole texts, with a memory of the words seen."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        # Row 0 stands for pieces without letters.
        self.row: dict[str, int] = {}
        self.costs = np.zeros((1, len(self.models.languages) + 1))

    def _learn(self, new: set[str]) -> None:
        words = {piece: _LETTERS.findall(piece.lower()) for piece in new}
        flat = list(chain.from_iterable(words.values()))
        costs = np.zeros((len(words) + 1, len(self.models.languages) + 1))
        if flat:
            each = np.column_stack([self.models.word_costs(flat), [len(w) + 1 for w in flat]])
            np.add.at(costs, np.repeat(np.arange(len(words)), [len(w) for w in words.values()]), each)
        self.row.update(zip(words, range(len(self.costs), len(self.costs) + len(words))))
        self.costs = np.concatenate([self.costs, costs[:-1]])

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter in each language, and the letters of each text."""
        pieces = [t.split() for t in texts]
        if len(self.row) > REMEMBERED_PIECES:
            self._forget()
        new = set().union(*pieces) - self.row.keys()
        if new:
            self._learn(new)
        sums = np.array([self.costs[list(map(self.row.__getitem__, p))].sum(axis=0) if p else self.costs[0]
                         for p in pieces]).reshape(len(texts), -1)
        letters = sums[:, -1]
        return sums[:, :-1] / np.maximum(letters, 1)[:, None], letters

    def identify(self, texts: list[str]) -> dict[str, list]:
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1) if len(texts) else np.zeros(0, int)
        lowest = entropy[np.arange(len(texts)), best]
        # How clearly the best model wins over at most 20 letters.
        gaps = np.exp((lowest[:, None] - entropy) * np.minimum(letters, 20)[:, None])
        known = letters > 0
        return {"lang": [self.models.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                "score": np.where(known, 1 / gaps.sum(axis=1), 0.0).tolist(),
                "entropy": np.where(known, lowest, 0.0).tolist(),
                "rejected": (~known | (lowest > self.models.limit(best, letters))).tolist()}


def sample_by_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of all
    their columns.  With an id among them, copies of a text are drawn one by one."""
    sizes = labelled.groupBy("lang").count().toPandas()
    if sizes.empty:
        return labelled
    shares = F.create_map(*chain.from_iterable(
        (F.lit(lang), F.lit(min(1.0, per_language / n))) for lang, n in zip(sizes["lang"], sizes["count"])))
    return labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Models of every language in ``(text, lang)``; further columns only tell
    copies of a text apart when rows are drawn.

    They are fitted on about ``per_language`` whole texts of each language;
    a fifth of those only calibrates the rejection limits.
    """
    usable = labelled.where("text is not null and lang is not null")
    sample = sample_by_language(usable, per_language).withColumn(
        "calibrates", F.pmod(F.xxhash64(*usable.columns, F.lit("calibrate")), F.lit(5)) == 0).cache()
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    words = sample.where("not calibrates").select("lang", word).where("word != ''").groupBy("lang", "word").count()
    padded = F.concat(F.lit(_PAD * (ORDER - 1)), F.col("word"), F.lit(_PAD))
    grams = (words.select("lang", "count", padded.alias("word"))
             .select("lang", "count", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("word") - (ORDER - 1)),
                 lambda i: F.substring(F.col("word"), i, F.lit(ORDER)))).alias("gram"))
             .groupBy("lang", "gram").agg(F.sum("count").alias("n")).toPandas())
    languages = sorted(grams["lang"].unique())
    if not languages:
        return LanguageModels([UNKNOWN], {n: np.zeros(1, np.uint64) for n in range(1, ORDER + 1)},
                              {n: np.zeros((1, 1)) for n in range(1, ORDER + 1)},
                              {n: np.ones((1, 1)) for n in range(1, ORDER + 1)}, np.full(1, 0.5))
    models = kneser_ney(languages, {lang: dict(zip(rows["gram"], rows["n"]))
                                    for lang, rows in grams.groupby("lang")})
    # Calibration texts are a bounded sample too; only three values of each return.
    held = sample.where("calibrates").select(identify("text", models).alias("found"), F.length("text").alias("size"))
    models.limits = rejection_limits(held.select("found.lang", "found.entropy", "size").toPandas(), languages)
    sample.unpersist()
    return models


def rejection_limits(seen: pd.DataFrame, languages: list[str]) -> np.ndarray:
    """Highest acceptable cross-entropy by language and by the binary
    logarithm of a text's letters.

    It is a tenth above the highest that the language's texts at least as
    long reach, and more for short texts, which vary more.  Where fewer than
    ``FEWEST_CALIBRATING`` texts are that long, the limit of the next shorter
    length holds; a language with fewer texts in all takes the highest of any.
    No limit is below what the texts of any language reach at that length: a
    sample of one language misses its rarer clean texts.
    """
    seen = seen[seen["entropy"] > 0]
    if seen.empty:
        return np.full((1, 1), np.inf)
    size = np.log2(np.maximum(seen["size"], 1)).astype(int).to_numpy()
    at = seen["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(), size
    highest = np.zeros((len(languages), size.max() + 1))
    texts = np.zeros(highest.shape, dtype=int)
    np.maximum.at(highest, at, seen["entropy"].to_numpy())
    np.add.at(texts, at, 1)
    highest = np.maximum.accumulate(highest[:, ::-1], axis=1)[:, ::-1].copy()
    of_any = highest.max(axis=0)
    few = np.cumsum(texts[:, ::-1], axis=1)[:, ::-1] < FEWEST_CALIBRATING
    highest[few[:, 0], 0] = highest.max()
    for n in range(1, highest.shape[1]):
        highest[few[:, n], n] = highest[few[:, n], n - 1]
    return 1.1 * np.maximum(highest, of_any) + 4 / np.sqrt(2.0 ** np.arange(highest.shape[1]))


def identify(text: Column | str, models: LanguageModels) -> Column:
    """``lang``, ``score`` (0 to 1), ``entropy`` (nats per letter) and
    ``rejected`` of a text column.  Without letters the language is ``und``
    and the text is rejected."""
    key = hash((tuple(models.languages), models.grams[ORDER].tobytes(), models.share[ORDER].tobytes(),
                models.limits.tobytes()))

    @arrow_function(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        scorer = resident("language_scorer", key, lambda: TextScorer(models))
        batches = byte_batches(t or "" for t in texts.to_pylist())
        parts = [pa.RecordBatch.from_pydict(scorer.identify(batch)).to_struct_array() for batch in batches]
        return pa.concat_arrays(parts)

    return found(text)
