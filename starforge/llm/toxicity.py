"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and their first letters, which catch
inflected forms.  The machine learns a weight for each term and a short
vector for each term whose products weigh pairs, so that two harmless terms
can be toxic together.  Terms that tell the classes apart in the training
texts are kept, alone or among the texts of another term; the rest would only
add noise.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.pieces import PieceMemory, resident

SPACE = 1 << 20
STEMS = (4, 5, 6, 7)
SAMPLE = 20_000
# Terms below this difference between the classes, in standard errors, are noise.
CLEAR = 5.0
# The same for two terms together.  It is higher, as many more pairs are tried.
CLEAR_PAIR = 6.5

_LETTERS = re.compile(r"[^\W\d_]+")


def terms_of(piece: str) -> tuple[int, ...]:
    """Hashed terms of the words in a piece of text."""
    return tuple({zlib.crc32(term.encode("utf-8", "replace")) % SPACE
                  for word in _LETTERS.findall(piece.lower())
                  for term in (word, *(word[:n] + "-" for n in STEMS if len(word) >= n))})


@dataclass
class ToxicityModel:
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, present: list[set[int]]) -> np.ndarray:
        """Probability for texts given by the positions of their terms."""
        out = np.full(len(present), self.bias)
        for k, at in enumerate(present):
            if at:
                rows = list(at)
                v = self.factors[rows]
                out[k] += self.weights[rows].sum() + 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


@dataclass
class Incidence:
    """Matrix of zeros with ones at the given rows and columns."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> Incidence:
        return Incidence(self.columns, self.rows, self.shape[::-1])

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        if values.ndim == 1:
            return np.bincount(self.rows, values[self.columns], self.shape[0])
        return np.column_stack([self @ column for column in np.ascontiguousarray(values.T)])


def _positions(terms: np.ndarray, texts: pa.Array) -> list[set[int]]:
    """Positions in ``terms`` of the terms of each text."""
    def build() -> PieceMemory:
        place = {int(t): k for k, t in enumerate(terms)}
        return PieceMemory(lambda piece: tuple(place[t] for t in terms_of(piece) if t in place))

    known = resident("toxicity_terms", terms.tobytes(), build)
    return [set().union(*map(known.__getitem__, set(t.split()))) if t else set() for t in texts.to_pylist()]


def _probability(present: np.ndarray | Incidence, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    pairs = ((present @ factors) ** 2).sum(axis=1) - present @ (factors ** 2).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(bias + present @ weights + 0.5 * pairs, -30, 30)))


def fit_machine(present: np.ndarray | Incidence, labels: np.ndarray, counts: np.ndarray | None = None, factors: int = 4,
                steps: int = 300, rate: float = 0.05, decay: float = 2e-5, seed: int = 11) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, term weights and pair vectors of a factorization machine, by
    full gradient steps (Adam) on the logistic loss.  A row counts as often
    as ``counts`` says, or once."""
    rows, terms = present.shape
    share = np.full(rows, 1 / rows) if counts is None else counts / counts.sum()
    base = np.clip(share @ labels, 1e-3, 1 - 1e-3)
    values = np.random.default_rng(seed).normal(0, 0.01, (terms + 1, factors + 1)).astype(np.float32)
    values[:, 0] = 0
    values[terms, 0] = np.log(base / (1 - base))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, v = values[:terms, 0], values[:terms, 1:]
        sums = present @ v
        out = values[terms, 0] + present @ weights + 0.5 * ((sums ** 2).sum(axis=1) - present @ (v ** 2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels) * share
        gradient = decay * values
        gradient[terms] = 0
        gradient[terms, 0] = error.sum()
        through = present.T @ np.column_stack([error, error[:, None] * sums])
        gradient[:terms, 0] += through[:, 0]
        gradient[:terms, 1:] += through[:, 1:] - v * through[:, :1]
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return float(values[terms, 0]), values[:terms, 0].astype(float), values[:terms, 1:].astype(float)


def _clearness(n: np.ndarray, toxic_n: np.ndarray, size: float, toxic: float) -> np.ndarray:
    """Difference between the classes, in standard errors, of terms in ``n``
    of ``size`` texts and ``toxic_n`` of the ``toxic`` ones."""
    share = n / size
    gap = np.abs(toxic_n / toxic - (n - toxic_n) / (size - toxic))
    error = np.sqrt(np.maximum(share * (1 - share), 0) * (1 / toxic + 1 / (size - toxic)))
    return np.divide(gap, error, out=np.zeros(len(n)), where=(error > 0) & (n < size))


def _surprise(n: np.ndarray, toxic_n: np.ndarray, share: float) -> np.ndarray:
    """How far ``toxic_n`` of ``n`` texts are from a ``share`` of toxic ones,
    in standard errors, by the likelihood ratio: it holds for few texts too."""
    clean_n = n - toxic_n
    ratio = (toxic_n * np.log(np.maximum(toxic_n, 1e-9) / np.maximum(n * share, 1e-9))
             + clean_n * np.log(np.maximum(clean_n, 1e-9) / np.maximum(n * (1 - share), 1e-9)))
    return np.sqrt(np.maximum(2 * ratio, 0))


def paired_terms(present: Incidence, labels: np.ndarray, counts: np.ndarray, alone: np.ndarray,
                 expected: np.ndarray) -> np.ndarray:
    """Which columns tell the classes apart in the texts of one of the columns
    ``alone``, beyond the ``expected`` scores of these texts.  The rows of
    ``present`` are in order."""
    texts, terms = present.shape
    found = np.zeros(terms, dtype=bool)
    starts = np.searchsorted(present.rows, np.arange(texts + 1))
    first = np.flatnonzero(alone)
    wanted = alone[present.columns]
    by_term = np.argsort(present.columns[wanted], kind="stable")
    ends = np.searchsorted(present.columns[wanted][by_term], first, side="right")
    for held_by in np.split(present.rows[wanted][by_term], ends[:-1]):
        beside = np.concatenate([present.columns[starts[r]:starts[r + 1]] for r in held_by])
        each = starts[held_by + 1] - starts[held_by]
        n, toxic, guess = (np.bincount(beside, np.repeat(v[held_by], each), terms)
                           for v in (counts, counts * labels, counts * expected))
        some = np.flatnonzero(n > 1)
        found[some[_surprise(n[some], toxic[some], guess[some] / n[some]) >= CLEAR_PAIR]] = True
    return found


def fit(present: Incidence, labels: np.ndarray, counts: np.ndarray, terms: np.ndarray) -> ToxicityModel:
    """The model of texts with both labels; ``terms`` names the columns."""
    def machine(chosen: np.ndarray) -> tuple[Incidence, tuple]:
        kept = chosen[present.columns]
        place = np.cumsum(chosen) - 1
        picked = Incidence(present.rows[kept], place[present.columns[kept]], (len(labels), int(chosen.sum())))
        return picked, fit_machine(picked, labels, counts)

    toxic = counts * labels
    alone = _clearness(present.T @ counts, present.T @ toxic, counts.sum(), toxic.sum()) >= CLEAR
    picked, fitted = machine(alone)
    more = alone & False
    if alone.any():
        more = paired_terms(present, labels, counts, alone, _probability(picked, *fitted)) & ~alone
    if more.any():
        _, fitted = machine(alone | more)
    return ToxicityModel(terms[alone | more], *fitted)


def drawn(labelled: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` of the labelled rows as ``(text, label, copies)``.
    Equal texts are drawn one by one if another column, such as an id, tells
    them apart, and come as one row in any case."""
    usable = labelled.where("text is not null and label is not null")
    rows = usable.count()
    if rows > sample:
        # Without the label, so that texts can be drawn before they are joined with labels.
        row = [F.col(f"`{name}`") for name in usable.columns if name != "label"]
        usable = usable.where(F.pmod(F.xxhash64(*row), F.lit(1_000_000)) < int(1_000_000 * sample / rows))
    return usable.groupBy("text", F.col("label").cast("double").alias("label")).agg(F.count("*").alias("copies"))


def train(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` whole texts of ``(text, label)`` with labels 0
    and 1.  With one class only, every text gets that class's rate.

    The terms of the sample are fetched and the machine is fitted here.
    """
    @arrow_function("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set().union(*map(terms_of, set(t.split())))) for t in texts.to_pylist()],
                        pa.list_(pa.int32()))

    seen = drawn(labelled, sample).select("label", "copies", hashed("text").alias("terms")).toArrow().combine_chunks()
    labels, counts = (seen[name].to_numpy().astype(float) for name in ("label", "copies"))
    toxic = counts @ labels / counts.sum() if len(counts) else 0.0
    if toxic in (0.0, 1.0):
        return ToxicityModel(np.zeros(0, np.int64), 50.0 * (2 * toxic - 1), np.zeros(0), np.zeros((0, 1)))
    held = pa.concat_arrays(seen["terms"].chunks)
    rows = np.repeat(np.arange(len(held), dtype=np.int32), held.value_lengths().to_numpy())
    found = held.flatten().to_numpy()
    occurs = np.zeros(SPACE, dtype=bool)
    occurs[found] = True
    columns = (np.cumsum(occurs, dtype=np.int32) - 1)[found]
    return fit(Incidence(rows, columns, (len(held), int(occurs.sum()))), labels, counts, np.flatnonzero(occurs))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; one without words has the model's
    base rate."""
    @arrow_function("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_positions(model.terms, texts)))

    return score(text)
