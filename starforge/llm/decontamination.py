"""Find benchmark passages in documents by greedy string tiling.

A document is a candidate for a benchmark item when they share a run of
``SEED_WORDS`` words.  The candidate is then covered with tiles: the longest
run of words that both have and that no earlier tile covers is marked, and
so on until only shorter runs than a seed are left.  Tiles may come in any
order, so passages whose sentences were moved are still covered.  The share
of the item's words under tiles decides.

Words are compared in lower case, without punctuation.  Scripts written
without spaces count by characters, and their tiles take
``SEED_CHARACTERS``.  Items shorter than a seed come up by chance inside
sentences, so they count only where they stand alone, from the start of a
sentence or line to the end of one; items of a single word are not searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.components import stored

SEED_WORDS = 5
SEED_CHARACTERS = 10
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20
MATCHES = "array<struct<item_id:bigint,coverage:double,longest:int,tiles:int>>"

# Thai to Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORDS = re.compile(f"[^\\W{_UNSPACED}]+|[^\\W]")
_SENTENCE_ENDS = re.compile(r"[.!?]+(?=\s|$)|[\n\r。！？]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base))]).astype(np.uint64),
                          dtype=np.uint64)


class RollingHash:
    """Hashes of all runs of a given length in a sequence of word numbers."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((words + 1).astype(np.uint64) * _powers(_BASE, n)[:n],
                                                              dtype=np.uint64)])
        self.shift = _powers(_INVERSE, n)

    def runs(self, length: int) -> np.ndarray:
        starts = len(self.sums) - length
        return (self.sums[length:] - self.sums[:-length]) * self.shift[:max(0, starts)]


def greedy_tiles(doc: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Longest common runs first: ``(start in doc, start in item, length)``
    of tiles that overlap in neither."""
    hashes = RollingHash(doc), RollingHash(item)
    marks = np.zeros(len(doc) + 1, np.int64), np.zeros(len(item) + 1, np.int64)

    def common(length: int) -> tuple[int, int] | None:
        free = []
        for rolling, marked in zip(hashes, marks):
            runs = rolling.runs(length)
            at = np.flatnonzero(marked[length:] == marked[:-length])
            free.append((runs[at], at))
        (in_doc, doc_at), (in_item, item_at) = free
        for at in np.flatnonzero(np.isin(in_item, in_doc)):
            for start in doc_at[in_doc == in_item[at]]:
                if np.array_equal(doc[start:start + length], item[item_at[at]:item_at[at] + length]):
                    return int(start), int(item_at[at])
        return None

    tiles, longest = [], min(len(doc), len(item))
    while longest >= shortest:
        # A common run of some length implies shorter ones, so halve the range.
        low, high, best = shortest, longest, None
        while low <= high:
            middle = (low + high) // 2
            found = common(middle)
            if found:
                best, low = (*found, middle), middle + 1
            else:
                high = middle - 1
        if best is None:
            break
        tiles.append(best)
        longest = best[2]
        for marked, start in zip(marks, best):
            # Counts of marked words before each position.
            marked[start + 1:start + longest + 1] += np.arange(1, longest + 1)
            marked[start + longest + 1:] += longest
    return tiles


@dataclass
class BenchmarkIndex:
    """Benchmark items as word numbers, each with the shortest tile it takes;
    ``brief`` has those shorter than a seed by their words."""

    number: dict[str, int]
    items: list[tuple[int, np.ndarray, int]]
    brief: dict[tuple[str, ...], list[int]]
    seeds: np.ndarray
    owners: np.ndarray

    @staticmethod
    def build(rows: list[tuple[int, str]]) -> "BenchmarkIndex":
        number: dict[str, int] = {}
        items, brief = [], {}
        for item_id, text in rows:
            words = _WORDS.findall(text.lower())
            if len(words) >= SEED_WORDS:
                unspaced = 2 * len(_CHARACTER.findall(text)) > len(words)
                items.append((item_id, np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64),
                              min(SEED_CHARACTERS, len(words)) if unspaced else SEED_WORDS))
            elif len(words) > 1:
                brief.setdefault(tuple(words), []).append(item_id)
        runs = [RollingHash(words).runs(SEED_WORDS) for _, words, _ in items]
        seeds = np.concatenate([*runs, np.empty(0, np.uint64)])
        owners = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        order = np.argsort(seeds, kind="stable")
        return BenchmarkIndex(number, items, brief, seeds[order], owners[order])

    def matches(self, text: str, coverage: float) -> list[dict]:
        """Items covered to at least ``coverage`` by tiles of this text."""
        text = text.lower()
        return self._tiled(text, coverage) + (self._standing_alone(text) if self.brief else [])

    def _standing_alone(self, text: str) -> list[dict]:
        words, edges = [], {0}
        for sentence in _SENTENCE_ENDS.split(text):
            words += _WORDS.findall(sentence)
            edges.add(len(words))
        found = {}
        for start in edges:
            for size in range(2, SEED_WORDS):
                if start + size in edges:
                    found |= dict.fromkeys(self.brief.get(tuple(words[start:start + size]), ()), size)
        return [{"item_id": item_id, "coverage": 1.0, "longest": size, "tiles": 1} for item_id, size in sorted(found.items())]

    def _tiled(self, text: str, coverage: float) -> list[dict]:
        get = self.number.get
        doc = np.array([get(w, -1) for w in _WORDS.findall(text)], dtype=np.int64)
        # Only stretches of benchmark words as long as a seed can match.
        unknown = np.flatnonzero(np.concatenate([[True], doc < 0, [True]]))
        long = np.flatnonzero(np.diff(unknown) > SEED_WORDS)
        if not len(long):
            return []
        stretches = [doc[unknown[k]:unknown[k + 1]] for k in long]
        doc = np.concatenate(stretches)
        runs = RollingHash(doc).runs(SEED_WORDS)
        first = np.searchsorted(self.seeds, runs, "left")
        last = np.searchsorted(self.seeds, runs, "right")
        owners = {int(o) for a, b in set(zip(first[last > first], last[last > first])) for o in self.owners[a:b]}
        found = []
        for owner in sorted(owners):
            item_id, item, shortest = self.items[owner]
            tiles = greedy_tiles(doc, item, shortest)
            covered = sum(t[2] for t in tiles) / len(item)
            if tiles and covered >= coverage:
                found.append({"item_id": item_id, "coverage": covered, "longest": tiles[0][2], "tiles": len(tiles)})
        return found


def item_matches(text: Column | str, index: BenchmarkIndex, coverage: float = COVERAGE) -> Column:
    """Indexed items found in each text, as an array of structs; none in a null text."""
    @arrow_function(MATCHES)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()),
                                   ("longest", pa.int32()), ("tiles", pa.int32())]))
        return pa.array([index.matches(t, coverage) if t else [] for t in texts.to_pylist()], kind)

    return found(text)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[int, Iterator[BenchmarkIndex]]:
    """How many blocks of about ``block_bytes`` of text the benchmark
    ``(item_id, text)`` makes, and their indexes, each fetched when asked for."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return blocks, (BenchmarkIndex.build([tuple(r) for r in items.where(part == b).collect()]) for b in range(blocks))


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` with a row for each benchmark item found in its text.

    A benchmark of more than one block takes a pass of the documents for
    each.  A pass is written before the next block is fetched, so driver and
    executors hold one block at a time.
    """
    blocks, indexes = benchmark_blocks(benchmark, block_bytes)
    passes = (docs.select("doc_id", F.inline(item_matches("text", index, coverage))) for index in indexes)
    return next(passes) if blocks == 1 else reduce(DataFrame.unionByName, (stored(p, "leaks") for p in passes))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in which no benchmark item is found, with all their columns.
    Blocks are handled as in :func:`leaks`; each pass reads what is left."""
    blocks, indexes = benchmark_blocks(benchmark, block_bytes)
    for index in indexes:
        docs = docs.where(F.size(item_matches("text", index, coverage)) == 0)
        if blocks > 1:
            docs = stored(docs, "unleaked")
    return docs
