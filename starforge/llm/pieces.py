"""Per-worker memory of what was computed for a piece of text.

Running text repeats its words, so encoders and scorers work out a word's
result once and look it up afterwards.  The memory is bounded: it starts
afresh when full, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

MAX_PIECES = 1_000_000
LONGEST_KEPT = 64
BATCH_BYTES = 4 << 20

_kept: dict[str, tuple[Hashable, object, int | None]] = {}


def resident(kind: str, key: Hashable, build: Callable[[], object]):
    """The worker process's one object of a kind, built on first use.

    Spark reuses Python workers for later tasks, so a tokenizer or a word
    memory outlives the task that built it.  Another key replaces it, and a
    new object releases those that only earlier stages used.
    """
    task = TaskContext.get()
    stage = task.stageId() if task else None
    held = _kept.get(kind)
    if held is None or held[0] != key:
        held = None
        for other in [k for k, (_, _, used) in _kept.items() if k == kind or used != stage]:
            del _kept[other]
        held = (key, build(), stage)
    if kind not in _kept or held[2] != stage:
        _kept[kind] = held[:2] + (stage,)
    return held[1]


class PieceMemory(dict):
    """A dict that computes the value of a missing piece and keeps it."""

    def __init__(self, compute: Callable, limit: int = MAX_PIECES):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, piece):
        value = self.compute(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value


def byte_batches(texts: Iterable[str], max_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group texts into batches of about equal, bounded size; a longer text
    is a batch by itself."""
    batch, size = [], 0
    for text in texts:
        more = 4 * len(text)
        if batch and size + more > max_bytes:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += more
    if batch:
        yield batch


def bounded_slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose rows' sizes add up to at most ``limit``; a
    larger row is a slice by itself."""
    ends, row = np.cumsum(sizes), 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop
