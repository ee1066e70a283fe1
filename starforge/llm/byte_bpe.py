"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The encoding of a byte string is determined by one fact per prefix: the
last token of that prefix's own encoding.  Token ``t`` ends the encoding of
a prefix exactly when the shorter prefix before it ends with a token ``s``
such that ``s`` and ``t`` stay apart when their joined bytes are encoded.
Only one token passes, so a table with one entry per prefix holds the
encodings of all prefixes.  Appending bytes extends the table; an edit
re-computes it from the edit to the point where it agrees with the old one.

Ranks come from a ``.tiktoken`` file.  Texts are cut by a split pattern and
each match is encoded by itself; a match that is itself a token is that
token.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.pieces import LONGEST_KEPT, byte_batches, resident

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# White space and the text up to the next white space.  The split pattern
# never matches across the start of such a stretch, so stretches can be
# encoded apart.  Python counts \x1c-\x1f as white space, the pattern doesn't.
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|[^\S\x1c-\x1f]+")

_NO_RANK = 1 << 60
# Larger batches share more prefixes, but are held as lists of stretches.
LEARNED_BYTES = 8 << 20
DECODED_ROWS = 1024
# Memory is kept apart for stretches (two lots of this size) and pairs.
REMEMBERED_STRETCHES = 150_000
REMEMBERED_PAIRS = 300_000


def read_ranks(lines) -> dict[bytes, int]:
    """Token bytes to rank from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PrefixTable:
    """The last token of every prefix of a byte string.

    ``append``, ``replace`` and ``set`` keep the table exact, so ``tokens``
    always equals encoding the current bytes from scratch.
    """

    def __init__(self, vocabulary: "Vocabulary", data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.vocabulary.extend(self.data, self.last, len(self.data))

    def set(self, data: bytes) -> None:
        """Take other bytes, keeping the entries of the prefix they share."""
        same, limit = 0, min(len(data), len(self.data))
        while same < limit and data[same] == self.data[same]:
            same += 1
        self.data = data
        del self.last[same + 1:]
        self.vocabulary.extend(data, self.last, len(data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many
        entries were computed again."""
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start + 1]
        self.vocabulary.extend(self.data, self.last, start + len(new))
        agreed = 0
        for end in range(start + len(new) + 1, len(self.data) + 1):
            self.vocabulary.extend(self.data, self.last, end)
            agreed = agreed + 1 if old[end - shift] == self.last[end] else 0
            # An entry depends on the bytes and entries of one token's length.
            if agreed >= self.vocabulary.longest:
                self.last += old[end - shift + 1:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end, last, length = [], len(self.data), self.last, self.vocabulary.length
        while end:
            out.append(last[end])
            end -= length[last[end]]
        return out[::-1]


class Vocabulary:
    """Ranks with the checks the prefix table needs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.apart: dict[int, bool] = {}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.edges = functools.cache(self._edges)
        # Tokens that merging cannot produce occur only as whole matches.
        self.merged = {token: rank for token, rank in ranks.items() if self._is_made(token)}

    def _merge_once(self, parts: list[bytes]) -> bool:
        ranks = self.ranks
        order = [ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        lowest = min(order)
        if lowest == _NO_RANK:
            return False
        at = order.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE: always merge the leftmost adjacent pair of lowest rank."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1 and self._merge_once(parts):
            pass
        return [self.ranks[p] for p in parts]

    def _is_made(self, token: bytes) -> bool:
        return len(token) == 1 or self.merge(token) == [self.ranks[token]]

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """What stands at the token's start and at its end while it is
        merged, from single bytes up to the token."""
        data = self.bytes_of[token]
        if len(data) == 1:
            return [data], [data]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            self._merge_once(parts)
        first, last = (self.ranks[p] for p in parts)
        return self.edges(first)[0] + [data], self.edges(last)[1] + [data]

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether no merge crosses the boundary between two tokens.

        Both sides are merged in the order of ranks.  A pair across the
        boundary merges if its rank comes before the next merge on either
        side; of equal ranks the leftmost merges first.
        """
        ranks, left, right = self.ranks, self.edges(first)[1], self.edges(second)[0]
        i = j = 0
        while True:
            next_left = ranks[left[i + 1]] if i + 1 < len(left) else _NO_RANK
            next_right = ranks[right[j + 1]] if j + 1 < len(right) else _NO_RANK
            across = ranks.get(left[i] + right[j], _NO_RANK)
            if across < next_left and across <= next_right:
                return across == _NO_RANK
            if next_left == next_right == _NO_RANK:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int], stop: int) -> None:
        """Append the entries of the prefixes up to ``stop`` bytes."""
        token_of, apart, longest = self.merged.get, self.apart, self.longest
        if len(apart) > REMEMBERED_PAIRS:
            apart.clear()
        for end in range(len(last), stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_of(data[start:end])
                if token is None:
                    continue
                if start:
                    pair = last[start] << 32 | token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(last[start], token)
                    if not fits:
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the ranks hold no token for byte {data[end - 1]}")


class TextEncoder:
    """Whole texts to ids, with a memory of the stretches seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.matches = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _learn(self, stretches: set[str]) -> None:
        split = {stretch: [m.encode() for m in self.matches(stretch)] for stretch in stretches}
        ranks, table, coded = self.vocabulary.ranks, PrefixTable(self.vocabulary), {}
        # In sorted order, neighbours share long prefixes and their entries.
        for match in sorted(set().union(*split.values())):
            if match in ranks:
                tokens = [ranks[match]]
            else:
                table.set(match)
                tokens = table.tokens()
            coded[match] = array("i", tokens).tobytes()
        for stretch, matches in split.items():
            self.known[stretch] = coded[matches[0]] if len(matches) == 1 else b"".join([coded[m] for m in matches])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [_STRETCH.findall(t) for t in texts]
        present = set().union(*split)
        if len(self.known) > REMEMBERED_STRETCHES:
            # What came again since the last time stays, the rest goes the next time.
            self.known, self.earlier = {}, self.known
        new = present - self.known.keys()
        again = new & self.earlier.keys()
        self.known.update((s, self.earlier[s]) for s in again)
        new -= again
        self._learn(new)
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, s)), dtype=np.int32) for s in split]
        for stretch in new:
            if len(stretch) > LONGEST_KEPT:
                del self.known[stretch]
        return out


def _ranks(name: str) -> dict[bytes, int]:
    with open(SparkFiles.get(name), "rb") as lines:
        return read_ranks(lines)


def _as_lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.empty(0, np.int32)]).astype(np.int32))


def encode(spark: SparkSession, text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text gives none.

    The rank file is shipped to every executor with the job.
    """
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]

    @arrow_function("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = resident("byte_bpe_encoder", name, lambda: TextEncoder(_ranks(name)))
        pa.default_memory_pool().release_unused()
        batches = byte_batches((t.as_py() or "" for t in texts), LEARNED_BYTES)
        return pa.concat_arrays([_as_lists([]), *(_as_lists(encoder.encode(batch)) for batch in batches)])

    # Columns made from the ids would otherwise each encode the text again.
    return token_ids.asNondeterministic()(text)


def round_trip(spark: SparkSession, text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column and the bytes that decoding them gives, as
    ``struct<ids: array<int>, bytes: binary>``; a null text gives none.

    :func:`encode` and :func:`decode` in one worker, so that the ids are not
    sent to a second one that holds the vocabulary again.
    """
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]

    @arrow_function("struct<ids: array<int>, bytes: binary>")
    def coded(texts: pa.Array) -> pa.Array:
        encoder = resident("byte_bpe_encoder", name, lambda: TextEncoder(_ranks(name)))
        pa.default_memory_pool().release_unused()
        token = encoder.vocabulary.bytes_of.__getitem__
        ids, data = [_as_lists([])], [pa.array([], pa.binary())]
        for batch in byte_batches((t.as_py() or "" for t in texts), LEARNED_BYTES):
            parts = encoder.encode(batch)
            ids.append(_as_lists(parts))
            data.append(pa.array([b"".join(map(token, own.tolist())) for own in parts], pa.binary()))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(data)], ["ids", "bytes"])

    # Each column made from the result would otherwise encode the text again.
    return coded.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for."""
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]

    @arrow_function("binary")
    def text_bytes(lists: pa.Array) -> pa.Array:
        token = resident("byte_bpe_decoder", name,
                         lambda: {rank: data for data, rank in _ranks(name).items()}).__getitem__
        pa.default_memory_pool().release_unused()
        parts = [pa.array([], pa.binary())]
        for at in range(0, len(lists), DECODED_ROWS):
            part = lists.slice(at, DECODED_ROWS)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))
            ids = part.flatten().to_numpy(zero_copy_only=False)
            parts.append(pa.array([b"".join(map(token, own.tolist())) for own in np.split(ids, ends)[:-1]], pa.binary()))
        return pa.concat_arrays(parts)

    return text_bytes(ids)
