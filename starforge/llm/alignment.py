"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes, so tokens are linked where their byte
ranges overlap.  Each text is encoded once and its ids are kept.  The
distinct linked pairs of ids get a minimal perfect hash, which numbers them
from zero without gaps.  Every task then counts its links in a dense vector
indexed by that number, and the vectors are added up as a tree.  A second
pass aligns the ids again and looks up the counts of each text's links.  A
pair's number is only used after the key stored under it was compared.

Pairs are worked on in blocks of second ids, so the tables sent to the
executors keep their size however many pairs there are.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.byte_bpe import SPLIT_PATTERN
from starforge.llm.components import stored
from starforge.llm.pieces import LONGEST_KEPT, bounded_slices, byte_batches, resident

BLOCK_PAIRS = 4_000_000
_KNOWN_UNITS = 150_000
_SLICE_BYTES = 2 << 20
_JOINED_UNITS = 4096
_CHUNK = 1 << 16
_FAN = 16

# Neither tokenizer has a token across a single space before other text.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_SPACE_RUN = re.compile(r" \s")


class PerfectHash:
    """Numbers ``0 .. n-1`` for ``n`` distinct keys, in about four bits a key.

    A key takes its slot in the first bit table where no other key wants the
    same one; its number is the count of taken slots before it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        total = 0
        while len(keys):
            size = 64 * math.ceil(len(keys) / 32)
            slot = self._slots(keys, len(self.levels), size)
            taken = np.bincount(slot, minlength=size) == 1
            words = np.packbits(taken, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, total + np.cumsum(ones) - ones))
            total += int(ones.sum())
            keys = keys[~taken[slot]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.view(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; other keys get any number or -1."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            slot = self._slots(keys[left], level, size)
            word, bit = words[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[left[hit]] = before[slot[hit] >> 6] + np.bitwise_count(below)
            left = left[~hit]
        return out


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others by code points from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(other)}


class TokenizerPair:
    """A byte-level BPE (A) and a piece model (B) that encode texts together.

    A reads a space and the text, B the text alone, to which it adds the
    space.  ``encode`` gives the ids of both as packed integers, or none where
    either's tokens don't spell the space and the text.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        byte_of, vocabulary = _byte_of(), model["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}
        merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merges != sorted(merges):
            raise ValueError(f"{byte_path}: ids must be in the order of merges")
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=piece_path)
        self.spelled_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.spelled_a[rank] = token
        self.spelled_b = [self._spelled(k) for k in range(self.second.get_piece_size())]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _spelled(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def _try(self, units: list[str]) -> list[tuple[bytes, bytes]] | None:
        """Ids of units that stand side by side, or None if they cannot be
        told apart or don't spell the text."""
        text = " " + " ".join(units)
        data, ends = text.encode(), np.cumsum([1 + len(u.encode()) for u in units])
        parts = []
        for ids, spelled in ((self.first.encode_ordinary(text), self.spelled_a),
                             (self.second.encode(text[1:], num_threads=1), self.spelled_b)):
            tokens = [spelled[i] for i in ids]
            if b"".join(tokens) != data:
                return None
            reached = np.cumsum(list(map(len, tokens)))
            stops = np.searchsorted(reached, ends)
            if not np.array_equal(reached[stops], ends):
                return None
            packed, stops = np.array(ids, dtype="<u2").tobytes(), (2 * (stops + 1)).tolist()
            parts.append([packed[a:b] for a, b in zip([0, *stops], stops)])
        return list(zip(*parts))

    def _learn(self, units: set[str]) -> None:
        # White space at an edge could join a neighbour's, and the mark is a space to B.
        alone = {u for u in units if u[0].isspace() or u[-1] == " " or "▁" in u}
        joined = sorted(units - alone)
        groups = [joined[k:k + _JOINED_UNITS] for k in range(0, len(joined), _JOINED_UNITS)]
        for group in groups + [[u] for u in alone]:
            found = self._try(group)
            self.known.update(zip(group, found or [(self._try([u]) or [None])[0] for u in group]))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        split = []
        for text in texts:
            parts = text.split(" ")
            if "" in parts or text[:1].isspace() or _SPACE_RUN.search(text):
                # With the space that comes first, which belongs to no unit.
                parts = _CUT.split(" " + text) if text else []
                parts[:1] = [p[1:] for p in parts[:1]]
            split.append(parts)
        present = set().union(*split)
        if len(self.known) > _KNOWN_UNITS:
            self.known = {u: self.known[u] for u in present & self.known.keys()}
        new = present - self.known.keys()
        self._learn(new)
        out = []
        for parts in split:
            coded = [self.known[p] for p in parts]
            out.append((b"", b"") if None in coded else tuple(b"".join(side) for side in zip(*coded)) or (b"", b""))
        for unit in new:
            if len(unit) > LONGEST_KEPT:
                del self.known[unit]
        return out


class Alignment:
    """Groups and links of the tokens of several texts.

    ``a`` and ``b`` hold the ids of all texts, ``rows`` the text of each A
    token.  Texts end at the same byte on both sides, so they need no
    boundary of their own.
    """

    def __init__(self, a: list[bytes], b: list[bytes], bytes_a: np.ndarray, bytes_b: np.ndarray):
        self.a, self.b = (np.frombuffer(b"".join(side), dtype="<u2").astype(np.int64) for side in (a, b))
        self.sizes_a, self.sizes_b = (np.array([len(t) // 2 for t in side], dtype=np.int64) for side in (a, b))
        self.ends_a, self.ends_b = np.cumsum(bytes_a[self.a]), np.cumsum(bytes_b[self.b])
        self.last_a, self.last_b = self._shared(self.ends_a, self.ends_b), self._shared(self.ends_b, self.ends_a)

    @staticmethod
    def _shared(ends: np.ndarray, other: np.ndarray) -> np.ndarray:
        return other[np.searchsorted(other, ends)] == ends if len(ends) else np.zeros(0, dtype=bool)

    def groups(self) -> np.ndarray:
        """Number of groups per text."""
        return np.diff(np.concatenate([[0], np.cumsum(self.last_a)])[np.concatenate([[0], np.cumsum(self.sizes_a)])])

    def links(self, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Key (B id * ``base`` + A id) of every link in order, and the links per text."""
        # Between two neighbouring ends of either side lie one A and one B token.
        cuts = np.sort(np.concatenate([self.ends_a, self.ends_b[~self.last_b]]), kind="stable")
        a, b = np.searchsorted(self.ends_a, cuts), np.searchsorted(self.ends_b, cuts)
        return self.b[b] * base + self.a[a], self.sizes_a + self.sizes_b - self.groups()

    def spelled(self, marked: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``.

        ``marked`` holds every id followed by a comma, a bar and a semicolon.
        """
        stops_a, stops_b = np.flatnonzero(self.last_a) + 1, np.flatnonzero(self.last_b) + 1
        group_a, group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        out = np.empty(len(self.a) + len(self.b), dtype=marked.dtype)
        out[np.arange(len(self.a)) + np.concatenate([[0], stops_b])[group_a]] = marked[self.last_a.astype(int), self.a]
        out[np.arange(len(self.b)) + stops_a[group_b]] = marked[2 * self.last_b.astype(int), self.b]
        ends = np.cumsum(self.sizes_a + self.sizes_b).tolist()
        return [hashlib.sha256(out[s:e].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if e > s else ""
                for s, e in zip([0, *ends], ends)]


def _alignments(batches: Iterator[pa.RecordBatch], lengths: tuple) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in batches:
        sizes = pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False)
        for part in bounded_slices(batch, sizes, _SLICE_BYTES):
            yield part, Alignment(part.column("a").to_pylist(), part.column("b").to_pylist(), *lengths)


def _tree_sum(rows: DataFrame, tasks: int, size: int) -> np.ndarray:
    """The sum of dense vectors that each task sent as ``(task, chunk, counts)``."""
    def added(part: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c, dtype=np.int64) for c in part.column("counts").to_pylist()], axis=0)
        return pa.table({"task": part.column("task")[:1], "chunk": part.column("chunk")[:1], "counts": [total.tobytes()]})

    while tasks > 1:
        tasks = math.ceil(tasks / _FAN)
        rows = rows.withColumn("task", F.expr(f"task div {_FAN}")).groupBy("task", "chunk").applyInArrow(
            added, "task long, chunk long, counts binary")
    total = np.zeros(size, dtype=np.int64)
    for chunk, counts in zip(*(c.to_pylist() for c in rows.select("chunk", "counts").toArrow().columns)):
        values = np.frombuffer(counts, dtype=np.int64)
        total[chunk * _CHUNK:chunk * _CHUNK + len(values)] += values
    return total


def count_links(encoded: DataFrame, keys: np.ndarray, lengths: tuple, base: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    """The perfect hash of a block's pairs, with each number's key and corpus-wide count."""
    index = PerfectHash(keys)
    key_at = np.empty(len(keys), dtype=np.int64)
    key_at[index.numbers(keys)] = keys
    shared = encoded.sparkSession.sparkContext.broadcast((index, key_at))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, key_at = shared.value
        total = np.zeros(len(key_at), dtype=np.int64)
        for _, aligned in _alignments(batches, lengths):
            links, _ = aligned.links(base)
            number = index.numbers(links)
            total += np.bincount(number[key_at[number] == links], minlength=len(total))
        task = TaskContext.get().partitionId()
        for at in range(0, len(total), _CHUNK):
            part = total[at:at + _CHUNK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([at // _CHUNK]), pa.array([part.tobytes()])],
                                                 ["task", "chunk", "counts"])

    ids = encoded.select("a", "b")
    return index, key_at, _tree_sum(ids.mapInArrow(vectors, "task long, chunk long, counts binary"),
                                    ids.rdd.getNumPartitions(), len(keys))


def align(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
          block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Per text: tokens of both sides, groups, links, and how common its links are.

    ``n_best`` counts the links whose pair is the most frequent of its B id
    over all texts, ties included; ``count_sum`` adds up the counts of all
    links.  A text that is null or empty, or that the tokens of either side
    don't spell exactly, has no tokens: its numbers are zero and
    ``groups_sha256`` is empty.  Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    pair = TokenizerPair(byte_path, piece_path)
    lengths = tuple(np.array(list(map(len, spelled)), dtype=np.int64) for spelled in (pair.spelled_a, pair.spelled_b))
    base = len(pair.spelled_a)
    if max(map(len, lengths)) > 1 << 16:
        raise ValueError("vocabularies of up to 65,536 tokens are supported")
    for path in (byte_path, piece_path):
        spark.sparkContext.addFile(path)
    names = tuple(path.rsplit("/", 1)[-1] for path in (byte_path, piece_path))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = resident("tokenizer_pair", names, lambda: TokenizerPair(*map(SparkFiles.get, names)))
        marked = np.array([[f"{k}{mark}".encode() for k in range(max(map(len, lengths)))] for mark in ",|;"])
        for batch in batches:
            at = 0
            for texts in byte_batches(t or "" for t in batch.column("text").to_pylist()):
                a, b = map(list, zip(*tokenizers.encode(texts)))
                aligned = Alignment(a, b, *lengths)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, len(texts)), pa.array(a, pa.binary()), pa.array(b, pa.binary()),
                    pa.array(aligned.groups()), pa.array(aligned.spelled(marked), pa.string())],
                    ["id", "a", "b", "n_groups", "groups_sha256"])
                at += len(texts)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = stored(texts.mapInArrow(coded, "id long, a binary, b binary, n_groups long, groups_sha256 string"), "aligned")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, aligned in _alignments(batches, lengths):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(aligned.links(base)[0]))], ["pair"])

    pairs = stored(encoded.select("a", "b").mapInArrow(distinct, "pair long").distinct(), "pairs")
    # At most as many rows as B has ids.
    per_b = pairs.groupBy(F.expr(f"pair div {base}").alias("b")).count().orderBy("b").toArrow()
    before = np.cumsum(per_b.column("count").to_numpy()) - per_b.column("count").to_numpy()
    firsts = per_b.column("b").to_numpy()[np.unique(before // block_pairs, return_index=True)[1]].tolist()
    out = encoded.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number, (first, stop) in enumerate(zip(firsts, [*firsts[1:], len(pair.spelled_b)])):
        block = pairs.where(F.col("pair").between(first * base, stop * base - 1)).toArrow()
        index, key_at, counts = count_links(encoded, block.column("pair").to_numpy(), lengths, base)
        highest = np.zeros(stop - first, dtype=np.int64)
        np.maximum.at(highest, key_at // base - first, counts)
        shared = spark.sparkContext.broadcast((index, key_at, counts, counts == highest[key_at // base - first]))

        def looked_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, key_at, counts, best = shared.value
            for part, aligned in _alignments(batches, lengths):
                links, sizes = aligned.links(base)
                found = index.numbers(links)
                own = key_at[found] == links
                ends = np.concatenate([[0], np.cumsum(sizes)])
                for name, values in (("n_best", best), ("count_sum", counts)):
                    sums = np.concatenate([[0], np.cumsum(np.where(own, values[found], 0))])
                    column = part.schema.get_field_index(name)
                    part = part.set_column(column, name, pa.array(part.column(name).to_numpy() + np.diff(sums[ends])))
                yield part

        out = out.mapInArrow(looked_up, out.schema)
        if number < len(firsts) - 1:
            out = stored(out, "aligned")
    n_a, n_b = (F.expr(f"octet_length({side}) div 2").cast("long") for side in "ab")
    return out.select(F.col("id").alias(id_col), n_a.alias("n_a"), n_b.alias("n_b"), "n_groups",
                      (n_a + n_b - F.col("n_groups")).alias("n_links"), "n_best", "count_sum", "groups_sha256")
