"""Token ids of a corpus in compact binary files.

Ids are replaced by their frequency rank over the whole corpus, so the most
frequent 256 take one byte and the next 65,536 two.  Lengths stand apart from the
data: one control byte holds those of four ids (two bits each), which lets
numpy decode a whole block by table lookup.

The files are Parquet parts written by Spark, so they work on any storage
Spark can write and a lost task leaves nothing half-written.  A row is a
block of documents in ascending id order:

* ``shard, first``: the part's number and the ids of the shard before this block
* ``doc_ids, n_tokens``: the block's documents and their lengths
* ``control, data``: the coded ranks of all their ids

``ranks`` beside the blocks maps a rank to its id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.pieces import PieceMemory, resident

BLOCK_DOCUMENTS = 512
BLOCKS = "shard int, first long, doc_ids array<long>, n_tokens array<int>, control binary, data binary"

# Lengths in bytes of the four values that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, dtype="<u4")
    lengths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-len(values) % 4 + len(values), dtype=np.uint8)
    codes[:len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    values = raw[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= raw[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


class WordTokenizer:
    """Whole texts to ids by the tokenizers library.

    When the tokenizer drops white space, words are encoded apart and
    remembered; any other tokenizer gets whole texts.
    """

    # Marks that end a word without starting a contraction.
    MARKS = ".,;:!?#$%&*)|"

    def __init__(self, path: str, id_type: str = "<u4"):
        from tokenizers import Tokenizer, pre_tokenizers

        self.id_type = id_type
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.by_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t["content"] for t in described["added_tokens"]]
        self.by_word = self._drops_white_space(described)
        self.known = PieceMemory(self._encode_word)

    @staticmethod
    def _drops_white_space(described: dict) -> bool:
        steps = (described.get("pre_tokenizer") or {}).get("pretokenizers", [])
        changes = [n["type"] for n in (described.get("normalizer") or {}).get("normalizers", [])]
        return (len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed"
                and steps[0]["invert"] and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", "")
                and steps[1]["type"] == "ByteLevel" and changes == ["NFC", "Replace", "Lowercase"])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.id_type).tobytes()

    def _encode_word(self, word: str) -> bytes:
        core = word.rstrip(self.MARKS)
        # Some capitals become a letter and a mark, which belongs with the marks after it.
        if core != word and core.isalpha() and core.lower().isalpha():
            return self.known[core] + self.known[word[len(core):]]
        if not word.isalpha() or "Σ" in word:
            return self._whole(word)
        if word.isascii():
            lower = spelled = word.lower()
        else:
            lower = self.tokenizer.normalizer.normalize_str(word)
            if not lower.isalpha():
                return self._whole(word)
            spelled = self.by_bytes.pre_tokenize_str(lower)[0][0]
        if lower != word:
            return self.known[lower]
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], dtype=self.id_type).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned integers of ``id_type``."""
        if not self.by_word or any(s in text for s in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._whole(text)
        return b"".join(map(self.known.__getitem__, text.split()))


def smallest_type(tokenizer_path: str) -> str:
    """The smallest integer type that holds all ids of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def token_bytes(spark: SparkSession, text: Column | str, tokenizer_path: str, end_id: int, id_type: str) -> Column:
    """Ids of each text and ``end_id``, as integers of ``id_type`` in a
    binary value; a null text is an empty one."""
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    end = np.array([end_id], dtype=id_type).tobytes()

    @arrow_function("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        tokenizer = resident("word_tokenizer", (name, id_type), lambda: WordTokenizer(SparkFiles.get(name), id_type))
        return pa.array([tokenizer.encode(t or "") + end for t in texts.to_pylist()], pa.binary())

    return encoded(text)


def id_ranks(encoded: DataFrame, id_type: str) -> np.ndarray:
    """Token ids by falling frequency over all documents; ties by id.  The
    result is as long as the tokenizer's vocabulary at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=id_type))
            if len(counts) > len(total):
                counts, total = total, counts
            total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = (encoded.select("ids").mapInArrow(counted, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return rows.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(dtype=np.uint32)


def write_blocks(encoded: DataFrame, path: str, id_type: str) -> None:
    """Write ``(doc_id, ids)`` as blocks in ascending document order.  Existing
    files are never replaced: ``path`` must be new."""
    spark = encoded.sparkSession
    by_rank = id_ranks(encoded, id_type)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                texts = part.column("ids").to_pylist()
                control, data = pack(rank_of[np.frombuffer(b"".join(texts), dtype=id_type)])
                lengths = [len(t) // np.dtype(id_type).itemsize for t in texts]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "first": pa.array([first], pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([lengths], pa.list_(pa.int32())),
                    "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})
                first += sum(lengths)

    (encoded.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))
    ranks = [(rank, int(i)) for rank, i in enumerate(by_rank)]
    spark.createDataFrame(ranks, "rank int, id long").coalesce(1).write.parquet(f"{path}/ranks")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents from the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (32-bit integers, binary)."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    id_of = np.zeros(len(ranks), dtype="<u4")
    id_of[ranks["rank"].to_numpy()] = ranks["id"].to_numpy()
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per part file, so a single window partition stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (stored.groupBy("shard")
              .agg(F.max(F.col("first") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_tokens"], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = id_of[unpack(row["control"], row["data"], int(lengths.sum()))]
                starts = ends - lengths
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["before"] + row["first"] + starts, pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return stored.join(shards, "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
