"""Collocations: phrases whose words stand together more often than apart.

Every n-gram has a fingerprint from prefix polynomials over its words'
hashes, so numpy finds all of a text at once.  Spark adds up the counts of
fingerprints, each with a pointer (a short hash) to a text that holds the phrase.  Two
phrases of equal fingerprint are told apart by a second hash.  Only the
phrases that turn out frequent are read from the texts, where both hashes
are checked again.

A phrase is frequent only if its shorter parts are, so lengths are counted
one after the other, and each pass leaves out n-grams with a rare part.  It
knows them by a bitmap of fixed size: a full bitmap leaves out fewer, and no
size of the corpus changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.components import stored
from starforge.llm.pieces import BATCH_BYTES, PieceMemory, bounded_slices, resident

LONGEST = 5
LEAST_COUNT = 100
COVERED_PERCENT = 100
REPORTED = 2000
NO_LANGUAGE = "und"

# Capitals become small, tabs spaces, and marks that end a piece a byte that
# UTF-8 never holds.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + b".,;:!?\n\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_BREAK_HASH = 0
_KNOWN_WORDS = 200_000
_CHUNK_WORDS = 1 << 18
_BITMAP_BITS = 27
# Random bits don't compress, so what is shuffled holds no more of them than it needs.
_CHECK_BITS = 24
_POINTER_BITS = 32
_BITMAP_PART_BITS = 18
_RANK_PARTS = 256

# Odd numbers have inverses modulo 2^64, which takes an n-gram's polynomial
# back to the same value wherever it stands.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def split_words(text: str) -> list[bytes]:
    """Words in order, with a break after every piece and after the text."""
    return text.encode().translate(_PLAIN).replace(_BREAK, b" \xff ").split() + [_BREAK]


def _word_hash(word: bytes) -> int:
    return _BREAK_HASH if word == _BREAK else xxhash.xxh3_64_intdigest(word) | 1


def hash_words(words: list[bytes]) -> np.ndarray:
    known = resident("word_hashes", "xxh3", lambda: PieceMemory(_word_hash, _KNOWN_WORDS))
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in bounded_slices(batch, pc.binary_length(batch.column("text")).to_numpy(), BATCH_BYTES):
            words = [hash_words(split_words(t)).view(np.int64) for t in part.column("text").to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, words)]), pa.int32())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("lang", "salt", "doc")),
                                              pa.ListArray.from_arrays(ends, np.concatenate(words))],
                                             ["lang", "salt", "doc", "words"])


class NGrams:
    """Fingerprints of all n-grams of a run of words that hold no break."""

    def __init__(self, words: np.ndarray, fingerprint_bits: int = 64):
        self.kept = np.uint64(64 - fingerprint_bits)
        self.breaks = np.concatenate([[0], np.cumsum(words == _BREAK_HASH)])
        mixed = (words ^ (words >> np.uint64(32))) * np.uint64(_BASES[0])
        self.sums, self.back = zip(*(self._prefixes(w, base) for w, base in zip((words, mixed), _BASES)))

    @staticmethod
    def _prefixes(words: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        powers, back = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words), b, np.uint64)]))
                        for b in (base, pow(base, -1, 1 << 64)))
        return np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1])]), back

    def starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(self.breaks[length:] == self.breaks[:-length])

    def _hash(self, which: int, at: np.ndarray, length: int, salt: np.ndarray | int) -> np.ndarray:
        sums = self.sums[which]
        return (sums[at + length] - sums[at]) * self.back[which][at] + salt

    def fingerprints(self, at: np.ndarray, length: int, salt: np.ndarray) -> np.ndarray:
        return self._hash(0, at, length, salt) >> self.kept << self.kept

    def checks(self, at: np.ndarray, length: int, salt: np.ndarray) -> np.ndarray:
        return self._hash(1, at, length, salt) >> np.uint64(64 - _CHECK_BITS)


def _in_bitmap(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints >> np.uint64(64 - _BITMAP_BITS)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_ngrams(words: DataFrame, length: int, least: int, common: np.ndarray | None,
                    fingerprint_bits: int) -> DataFrame:
    """``(fingerprint, check, n, doc)`` of n-grams of one length that occur at
    least ``least`` times; ``common`` knows the frequent ones one word shorter."""
    shared = None if common is None else words.sparkSession.sparkContext.broadcast(common)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, batch.column("words").value_lengths().to_numpy(zero_copy_only=False), _CHUNK_WORDS):
                column = part.column("words")
                grams = NGrams(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), fingerprint_bits)
                row = np.repeat(np.arange(part.num_rows), column.value_lengths().to_numpy(zero_copy_only=False))
                salts = part.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
                at = grams.starts(length)
                if shared is not None:
                    for shift in (0, 1):
                        shorter = grams.fingerprints(at + shift, length - 1, salts[row[at]])
                        at = at[_in_bitmap(shared.value, shorter)]
                if not len(at):
                    continue
                salt = salts[row[at]]
                prints, checks = grams.fingerprints(at, length, salt), grams.checks(at, length, salt)
                order = np.argsort(prints)
                prints, checks = prints[order], checks[order]
                # Equal fingerprints of different phrases may stand mixed; Spark adds up what is cut here.
                first = np.flatnonzero(np.concatenate([[True], (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])]))
                docs = part.column("doc").to_numpy(zero_copy_only=False)[row[at][order]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(prints[first].view(np.int64)), pa.array(checks[first].view(np.int64)),
                    pa.array(np.diff(first, append=len(order))), pa.array(np.minimum.reduceat(docs, first))],
                    ["fingerprint", "check", "n", "doc"])

    return (words.select("doc", "salt", "words").mapInArrow(counted, "fingerprint long, check long, n long, doc long")
            .groupBy("fingerprint", "check").agg(F.sum("n").alias("n"), F.min("doc").alias("doc"))
            .where(F.col("n") >= least))


def bitmap_of(found: DataFrame) -> np.ndarray:
    """One bit for every fingerprint's first bits; 16 MB at any size."""
    within = _BITMAP_BITS - _BITMAP_PART_BITS

    def packed(part: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _BITMAP_PART_BITS, dtype=np.uint8)
        bits[part.column("slot").to_numpy() & ((1 << _BITMAP_PART_BITS) - 1)] = 1
        return pa.table({"part": part.column("part")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    slot = F.shiftrightunsigned("fingerprint", 64 - _BITMAP_BITS)
    parts = (found.select(slot.alias("slot")).withColumn("part", F.shiftright("slot", _BITMAP_PART_BITS))
             .groupBy("part").applyInArrow(packed, "part long, bits binary").toArrow())
    bitmap = np.zeros((1 << within, 1 << _BITMAP_PART_BITS - 3), dtype=np.uint8)
    for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        bitmap[part] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def read_phrases(found: DataFrame, texts: DataFrame, fingerprint_bits: int) -> DataFrame:
    """``(lang, phrase, length, n)``: the words behind ``found``, read from the
    texts its pointers name."""
    wanted = found.groupBy("doc").agg(F.collect_list(F.struct("fingerprint", "check", "length", "n")).alias("wanted"))
    named = texts.join(wanted.select("doc"), "doc", "left_semi").distinct()

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in bounded_slices(b, pc.binary_length(b.column("text")).to_numpy(), BATCH_BYTES)):
            out = []
            for row in part.to_pylist():
                words = split_words(row["text"])
                grams = NGrams(hash_words(words), fingerprint_bits)
                salt = np.array([row["salt"]]).view(np.uint64)
                for length in {w["length"] for w in row["wanted"]}:
                    counts = {(w["fingerprint"], w["check"]): w["n"] for w in row["wanted"] if w["length"] == length}
                    at = grams.starts(length)
                    prints = grams.fingerprints(at, length, salt).view(np.int64)
                    near = np.isin(prints, [p for p, _ in counts])
                    checks = grams.checks(at[near], length, salt).view(np.int64)
                    for start, key in zip(at[near].tolist(), zip(prints[near].tolist(), checks.tolist())):
                        n = counts.pop(key, None)
                        if n is not None:
                            out.append((row["lang"], b" ".join(words[start:start + length]).decode(), length, n))
            lang, phrase, length, n = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(phrase, pa.string()),
                                              pa.array(length, pa.int32()), pa.array(n, pa.int64())],
                                             ["lang", "phrase", "length", "n"])

    return (named.join(wanted, "doc").select("lang", "salt", "text", "wanted")
            .mapInArrow(phrases, "lang string, phrase string, length int, n long").dropDuplicates(["lang", "phrase"]))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(17,0)")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Candidates with the counts and score of their weakest cut.

    The score is how often the two parts stand together against chance, in
    thousandths, rounded down.  Decimals keep the products exact.
    """
    words = F.split("phrase", " ")
    cuts = (phrases.where("length > 1").withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
            .withColumn("head", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("tail", F.array_join(F.slice(words, F.col("k") + 1, F.col("length")), " ")))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    joined = cuts.withColumnRenamed("n", "a").join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    products = joined.withColumns({"over": F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n"),
                                   "under": _exact("l") * _exact("r")})
    weakest = F.min(F.struct(F.expr("over div under").cast("long").alias("score"), "k", "l", "r")).alias("cut")
    return (products.groupBy("lang", "phrase", "length", "a", "n").agg(weakest)
            .select("lang", "phrase", "length", "a", "cut.l", "cut.r", "n", "cut.score"))


def drop_covered(scored: DataFrame, percent: int) -> DataFrame:
    """Candidates without those that a longer one covers: it holds their words
    and occurs at least ``percent`` of their times."""
    words = F.split("phrase", " ")
    inner = (scored.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
             .withColumn("at", F.explode(F.expr("sequence(1, length - size + 1)")))
             .select("lang", F.array_join(F.slice(words, F.col("at"), F.col("size")), " ").alias("phrase"), "a"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    return (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("cover") < percent * F.col("a"), F.lit(True))).drop("cover"))


def first_ranked(rows: DataFrame, reported: int) -> DataFrame:
    """The best rows of each language with their rank.  Parts of a language are
    cut to that number first, so that no task sorts a whole language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))
    for key in ([F.col("lang"), part], [F.col("lang")]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)).cast("long"))
        rows = rows.where(F.col("rank") <= reported)
    return rows


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                 least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, reported: int = REPORTED,
                 fingerprint_bits: int = 64) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)`` of each language's strongest phrases.

    Phrases of two to ``longest`` words within a piece of text count from
    ``least`` occurrences.  ``a``, ``l`` and ``r`` count the phrase and the
    parts of its weakest cut, ``n`` all words of the language.  A null text
    is an empty one, a null language is ``und``; repeated rows count as often
    as they occur.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumns({"salt": F.xxhash64("lang"), "doc": F.shiftrightunsigned(F.xxhash64("lang", "text"), 64 - _POINTER_BITS)})

    words = stored(texts.mapInArrow(_hashed, "lang string, salt long, doc long, words array<long>"), "words")
    totals = words.groupBy("lang").agg(F.sum(F.size(F.array_remove("words", _BREAK_HASH))).alias("n"))
    found, common = [], None
    for length in range(1, longest + 1):
        rows = stored(frequent_ngrams(words, length, least, common, fingerprint_bits), f"phrases_{length}")
        found.append(rows.withColumn("length", F.lit(length)))
        if length < longest:
            common = bitmap_of(rows)
    together = found[0]
    for rows in found[1:]:
        together = together.unionByName(rows)
    phrases = stored(read_phrases(together, texts, fingerprint_bits), "phrases")
    scored = stored(score_phrases(phrases, totals), "scored_phrases")
    return first_ranked(drop_covered(scored, covered_percent), reported).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
