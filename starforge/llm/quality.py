"""Quality selection by importance resampling.

Two generative models over hashed n-grams are compared: one of target texts
(known good documents) and one of the raw corpus.  A document's weight is
the log-ratio of its probability under the two.  Adding Gumbel noise and
keeping the k highest draws k documents without replacement in proportion
to those weights, so the selection has the target's mix of texts.

``k`` is the expected number of target-like documents in the corpus unless
it is given.  The noise comes from a hash of the document, so a repeated or
recomputed run selects the same ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.executors import arrow_function, ship_package
from starforge.llm.components import stored
from starforge.llm.pieces import PieceMemory, resident

BUCKETS = 10_000
TARGET_SAMPLE = 20_000
TARGET_MIX = 0.5
_TOKENS = re.compile(r"\w+|[^\w\s]+")
_REPEAT = np.uint64(1)


def _token_code(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) | 1 << 32


def ngram_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Hash buckets of a text's words, marks and pairs of neighbours.

    A token that repeats one of the two before it counts as a repetition
    rather than as itself.
    """
    codes = resident("quality_tokens", 0, lambda: PieceMemory(_token_code)).__getitem__
    tokens = np.array(list(map(codes, _TOKENS.findall(text.lower()))), dtype=np.uint64)
    said = tokens.copy()
    said[1:][tokens[1:] == tokens[:-1]] = _REPEAT
    said[2:][tokens[2:] == tokens[:-2]] = _REPEAT
    pairs = said[:-1] * np.uint64(0x9E3779B97F4A7C15) + said[1:]
    mixed = np.concatenate([said * np.uint64(0xC2B2AE3D27D4EB4F), pairs * np.uint64(0xC2B2AE3D27D4EB4F)])
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def ngram_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of every bucket over all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    total += np.bincount(ngram_buckets(text, buckets), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    ship_package()
    rows = (texts.select(text_col).mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray, mix: float = TARGET_MIX) -> np.ndarray:
    """Per bucket: log of its probability in the target over that in the raw
    corpus.

    The target model takes the share ``mix`` from the target's counts and
    the rest from the raw corpus.  An n-gram that a small target happens to
    lack then says little by itself, at any size of the tables.
    """
    usual = (raw + 1) / (raw + 1).sum()
    wanted = target / target.sum() if target.sum() else usual
    return np.log(mix * wanted / usual + 1 - mix)


def log_weight(text: Column | str, ratios: np.ndarray) -> Column:
    """Log importance weight of each text; 0 for one without words."""
    buckets = len(ratios)

    @arrow_function("double")
    def weights(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[ngram_buckets(t, buckets)].sum()) if t else 0.0 for t in texts.to_pylist()])

    return weights(text)


def gumbel(*columns: Column | str) -> Column:
    """Standard Gumbel noise that depends on the columns' values only."""
    uniform = (F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return -F.log(-F.log(uniform))


def kth_highest(df: DataFrame, column: str, k: int, bins: int = 1024, enough: int = 10_000) -> float:
    """The exact k-th highest value of a column.

    Rows are counted in ranges of values, and the range that holds the k-th
    is divided again until it holds few enough rows to be fetched.
    """
    low, high, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not rows or k <= 0:
        return float("inf")
    k = min(k, rows)
    value, inside = F.col(column), F.lit(True)
    while rows > enough and low < high:
        step = (high - low) / bins
        if low + step == low:
            break
        part = F.least(F.floor((value - low) / step), F.lit(bins - 1))
        found = (df.where(inside & value.between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                 .orderBy(F.desc("part")).collect())
        for row in found:
            if k <= row["n"]:
                low, high, rows = row["low"], row["high"], row["n"]
                break
            k -= row["n"]
    if low == high:
        return low
    return df.where(value.between(low, high)).orderBy(F.desc(column)).limit(k).agg(F.min(column)).first()[0]


def target_texts(docs: DataFrame, labels: DataFrame, sample: int = TARGET_SAMPLE, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, float]:
    """Texts of at most ``sample`` documents labelled good, and the share of
    good ones among all labels."""
    total, good = labels.agg(F.count("quality"), F.sum((F.col("quality") == 1).cast("long"))).first()
    chosen = (labels.where("quality = 1").select(F.col(id_col).alias("chosen"))
              .orderBy(F.xxhash64("chosen"), "chosen").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen"), "left_semi").select("text"), \
        (good or 0) / total if total else 1.0


def scored(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           weight: str = "log_weight", key: str = "resampling_key") -> tuple[DataFrame, float]:
    """``docs`` with the log weight and the noisy key, and the share of good
    documents among the labels."""
    target, share = target_texts(docs, labels, id_col=id_col, text_col=text_col)
    ratios = log_ratios(ngram_counts(target), ngram_counts(docs, text_col))
    return docs.withColumn(weight, log_weight(text_col, ratios)).withColumn(
        key, F.col(weight) + gumbel(id_col, text_col)), share


def threshold(keys: DataFrame, share: float, weight: str = "log_weight", key: str = "resampling_key",
              keep: int | None = None) -> float:
    """The key from which documents are kept: that of the ``keep``-th, or of
    as many as the weights say are target-like."""
    if keep is None:
        likely = F.least(F.lit(1.0), F.lit(share) * F.exp(F.least(F.col(weight), F.lit(50.0))))
        keep = round(keys.agg(F.sum(likely)).first()[0] or 0)
    return kth_highest(keys, key, keep)


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The selected documents: id, log weight and noisy key."""
    rows, share = scored(docs.select(id_col, text_col), labels, id_col, text_col)
    keys = stored(rows.drop(text_col), "quality")
    return keys.where(F.col("resampling_key") >= threshold(keys, share, keep=keep))
