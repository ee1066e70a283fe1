"""Token counts of whole texts by a sentencepiece model.

A text is split where no token can reach across: at a single space between
two other characters.  The library puts one space before every text it
encodes, so a part encoded without its space has the tokens it has in
place.  Parts recur, so each worker encodes a part once.  Parts not seen
before go to the library in batches of bounded bytes, and only lengths are
kept.
"""

from __future__ import annotations

import re
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.pieces import LONGEST_KEPT, MAX_PIECES, byte_batches, resident

_SINGLE_SPACE = re.compile(r"(?<=[^ ]) (?=[^ ])")


def split_safely(text: str) -> list[str]:
    """Parts of a text whose token counts add up to the text's."""
    # The library writes spaces as this mark, so the mark itself is a space.
    text = text.replace("▁", " ")
    parts = text.split(" ")
    # An empty part means spaces in a row, which may form tokens together.
    return parts if "" not in parts else _SINGLE_SPACE.split(text)


class TokenCounter:
    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # Splitting is right only if no token has a space after other text.
        self.splits = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        split = [split_safely(t) if self.splits else [t] for t in texts]
        known = self.known
        if len(known) > MAX_PIECES:
            known.clear()
        new = set().union(*split) - known.keys()
        for batch in byte_batches(new):
            known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1))))
        out = [sum(map(known.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > LONGEST_KEPT:
                del known[part]
        return out


def token_count(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Number of tokens of each text, without begin or end tokens; a null
    text has none."""
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    @arrow_function("long")
    def lengths(texts: pa.Array) -> pa.Array:
        counter = resident("token_counter", name, lambda: TokenCounter(SparkFiles.get(name)))
        batches = byte_batches(t or "" for t in texts.to_pylist())
        return pa.array([n for batch in batches for n in counter.counts(batch)], pa.int64())

    return lengths(text)
