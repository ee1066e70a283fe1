"""Token alignment against the libraries and plain loops.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from starforge.llm.alignment import PerfectHash, align

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, a string"


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    index = PerfectHash(keys)
    assert np.array_equal(np.sort(index.numbers(keys)), np.arange(len(keys)))
    assert len(PerfectHash(keys[:0]).numbers(keys[:0])) == 0


def encoded(text):
    """Ids and bytes of each token of both sides, by the libraries themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    return a.ids, [len(t) for t in a.tokens], b, spelled_b


def by_loops(rows):
    links, groups, sizes = [], [], []
    for _, text, _ in rows:
        here, spelled, group = [], [], ([], [])
        if text:
            a, lengths_a, b, spelled_b = encoded(text)
            if b"".join(spelled_b) != (" " + text).encode():
                a, b, lengths_a, spelled_b = [], [], [], []
            sizes.append((len(a), len(b)))
            i = j = end_a = end_b = 0
            while i < len(a):
                here.append((a[i], b[j]))
                stop_a, stop_b = end_a + lengths_a[i], end_b + len(spelled_b[j])
                if stop_a <= stop_b:
                    group[0].append(a[i])
                    i, end_a = i + 1, stop_a
                if stop_b <= stop_a:
                    group[1].append(b[j])
                    j, end_b = j + 1, stop_b
                if stop_a == stop_b:
                    spelled.append("|".join(",".join(map(str, side)) for side in group))
                    group = ([], [])
        else:
            sizes.append((0, 0))
        links.append(here)
        groups.append(spelled)
    count = Counter(pair for here in links for pair in here)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return sorted((str(row[0]), *size, len(spelled), len(here), sum(count[p] == best[p[1]] for p in here),
                   sum(count[p] for p in here), hashlib.sha256(";".join(spelled).encode()).hexdigest() if spelled else "")
                  for row, size, spelled, here in zip(rows, sizes, groups, links))


def made_up_rows():
    draw = random.Random(9)
    words = ["the", "don't", "'s", "Straße", "日本語", "naïve", "🙂", "a\nb", "<s>", "<|endoftext|>", "x\x1cy", "12345", "ﬁ", "__",
             "internationalization", "́", "\x00", " ", "\n", "\t\t", ".", " "]
    spaces = [" "] * 8 + ["  ", "   ", " \n", "\n ", "", "\t "]
    rows = [(k, "".join(draw.choice(words) + draw.choice(spaces) for _ in range(draw.randrange(30))), "x") for k in range(150)]
    return rows + [(None, "no id", None), (200, None, "x"), (201, "", "x"), (202, "a ▁ b", "x"), (203, " ", "x"), (204, "  lead", "x"),
                   (205, "trail ", "x"), (0, rows[0][1], "x")]


@pytest.mark.parametrize("block", [400, 4_000_000])
def test_equals_plain_alignment(spark, block):
    """With small blocks the pairs take several passes."""
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(20 if block > 400 else 2)
    found = align(table, BYTES, PIECES, block_pairs=block).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == by_loops(rows)


def test_empty_table(spark):
    assert align(spark.createDataFrame([], SCHEMA), BYTES, PIECES).collect() == []
