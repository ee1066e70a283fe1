"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when more than half of the hashes of a document's
word shingles have it.  Documents are linked when their fingerprints differ
in at most ``radius`` bits, and linked documents form groups.

The comparison is exact.  Equal fingerprints are merged first.  The others
are placed in cells by the number of set bits in each quarter of the
fingerprint, and cells are cut into tiles of bounded size.  The counts of
two fingerprints differ by no more than their bits do, so tile pairs whose
counts are further apart than the radius are skipped.  Each remaining pair
of tiles is compared with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.components import connected, local_roots, stored

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 4096
_ROWS = 256
_LINKS_AT_ONCE = 1 << 20


def simhash(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Fingerprint of a text as an unsigned 64-bit integer; 0 without words.

    Only A to Z are lower-cased, and words end at ASCII white space.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array([hash64(b" ".join(run), seed) for run in runs], dtype=">u8")
    n = len(hashes)
    # Sums of up to 255 bits fit a byte, which keeps the additions short.
    padded = np.zeros(n + -n % 255, dtype=">u8")
    padded[:n] = hashes
    bits = np.unpackbits(padded.view(np.uint8)).reshape(-1, 255, 64)
    set_in = bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    """SimHash of a text column as a 64-bit integer (a null text has 0)."""
    @arrow_function("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = [simhash(t or "", shingle_words, seed) for t in texts.to_pylist()]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return prints(text)


def _cell(print_: Column) -> Column:
    quarters = [F.bit_count(F.shiftrightunsigned(print_, s).bitwiseAND(F.lit(0xFFFF))) for s in (48, 32, 16, 0)]
    return sum((q * (256 ** i) for i, q in enumerate(quarters)), F.lit(0)).cast("long")


def _steps(radius: int) -> list[int]:
    """Differences between the cells to compare, one of each opposite two."""
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    return sorted(sum(x * 256 ** i for i, x in enumerate(d)) for d in near if d >= (0, 0, 0, 0))


def compare_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions of two fingerprint arrays, ``b``'s counted on
    from ``a``'s; dense links are reduced to a forest with the same groups."""
    left, right, held = [], [], 0
    nodes = len(a) + len(b)
    for at in range(0, len(a), _ROWS):
        i, j = np.nonzero(np.bitwise_count(a[at:at + _ROWS, None] ^ b) <= radius)
        left.append(i + at)
        right.append(j + len(a))
        held += len(i)
        if held > 4 * nodes:
            root = local_roots(np.concatenate(left), np.concatenate(right), nodes)
            moved = np.flatnonzero(root != np.arange(nodes))
            left, right, held = [moved], [root[moved]], len(moved)
    return np.concatenate([*left, np.empty(0, np.int64)]), np.concatenate([*right, np.empty(0, np.int64)])


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all ``id`` of distinct ``fingerprint``
    values at most ``radius`` bits apart."""
    placed = prints.withColumn("cell", _cell(F.col("fingerprint")))
    # At most 17^4 cells, whatever the number of documents.
    cells = stored(placed.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(tile)).cast("int").alias("tiles")), "cells")
    tiles = stored(placed.join(F.broadcast(cells), "cell")
                   .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
                   .groupBy("cell", "tile").agg(F.collect_list("fingerprint").alias("prints"),
                                                F.collect_list("id").alias("ids")), "tiles")
    other = tiles.toDF("other_cell", "other_tile", "other_prints", "other_ids")
    partners = cells.select(F.col("cell").alias("other_cell"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("tiles").cast("long") - 1)).alias("other_tile"))
    pairs = (tiles.select("cell", "tile")
             .withColumn("other_cell", F.explode(F.array(*[F.col("cell") + s for s in _steps(radius)])))
             .join(partners, "other_cell")
             .where("cell != other_cell or tile <= other_tile")
             # Few bytes make much work here, so the number of tasks is not left to their size.
             .repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                          "cell", "tile", "other_cell", "other_tile"))
    joined = pairs.join(tiles, ["cell", "tile"]).join(other, ["other_cell", "other_tile"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Most tile pairs hold few links, so their links leave together.
            found, held = [], 0
            for k in range(batch.num_rows):
                prints_a, ids_a, prints_b, ids_b = (column[k].values.to_numpy() for column in batch.columns)
                a, b = compare_tiles(prints_a.view(np.uint64), prints_b.view(np.uint64), radius)
                if len(a):
                    ids = np.concatenate([ids_a, ids_b])
                    found.append(np.stack([ids[a], ids[b]]))
                    held += len(a)
                if held and (held >= _LINKS_AT_ONCE or k == batch.num_rows - 1):
                    a, b = np.concatenate(found, axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
                    found, held = [], 0

    return joined.select("prints", "ids", "other_prints", "other_ids").mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document, where the component
    is the smallest id in the document's group.

    Documents without words share fingerprint 0 and are grouped like any
    other.  A document without an id takes its group's component and is
    never its representative.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                    .select("id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    groups = connected(links(distinct, radius))
    component = distinct.join(groups, distinct.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")
