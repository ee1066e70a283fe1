"""Near-duplicate embeddings by p-stable hashing for Euclidean distance.

Vectors of unit length at cosine ``c`` lie ``sqrt(2 - 2c)`` apart.  A hash
is a Gaussian projection cut into steps of ``WIDTH``; ``PROJECTIONS`` hashes
together name a bucket, and ``TABLES`` tables of buckets are searched.  At
cosine 0.98 one projection agrees with probability 0.92, a bucket with
0.92^16 = 0.26, and all tables miss a pair with 0.74^24 = 0.0007; closer
pairs are missed less.  Every pair that shares a bucket is then checked by
its exact cosine.

Equal vectors are merged before hashing.  Buckets with one vector are
dropped, and large ones are cut into tiles whose pairs are compared apart.
Comparing returns link counts and groups, never the pairs, so a dense group
of thousands stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected, local_roots, stored

THRESHOLD = 0.98
TABLES = 24
PROJECTIONS = 16
WIDTH = 2.0
TILE = 1024
_ROWS = 256
_TILE_COLUMNS = ["ids", "weights", "buckets", "vectors"]


def bucket_hashes(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int = 7) -> np.ndarray:
    """One 64-bit bucket name per vector and table."""
    draw = np.random.default_rng(seed)
    directions = draw.standard_normal((vectors.shape[1], tables * projections))
    shifts = draw.uniform(0, width, tables * projections)
    steps = np.floor((vectors @ directions + shifts) / width).astype(np.int64)
    names = steps.reshape(len(vectors), tables, projections).astype(np.uint64)
    odd = draw.integers(1, 2 ** 63, projections, dtype=np.uint64) | np.uint64(1)
    mixed = (names * odd).sum(axis=2, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def can_link() -> Column:
    """Whether a row of ``(id, label, vector)`` can be linked: it has an id,
    a label, and a vector with finite components that are not all zero."""
    finite = "forall(vector, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))"
    return F.expr(f"coalesce(id is not null and label is not null and {finite} and exists(vector, x -> x != 0), false)")


def _unit(values: np.ndarray) -> np.ndarray:
    largest = np.abs(values).max(axis=1, keepdims=True)
    scaled = values / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def compare_tiles(table: int, a: tuple, b: tuple, same: bool, threshold: float):
    """Weighted link counts and group roots for the vectors of two tiles.

    Links of vectors that already met in an earlier table are left out of
    the counts, so each link is counted once.
    """
    (ids_a, weights_a, buckets_a, vectors_a), (ids_b, weights_b, buckets_b, vectors_b) = a, b
    ids, n = np.concatenate([ids_a, ids_b]), len(ids_a)
    counts = np.zeros(len(ids), dtype=np.int64)
    root = np.arange(len(ids))
    unit_a, unit_b = _unit(vectors_a), _unit(vectors_b)
    for at in range(0, n, _ROWS):
        i, j = np.nonzero(unit_a[at:at + _ROWS] @ unit_b.T >= threshold)
        i = i + at
        if same:
            i, j = i[i < j], j[i < j]
        met = np.zeros(len(i), dtype=bool)
        for earlier in range(table):
            met |= buckets_a[i, earlier] == buckets_b[j, earlier]
        i, j = i[~met], j[~met]
        np.add.at(counts, i, weights_b[j])
        np.add.at(counts, j + n, weights_a[i])
        moved = np.flatnonzero(root != np.arange(len(ids)))
        root = local_roots(np.concatenate([i, moved]), np.concatenate([j + n, root[moved]]), len(ids))
    if same:
        # Both halves hold the same vectors; a position's copy is linked to it.
        counts = counts[:n] + counts[n:]
        here = np.arange(n)
        linked = np.flatnonzero(root != np.arange(2 * n))
        root = local_roots(np.concatenate([linked % n, here]), np.concatenate([root[linked] % n, here]), n)
        ids = ids_a
    return ids, counts, ids[root]


def _tile(batch: pa.RecordBatch, row: int, prefix: str = "") -> tuple:
    ids, weights, buckets, vectors = (batch.column(prefix + name)[row].values for name in _TILE_COLUMNS)
    n = len(ids)
    return (ids.to_numpy(), weights.to_numpy(), buckets.flatten().to_numpy().reshape(n, -1),
            vectors.flatten().to_numpy().astype(np.float64).reshape(n, -1))


def near_duplicates(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = THRESHOLD, tables: int = TABLES, projections: int = PROJECTIONS,
                    width: float = WIDTH, tile: int = TILE) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per vector.

    Vectors are linked when they have the same label and length and a
    cosine of at least ``threshold``.  Rows that cannot be linked (see
    :func:`can_link`) stand alone.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).alias("vector"))
    copies = stored(rows.where(can_link()).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("weight")),
                    "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            buckets: list = [None] * len(vectors)
            for size in set(map(len, vectors)):
                of_size = [k for k, v in enumerate(vectors) if len(v) == size]
                names = bucket_hashes(_unit(np.array([vectors[k] for k in of_size], dtype=np.float64)),
                                      tables, projections, width)
                for k, row in zip(of_size, names):
                    buckets[k] = row
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(buckets, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "buckets"])

    schema = copies.schema.simpleString()[len("struct<"):-1] + ",buckets:array<bigint>"
    signed = stored(copies.mapInArrow(hashed, schema), "buckets")
    key = ["label", "size", "number", "bucket"]
    places = signed.select("rep", "label", F.size("vector").alias("size"),
                           F.posexplode("buckets").alias("number", "bucket"))
    shared = places.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(
        *key, F.ceil(F.col("n") / F.lit(tile)).cast("int").alias("tiles"))
    members = (places.join(shared, key).withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")).cast("int"))
               .join(signed.select("rep", "weight", "buckets", "vector"), "rep"))
    tiles = stored(members.groupBy(*key, "tile", "tiles").agg(
        *[F.collect_list(c).alias(name) for c, name in zip(["rep", "weight", "buckets", "vector"], _TILE_COLUMNS)]),
        "tiles")
    result = "id long, links long, root long"

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                own = _tile(batch, k)
                out = compare_tiles(batch.column("number")[k].as_py(), own, own, True, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["id", "links", "root"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                out = compare_tiles(batch.column("number")[k].as_py(), _tile(batch, k), _tile(batch, k, "other_"),
                                    False, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["id", "links", "root"])

    cut = tiles.where("tiles > 1")
    other = cut.select(*key, F.col("tile").alias("other"), *[F.col(c).alias("other_" + c) for c in _TILE_COLUMNS])
    pairs = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).where("other > tile")
    found = stored(tiles.select("number", *_TILE_COLUMNS).mapInArrow(within, result).unionByName(
        pairs.join(other, [*key, "other"]).select("number", *_TILE_COLUMNS, *["other_" + c for c in _TILE_COLUMNS])
        .mapInArrow(across, result)), "found")

    groups = connected(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (copies.join(counts, copies.rep == counts.id, "left").join(groups, F.col("rep") == groups.node, "left")
               .select("label", "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    linked = rows.where(can_link()).join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~can_link())
    return linked.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("id").alias("component_id"))).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
