"""Exact search for the vectors of highest inner product with each query.

Vectors are sorted by length and read in buckets of about equal length.  For
a query that already knows ``k`` products, a bucket can only help if some
vector's cosine with the query reaches ``k``-th product / (query's length *
longest length in the bucket).  From this local threshold each query and
bucket choose:

* above one, the whole bucket is left out;
* where it is high, the vectors are searched by the query's largest
  coordinate: a vector of at least that cosine has a near value there;
* otherwise shorter vectors of the bucket are left out and the rest multiplied
  as matrices.

What is left is verified by its exact product.  Components are whole
numbers, and every product below 2^53 is exact in doubles; longer vectors are
multiplied as integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.executors import arrow_function
from starforge.llm.components import stored

SCALE = 256.0
K = 5
# Queries sent to the executors at once, and the longest vectors that give
# every query its first threshold.
BLOCK_QUERIES = 32_768
SEED_VECTORS = 1024
BUCKET_ROWS = 2048
BUCKET_RATIO = 0.95
PARTITION_ROWS = 131_072
_TILE_QUERIES = 512
# Coordinate search pays when it leaves at most this share of a bucket.
_COORDINATE_SHARE = 1 / 16
_SLACK = 1e-9
_NONE = -(1 << 62)
_NO_ID = np.iinfo(np.int64).max
LONGEST = float(1 << 31)


def whole_numbers(vectors: pa.Array, size: int, scale: float) -> np.ndarray:
    """Vectors of one size as a matrix of floor(scale * component)."""
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, size)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of rows whose vectors have the same size; the rows come sorted."""
    sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(sizes[a]), batch.slice(a, b - a)


def _buckets(lengths: np.ndarray) -> Iterator[slice]:
    """Runs of falling lengths that stay near the first of each run."""
    start = 0
    while start < len(lengths):
        near = int(np.searchsorted(-lengths[start:start + BUCKET_ROWS], -BUCKET_RATIO * lengths[start], side="right"))
        yield slice(start, start + max(near, 1))
        start += max(near, 1)


class TopProducts:
    """The best ``k`` products of each query, kept up while buckets pass.

    ``least`` is the score that a further vector must reach, per query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.full((len(ids), k), _NO_ID)
        self.least = np.full(len(ids), _NONE) if least is None else least.copy()

    def afresh(self) -> "TopProducts":
        """The same queries with nothing found, and the thresholds reached so far."""
        return TopProducts(self.ids, self.vectors, self.k, self.least)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge products with those known; ties go to the smaller id."""
        other = ids != self.ids[query]
        query, ids, scores = query[other], ids[other], scores[other].astype(np.int64)
        changed = np.unique(query)
        if not len(changed):
            return
        query = np.concatenate([query, np.repeat(changed, self.k)])
        ids = np.concatenate([ids, self.found[changed].ravel()])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.searchsorted(query, changed)
        place = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
        kept = place < self.k
        self.found[query[kept], place[kept]] = ids[kept]
        self.scores[query[kept], place[kept]] = scores[kept]
        self.least = np.maximum(self.least, self.scores[:, -1])

    def search(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Look through one bucket, its vectors sorted by falling length."""
        reach = self.lengths * lengths[0]
        # Queries and vectors of length zero have product zero with all.
        cosine = np.where(reach > 0, self.least / np.where(reach > 0, reach, 1.0), np.where(self.least > 0, 2.0, -1.0))
        alive = np.flatnonzero(cosine <= 1 + _SLACK)
        exact = float(reach.max(initial=0)) < 2 ** 53
        unit = None
        for at in range(0, len(alive), _TILE_QUERIES):
            query = alive[at:at + _TILE_QUERIES]
            near = np.zeros(len(query), dtype=bool)
            steep = np.flatnonzero(cosine[query] > 0.5)
            if len(steep) and lengths[-1] > 0:
                if unit is None:
                    unit = vectors / lengths[:, None]
                near[steep] = self._by_coordinate(query[steep], cosine[query[steep]], ids, vectors, unit, exact)
            self._by_length(query[~near], ids, vectors, lengths, exact)

    def _by_coordinate(self, query, cosine, ids, vectors, unit, exact) -> np.ndarray:
        """Search by each query's largest coordinate; tells which queries this
        was worth doing for, and only those are done."""
        own = self.vectors[query] / self.lengths[query, None]
        focus = np.abs(own).argmax(axis=1)
        value = own[np.arange(len(query)), focus]
        cosine = np.clip(cosine - _SLACK, -1, 1)
        # The angle between the vectors bounds how far their values lie apart.
        around = np.sqrt((1 - cosine ** 2) * np.clip(1 - value ** 2, 0, None)) + _SLACK
        low, high = cosine * value - around, cosine * value + around
        # Beyond the query's own angle to the axis, the axis itself is reached.
        high = np.where(value >= cosine, 1.0 + _SLACK, high)
        low = np.where(-value >= cosine, -1.0 - _SLACK, low)
        done = np.zeros(len(query), dtype=bool)
        for axis in np.unique(focus):
            here = np.flatnonzero(focus == axis)
            order = np.argsort(unit[:, axis])
            values = unit[order, axis]
            start, stop = np.searchsorted(values, low[here]), np.searchsorted(values, high[here], side="right")
            few = stop - start <= _COORDINATE_SHARE * len(ids)
            here, start, count = here[few], start[few], (stop - start)[few]
            done[here] = True
            rows = np.repeat(query[here], count)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
            self._verify(rows, order[place], ids, vectors, exact)
        return done

    def _verify(self, query, row, ids, vectors, exact) -> None:
        a, b = self.vectors[query], vectors[row]
        scores = np.einsum("ij,ij->i", a, b) if exact else np.einsum("ij,ij->i", a.astype(np.int64), b.astype(np.int64))
        kept = scores >= self.least[query]
        self.add(query[kept], ids[row[kept]], scores[kept])

    def _by_length(self, query, ids, vectors, lengths, exact) -> None:
        if not len(query):
            return
        own = self.lengths[query]
        needed = np.where(own > 0, self.least[query] / np.where(own > 0, own, 1.0), 0.0).min() * (1 - _SLACK)
        stop = int(np.searchsorted(-lengths, -needed, side="right"))
        a, b = self.vectors[query], vectors[:stop]
        scores = a @ b.T if exact else a.astype(np.int64) @ b.astype(np.int64).T
        i, j = np.nonzero(scores >= self.least[query][:, None])
        self.add(query[i], ids[j], scores[i, j])


def _can_take_part() -> F.Column:
    finite = "forall(vector, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))"
    return F.expr(f"coalesce(id is not null and size(vector) > 0 and {finite}, false)")


def _queries(rows: pa.Table, seeds: pa.Table, k: int, scale: float) -> dict[int, TopProducts]:
    """Queries by vector size, with the ``k``-th product over the longest vectors."""
    sets = {}
    for batch in rows.sort_by([("size", "ascending"), ("id", "ascending")]).combine_chunks().to_batches():
        for size, part in _by_size(batch):
            queries = TopProducts(part.column("id").to_numpy(), whole_numbers(part.column("vector"), size, scale), k)
            first = seeds.filter(pc.equal(seeds.column("size"), size)).combine_chunks()
            if first.num_rows:
                lengths = first.column("length").to_numpy()
                vectors = whole_numbers(first.column("vector").combine_chunks(), size, scale)
                queries.search(first.column("id").to_numpy(), vectors, lengths)
            # The longest vectors are found again in their own bucket.
            sets[size] = queries.afresh()
    return sets


def top_products(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 k: int = K, scale: float = SCALE, block: int = BLOCK_QUERIES) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best vectors of ``table`` for each query.

    A component ``x`` counts as floor(scale * x) and the score is the inner
    product; ties go to the smaller id.  Rows of the query's own id are left
    out, and only vectors of equal size are compared.  Vectors that are null
    or empty or hold null or non-finite components take no part, neither do
    those without an id or of a length (after scaling) of 2^31 and more, whose
    products may not fit a long.  Rows that repeat an id are each found; of
    queries that repeat one, the smallest vector asks.
    """
    @arrow_function("double")
    def length(vectors: pa.Array) -> pa.Array:
        values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        starts = np.cumsum([0, *vectors.value_lengths().to_numpy(zero_copy_only=False)])[:-1]
        return pa.array(np.sqrt(np.add.reduceat(values * values, starts)) if len(starts) else [], pa.float64())

    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        rows = rows.where(_can_take_part()).select("id", "vector", F.size("vector").alias("size"), length("vector").alias("length"))
        return rows.where(F.col("length") < LONGEST)

    spark = table.sparkSession
    measured = stored(prepared(table), "measured_vectors")
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(measured.count() / PARTITION_ROWS))
    order = ["size", F.desc("length")]
    # Vectors of equal length are dealt by id, so that many copies share no task.
    vectors = stored(measured.repartitionByRange(partitions, *order, F.xxhash64("id")).sortWithinPartitions(*order), "vectors")
    asking = stored(prepared(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")), "queries")
    seeds = vectors.orderBy(F.desc("length"), "id").limit(SEED_VECTORS).toArrow()
    blocks = max(1, math.ceil(asking.count() / block))
    parts = []
    for number in range(blocks):
        rows = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(_queries(rows, seeds, k, scale))

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sets = {size: queries.afresh() for size, queries in shared.value.items()}
            for batch in batches:
                for size, part in _by_size(batch):
                    if size not in sets:
                        continue
                    ids, lengths = part.column("id").to_numpy(), part.column("length").to_numpy()
                    values = whole_numbers(part.column("vector"), size, scale)
                    for bucket in _buckets(lengths):
                        sets[size].search(ids[bucket], values[bucket], lengths[bucket])
            for queries in sets.values():
                query, place = np.nonzero(queries.found != _NO_ID)
                yield pa.RecordBatch.from_arrays([
                    pa.array(queries.ids[query]), pa.array(queries.found[query, place]),
                    pa.array(queries.scores[query, place])], ["query_id", "id", "score"])

        parts.append(stored(vectors.mapInArrow(best, "query_id long, id long, score long"), "best"))
        shared.unpersist()
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")).cast("int"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
