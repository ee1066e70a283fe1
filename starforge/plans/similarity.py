"""Businesses that the same reviewers like and dislike alike.

The similarity of two businesses is a product of two columns of the table of
reviewers by businesses.  All of them together are a matrix product, which is
computed in blocks: businesses are dealt into blocks, and a reviewer takes
part in a pair of blocks with a short list from each.  A task adds up one pair
of blocks at a time and keeps the best few of each business, so neither a busy
reviewer's pairs nor those of a popular business are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.executors import ship_package
from starforge.operators.joins import join_aggregate, join_dimension
from starforge.plans import features as feat
from starforge.plans.modeling import materialize
from starforge.plans.training import Tables

SIMILAR = 10
LEAST_COMMON = 3
LEAST_SPREAD = 1e-9
BLOCK_BUSINESSES = 512
# Products formed together in a task.
PRODUCTS_TOGETHER = 2_000_000

BEST = ("block int, slot int, other_block int, other_slot int, similarity double, common_reviewers long")


def deviations(rated: DataFrame) -> DataFrame:
    """``user_id, business_id, deviation``: a reviewer's mean stars for a
    business, less the mean of all their businesses.

    Rows move once, to their user: scores, means and their join all find them there."""
    scores = rated.repartition("user_id").groupBy("user_id", "business_id").agg(F.avg("stars").alias("score"))
    means = scores.groupBy("user_id").agg(F.avg("score").alias("mean"))
    return join_aggregate(scores, means, "user_id", "inner").select(
        "user_id", "business_id", (F.col("score") - F.col("mean")).alias("deviation"))


def placed(moved: DataFrame, least_common: int, block_businesses: int) -> DataFrame:
    """``business_id, length, block, slot`` of every business that can have
    similar ones: the root of its squared deviations, and its place."""
    squares = moved.groupBy("business_id").agg(F.sum(F.col("deviation") * F.col("deviation")).alias("squares"),
                                               F.count(F.lit(1)).alias("reviewers"))
    squares = squares.where((F.col("squares") >= LEAST_SPREAD) & (F.col("reviewers") >= least_common))
    squares = materialize(moved.sparkSession, squares, "spreads")
    blocks = max(1, -(-squares.count() // block_businesses))
    in_block = Window.partitionBy("block").orderBy("business_id")
    return (squares.select("business_id", F.sqrt("squares").alias("length"),
                           F.pmod(F.xxhash64("business_id"), F.lit(blocks)).cast("int").alias("block"))
            .withColumn("slot", F.row_number().over(in_block) - 1))


def add_products(batch: pa.RecordBatch, sums: np.ndarray, common: np.ndarray) -> None:
    """Add every product of a row's left and right values to the cell of their
    slots.  A row of one product has no lists, but the product and its cell."""
    single = batch.filter(pc.is_valid(batch["product"]))
    cells = np.divmod(single["cell"].to_numpy(), sums.shape[1])
    np.add.at(sums, cells, single["product"].to_numpy())
    np.add.at(common, cells, 1)
    batch = batch.filter(pc.is_null(batch["product"]))

    def lists(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column = batch[name]
        entries = column.flatten()
        sizes = column.value_lengths().to_numpy(zero_copy_only=False)
        return sizes, entries.field("slot").to_numpy(), entries.field("value").to_numpy()

    left_sizes, left_slots, left_values = lists("left")
    right_sizes, right_slots, right_values = lists("right")
    right_starts = np.cumsum(right_sizes) - right_sizes
    # Each left entry meets the whole right list of its row.
    meets, starts = np.repeat(right_sizes, left_sizes), np.repeat(right_starts, left_sizes)
    ends = np.cumsum(meets, dtype=np.int64)
    first = 0
    while first < len(meets):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PRODUCTS_TOGETHER, side="right")))
        times = meets[first:last]
        left = np.repeat(np.arange(first, last), times)
        right = np.arange(len(left)) + np.repeat(starts[first:last] - (np.cumsum(times) - times), times)
        cells = left_slots[left], right_slots[right]
        np.add.at(sums, cells, left_values[left] * right_values[right])
        np.add.at(common, cells, 1)
        first = last


def best_of(block: int, other: int, sums: np.ndarray, common: np.ndarray, k: int, least_common: int) -> pa.RecordBatch:
    """The ``k`` most similar businesses of the other block for each of a block;
    equal ones by slot, which follows the order of ids."""
    slot, other_slot = np.nonzero(common >= least_common)
    similarity = np.floor(sums[slot, other_slot] * 1e6 + 0.5) / 1e6
    fits = (similarity > 0) & ((slot != other_slot) if block == other else True)
    slot, other_slot, similarity = slot[fits], other_slot[fits], similarity[fits]
    order = np.lexsort((other_slot, -similarity, slot))
    slot, other_slot, similarity = slot[order], other_slot[order], similarity[order]
    kept = np.arange(len(slot)) - np.searchsorted(slot, slot) < k
    slot, other_slot, similarity = slot[kept], other_slot[kept], similarity[kept]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(slot), block, np.int32)), pa.array(slot.astype(np.int32)),
         pa.array(np.full(len(slot), other, np.int32)), pa.array(other_slot.astype(np.int32)),
         pa.array(similarity), pa.array(common[slot, other_slot].astype(np.int64))],
        ["block", "slot", "other_block", "other_slot", "similarity", "common_reviewers"])


def best_of_blocks(slots: int, k: int, least_common: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's function: rows come sorted by their pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, common = np.zeros((slots, slots)), np.zeros((slots, slots), np.int64)
        current = None

        def finished() -> Iterator[pa.RecordBatch]:
            if current is not None:
                block, other = current
                yield best_of(block, other, sums, common, k, least_common)
                if block != other:
                    yield best_of(other, block, sums.T, common.T, k, least_common)
                sums.fill(0)
                common.fill(0)

        for batch in batches:
            blocks = np.column_stack([batch["block"].to_numpy(), batch["other_block"].to_numpy()])
            starts = [0, *(np.flatnonzero((blocks[1:] != blocks[:-1]).any(axis=1)) + 1).tolist(), len(blocks)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                pair = tuple(blocks[start].tolist())
                if pair != current:
                    yield from finished()
                    current = pair
                add_products(batch.slice(start, end - start), sums, common)
        yield from finished()

    return run


def similar(rated: DataFrame, k: int = SIMILAR, least_common: int = LEAST_COMMON,
            block_businesses: int = BLOCK_BUSINESSES) -> DataFrame:
    """``business_id, rank, similar_id, similarity, common_reviewers``: the
    ``k`` most similar businesses of each, from ``user_id, business_id, stars``.

    Similarities are rounded to six decimals; only those above 0 with at least
    ``least_common`` common reviewers count, and ties go to the smaller id.
    A business that no reviewer rates apart from others has none.
    """
    spark = rated.sparkSession
    ship_package()
    moved = materialize(spark, deviations(rated), "deviations")
    places = materialize(spark, placed(moved, least_common, block_businesses), "places")
    slots, blocks = [(most or 0) + 1 for most in places.agg(F.max("slot"), F.max("block")).first()]

    entries = join_dimension(moved, places, "business_id", "inner").select(
        "user_id", "block", F.struct("slot", (F.col("deviation") / F.col("length")).alias("value")).alias("entry"))
    # Both sides of the join read the same rows, dealt by user.
    lists = entries.repartition("user_id").groupBy("user_id", "block").agg(F.collect_list("entry").alias("left"))
    others = lists.select("user_id", F.col("block").alias("other_block"), F.col("left").alias("right"))
    # A list of one business paired with itself tells nothing.
    pairs = (lists.join(others, "user_id")
             .where("block < other_block or (block = other_block and size(left) > 1)"))
    # Most reviewers have one business in a block: their product is shorter than both lists.
    one = (F.size("left") == 1) & (F.size("right") == 1)
    left, right = F.get("left", F.lit(0)), F.get("right", F.lit(0))
    cells = slots * slots
    cell = F.when(one, left["slot"] * slots + right["slot"]).otherwise(0)
    # One number for the blocks and the cell, as these rows are most of what is moved.
    pairs = pairs.select(((F.col("block").cast("long") * blocks + F.col("other_block")) * cells + cell).alias("place"),
                         F.when(one, left["value"] * right["value"]).alias("product"),
                         F.when(~one, F.struct("left", "right")).alias("lists"))
    moved_pairs = pairs.repartition(F.expr(f"place div {cells}")).selectExpr(
        f"int(place div {cells} div {blocks}) block", f"int(place div {cells} % {blocks}) other_block",
        f"place % {cells} cell", "product", "lists.left", "lists.right")
    best = (moved_pairs.sortWithinPartitions("block", "other_block")
            .mapInArrow(best_of_blocks(slots, k, least_common), BEST))

    ids = places.select("business_id", "block", "slot")
    other_ids = places.select(F.col("business_id").alias("similar_id"), F.col("block").alias("other_block"),
                              F.col("slot").alias("other_slot"))
    named = join_aggregate(join_aggregate(best, ids, ["block", "slot"], "inner"), other_ids,
                           ["other_block", "other_slot"], "inner")
    order = Window.partitionBy("business_id").orderBy(F.desc("similarity"), "similar_id")
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("business_id", "rank", "similar_id", "similarity", "common_reviewers"))


def similar_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten businesses most like each in who likes and who dislikes them."""
    t = Tables(spark, tables_dir)
    rated = feat.training_ratings(t.ratings, t.reviewers, t.businesses)
    return similar(rated.select("user_id", "business_id", "stars"))
