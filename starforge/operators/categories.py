"""Category tokens, their counts, the top-k vocabulary and multi-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import categories as C

TOP_K = 10


def category_tokens(businesses: DataFrame) -> DataFrame:
    """One row per comma-separated piece: ``business_id, position, category``.

    Pieces are trimmed; empty pieces and repeated labels are kept; NULL and
    empty lists give no rows.
    """
    listed = businesses.where(C.has_categories(F.col("categories")))
    exploded = listed.select("business_id", F.posexplode(F.split("categories", C.SEPARATOR, -1)).alias("pos", "piece"))
    return exploded.select(
        "business_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        C.strip_space(F.col("piece")).alias("category"),
    )


def category_counts(tokens: DataFrame) -> DataFrame:
    """``(category, n)``: token rows per distinct category (partial aggregation)."""
    return tokens.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def top_categories(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent categories, ``rank, category, n``; ties by category.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject), not a
    full sort; the rank is then numbered over at most k rows.
    """
    order = [F.col("n").desc(), F.col("category").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "category", F.col("n").cast("bigint").alias("n"))


def approx_top_categories(tokens: DataFrame, k: int = TOP_K, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-k categories with estimated counts, in one pass.

    Uses the ``approx_top_k`` frequent-items sketch: each task keeps a sketch
    of at most ``max_items_tracked`` items, sketches are merged by partial
    aggregation, and the count error is a small fraction of the token total.
    """
    sketch = tokens.agg(F.expr(f"approx_top_k(category, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = sketch.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("category"), F.col("e.count").cast("bigint").alias("n_est"))
    order = [F.col("n_est").desc(), F.col("category").asc()]
    return (items.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "category", "n_est"))


def collect_vocabulary(top: DataFrame) -> list[str]:
    """The ranked vocabulary as a list (at most k strings reach the driver)."""
    return [r["category"] for r in top.orderBy("rank").collect()]


def category_multi_hot(businesses: DataFrame, vocabulary: list[str], trim: bool = False,
                       width: int = TOP_K) -> DataFrame:
    """``business_id, business_cat_1..width`` for every business."""
    out = C.with_multi_hot(businesses.select("business_id", "categories"), vocabulary, trim=trim,
                           width=width)
    return out.drop("categories")
