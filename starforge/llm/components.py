"""Connected components of a link table, without gathering links anywhere.

Each pass points every node at the smallest node near it and keeps the
links connected (the alternating "large star" and "small star" steps), so
chains shorten fast and the table never grows beyond its links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.executors import ship_package
from starforge.session import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so later
    steps neither repeat the work nor depend on one executor's memory."""
    ship_package()
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For links between positions ``a`` and ``b``: the smallest position
    each of the ``nodes`` positions is connected to."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over ``(a, b)`` with ``a > b``."""
    if large:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = near.join(lowest, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the
    component is the smallest node reachable."""
    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a != b").distinct(), "links")
    seen = digest(current)
    while seen[0]:
        current = stored(_star(_star(current, large=True), large=False), "links")
        now = digest(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
