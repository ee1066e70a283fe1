"""Correlations of many columns in one pass over the rows.

Every task reduces its rows to one matrix each of counts, sums, squares and
products over the rows where both columns of a pair are present.  The
matrices add up, so only they are shuffled, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ["n", "sum_a", "sum_b", "square_a", "square_b", "product"]
EXTREMES = ["low_a", "high_a", "low_b", "high_b"]


class PairMoments:
    """Moments of every ordered pair of columns over rows that hold both."""

    def __init__(self, columns: int):
        # Counts, sums, sums of squares (both of the first column) and products.
        self.sums = np.zeros((4, columns, columns))
        self.low = np.full((columns, columns), np.inf)
        self.high = np.full((columns, columns), -np.inf)

    def add(self, values: np.ndarray, centre: np.ndarray) -> None:
        """Take in rows of ``values``; NaN and infinite values are missing."""
        present = np.isfinite(values)
        held = present.astype(np.float64)
        moved = np.where(present, values - centre, 0.0)
        self.sums += np.stack([held.T @ held, moved.T @ held, (moved * moved).T @ held, moved.T @ moved])
        low, high = np.where(present, values, np.inf), np.where(present, values, -np.inf)
        whole = present.all(axis=0)
        for other in [None, *np.flatnonzero(~whole)]:
            # Columns without a gap share the extremes over all rows.
            rows = slice(None) if other is None else present[:, other]
            to = whole if other is None else other
            least, most = low[rows].min(axis=0, initial=np.inf), high[rows].max(axis=0, initial=-np.inf)
            if other is None:
                least, most = least[:, None], most[:, None]
            self.low[:, to] = np.minimum(self.low[:, to], least)
            self.high[:, to] = np.maximum(self.high[:, to], most)


def pair_correlations(rows: DataFrame, columns: list[str], digits: int = 6) -> DataFrame:
    """``feature_a, feature_b, n, correlation`` for every pair of different columns.

    ``n`` counts the rows where both values are finite numbers, and the
    Pearson correlation is theirs, rounded to ``digits``.  It is NULL when a
    column has fewer than two distinct values among them.
    """
    values = rows.select(*[F.col(c).cast("double").alias(f"v{k}") for k, c in enumerate(columns)])
    # Values are taken from near their mean, which keeps the sums of squares exact enough.
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)) for c in values.columns]
    centre = np.array([x or 0.0 for x in values.agg(*map(F.avg, finite)).first()])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = PairMoments(len(columns))
        for batch in batches:
            total.add(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]), centre)
        count, sums, squares, products = total.sums
        both = [count, sums, sums.T, squares, squares.T, products, total.low, total.high, total.low.T, total.high.T]
        a, b = np.triu_indices(len(columns), 1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, *(m[a, b] for m in both))], ["a", "b", *SUMS, *EXTREMES])

    schema = "a long, b long, " + ", ".join(f"{name} double" for name in [*SUMS, *EXTREMES])
    merged = (values.mapInArrow(moments, schema).groupBy("a", "b")
              .agg(*[F.sum(c).alias(c) for c in SUMS],
                   *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in EXTREMES]))
    names = rows.sparkSession.createDataFrame(
        [(a, b, columns[a], columns[b]) for a, b in combinations(range(len(columns)), 2)],
        "a long, b long, feature_a string, feature_b string")
    both = names.join(merged, ["a", "b"], "left")
    n, spread = F.col("n"), lambda s: F.col(f"square_{s}") - F.col(f"sum_{s}") * F.col(f"sum_{s}") / F.col("n")
    together = F.col("product") - F.col("sum_a") * F.col("sum_b") / n
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    r = together / F.sqrt(spread("a")) / F.sqrt(spread("b"))
    return both.select("feature_a", "feature_b", F.coalesce(n, F.lit(0)).cast("long").alias("n"),
                       F.when(varied, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)), digits)).alias("correlation"))
