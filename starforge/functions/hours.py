"""Opening-hours features computed inside each business row.

``hours`` maps a day name to ``"H:M-H:M"``.  The value is split at ``-``
into an opening and a closing side.  By default a side is read the legacy
way, replacing ``:`` by ``.`` and reading a decimal number, so ``9:30`` is
9.3.  With ``decimal_hours=True`` a side ``H:M`` is worth H + M/60 hours.
Closing times past midnight are never wrapped.

All per-business values are higher-order array expressions over the map's
values: no explode, no shuffle, and the work stays in the JVM.  They are
built in stages (:func:`with_hours_features`): each intermediate array is
a column of its own, so it is computed once per row instead of once per
use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.numeric import plain_number

# Tie rule for the most frequent closing time: when every tied value is later
# than this hour, the latest wins, otherwise the earliest.
LATE_CLOSING_HOUR = 6.0


def side(value: Column, index: int) -> Column:
    """Piece ``index`` (0 = opening, 1 = closing) of ``"open-close"``; NULL if absent."""
    return F.get(F.split(value, "-", -1), F.lit(index))


def legacy_time(text: Column) -> Column:
    """``"9:30"`` read as the number 9.3; NULL when it does not read."""
    return plain_number(F.replace(text, F.lit(":"), F.lit(".")))


def decimal_time(text: Column) -> Column:
    """``"H:M"`` as H + M/60 hours and a bare ``"H"`` as H; NULL otherwise."""
    parts = F.split(text, ":", -1)
    whole = r"^[0-9]+$"
    hour = F.get(parts, F.lit(0))
    minute = F.get(parts, F.lit(1))
    return (F.when((F.size(parts) == 1) & hour.rlike(whole), hour.try_cast("double"))
            .when((F.size(parts) == 2) & hour.rlike(whole) & minute.rlike(whole),
                  hour.try_cast("double") + minute.try_cast("double") / F.lit(60.0)))


def side_values(hours: Column, index: int, decimal_hours: bool = False) -> Column:
    """Array of the readable opening (0) or closing (1) times of all entries."""
    read = decimal_time if decimal_hours else legacy_time
    values = F.transform(F.map_values(hours), lambda v: read(side(v, index)))
    return F.filter(values, lambda x: x.isNotNull())


def mean_of(values: Column) -> Column:
    """Mean of a double array column; NULL for an empty or NULL array."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def value_counts(values: Column) -> Column:
    """Array of ``struct(value, n)``: each distinct value and its count.

    Quadratic in the array length, which is at most one entry per day.
    """
    return F.transform(F.array_distinct(values), lambda v: F.struct(
        v.alias("value"), F.size(F.filter(values, lambda x: x == v)).alias("n")))


def tie_broken_mode(counts: Column, top: Column) -> Column:
    """Mode from :func:`value_counts` and its largest count ``top``.

    On a tie, the largest tied value when every tied value exceeds
    :data:`LATE_CLOSING_HOUR`, else the smallest.  NULL without values.
    """
    tied = F.transform(F.filter(counts, lambda c: c["n"] == top), lambda c: c["value"])
    return (F.when(F.array_min(tied) > F.lit(LATE_CLOSING_HOUR), F.array_max(tied))
            .otherwise(F.array_min(tied)))


def days_open(hours: Column) -> Column:
    """Number of listed days, malformed entries included; NULL for no hours."""
    n = F.size(hours)
    return F.when(n > 0, n.cast("bigint"))


def with_hours_features(df: DataFrame, hours: str = "hours", decimal_hours: bool = False,
                        opening: str = "opening_time", closing: str = "closing_time",
                        days: str | None = "days_open") -> DataFrame:
    """Add the mean opening time, the most frequent closing time (tie rule
    above) and, unless ``days`` is None, the number of listed days."""
    tmp = {k: f"__hours_{k}" for k in ("opens", "closes", "counts", "top")}
    staged = df.withColumns({
        tmp["opens"]: side_values(F.col(hours), 0, decimal_hours),
        tmp["closes"]: side_values(F.col(hours), 1, decimal_hours),
    }).withColumn(tmp["counts"], value_counts(F.col(tmp["closes"])))
    staged = staged.withColumn(
        tmp["top"], F.array_max(F.transform(F.col(tmp["counts"]), lambda c: c["n"])))
    out = {opening: mean_of(F.col(tmp["opens"])),
           closing: tie_broken_mode(F.col(tmp["counts"]), F.col(tmp["top"]))}
    if days is not None:
        out[days] = days_open(F.col(hours))
    return staged.withColumns(out).drop(*tmp.values())
