"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_number(text: Column) -> Column:
    """A text such as ``12``, ``-3`` or ``4.5`` as a number; anything else,
    ``2d``, ``NaN`` and ``Infinity`` included, is NULL."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"), text.try_cast("double"))


def or_zero(value: Column) -> Column:
    """The value, or 0.0 when it is NULL or NaN."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def snap_toward_integer(value: Column, par: float = 0.05) -> Column:
    """Move a value toward its nearest whole number by at most ``par``.

    With fractional part f: below 0.5 the value moves down, never below its
    floor; from 0.5 up it moves up, never past its ceiling.
    """
    lo = F.floor(value).cast("double")
    hi = F.ceil(value).cast("double")
    frac = value - lo
    return (F.when(frac < F.lit(0.5), F.greatest(value - F.lit(par), lo))
            .otherwise(F.least(value + F.lit(par), hi)))
