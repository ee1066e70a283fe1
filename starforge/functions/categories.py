"""Category-string expressions.

``categories`` is a comma-separated label list.  A piece is trimmed of
leading and trailing white space (spaces, tabs and other Unicode white
space) and is otherwise kept as is: case and Unicode form are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = ","
# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def has_categories(categories: Column) -> Column:
    """True when the list is neither NULL nor empty."""
    return categories.isNotNull() & (categories != F.lit(""))


def pieces(categories: Column, trim: bool = False) -> Column:
    """The comma-separated pieces as an array, trailing empty pieces kept;
    an empty array for a NULL or empty list."""
    parts = F.split(categories, SEPARATOR, -1)
    if trim:
        parts = F.transform(parts, strip_space)
    return F.when(has_categories(categories), parts).otherwise(F.array().cast("array<string>"))


def multi_hot(pieces_col: Column, vocabulary: list[str], width: int = 10) -> dict[str, Column]:
    """``business_cat_1..width`` from a column of pieces (see :func:`pieces`):
    1 when some piece equals vocabulary entry i, else 0.  A rank without a
    vocabulary entry gives 0.  Pass a column, not an expression, so the
    pieces are split once per row, not once per rank."""
    out = {}
    for i in range(width):
        name = f"business_cat_{i + 1}"
        if i < len(vocabulary):
            out[name] = F.when(F.array_contains(pieces_col, F.lit(vocabulary[i])), F.lit(1)).otherwise(F.lit(0))
        else:
            out[name] = F.lit(0)
    return out


def with_multi_hot(df: DataFrame, vocabulary: list[str], categories: str = "categories",
                   trim: bool = False, width: int = 10) -> DataFrame:
    """Add ``business_cat_1..width``.  Pieces are matched untrimmed unless
    ``trim`` is set, so by default in ``"Food, Bars"`` only ``Food`` can
    match."""
    tmp = "__category_pieces"
    staged = df.withColumn(tmp, pieces(F.col(categories), trim))
    return staged.withColumns(multi_hot(F.col(tmp), vocabulary, width)).drop(tmp)
