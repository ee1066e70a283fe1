"""Fact-to-dimension joins.

A dimension is broadcast only when its counted rows, at their projected
width, fit the limit.  Otherwise the join is a shuffle join that splits hot
keys: one key may carry a third of the fact rows, so each hot key is cut
into pieces by its number of rows, and only its dimension row is repeated
once per piece.  Adaptive execution's skew-join rule remains as a second
line for the keys below that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes assumed per value when bounding a broadcast side.  Strings are ids
# (22 characters) or short labels; maps and arrays are never broadcast.
_WIDTH = {T.StringType: 48, T.DoubleType: 8, T.LongType: 8, T.IntegerType: 4,
          T.BooleanType: 1, T.TimestampNTZType: 8}

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Session settings that override the defaults of this module.
BROADCAST_BYTES_CONF = "spark.starforge.join.maxBroadcastBytes"
HOT_KEY_ROWS_CONF = "spark.starforge.join.hotKeyRows"


def _setting(df: DataFrame, conf: str, default: int) -> int:
    value = df.sparkSession.conf.get(conf, None)
    return int(value) if value not in (None, "") else default


def row_width(df: DataFrame) -> int | None:
    """Upper estimate of a row's size, or None for variable-size nested types."""
    total = 16
    for field in df.schema.fields:
        width = _WIDTH.get(type(field.dataType))
        if width is None:
            return None
        total += width
    return total


def fits_broadcast(df: DataFrame, max_bytes: int | None = None,
                   rows_bound: DataFrame | None = None) -> bool:
    """True when the frame provably fits ``max_bytes`` as a broadcast table.

    ``rows_bound`` is a cheaper frame with at least as many rows as ``df``
    (for example the source table a per-key feature table was derived
    from); counting it avoids running ``df``'s own plan just to size it.
    """
    if max_bytes is None:
        max_bytes = _setting(df, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES)
    width = row_width(df)
    if width is None:
        return False
    max_rows = max_bytes // width
    counted = df if rows_bound is None else rows_bound
    return counted.count() <= max_rows


# Rows of a key that one task takes, and the share of all rows from which a
# key counts as hot.  The share bounds the list of hot keys at any size.
HOT_KEY_ROWS = 1_000_000
HOT_SHARE = 1e-4
_SALT, _PIECES, _ROW = "__salt", "__pieces", "__row"


def hot_keys(fact: DataFrame, key: str, piece_rows: int = HOT_KEY_ROWS, share: float = HOT_SHARE) -> DataFrame:
    """``(key, __pieces)`` for keys with over ``piece_rows`` rows and the given
    share of all rows, with the pieces to cut each into.

    At most ``1 / share`` keys qualify, so the list may pass through the
    Spark driver; later plans then don't count again.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    least = max(piece_rows, int(share * fact.select(key).count()))
    rows = [(r[0], -(-r[1] // piece_rows)) for r in counts.where(F.col("__rows") > least).collect()]
    schema = T.StructType([fact.schema[key], T.StructField(_PIECES, T.IntegerType())])
    return fact.sparkSession.createDataFrame(rows, schema)


def row_salt(fact: DataFrame, key: str, pieces: Column) -> Column:
    """A number below ``pieces`` that depends on the row's other values only,
    so a recomputed task gives each row the same one in any order of rows."""
    others = [f.name for f in fact.schema.fields if f.name != key and not isinstance(f.dataType, T.MapType)]
    return F.pmod(F.xxhash64(*others), pieces).cast("int") if others else F.lit(0)


def numbered(fact: DataFrame) -> DataFrame:
    """A table as read, with a number of its own in each row.

    Equal rows then differ, so :func:`row_salt` spreads a hot key whose rows
    all repeat.  Use it directly on a table's rows, before any join: there
    their order is fixed, so a recomputed task numbers them alike.
    """
    return fact.withColumn(_ROW, F.monotonically_increasing_id())


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str, hot: DataFrame) -> DataFrame:
    """Shuffle join with every key in ``hot`` split into its pieces.

    A hot key's fact rows are spread by :func:`row_salt` and its dimension
    row is repeated once per piece; every other key has one piece.  Each
    fact row still meets exactly one copy of its dimension row, so the
    result equals the plain join.  Rows without a key match nothing and are
    spread as well.
    """
    hot = F.broadcast(hot)
    pieces = F.when(F.col(key).isNull(), F.lit(1000)).otherwise(F.coalesce(F.col(_PIECES), F.lit(1)))
    f = fact.join(hot, on=key, how="left").withColumn(_SALT, row_salt(fact, key, pieces)).drop(_PIECES)
    d = dim.join(hot, on=key, how="left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PIECES), F.lit(1)) - 1))).drop(_PIECES)
    return f.join(d, on=[key, _SALT], how=how).drop(_SALT)


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                   max_broadcast_bytes: int | None = None,
                   rows_bound: DataFrame | None = None,
                   hot_key_rows: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Join a fact table to a dimension keyed by ``on``.

    The dimension must have unique keys; the join then never multiplies fact
    rows.  It is broadcast when provably small, otherwise shuffled with its
    hot keys split (:func:`salted_join`).  ``counted`` is the source table of
    ``fact``; counting its keys avoids running ``fact``'s own plan for them.
    """
    if fits_broadcast(dim, max_broadcast_bytes, rows_bound):
        return fact.join(F.broadcast(dim), on=on, how=how)
    if fact.isStreaming:
        # A stream-static join; finding hot keys would need an aggregation
        # of the stream itself.
        return fact.join(dim, on=on, how=how)
    if isinstance(on, str) and how in ("inner", "left"):
        if hot_key_rows is None:
            hot_key_rows = _setting(fact, HOT_KEY_ROWS_CONF, HOT_KEY_ROWS)
        return salted_join(fact, dim, on, how, hot_keys(fact if counted is None else counted, on, hot_key_rows))
    return fact.join(dim, on=on, how=how)


def keep_known(fact: DataFrame, dim: DataFrame, key: str,
               max_broadcast_bytes: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Fact rows whose ``key`` is in the dimension."""
    keys = dim.select(key)
    if fits_broadcast(keys, max_broadcast_bytes):
        return fact.join(F.broadcast(keys), on=key, how="left_semi")
    return join_dimension(fact, keys.distinct(), key, "inner", 0, keys, counted=counted)


def join_aggregate(left: DataFrame, aggregated: DataFrame, on: str | list[str],
                   how: str = "left") -> DataFrame:
    """Join a per-key aggregate, unique on ``on``, without sizing it first.

    The aggregate's size is only known after its shuffle, so the choice of
    join is left to adaptive execution, which turns the join into a
    broadcast join at run time when the aggregate's measured size is small.
    """
    return left.join(aggregated, on=on, how=how)


def known_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    """``(key, flag=True)`` for every distinct non-NULL key of a dimension."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_known_flag(fact: DataFrame, dim: DataFrame, key: str, flag: str,
                    max_broadcast_bytes: int | None = None) -> DataFrame:
    """Add a boolean ``flag``: whether the fact row's key is in the dimension."""
    joined = join_dimension(fact, known_keys(dim, key, flag), key, "left", max_broadcast_bytes,
                            rows_bound=dim.select(key))
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
