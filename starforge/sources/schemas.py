"""Declared schemas of the seven source tables.

Schemas are always declared, never inferred: inference would turn the
``attributes``, ``hours`` and ``time`` maps into structs and lose the key
counts that several features depend on.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()
_STR_MAP = T.MapType(T.StringType(), T.StringType(), True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REVIEWERS = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("member_since", _TS),
    ("useful", _L), ("funny", _L), ("cool", _L), ("fans", _L), ("average_stars", _D),
    ("compliment_note", _L), ("compliment_hot", _L), ("elite", _S),
)

BUSINESSES = _struct(
    ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
    ("review_count", _L), ("is_open", _I), ("attributes", _STR_MAP), ("categories", _S),
    ("hours", _STR_MAP),
)

CHECKINS = _struct(("business_id", _S), ("time", T.MapType(T.StringType(), T.LongType(), True)))

TIPS = _struct(
    ("business_id", _S), ("user_id", _S), ("text", _S), ("tip_at", _TS),
    ("compliment_count", _L),
)

PHOTOS = _struct(("photo_id", _S), ("business_id", _S), ("caption", _S), ("label", _S))

RATINGS = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D), ("rated_at", _TS),
)

HOLDOUT_PAIRS = _struct(("user_id", _S), ("business_id", _S), ("stars", _D))

QUARANTINE_REASON = "reason"

SCHEMAS: dict[str, T.StructType] = {
    "reviewers": REVIEWERS,
    "businesses": BUSINESSES,
    "checkins": CHECKINS,
    "tips": TIPS,
    "photos": PHOTOS,
    "ratings": RATINGS,
    "holdout_pairs": HOLDOUT_PAIRS,
}
