"""The business feature table, the training and scoring tables and the
45-feature matrix the model is fitted on.

The category vocabulary and the hours fills are computed over all
businesses and then passed around as :class:`FeatureArtefacts`, so scoring
reuses exactly the values the model was trained with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import attributes as A
from starforge.functions import categories as C
from starforge.functions import hours as H
from starforge.functions.numeric import or_zero
from starforge.operators import categories as cat_ops
from starforge.operators import hours as hours_ops
from starforge.operators.activity import checkin_slots, tip_photo_counts
from starforge.operators.joins import join_aggregate, join_dimension, keep_known, numbered
from starforge.operators.profiles import PROFILE_COLUMNS, user_rating_profile
from starforge.operators.ratings import clean_ratings

REVIEWER_COLUMNS = ["average_stars", "client_review_count", "useful", "funny", "cool", "fans",
                    "compliment_note", "compliment_hot"]

RATING_COLUMNS = ["review_id", "user_id", "business_id", "stars"]

CATEGORY_COLUMNS = [f"business_cat_{i}" for i in range(1, cat_ops.TOP_K + 1)]

BUSINESS_COLUMNS = [
    "business_stars", "business_review_count", "is_open", "price_range", "card_accepted",
    "takeout", "reservations", "delivery", "breakfast", "lunch", "dinner", "brunch",
    "wheelchair_accessible", "outdoor_seating", "has_tv", "good_for_kids", "good_for_groups",
    "wifi", "restaurants_price_range", "restaurants_delivery", "restaurants_takeout", "lat_f",
    "long_f", "checkin_slots", "opening_time_f", "closing_time_f", "days_open_f", "tips", "photos",
    *CATEGORY_COLUMNS,
]

# The model's features, in order.  brunch, wheelchair_accessible and the
# rating-profile columns are deliberately not features (the profile is
# computed from the label).
MODEL_FEATURES = [
    "average_stars", "client_review_count", "useful", "funny", "cool", "fans", "business_stars",
    "business_review_count", "is_open", "compliment_note", "compliment_hot", "price_range",
    "card_accepted", "takeout", "reservations", "delivery", "breakfast", "lunch", "dinner",
    "outdoor_seating", "has_tv", "good_for_kids", "good_for_groups", "wifi", "lat_f", "long_f",
    "restaurants_price_range", "checkin_slots", "opening_time_f", "closing_time_f", "days_open_f",
    "restaurants_delivery", "restaurants_takeout", "tips", "photos", *CATEGORY_COLUMNS,
]
# Those that describe the reviewer; all others describe the business.
REVIEWER_FEATURES = ["average_stars", "client_review_count", "useful", "funny", "cool", "fans",
                     "compliment_note", "compliment_hot"]


@dataclass(frozen=True)
class FeatureArtefacts:
    """Values computed over all businesses that the features depend on."""

    vocabulary: list[str]
    fills: hours_ops.HoursFills


def compute_artefacts(businesses: DataFrame) -> FeatureArtefacts:
    """Category vocabulary (top ten tokens) and hours fills over all businesses.

    Two small aggregations; only ten strings and four numbers reach the
    Spark driver.
    """
    tokens = cat_ops.category_tokens(businesses)
    vocabulary = cat_ops.collect_vocabulary(cat_ops.top_categories(cat_ops.category_counts(tokens)))
    fills = hours_ops.collect_fills(hours_ops.hours_fill_values(hours_ops.hours_features(businesses)))
    return FeatureArtefacts(vocabulary, fills)


def business_feature_table(businesses: DataFrame, checkins: DataFrame, tips: DataFrame,
                           photos: DataFrame, artefacts: FeatureArtefacts) -> DataFrame:
    """One row per business with the 40 business feature columns.

    Attribute, location, hours and category features are one projection of
    the business row.  Activity counts are aggregated per business first and
    attached by two left joins on a unique key.
    """
    attrs, fills = F.col("attributes"), artefacts.fills
    attr_cols = A.attribute_columns(attrs)

    def filled(col, fill):
        return F.coalesce(col, F.lit(fill).cast("double"))

    with_hours = H.with_hours_features(businesses, opening="_opening", closing="_closing", days="_days")
    staged = C.with_multi_hot(with_hours, artefacts.vocabulary)
    own = staged.select(
        "business_id",
        F.col("stars").alias("business_stars"),
        F.col("review_count").alias("business_review_count"),
        "is_open",
        *[attr_cols[c].alias(c) for c in (
            "price_range", "card_accepted", "takeout", "reservations", "delivery", "breakfast",
            "lunch", "dinner", "brunch", "wheelchair_accessible", "outdoor_seating", "has_tv",
            "good_for_kids", "good_for_groups", "wifi", "restaurants_price_range")],
        attr_cols["delivery"].alias("restaurants_delivery"),
        attr_cols["takeout"].alias("restaurants_takeout"),
        or_zero(F.col("latitude")).alias("lat_f"),
        or_zero(F.col("longitude")).alias("long_f"),
        filled(F.col("_opening"), fills.opening_fill).alias("opening_time_f"),
        filled(F.col("_closing"), fills.closing_fill).alias("closing_time_f"),
        filled(F.col("_days").cast("double"), fills.days_open_fill).alias("days_open_f"),
        *CATEGORY_COLUMNS,
    )
    out = join_aggregate(own, checkin_slots(checkins), "business_id", "left")
    out = join_aggregate(out, tip_photo_counts(tips, photos), "business_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "business_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) if c in ("checkin_slots", "tips", "photos")
          else F.col(c) for c in BUSINESS_COLUMNS],
    )


def reviewer_features(reviewers: DataFrame) -> DataFrame:
    """``user_id`` and the reviewer feature columns."""
    return reviewers.select(
        "user_id", "average_stars", F.col("review_count").alias("client_review_count"),
        "useful", "funny", "cool", "fans", "compliment_note", "compliment_hot")


def _known_business_ratings(ratings: DataFrame, businesses: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    return keep_known(clean_ratings(ratings, [*RATING_COLUMNS, *more]), businesses, "business_id", counted=ratings)


def _with_reviewer(rated: DataFrame, reviewers: DataFrame, ratings: DataFrame) -> DataFrame:
    return join_dimension(rated, reviewer_features(reviewers), "user_id", "inner", counted=ratings)


def training_ratings(ratings: DataFrame, reviewers: DataFrame, businesses: DataFrame,
                     more: tuple[str, ...] = ()) -> DataFrame:
    """Valid ratings, one per review_id, whose user and business are known,
    with the reviewer feature columns (``average_stars`` among them) and the
    rating's own columns ``more``."""
    return _with_reviewer(_known_business_ratings(ratings, businesses, more), reviewers, ratings)


def training_profiles(ratings: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """:func:`~starforge.operators.profiles.user_rating_profile` over the
    training ratings."""
    return user_rating_profile(training_ratings(ratings, reviewers, businesses))


def _with_business(base: DataFrame, business_features: DataFrame, businesses: DataFrame,
                   ratings: DataFrame) -> DataFrame:
    return join_dimension(base, business_features, "business_id", "inner",
                          rows_bound=businesses.select("business_id"), counted=ratings)


def training_features(ratings: DataFrame, reviewers: DataFrame, business_features: DataFrame,
                      businesses: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per training rating with reviewer and business columns: the
    rows of :func:`training_table` without the profile columns.

    This is what the model and the feature exports read.  Leaving out the
    profile saves a per-user aggregate and a shuffle of every training row
    on the user id; it changes no rows, because every training rating's user
    has a profile built from those same ratings.  The join to the business
    features also drops the ratings of unknown businesses.
    """
    rated = _with_reviewer(clean_ratings(ratings, [*RATING_COLUMNS, *more]), reviewers, ratings)
    out = _with_business(rated, business_features, businesses, ratings)
    return out.select("review_id", "user_id", "business_id", "stars", *more, *REVIEWER_COLUMNS,
                      *BUSINESS_COLUMNS)


def training_table(ratings: DataFrame, reviewers: DataFrame, business_features: DataFrame,
                   businesses: DataFrame) -> DataFrame:
    """One row per training rating with reviewer, business and profile columns.

    Inner joins: ratings of unknown users or businesses drop out.  The
    profile is aggregated per user (partial aggregation) and joined to the
    reviewers, so ratings meet both in one join on the user id, before the
    wide business columns are attached.  Both branches start from the same
    ratings of known businesses, so the de-duplicating exchange is planned
    once and reused.
    """
    users = join_aggregate(reviewer_features(reviewers), training_profiles(ratings, reviewers, businesses),
                           "user_id", "inner")
    out = join_dimension(_known_business_ratings(ratings, businesses), users, "user_id", "inner",
                         rows_bound=reviewers.select("user_id"), counted=ratings)
    out = _with_business(out, business_features, businesses, ratings)
    return out.select("review_id", "user_id", "business_id", "stars", *REVIEWER_COLUMNS,
                      *BUSINESS_COLUMNS, *PROFILE_COLUMNS)


def scoring_table(pairs: DataFrame, reviewers: DataFrame, business_features: DataFrame,
                  profiles: DataFrame | None = None,
                  businesses: DataFrame | None = None) -> DataFrame:
    """Every pair, repeats and unknown ids included, with left-joined
    reviewer, business and (optionally) profile columns.

    No default is applied to an unknown id: its columns stay NULL and are
    filled only by the model's imputer.  ``businesses``, when given, bounds
    the size of the business feature table for the broadcast decision.
    """
    out = pairs.select("user_id", "business_id", "stars")
    if not pairs.isStreaming:
        out = numbered(out)
    out = join_dimension(out, reviewer_features(reviewers), "user_id", "left", counted=pairs)
    bound = businesses.select("business_id") if businesses is not None else None
    out = join_dimension(out, business_features, "business_id", "left", rows_bound=bound, counted=pairs)
    cols = ["user_id", "business_id", "stars", *REVIEWER_COLUMNS, *BUSINESS_COLUMNS]
    if profiles is not None:
        out = join_aggregate(out, profiles, "user_id", "left")
        cols += PROFILE_COLUMNS
    return out.select(*cols)


def feature_matrix(training: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """``review_id, label, features``: the ordered features as an array of doubles."""
    return training.select(
        "review_id", F.col("stars").alias("label"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"))
