"""Training and scoring tables, the feature matrix, its export, reviewer
profiles and the training-mean baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import metrics
from starforge.operators.correlation import pair_correlations
from starforge.plans import features as feat
from starforge.plans.outputs import new_output_path
from starforge.session import fresh_work_path
from starforge.sources import sinks
from starforge.sources.readers import read_table


class Tables:
    """The source tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.tables_dir = spark, tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def business_features_with(t: Tables, artefacts: feat.FeatureArtefacts) -> DataFrame:
    return feat.business_feature_table(t.businesses, t.checkins, t.tips, t.photos, artefacts)


def build_training_table(t: Tables, artefacts: feat.FeatureArtefacts | None = None) -> DataFrame:
    artefacts = artefacts or feat.compute_artefacts(t.businesses)
    return feat.training_table(t.ratings, t.reviewers, business_features_with(t, artefacts),
                               t.businesses)


def build_training_features(t: Tables, artefacts: feat.FeatureArtefacts | None = None,
                            more: tuple[str, ...] = ()) -> DataFrame:
    """The training rows with model features only (no profile columns), and
    the rating's own columns ``more``."""
    artefacts = artefacts or feat.compute_artefacts(t.businesses)
    return feat.training_features(t.ratings, t.reviewers, business_features_with(t, artefacts),
                                  t.businesses, more)


def user_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reviewer count, range and squared deviation of training ratings."""
    t = Tables(spark, tables_dir)
    return feat.training_profiles(t.ratings, t.reviewers, t.businesses)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, de-duplicated ratings of known users and businesses with all
    reviewer, business and profile columns."""
    return build_training_table(Tables(spark, tables_dir))


def scoring_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holdout pair with reviewer, business and profile columns; unknown
    ids keep NULL columns."""
    t = Tables(spark, tables_dir)
    artefacts = feat.compute_artefacts(t.businesses)
    profiles = feat.training_profiles(t.ratings, t.reviewers, t.businesses)
    return feat.scoring_table(t.holdout_pairs, t.reviewers, business_features_with(t, artefacts),
                              profiles, t.businesses)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 45 ordered model features as an array, with the label."""
    return feat.feature_matrix(build_training_features(Tables(spark, tables_dir)))


def training_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write features and labels as two row-aligned CSV folders, ``features``
    and ``labels`` below ``output_dir``, and read them back."""
    output_dir = output_dir or new_output_path(spark, tables_dir, "export")
    for part in ("features", "labels"):
        sinks.require_new(spark, f"{output_dir}/{part}")
    staged = fresh_work_path(spark, "stage", "export")
    build_training_features(Tables(spark, tables_dir)).select("review_id", "stars", *feat.MODEL_FEATURES).write.parquet(staged)
    training = spark.read.parquet(staged)
    return sinks.export_training(spark, training, feat.MODEL_FEATURES, f"{output_dir}/features", f"{output_dir}/labels")


def mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE on the holdout pairs of always predicting the training mean."""
    t = Tables(spark, tables_dir)
    rated = feat.training_ratings(t.ratings, t.reviewers, t.businesses)
    train_mean = rated.agg(F.avg("stars")).first()[0]
    scored = t.holdout_pairs.select("stars", F.lit(train_mean).cast("double").alias("prediction"))
    return metrics.rmse(scored).select(F.lit(train_mean).cast("double").alias("train_mean"), "n", "rmse")


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every pair of model features, and of each with the
    stars, to find redundant and telling ones before selection or tuning."""
    return pair_correlations(build_training_features(Tables(spark, tables_dir)), [*feat.MODEL_FEATURES, "stars"])


def feature_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature, the rows and NULL values in the training and the
    scoring table before imputation: how much of each feature the model
    must fill in, and how much more of it is missing for pairs to score
    (unknown reviewers and businesses) than for training rows."""
    t = Tables(spark, tables_dir)
    artefacts = feat.compute_artefacts(t.businesses)
    bf = business_features_with(t, artefacts)
    tables = {
        "training_table": feat.training_features(t.ratings, t.reviewers, bf, t.businesses),
        "scoring_table": feat.scoring_table(t.holdout_pairs, t.reviewers, bf, businesses=t.businesses),
    }
    parts = []
    for name, table in tables.items():
        counts = table.agg(F.count(F.lit(1)).alias("rows"),
                           *[F.count_if(F.col(c).isNull()).alias(c) for c in feat.MODEL_FEATURES])
        long = counts.unpivot(["rows"], feat.MODEL_FEATURES, "feature", "nulls")
        parts.append(long.select(F.lit(name).alias("table"), "feature",
                                 F.col("rows").cast("bigint"), F.col("nulls").cast("bigint")))
    return parts[0].unionByName(parts[1])
