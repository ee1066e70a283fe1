"""Model jobs: fit and save, score with saved artefacts, the whole rating
prediction job and its evaluation.

The training table is written once to the shared work folder before
fitting.  That cuts the lineage of the joins, lets the many passes of the
boosting loop read a compact columnar table, and lets a lost executor
recompute from the table instead of from the sources.
"""

from __future__ import annotations

import hashlib
import json
import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import __version__
from starforge.operators import metrics
from starforge.plans import features as feat
from starforge.plans import model as M
from starforge.plans.outputs import new_output_path
from starforge.plans.training import Tables, build_training_features, business_features_with
from starforge.session import fresh_work_path, work_path
from starforge.sources import sinks
from starforge.sources.readers import tables_fingerprint

log = logging.getLogger(__name__)

_CURRENT_SCHEMA = "model_dir string, saved_at long"
MODEL_INPUTS = ["reviewers", "businesses", "checkins", "tips", "photos", "ratings"]


def default_model_dir(spark: SparkSession, tables_dir: str,
                      settings: M.BoostSettings = M.PRODUCTION) -> str:
    """A model folder keyed to the package version, the input files (names,
    sizes, times) and the settings, so a later session over unchanged
    inputs reuses the saved model and any change refits it."""
    key = f"{tables_fingerprint(spark, tables_dir, MODEL_INPUTS)}-{settings.digest()}"
    return work_path(spark, "models", f"v{__version__}", key)


def _current_path(spark: SparkSession, tables_dir: str) -> str:
    return work_path(spark, "models", f"v{__version__}", "current", hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def set_current_model(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Record the model that scoring uses for a folder of tables.  Records are
    only added; the newest counts."""
    (spark.createDataFrame([(model_dir, time.time_ns())], _CURRENT_SCHEMA).coalesce(1)
     .write.mode("append").json(_current_path(spark, tables_dir)))


def current_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """The model that training last saved for these tables, though they have
    changed since; the folder for a first one where none was trained."""
    try:
        newest = (spark.read.schema(_CURRENT_SCHEMA).json(_current_path(spark, tables_dir))
                  .orderBy(F.desc("saved_at")).first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return newest["model_dir"] if newest else default_model_dir(spark, tables_dir)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back."""
    path = fresh_work_path(spark, "stage", name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Business feature tables written in this application, by model folder and
# state of the source tables.  The features use the model's saved vocabulary
# and fills, so fitting and scoring share one table.
_BUSINESS_FEATURES: dict[tuple[str, str, str], DataFrame] = {}


def business_features_for(spark: SparkSession, t: Tables, saved_artefacts: feat.FeatureArtefacts,
                          model_dir: str) -> DataFrame:
    """The business feature table for a model, computed and written once."""
    key = (spark.sparkContext.applicationId, model_dir, tables_fingerprint(spark, t.tables_dir, MODEL_INPUTS))
    if key not in _BUSINESS_FEATURES:
        _BUSINESS_FEATURES[key] = materialize(
            spark, business_features_with(t, saved_artefacts), "business_features")
    return _BUSINESS_FEATURES[key]


def fit_rating_model(spark: SparkSession, tables_dir: str, model_dir: str,
                     settings: M.BoostSettings = M.PRODUCTION) -> M.SavedModel:
    """Compute vocabulary and fills over all businesses, build the training
    table, fit the model and save it with its artefacts."""
    t = Tables(spark, tables_dir)
    artefacts = feat.compute_artefacts(t.businesses)
    business = business_features_for(spark, t, artefacts, model_dir)
    training = feat.training_features(t.ratings, t.reviewers, business, t.businesses)
    staged = materialize(spark, training.select("review_id", "stars", *feat.MODEL_FEATURES), "training")
    model = M.fit(staged, settings)
    M.save(spark, model_dir, model, artefacts, feat.MODEL_FEATURES, settings)
    return M.SavedModel(model, artefacts, list(feat.MODEL_FEATURES))


# Models already loaded or fitted by this application, by model folder.  A
# folder's name fixes its inputs and settings, so an entry never goes stale;
# loading an 800-tree pipeline takes seconds, so each is loaded once.
_IN_MEMORY: dict[tuple[str, str], M.SavedModel] = {}


def saved_or_fitted(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                    settings: M.BoostSettings = M.PRODUCTION) -> M.SavedModel:
    """The model saved for these inputs and settings, fitted first if absent."""
    model_dir = model_dir or default_model_dir(spark, tables_dir, settings)
    key = (spark.sparkContext.applicationId, model_dir)
    saved = _IN_MEMORY.get(key) or M.try_load(spark, model_dir)
    if saved is None:
        saved = fit_rating_model(spark, tables_dir, model_dir, settings)
        set_current_model(spark, tables_dir, model_dir)
    _IN_MEMORY[key] = saved
    return saved


def score_pairs(t: Tables, saved: M.SavedModel, pairs: DataFrame | None = None,
                business_features: DataFrame | None = None) -> DataFrame:
    """``user_id, business_id, stars, prediction`` for every pair, with the
    saved vocabulary and fills (never recomputed)."""
    pairs = t.holdout_pairs if pairs is None else pairs
    if business_features is None:
        business_features = business_features_with(t, saved.artefacts)
    rows = feat.scoring_table(pairs, t.reviewers, business_features, businesses=t.businesses)
    return M.predict(saved.model, rows, ["user_id", "business_id", "stars"])


def _score_holdout(spark: SparkSession, tables_dir: str, model_dir: str,
                   settings: M.BoostSettings = M.PRODUCTION) -> DataFrame:
    saved = saved_or_fitted(spark, tables_dir, model_dir, settings)
    t = Tables(spark, tables_dir)
    return score_pairs(t, saved, business_features=business_features_for(spark, t, saved.artefacts, model_dir))


def train_rating_model(spark: SparkSession, tables_dir: str,
                       settings: M.BoostSettings = M.PRODUCTION) -> DataFrame:
    """Fit the rating model, or reuse the one saved for unchanged tables, make
    it the one that scoring uses, and report feature importances."""
    model_dir = default_model_dir(spark, tables_dir, settings)
    saved = saved_or_fitted(spark, tables_dir, model_dir, settings)
    set_current_model(spark, tables_dir, model_dir)
    return M.feature_importances(spark, saved.model, saved.features)


def score_holdout_pairs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every holdout pair with the current model, which is not fitted
    again when the tables change; write the predictions CSV to a new folder."""
    output_dir = output_dir or new_output_path(spark, tables_dir, "scored_predictions")
    sinks.require_new(spark, output_dir)
    scored = materialize(spark, _score_holdout(spark, tables_dir, current_model_dir(spark, tables_dir)), "scored")
    sinks.write_predictions(spark, scored, output_dir)
    return scored


def report(scored: DataFrame) -> DataFrame:
    """The five-bucket error histogram with the overall RMSE on every row."""
    hist = metrics.error_histogram(scored)
    overall = metrics.rmse(scored).select("rmse")
    value = overall.first()["rmse"]
    return hist.withColumn("rmse", F.lit(value).cast("double"))


def rating_prediction_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          settings: M.BoostSettings = M.PRODUCTION) -> DataFrame:
    """The whole job: features, fit, score every holdout pair, report the
    error and write the predictions.

    Returns ``user_id, business_id, stars, prediction``.  The predictions
    CSV and a JSON error report are written to new folders below
    ``output_dir``, or below the job's own output folder.
    """
    output_dir = output_dir or new_output_path(spark, tables_dir, "rating_prediction")
    for part in ("predictions", "report"):
        sinks.require_new(spark, f"{output_dir}/{part}")
    model_dir = default_model_dir(spark, tables_dir, settings)
    staged = materialize(spark, _score_holdout(spark, tables_dir, model_dir, settings), "scored")
    set_current_model(spark, tables_dir, model_dir)
    sinks.write_predictions(spark, staged, f"{output_dir}/predictions")
    summary = report(staged)
    rows = summary.collect()  # five rows
    spark.createDataFrame(rows, summary.schema).coalesce(1).write.json(
        f"{output_dir}/report")
    for row in rows:
        log.info("error bucket %s: %s (%.2f%%)", row["bucket"], row["n"], row["pct"] or 0.0)
    log.info("RMSE %s", json.dumps(rows[0]["rmse"] if rows else None))
    return staged


def model_evaluation(spark: SparkSession, tables_dir: str,
                     settings: M.BoostSettings = M.PRODUCTION) -> DataFrame:
    """Error histogram and RMSE of the job's holdout predictions."""
    return report(rating_prediction_job(spark, tables_dir, settings=settings))


def ranking_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the current model orders each reviewer's holdout businesses,
    which recommendations depend on more than on the size of its errors."""
    scored = _score_holdout(spark, tables_dir, current_model_dir(spark, tables_dir))
    return metrics.ordering_agreement(materialize(spark, scored, "ranked"))


def backtest(rows: DataFrame, settings: M.BoostSettings = M.PRODUCTION) -> DataFrame:
    """``month, n, mean_rmse, rmse`` of a model that has not seen the latest year.

    ``rows`` are training rows with ``rated_at``.  The rows before the latest
    calendar year are fitted, and each row of that year is predicted.
    ``mean_rmse`` is the error of always predicting the fitted rows' mean.
    Without earlier rows the result is empty.
    """
    first_day = F.trunc(F.col("rated_at").cast("date"), "year")
    latest = rows.agg(F.max(first_day)).first()[0]
    earlier, year = rows.where(first_day < F.lit(latest)), rows.where(first_day == F.lit(latest))
    mean = earlier.agg(F.avg("stars")).first()[0]
    if mean is None:
        return rows.sparkSession.createDataFrame([], "month date, n long, mean_rmse double, rmse double")
    scored = M.predict(M.fit(earlier, settings), year, ["stars", "rated_at"])

    def error(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("stars") - prediction) * (F.col("stars") - prediction)))

    return (scored.groupBy(F.trunc(F.col("rated_at").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), error(F.lit(mean)).alias("mean_rmse"), error(F.col("prediction")).alias("rmse")))


def future_ratings_backtest(spark: SparkSession, tables_dir: str,
                            settings: M.BoostSettings = M.PRODUCTION) -> DataFrame:
    """Monthly error on the latest year of a model fitted on earlier years.

    The model is fitted for this report alone: nothing is saved, and scoring
    keeps its own.
    """
    rows = build_training_features(Tables(spark, tables_dir), more=("rated_at",))
    return backtest(materialize(spark, rows.select("rated_at", "stars", *feat.MODEL_FEATURES), "backtest"), settings)
