"""Model tuning: exhaustive grid search on k-fold MSE, and greedy forward
feature selection on holdout RMSE.

Both stage their input table once in the shared work folder, impute it once
with training means, and grow many models side by side: the same Spark jobs
serve them all.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans import boosting
from starforge.plans import features as feat
from starforge.plans import model as M
from starforge.plans.modeling import materialize
from starforge.plans.training import Tables, business_features_with

# Small default grid and quick trees, so a search finishes in minutes; pass
# a larger grid (for example max_iter 600..900) for a full search.
DEFAULT_GRID = {"max_depth": [3, 5], "step_size": [0.1, 0.3], "max_iter": [5, 10]}
SEARCH_SETTINGS = M.BoostSettings(max_iter=10, max_depth=3, feature_subset_strategy="all",
                                  checkpoint_interval=-1)
SELECTION_SETTINGS = M.BoostSettings(max_iter=5, max_depth=3, feature_subset_strategy="all",
                                     checkpoint_interval=-1)


def imputed(frame: DataFrame, features: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Features cast to double with missing values replaced by training means."""
    prep = Pipeline(stages=[M.prepare_stage(features),
                            Imputer(strategy="mean", inputCols=[f"raw__{f}" for f in features],
                                      outputCols=[f"filled__{f}" for f in features])])
    model = prep.fit(fit_on if fit_on is not None else frame)
    out = model.transform(frame)
    return out.select(*[c for c in frame.columns if c not in features],
                      *[F.col(f"filled__{f}").alias(f) for f in features])


def _of_business(features: list[str]) -> list[str]:
    return [f for f in features if f in feat.MODEL_FEATURES and f not in feat.REVIEWER_FEATURES]


def grid_search(train: DataFrame, features: list[str], grid: dict[str, list],
                num_folds: int = 5, parallelism: int = 32,
                base: M.BoostSettings = SEARCH_SETTINGS) -> DataFrame:
    """Mean k-fold MSE of every grid point, best first.

    ``grid`` names fields of :class:`~starforge.plans.model.BoostSettings`.
    Boosting adds trees one by one, so the first trees of a large model are
    the smaller models: per fold and setting only the largest ``max_iter`` is
    fitted, and its error after each tree gives the others.  Folds come from a
    hash of ``review_id``, so they do not depend on row order or partitioning.
    ``parallelism`` models grow side by side.
    """
    spark = train.sparkSession
    sizes = sorted(set(grid.get("max_iter", [base.max_iter])))
    names = [name for name in sorted(grid) if name != "max_iter"]
    settings = [base.with_(max_iter=sizes[-1], **dict(zip(names, values))) for values in product(*(grid[n] for n in names))]
    fold = F.pmod(F.xxhash64("review_id"), F.lit(num_folds)).cast("int")
    data = train.select("label", *features, fold.alias("fold"))
    trials = [boosting.Fit(s, list(range(len(features))), held) for s in settings for held in range(num_folds)]
    errors_of: dict[int, list[float]] = {}
    for max_bins in sorted({s.max_bins for s in settings}):
        alike = [k for k, trial in enumerate(trials) if trial.settings.max_bins == max_bins]
        blocks, cuts = boosting.blocks_of(data, features, _of_business(features), max_bins)
        errors = boosting.held_errors(blocks, cuts, [trials[k] for k in alike], parallelism)
        errors_of |= {k: found.tolist() for k, found in zip(alike, errors)}
        blocks.unpersist()
    found = [errors_of[k] for k in range(len(trials))]
    rows = []
    for k, s in enumerate(settings):
        folds = found[k * num_folds:(k + 1) * num_folds]
        rows += [(s.max_depth, float(s.step_size), size, s.min_instances_per_node, float(s.subsampling_rate),
                  sum(errors[size - 1] for errors in folds) / num_folds) for size in sizes]
    schema = ("max_depth INT, step_size DOUBLE, max_iter INT, min_instances_per_node INT, "
              "subsampling_rate DOUBLE, mean_mse DOUBLE")
    out = spark.createDataFrame(rows, schema)
    order = Window.orderBy("mean_mse", *out.columns[:-1])
    return out.withColumn("rank", F.row_number().over(order).cast("int"))


def _training_and_holdout(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    artefacts = feat.compute_artefacts(t.businesses)
    bf = business_features_with(t, artefacts)
    training = feat.training_features(t.ratings, t.reviewers, bf, t.businesses)
    train = materialize(spark, training.select("review_id", F.col("stars").alias("label"),
                                               *feat.MODEL_FEATURES), "tuning_train")
    holdout = feat.scoring_table(t.holdout_pairs, t.reviewers, bf, businesses=t.businesses).select(
        F.col("stars").alias("label"), *feat.MODEL_FEATURES)
    return train, holdout


def grid_search_tuning(spark: SparkSession, tables_dir: str, grid: dict[str, list] = DEFAULT_GRID,
                       num_folds: int = 5, base: M.BoostSettings = SEARCH_SETTINGS) -> DataFrame:
    """Grid search over the training table; one row per setting, best first."""
    train, _ = _training_and_holdout(spark, tables_dir)
    train = materialize(spark, imputed(train, feat.MODEL_FEATURES), "tuning_imputed")
    return grid_search(train, feat.MODEL_FEATURES, grid, num_folds, base=base)


def forward_selection(train: DataFrame, holdout: DataFrame, candidates: list[str],
                      settings: M.BoostSettings = SELECTION_SETTINGS, parallelism: int = 64,
                      max_features: int | None = None) -> list[tuple[str, float]]:
    """Greedy forward selection: each round adds the candidate that lowers
    holdout RMSE most; stop when no candidate improves it.

    ``parallelism`` candidates are tried side by side.  Returns the chosen
    features in order with the RMSE after each addition.
    """
    columns = [*candidates, "label"]
    train = train.select(*columns, F.lit(0).alias("fold"))
    both = train.unionByName(holdout.select(*columns, F.lit(1).alias("fold")))
    blocks, cuts = boosting.blocks_of(both, candidates, _of_business(candidates), settings.max_bins, cuts_from=train)
    chosen: list[tuple[int, float]] = []
    best = float("inf")
    remaining = list(range(len(candidates)))
    while remaining and (max_features is None or len(chosen) < max_features):
        current = [k for k, _ in chosen]
        trials = [boosting.Fit(settings, [*current, k], held=1) for k in remaining]
        errors = boosting.held_errors(blocks, cuts, trials, parallelism)
        score, pick = min((float(found[-1]) ** 0.5, k) for found, k in zip(errors, remaining))
        if not score < best:
            break
        best = score
        chosen.append((pick, score))
        remaining.remove(pick)
    blocks.unpersist()
    return [(candidates[k], score) for k, score in chosen]


def forward_feature_selection(spark: SparkSession, tables_dir: str,
                              settings: M.BoostSettings = SELECTION_SETTINGS,
                              max_features: int | None = None) -> DataFrame:
    """Forward selection over the 45 model features; ``step, feature, rmse``."""
    train, holdout = _training_and_holdout(spark, tables_dir)
    train_i = materialize(spark, imputed(train, feat.MODEL_FEATURES), "selection_train")
    holdout_i = materialize(spark, imputed(holdout, feat.MODEL_FEATURES, fit_on=train),
                            "selection_holdout")
    chosen = forward_selection(train_i, holdout_i, list(feat.MODEL_FEATURES), settings, max_features=max_features)
    rows = [(i + 1, name, float(score)) for i, (name, score) in enumerate(chosen)]
    return spark.createDataFrame(rows, "step INT, feature STRING, rmse DOUBLE")
