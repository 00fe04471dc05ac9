"""Model training and scoring as Spark ML pipelines.

A model is a ``PipelineModel``: the preparation fitted on training rows
(``TablePrep``), a ``VectorAssembler`` and a learner.  Scoring a raw
row therefore applies the saved fills, codes and scaling before the learner,
and the whole pipeline saves and loads as one folder.

Training inputs are persisted (memory, then disk) before iterative learners
run their many passes, and unpersisted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiaudit.ml.boosting import BoostedTrees
from equiaudit.ml.features import TablePrep
from equiaudit.session import ensure_checkpoint_dir

FEATURES_COL = "features"
LABEL_COL = "y"
SEED = 42
TRAIN_FRACTION = 0.8
DECISION_CUT = 0.5

# Presets of the learners.
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 2000
LOGISTIC_TOL = 1e-10
FOREST_QUICK = {"numTrees": 50, "maxDepth": 12}
FOREST_FULL = {"numTrees": 200, "maxDepth": 30}
BOOSTED_BENCHMARK = {"maxIter": 500, "maxDepth": 6, "stepSize": 0.1}
BOOSTED_QUICK = {"maxIter": 40, "maxDepth": 6, "stepSize": 0.1}
BOOSTED_REGRESSOR = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1}


@dataclass(frozen=True)
class FeatureSpec:
    """Raw feature columns of a table, split by kind, in table order."""
    numeric: tuple[str, ...]
    text: tuple[str, ...]
    order: tuple[str, ...]


def preparation_stages(spec: FeatureSpec) -> list:
    return [
        TablePrep(numericCols=list(spec.numeric), textCols=list(spec.text)),
        VectorAssembler(inputCols=list(spec.order), outputCol=FEATURES_COL, handleInvalid="keep"),
    ]


def fit_preparation(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """The preparation alone, which gives rows their feature vector."""
    return Pipeline(stages=preparation_stages(spec)).fit(train)


# Training rows per partition when the input is laid out for a fit.
ROWS_PER_TRAIN_PARTITION = 50000


def deterministic_layout(rows: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` into a size-derived number of partitions and
    sort within them, so that learners that sample per partition (forests,
    boosting) give the same model for the same rows and seed in any session."""
    n = rows.count()
    parts = max(1, -(-n // ROWS_PER_TRAIN_PARTITION))
    return rows.repartition(parts, key).sortWithinPartitions(key)


def fit_pipeline(train: DataFrame, spec: FeatureSpec, learner, key: str | None = None) -> PipelineModel:
    """Fit preparation and learner on ``train``, persisted for the fit's passes.

    With ``key`` the rows are first laid out deterministically by that key.
    Boosting writes its state to the checkpoint folder every fifty rounds, so a
    lost executor costs no more than these.
    """
    ensure_checkpoint_dir(train.sparkSession)
    if key is not None:
        train = deterministic_layout(train, key)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[*preparation_stages(spec), learner]).fit(train)
    finally:
        train.unpersist()


def fit_learners(train: DataFrame, spec: FeatureSpec, learners: dict, key: str) -> tuple[PipelineModel, dict]:
    """One preparation and several learners fitted on it; each model is the one that ``fit_pipeline`` gives."""
    ensure_checkpoint_dir(train.sparkSession)
    train = deterministic_layout(train, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        preparation = fit_preparation(train, spec)
        return preparation, {name: learner.fit(preparation.transform(train)) for name, learner in learners.items()}
    finally:
        train.unpersist()


def logistic(n_train: int, c: float = LOGISTIC_C, weight_col: str | None = None) -> LogisticRegression:
    """L2 logistic regression minimising 0.5 |w|^2 + C * total log-loss.

    MLlib minimises mean log-loss + regParam / 2 * |w|^2, so regParam is
    1 / (C * n); the intercept is not penalised and features are used as
    prepared (no internal standardisation).
    """
    lr = LogisticRegression(featuresCol=FEATURES_COL, labelCol=LABEL_COL, regParam=1.0 / (c * n_train),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def forest(preset: dict = FOREST_QUICK, seed: int = SEED) -> RandomForestClassifier:
    """With cached node ids a row is not sent down every tree again for each level; the model is the same."""
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, seed=seed,
                                  featureSubsetStrategy="sqrt", bootstrap=True, cacheNodeIds=True, **preset)


def boosted(preset: dict = BOOSTED_BENCHMARK, seed: int = SEED) -> BoostedTrees:
    return BoostedTrees(featuresCol=FEATURES_COL, labelCol=LABEL_COL, seed=seed, loss="logistic", **preset)


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(featuresCol=FEATURES_COL, labelCol=LABEL_COL, modelType="gaussian")


def linear_regression(label: str) -> LinearRegression:
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=label, solver="normal", regParam=0.0,
                            fitIntercept=True, standardization=False)


def forest_regressor(label: str, seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=label, seed=seed,
                                 featureSubsetStrategy="all", bootstrap=True, cacheNodeIds=True, **FOREST_QUICK)


def boosted_regressor(label: str, seed: int = SEED, preset: dict = BOOSTED_REGRESSOR) -> BoostedTrees:
    return BoostedTrees(featuresCol=FEATURES_COL, labelCol=label, seed=seed, loss="squared", **preset)


def positive_probability(col: str = "probability") -> Column:
    """Class-1 probability from an MLlib probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns with prob (class 1) and pred = prob >= 0.5."""
    out = model.transform(rows)
    prob = positive_probability()
    return out.select(*keep, prob.alias("prob"), (prob >= DECISION_CUT).cast("int").alias("pred"))
