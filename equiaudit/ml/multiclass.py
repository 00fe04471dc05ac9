"""Classifiers over any number of classes.

Logistic regression and forests learn all classes at once.  Boosting knows two
classes only, so it gets one model per class, that class against the rest,
whose probabilities are scaled to sum to 1.  Either way the fitted pipeline
ends in ``ClassScores``, which keeps the class names: a saved model scores raw
rows and names their classes without anything beside it.
"""

from __future__ import annotations

from pyspark import StorageLevel, keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.ml import models as M
from equiaudit.ml.boosting import BoostedTrees
from equiaudit.session import ensure_checkpoint_dir


def class_names(rows: DataFrame, label: str) -> list[str]:
    """The distinct labels in binary order: one value per class reaches the Spark driver."""
    return [r[0] for r in rows.select(label).where(F.col(label).isNotNull()).distinct().sort(label).collect()]


class ClassScores(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``probs``, one probability per class in class order, and ``pred``, the first most probable class."""

    classes = Param(Params._dummy(), "classes", "class names in order", typeConverter=TypeConverters.toListString)
    perClass = Param(Params._dummy(), "perClass", "whether each class has a model of its own",
                     typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, classes=None, perClass=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        classes = self.getOrDefault(self.classes)
        if self.getOrDefault(self.perClass):
            single = F.array(*[M.positive_probability(_column("probability", k)) for k in range(len(classes))])
            total = F.aggregate("_single", F.lit(0.0), lambda a, p: a + p)
            probs = F.transform("_single", lambda p: F.when(total > 0, p / total).otherwise(1.0 / len(classes)))
            df = df.withColumn("_single", single).withColumn("probs", probs).drop("_single")
        else:
            df = df.withColumn("probs", vector_to_array(F.col("probability")))
        names = F.array(*[F.lit(c) for c in classes])
        first_best = F.array_position("probs", F.array_max("probs")).cast("int")
        return df.withColumn("pred", F.element_at(names, first_best))


def _column(kind: str, k: int) -> str:
    return f"{kind}_{k}"


def _class_models(learner, rows: DataFrame, n_classes: int) -> list:
    """One model for all classes, or for a two-class learner one per class against the rest."""
    if not isinstance(learner, BoostedTrees):
        return [learner.fit(rows)]
    return [learner.copy({
        learner.labelCol: "_is_class", learner.predictionCol: _column("prediction", k),
        learner.probabilityCol: _column("probability", k), learner.rawPredictionCol: _column("raw", k),
    }).fit(rows.withColumn("_is_class", (F.col(M.LABEL_COL) == k).cast("double"))) for k in range(n_classes)]


def fit_classifiers(train: DataFrame, spec: M.FeatureSpec, label: str, classes: list[str], learners: dict,
                    key: str) -> dict[str, PipelineModel]:
    """A pipeline per learner, from raw rows to ``probs`` and ``pred``, over one shared preparation.

    ``label`` holds class names; rows with another or no label are left out.
    """
    if len(classes) < 2:
        raise ValueError(f"{label} needs at least two classes to learn from")
    ensure_checkpoint_dir(train.sparkSession)
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1
    train = train.withColumn(M.LABEL_COL, number.cast("double")).where(F.col(M.LABEL_COL) >= 0)
    train = M.deterministic_layout(train, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        preparation = M.fit_preparation(train, spec)
        rows = preparation.transform(train).select(M.FEATURES_COL, M.LABEL_COL)
        fitted = {name: _class_models(learner, rows, len(classes)) for name, learner in learners.items()}
    finally:
        train.unpersist()
    return {name: PipelineModel(stages=[*preparation.stages, *models, ClassScores(
        classes=classes, perClass=isinstance(learners[name], BoostedTrees))]) for name, models in fitted.items()}
