"""The smallest change of one feature that turns a linear model's decision.

On prepared features the log-odds are a sum with one part per feature.
Replacing a raw value therefore only swaps that feature's part, and a change
turns the decision exactly if the new part lies below what the other parts
leave.  Values and rows are put in one order by these numbers, so each row
finds its best value as the last one before it; rows are never compared with
every value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.ml.explain import linear_parts
from equiaudit.ml.models import DECISION_CUT, positive_probability
from equiaudit.operators.ordered import max_before


def _parts(features: Sequence[str], weights: dict) -> dict:
    return {f: F.lit(float(weights[f])) * F.col(f) for f in features}


def value_parts(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each distinct non-null value of the features with its part of the log-odds: (feature, at, value).

    Of several values with the same part the smallest stays, text in binary order.
    """
    prep, lr, order = linear_parts(model)
    weights = dict(zip(order, lr.coefficients.toArray()))
    types = dict(rows.dtypes)
    numeric = prep.getOrDefault(prep.numericCols)
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("_feature"), F.col(f).cast("string").alias("_value")) for f in features
    ])).alias("e")).select("e.*").where(F.col("_value").isNotNull()).distinct()
    # One row per value, with nothing but that value set, goes through the fitted preparation.
    alone = values.select("_feature", "_value", *[
        F.when(F.col("_feature") == f, F.col("_value")).cast(types[f]).alias(f) for f in order])
    at = F.coalesce(*[F.when(F.col("_feature") == f, part) for f, part in _parts(features, weights).items()])
    number = F.when(F.col("_feature").isin(numeric), F.col("_value").cast("double"))
    return prep.transform(alone).groupBy(F.col("_feature").alias("feature"), at.alias("at")).agg(
        F.min(F.struct(number.alias("number"), F.col("_value").alias("value")))["value"].alias("value"))


def single_changes(model: PipelineModel, known: DataFrame, rows: DataFrame, keep: Sequence[str],
                   features: Sequence[str]) -> DataFrame:
    """For every row that the model puts in class 1 and every feature, the change that just gets it out.

    Candidates are the feature's non-null values in ``known``; the one that
    leaves the highest probability below the decision cut is chosen.  Returns
    ``keep`` (no feature columns) with feature, old_value, new_value,
    prob_before and prob_after; the new ones are null if no candidate helps.
    Values are text.
    """
    _, lr, order = linear_parts(model)
    parts = _parts(features, dict(zip(order, lr.coefficients.toArray())))
    scored = model.transform(rows.select("*", *[F.col(f).cast("string").alias(f"_old_{f}") for f in features])).withColumn(
        "prob_before", positive_probability()).where(F.col("prob_before") >= DECISION_CUT)
    log_odds = vector_to_array("rawPrediction").getItem(1)
    asked = scored.select(*keep, "prob_before", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_old_{f}").alias("old_value"), (part - log_odds).alias("at"))
        for f, part in parts.items()])).alias("e")).select(*keep, "prob_before", "e.*", F.lit(0).alias("is_value"))
    values = value_parts(model, known, features).select(
        "feature", "at", F.struct("at", "value").alias("candidate"), F.lit(1).alias("is_value"))
    # At the same number the row comes first: a value must lie below it to help.
    placed = max_before(asked.unionByName(values, allowMissingColumns=True), ["at", "is_value"], "candidate", "best", ["feature"])
    return placed.where(F.col("is_value") == 0).select(
        *keep, "feature", "old_value", F.col("best.value").alias("new_value"), "prob_before",
        (1 / (1 + F.exp(F.col("at") - F.col("best.at")))).alias("prob_after"))
