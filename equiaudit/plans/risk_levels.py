"""Models of the screening risk level, a target with more than two classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.ml import models as M, multiclass
from equiaudit.operators import performance as perf, sampling
from equiaudit.plans.models import SCREENING_SPEC
from equiaudit.session import run_folder
from equiaudit.sources.tables import SCREENINGS, read_table

NO_LEVEL = "N/A"
POSITIVE_LEVEL = "High"
TEST_FRACTION = 0.2
AUDIT_GROUPS = ("race", "sex")
# Groups with fewer test rows do not count for the gaps of the audit.
AUDIT_FLOOR = 20


def screenings_with_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screenings with a known risk level, named ``level``."""
    rows = read_table(spark, data_dir, SCREENINGS)
    return rows.where(F.col("score_text") != NO_LEVEL).select(
        "screening_id", F.col("score_text").alias("level"), *SCREENING_SPEC.order)


def level_audit(scored: DataFrame, positive: str = POSITIVE_LEVEL) -> tuple[DataFrame, DataFrame]:
    """Rates per race and sex of being predicted ``positive``, and the gaps between groups of a fair size."""
    flags = scored.select(*AUDIT_GROUPS, (F.col("level") == positive).cast("int").alias("y"),
                          (F.col("pred") == positive).cast("int").alias("pred"))
    groups = perf.with_rates(perf.confusion_cells(flags, list(AUDIT_GROUPS)))
    return groups, perf.gaps(groups.where(F.col("n") >= AUDIT_FLOOR))


def risk_level_models(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      boosting: dict = M.BOOSTED_QUICK) -> DataFrame:
    """Predict the risk level of held-out screenings with three learners.

    Returns one row per learner and test screening.  ``out_dir`` gets the
    leaderboard, the best model (with its preparation and class names) and that
    model's bias audit for the highest level.
    """
    out_dir = out_dir or run_folder(spark, "risk_level_models")
    sampling.stratified_split(screenings_with_level(spark, data_dir), ["screening_id"], "level", TEST_FRACTION,
                              M.SEED).write.partitionBy("split").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    train, test = (rows.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    learners = {"logistic": M.logistic(train.count()), "forest": M.forest(), "boosted": M.boosted(boosting)}
    fitted = multiclass.fit_classifiers(train, SCREENING_SPEC, "level", multiclass.class_names(rows, "level"),
                                        learners, "screening_id")
    # Preparation replaces the feature columns, so the groups travel under their own names.
    raw_groups = {f"raw_{c}": F.col(c) for c in AUDIT_GROUPS}
    for name, model in fitted.items():
        model.transform(test.withColumns(raw_groups)).select(
            "screening_id", "level", "pred", "probs", *[F.col(f"raw_{c}").alias(c) for c in AUDIT_GROUPS],
        ).write.parquet(f"{out_dir}/scored/model={name}")
    scored = spark.read.parquet(f"{out_dir}/scored")

    metrics = {r["model"]: r for r in perf.class_metrics(scored, "level", "pred", by=["model"]).collect()}
    ranked = sorted(metrics, key=lambda name: (-metrics[name]["score"], list(learners).index(name)))
    spark.createDataFrame(
        [(name, metrics[name]["accuracy"], metrics[name]["f1_weighted"], metrics[name]["score"], place)
         for place, name in enumerate(ranked, 1)],
        "model string, accuracy double, f1_weighted double, score double, rank int",
    ).write.parquet(f"{out_dir}/leaderboard")
    if ranked:
        fitted[ranked[0]].write().save(f"{out_dir}/best")
        groups, gaps = level_audit(scored.where(F.col("model") == ranked[0]))
        groups.write.parquet(f"{out_dir}/audit_groups")
        gaps.write.parquet(f"{out_dir}/audit_gaps")
    return scored.select("model", "screening_id", "level", "pred", "probs")
