"""Model jobs: train, score, tune and compare learners on the credit and
screening tables.

Credit models predict bad risk (y = 1 for credit_risk 2) from every
application column except its key, time, branch and outcome.  Screening
regressors predict the decile score.  Splits are exact and seeded by the
row key, preparation statistics come from training rows only, and a text
value unseen in training gets code -1.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.ml import models as M, neighbours, tuning
from equiaudit.ml.tuning import Setting
from equiaudit.operators import performance as perf, sampling
from equiaudit.session import run_folder
from equiaudit.sources.tables import CREDIT, SCREENINGS, read_table

CREDIT_SPEC = M.FeatureSpec(
    numeric=("duration", "credit_amount", "installment_rate", "residence_since", "age",
             "existing_credits", "liable_people"),
    text=("checking_account", "credit_history", "purpose", "savings", "employment", "personal_status",
          "other_debtors", "property", "other_plans", "housing", "job", "telephone", "foreign_worker"),
    order=("checking_account", "duration", "credit_history", "purpose", "credit_amount", "savings",
           "employment", "installment_rate", "personal_status", "other_debtors", "residence_since",
           "property", "age", "other_plans", "housing", "existing_credits", "job", "liable_people",
           "telephone", "foreign_worker"),
)
SCREENING_SPEC = M.FeatureSpec(
    numeric=("age", "priors_count", "days_b_screening_arrest"),
    text=("c_charge_degree", "race", "sex"),
    order=("age", "c_charge_degree", "race", "sex", "priors_count", "days_b_screening_arrest"),
)
TUNING_GRID = (0.1, 1.0)
TUNING_FOLDS = 3


def labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with a known outcome, with y = 1 for bad risk."""
    apps = read_table(spark, data_dir, CREDIT)
    return apps.filter(F.col("credit_risk").isNotNull()).withColumn(
        M.LABEL_COL, (F.col("credit_risk") == 2).cast("int"))


def _stored_split(rows: DataFrame, key: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, written once to the shared folder: a fit reads them many times."""
    path = run_folder(rows.sparkSession, job)
    sampling.holdout_split(rows, [key], M.TRAIN_FRACTION, M.SEED).write.partitionBy("split").parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    return tuple(stored.where(F.col("split") == side).select(rows.columns) for side in ("train", "test"))


def credit_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _stored_split(labelled_applications(spark, data_dir), "app_id", "credit_split")


def fit_credit_logistic(train: DataFrame, c: float = M.LOGISTIC_C) -> PipelineModel:
    return M.fit_pipeline(train, CREDIT_SPEC, M.logistic(train.count(), c), key="app_id")


def _scored_test(model: PipelineModel, test: DataFrame) -> DataFrame:
    return M.score(model, test, ["app_id", M.LABEL_COL])


def logistic_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) for bad risk, scored on held-out applications."""
    train, test = credit_split(spark, data_dir)
    return _scored_test(fit_credit_logistic(train), test)


def forest_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (50 trees, depth 12, seed 42) for bad risk, on held-out applications."""
    train, test = credit_split(spark, data_dir)
    return _scored_test(M.fit_pipeline(train, CREDIT_SPEC, M.forest(), key="app_id"), test)


def boosted_credit_scores(spark: SparkSession, data_dir: str, preset: dict = M.BOOSTED_BENCHMARK) -> DataFrame:
    """Gradient-boosted trees (500 rounds, depth 6, step 0.1) for bad risk, on held-out applications."""
    train, test = credit_split(spark, data_dir)
    return _scored_test(M.fit_pipeline(train, CREDIT_SPEC, M.boosted(preset), key="app_id"), test)


def naive_bayes_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes for bad risk, on held-out applications."""
    train, test = credit_split(spark, data_dir)
    return _scored_test(M.fit_pipeline(train, CREDIT_SPEC, M.naive_bayes(), key="app_id"), test)


def predict_all_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application scored by the logistic pipeline fitted on training rows."""
    train, _ = credit_split(spark, data_dir)
    model = fit_credit_logistic(train)
    return M.score(model, read_table(spark, data_dir, CREDIT), ["app_id"])


def logistic_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted logistic pipeline, load it in a new session, and score every
    application with both."""
    out_dir = out_dir or run_folder(spark, "model_roundtrip")
    train, _ = credit_split(spark, data_dir)
    model = fit_credit_logistic(train)
    apps = read_table(spark, data_dir, CREDIT)
    saved = M.score(model, apps, ["app_id"]).select(
        "app_id", F.col("prob").alias("prob_saved"), F.col("pred").alias("pred_saved"))
    model.write().overwrite().save(f"{out_dir}/pipeline")
    other = spark.newSession()
    loaded_model = PipelineModel.read().session(other).load(f"{out_dir}/pipeline")
    loaded = M.score(loaded_model, read_table(other, data_dir, CREDIT), ["app_id"]).select(
        "app_id", F.col("prob").alias("prob_loaded"), F.col("pred").alias("pred_loaded"))
    loaded.write.mode("overwrite").parquet(f"{out_dir}/loaded_scores")
    return saved.join(spark.read.parquet(f"{out_dir}/loaded_scores"), "app_id").select(
        "app_id", "prob_saved", "pred_saved", "prob_loaded", "pred_loaded")


def _stratified_folds(rows: DataFrame, k: int = TUNING_FOLDS) -> DataFrame:
    """Assign folds 0..k-1: each class's rows in seeded-hash order of app_id are
    dealt round-robin, so every class is spread evenly and fold sizes differ
    by at most one row per class."""
    ranked = sampling.hash_rank(rows, ["app_id"], M.SEED, strata=[M.LABEL_COL], column="_pos")
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")


def tune_logistic_c(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """3-fold cross-validated accuracy for C in (0.1, 1); the best C is refitted and saved."""
    out_dir = out_dir or run_folder(spark, "tune_model")
    train, _ = credit_split(spark, data_dir)
    folded = _stratified_folds(train).persist()
    try:
        rows = []
        for c in TUNING_GRID:
            accs = []
            for f in range(TUNING_FOLDS):
                fit_rows = folded.filter(F.col("fold") != f)
                model = fit_credit_logistic(fit_rows, c)
                scored = M.score(model, folded.filter(F.col("fold") == f), [M.LABEL_COL])
                accs.append(scored.agg(F.avg((F.col("pred") == F.col(M.LABEL_COL)).cast("double"))).first()[0])
            rows.append((c, sum(accs) / len(accs)))
    finally:
        folded.unpersist()
    best = max(range(len(rows)), key=lambda i: (rows[i][1], -i))
    fit_credit_logistic(train, rows[best][0]).write().overwrite().save(f"{out_dir}/chosen")
    return spark.createDataFrame([(c, a, i == best) for i, (c, a) in enumerate(rows)],
                                 "c double, cv_accuracy double, chosen boolean")


LEARNER_GRID = (
    *[Setting("forest", i, trees=t, depth=d) for i, (t, d) in enumerate([(100, None), (100, 12), (200, None), (200, 12)], 1)],
    *[Setting("knn", i, neighbours=k) for i, k in enumerate([3, 5], 1)],
    *[Setting("boosted", i, trees=t, depth=d) for i, (t, d) in enumerate([(50, 3), (50, 6), (100, 3), (100, 6)], 1)],
)


def tune_learners(spark: SparkSession, data_dir: str, grid: tuple[Setting, ...] = LEARNER_GRID,
                  out_dir: str | None = None) -> DataFrame:
    """3-fold cross-validated accuracy of every forest, neighbour and boosted setting.

    The best setting of each model (the first on ties) is refitted on all
    training rows and saved; nearest neighbours are saved as their preparation
    and the prepared rows that they are looked up in.
    """
    out_dir = out_dir or run_folder(spark, "tune_learners")
    train, _ = credit_split(spark, data_dir)
    accuracy = tuning.cross_validate(_stratified_folds(train), CREDIT_SPEC, grid, "app_id", TUNING_FOLDS)
    chosen = {}
    for s in sorted(grid, key=lambda s: (-accuracy[s], s.number)):
        chosen.setdefault(s.model, s)
    for name, s in chosen.items():
        if name == "knn":
            preparation = M.fit_preparation(train, CREDIT_SPEC)
            preparation.write().save(f"{out_dir}/knn_preparation")
            neighbours.keyed_features(preparation.transform(train), "app_id").write.parquet(f"{out_dir}/knn_rows")
        else:
            M.fit_pipeline(train, CREDIT_SPEC, tuning.tree_learner(s), key="app_id").write().save(f"{out_dir}/{name}")
    return spark.createDataFrame(
        [(s.model, s.number, s.trees, s.depth, s.neighbours, accuracy[s], chosen[s.model] == s) for s in grid],
        "model string, setting int, trees int, depth int, neighbours int, cv_accuracy double, chosen boolean")


QUICK_CANDIDATES = ("logistic", "forest", "boosted")
FULL_CANDIDATES = QUICK_CANDIDATES + ("naive_bayes", "knn")


def train_leaderboard(spark: SparkSession, data_dir: str, mode: str = "quick",
                      out_dir: str | None = None) -> DataFrame:
    """Fit each candidate on one split and rank by the mean of accuracy and weighted F1.

    A failing candidate gets its error text and ranks last; the best model
    is saved with its preparation.
    """
    out_dir = out_dir or run_folder(spark, "train_leaderboard")
    train, test = credit_split(spark, data_dir)
    names = QUICK_CANDIDATES if mode == "quick" else FULL_CANDIDATES
    results, models = [], {}
    for i, name in enumerate(names):
        try:
            if name == "knn":
                scored = neighbours.knn_scores(train, test, CREDIT_SPEC, "app_id")
            else:
                learner = {"logistic": lambda: M.logistic(train.count()), "forest": M.forest,
                           "boosted": lambda: M.boosted(M.BOOSTED_QUICK),
                           "naive_bayes": M.naive_bayes}[name]()
                models[name] = M.fit_pipeline(train, CREDIT_SPEC, learner, key="app_id")
                scored = _scored_test(models[name], test)
            m = perf.binary_classification_metrics(scored).first()
            results.append((name, i, m.accuracy, m.f1_weighted, m.score, None))
        except Exception as exc:
            results.append((name, i, None, None, None, f"{type(exc).__name__}: {exc}"))
    ranked = sorted(results, key=lambda r: (r[4] is None, -(r[4] or 0.0), r[1]))
    rows = [(r[0], r[2], r[3], r[4], k + 1, k == 0 and r[4] is not None, r[5]) for k, r in enumerate(ranked)]
    best = ranked[0][0]
    if best in models:
        models[best].write().overwrite().save(f"{out_dir}/best_{best}")
    return spark.createDataFrame(rows, "model string, accuracy double, f1_weighted double, score double, "
                                       "rank int, best boolean, error string")


# ---------------------------------------------------------------------------
# Screening decile-score regressors.

def screening_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, data_dir, SCREENINGS).withColumn("label", F.col("decile_score").cast("double"))
    return _stored_split(rows, "screening_id", "screening_split")


def _regression_scores(spark: SparkSession, data_dir: str, learner) -> DataFrame:
    train, test = screening_split(spark, data_dir)
    model = M.fit_pipeline(train, SCREENING_SPEC, learner, key="screening_id")
    return model.transform(test).select("screening_id", F.col("label").alias("y"), "prediction")


def linear_decile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of the decile score, on held-out screenings."""
    return _regression_scores(spark, data_dir, M.linear_regression("label"))


def forest_decile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest regression (50 trees, depth 12) of the decile score, on held-out screenings."""
    return _regression_scores(spark, data_dir, M.forest_regressor("label"))


def boosted_decile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted regression trees (100 rounds) of the decile score, on held-out screenings."""
    return _regression_scores(spark, data_dir, M.boosted_regressor("label"))


def regression_leaderboard(spark: SparkSession, data_dir: str, boosted: dict = M.BOOSTED_QUICK,
                           out_dir: str | None = None) -> DataFrame:
    """Fit each regressor of the decile score on one split and rank by R-squared on the held-out screenings.

    A failing candidate gets its error text and ranks last; the best model is
    saved with its preparation.
    """
    out_dir = out_dir or run_folder(spark, "regression_leaderboard")
    train, test = screening_split(spark, data_dir)
    learners = {"linear": M.linear_regression("label"), "forest": M.forest_regressor("label"),
                "boosted": M.boosted_regressor("label", preset=boosted)}
    results, fitted = [], {}
    for name, learner in learners.items():
        try:
            model = M.fit_pipeline(train, SCREENING_SPEC, learner, key="screening_id")
            m = perf.regression_metrics(model.transform(test), "label", "prediction").first()
            results.append((name, m.r2, m.rmse, None))
            fitted[name] = model
        except Exception as exc:
            results.append((name, None, None, f"{type(exc).__name__}: {exc}"))
    # The sort is stable, so the earlier candidate wins a tie.
    ranked = sorted(results, key=lambda r: (r[3] is not None, r[1] is None, -(r[1] or 0.0)))
    best = ranked[0][0]
    if best in fitted:
        fitted[best].write().overwrite().save(f"{out_dir}/best_{best}")
    return spark.createDataFrame(
        [(name, r2, rmse, k, k == 1 and name in fitted, error) for k, (name, r2, rmse, error) in enumerate(ranked, 1)],
        "model string, r2 double, rmse double, rank int, best boolean, error string")


def r_squared(scored: DataFrame) -> float:
    return RegressionEvaluator(labelCol="y", predictionCol="prediction", metricName="r2").evaluate(scored)


def _knn_job(spark: SparkSession, data_dir: str, exact: bool, job: str) -> DataFrame:
    out_dir = run_folder(spark, job)
    train, test = credit_split(spark, data_dir)
    neighbours.knn_scores(train, test, CREDIT_SPEC, "app_id", exact=exact).write.mode("overwrite").parquet(
        f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def knn_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test application classified by the majority of its 5 nearest training applications."""
    return _knn_job(spark, data_dir, True, "fit_knn")


def approx_knn_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour classification searching only the nearest pivot groups."""
    return _knn_job(spark, data_dir, False, "approx_knn")
