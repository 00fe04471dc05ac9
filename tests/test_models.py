"""Laws of the learned jobs, checked against brute-force versions on small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from equiaudit.ml import models as M
from equiaudit.operators import performance as perf
from equiaudit.plans import  models


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    train, test = models.credit_split(spark, small_dir)
    model = models.fit_credit_logistic(train)
    return model, train, test


def _matrix(model, rows):
    prepared = model.stages[1].transform(model.stages[0].transform(rows))
    pdf = prepared.select("app_id", "y", vector_to_array("features").alias("f")).toPandas()
    return pdf, np.stack(pdf["f"].to_numpy()), pdf["y"].to_numpy(dtype=float)


def test_logistic_matches_exact_optimum(spark, fitted):
    model, train, test = fitted
    _, x, y = _matrix(model, train)
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) + np.r_[0.0, w[1:]]
        hess = (a * (p * (1 - p))[:, None]).T @ a + np.diag(np.r_[0.0, np.ones(len(w) - 1)])
        w -= np.linalg.solve(hess, grad)
    pdf, xt, _ = _matrix(model, test)
    exact = 1 / (1 + np.exp(-(w[0] + xt @ w[1:])))
    got = dict((r.app_id, r.prob) for r in M.score(model, test, ["app_id"]).collect())
    assert max(abs(got[k] - e) for k, e in zip(pdf["app_id"], exact)) < 1e-4


def test_predict_and_roundtrip_agree(spark, small_dir):
    rt = models.logistic_round_trip(spark, small_dir).collect()
    assert all(abs(r.prob_saved - r.prob_loaded) < 1e-12 and r.pred_saved == r.pred_loaded for r in rt)
    fit = {r.app_id: r.prob for r in models.logistic_credit_scores(spark, small_dir).collect()}
    allp = {r.app_id: r.prob for r in models.predict_all_applications(spark, small_dir).collect()}
    assert all(abs(allp[k] - v) < 1e-12 for k, v in fit.items())


def test_learners_beat_the_majority(spark, mid_dir):
    for job in (models.logistic_credit_scores, models.forest_credit_scores, models.naive_bayes_credit_scores):
        scored = job(spark, mid_dir)
        m = perf.binary_classification_metrics(scored).first()
        share = scored.agg(F.avg("y")).first()[0]
        assert m.accuracy >= max(share, 1 - share), (job.__name__, m.accuracy, share)
        assert scored.filter((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0


def test_forest_is_deterministic(spark, small_dir):
    a = models.forest_credit_scores(spark, small_dir).orderBy("app_id").collect()
    b = models.forest_credit_scores(spark, small_dir).orderBy("app_id").collect()
    assert a == b


def test_regressors(spark, small_dir):
    for job in (models.linear_decile_scores, models.forest_decile_scores):
        assert models.r_squared(job(spark, small_dir)) > 0


def test_regression_leaderboard(spark, small_dir, tmp_path):
    # A negative number of rounds makes the boosted candidate fail.
    rows = {r.model: r for r in models.regression_leaderboard(
        spark, small_dir, M.BOOSTED_QUICK | {"maxIter": -1}, str(tmp_path)).collect()}
    for name, job in (("linear", models.linear_decile_scores), ("forest", models.forest_decile_scores)):
        assert rows[name].r2 == pytest.approx(models.r_squared(job(spark, small_dir))) and rows[name].error is None
    assert rows["boosted"].rank == 3 and rows["boosted"].r2 is None and rows["boosted"].error
    best = max(("linear", "forest"), key=lambda n: rows[n].r2)
    assert [n for n, r in rows.items() if r.best] == [best] and rows[best].rank == 1
    _, test = models.screening_split(spark, small_dir)
    assert PipelineModel.load(f"{tmp_path}/best_{best}").transform(test).count() == test.count()


def test_approximate_neighbours_mostly_agree(spark, mid_dir):
    exact = {r.app_id: r.pred for r in models.knn_credit_scores(spark, mid_dir).collect()}
    rows = models.approx_knn_credit_scores(spark, mid_dir).collect()
    assert {r.app_id for r in rows} == set(exact) and all((5 * r.prob) % 1 in (0, pytest.approx(0), pytest.approx(1)) for r in rows)
    assert np.mean([r.pred == exact[r.app_id] for r in rows]) >= 0.95


def test_forests_keep_the_place_of_rows_in_their_trees(spark):
    assert M.forest().getCacheNodeIds() and M.forest_regressor("y").getCacheNodeIds()


def test_tuning_chooses_one(spark, small_dir):
    rows = models.tune_logistic_c(spark, small_dir).collect()
    assert sum(r.chosen for r in rows) == 1 and {r.c for r in rows} == {0.1, 1.0}
