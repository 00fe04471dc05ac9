"""Classifiers of more than two classes: laws, metrics by hand, and a saved model that scores alike."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml import PipelineModel

from equiaudit.operators.performance import class_metrics
from equiaudit.plans.risk_levels import risk_level_models, screenings_with_level


def test_metrics_over_three_classes(spark):
    truth, pred = "aaaabbbccc", "aaabbbcccb"
    got = class_metrics(spark.createDataFrame(list(zip(truth, pred)), "y string, pred string")).first()
    f1 = {}
    for c in "abc":
        tp = sum(t == p == c for t, p in zip(truth, pred))
        f1[c] = 2 * tp / (truth.count(c) + pred.count(c))
    weighted = sum(truth.count(c) * f1[c] for c in "abc") / len(truth)
    assert got.n_rows == 10 and got.accuracy == pytest.approx(0.7)
    assert got.f1_weighted == pytest.approx(weighted) and got.score == pytest.approx((0.7 + weighted) / 2)


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_risk_level_models(spark, request, tmp_path, tables):
    data_dir, out = request.getfixturevalue(tables), str(tmp_path / "run")
    rows = risk_level_models(spark, data_dir, out, {"maxIter": 4, "maxDepth": 4, "stepSize": 0.1}).collect()
    levels = Counter(r.level for r in screenings_with_level(spark, data_dir).collect())
    classes = sorted(levels, key=str.encode)
    per_model = {m: [r for r in rows if r.model == m] for m in ("logistic", "forest", "boosted")}
    tested = [sorted((r.screening_id, r.level) for r in of) for of in per_model.values()]
    assert tested[0] == tested[1] == tested[2]
    assert Counter(level for _, level in tested[0]) == {c: round(0.2 * n) for c, n in levels.items()}
    for r in rows:
        assert len(r.probs) == len(classes) and sum(r.probs) == pytest.approx(1, abs=1e-6)
        assert r.pred == classes[r.probs.index(max(r.probs))]

    board = spark.read.parquet(f"{out}/leaderboard").orderBy("rank").collect()
    for b in board:
        assert b.accuracy == pytest.approx(sum(r.pred == r.level for r in per_model[b.model]) / len(tested[0]))
    if len(tested[0]) >= 400:
        assert max(b.accuracy for b in board) >= max(levels.values()) / sum(levels.values())

    best = board[0].model
    stored = spark.read.parquet(f"{out}/rows").where("split = 'test'")
    again = PipelineModel.load(f"{out}/best").transform(stored).select("screening_id", "pred").collect()
    assert sorted(map(tuple, again)) == sorted((r.screening_id, r.pred) for r in per_model[best])
    high = sum(r.pred == "High" for r in per_model[best])
    assert spark.read.parquet(f"{out}/audit_groups").agg({"n_sel": "sum"}).first()[0] == high
