"""Laws of the approximate and learned preparation steps, and small cases."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import functions as F

from equiaudit.ml.features import TablePrep
from equiaudit.operators import prepare, profile
from equiaudit.plans import preparation
from equiaudit.sources.tables import read_table
from tests.conftest import duck


def test_approx_profile_bounds(spark, mid_dir):
    got = {r.column_name: r for r in preparation.decisions_approx_profile(spark, mid_dir).collect()}
    con = duck(mid_dir)
    for name, r in got.items():
        n, nulls, nd = con.execute(
            f"SELECT COUNT(*), COUNT(*) - COUNT({name}), COUNT(DISTINCT {name}) FROM decisions").fetchone()
        assert r.n_rows == n and r.n_nulls == nulls
        if nd <= 100:
            assert r.n_distinct_approx == nd
        else:
            assert abs(r.n_distinct_approx - nd) <= 0.05 * nd


def test_approx_median_bound(spark, mid_dir):
    rows = read_table(spark, mid_dir, "decisions")
    filled = preparation.approx_median_scores(spark, mid_dir)
    assert filled.count() == rows.count()
    m = filled.join(rows.filter(F.col("score").isNull()).select("decision_id").distinct(), "decision_id") \
        .select("score").distinct().collect()
    assert len(m) == 1
    fill = m[0][0]
    scores = rows.filter(F.col("score").isNotNull())
    n = scores.count()
    below = scores.filter(F.col("score") < fill).count()
    above = scores.filter(F.col("score") > fill).count()
    assert abs(below - n / 2) <= 0.01 * n and abs(above - n / 2) <= 0.01 * n


def test_target_guesses(spark, mid_dir):
    got = {r.table_name: (r.target, r.n_distinct) for r in preparation.target_guesses(spark, mid_dir).collect()}
    con = duck(mid_dir)
    assert got["census_records"][0] == "income"
    for table, (target, n) in got.items():
        if target is not None:
            assert n == con.execute(f"SELECT COUNT(DISTINCT {target}) FROM {table}").fetchone()[0]


def test_small_imputation_cases(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)],
                               "x double, t string")
    fills = prepare.imputation_values(df, ["x"], ["t"])
    assert fills["x"] == pytest.approx(2.5) and fills["t"] == "a"
    stats = prepare.mean_and_deviation(df, ["x"])
    assert stats["x"][0] == pytest.approx(4.0) and stats["x"][1] == pytest.approx(3.535534, abs=1e-6)


def test_small_code_cases(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c")], "k int, c string")
    sorted_ = {r.k: r.c for r in prepare.apply_codes(df, "c", prepare.sorted_codes(df, "c")).collect()}
    assert [sorted_[k] for k in (1, 2, 3, 4)] == [1, 0, 1, 2]
    codes = prepare.first_seen_codes(df, ["c"], ["k"])
    new = spark.createDataFrame([(5, "z")], "k int, c string")
    seen = {r.k: r.c for r in prepare.apply_first_seen_codes(df.unionByName(new), codes, ["c"]).collect()}
    assert [seen[k] for k in (1, 2, 3, 4, 5)] == [0, 1, 0, 2, -1]


def test_binarize_small_cases(spark):
    a = spark.createDataFrame([("no",), ("no",), ("yes",)], "v string")
    rule = prepare.binarize_rules(a, ["v"])["v"]
    assert [r[0] for r in a.select(prepare.binarize("v", rule)).collect()] == [0, 0, 1]
    b = spark.createDataFrame([("no",), ("no",), ("yes",), (None,)], "v string")
    rule = prepare.binarize_rules(b, ["v"])["v"]
    assert [r[0] for r in b.select(prepare.binarize("v", rule)).collect()] == [1, 1, 0, 0]


def test_profile_counts_exactly(spark):
    df = spark.createDataFrame([(" Male",), ("Male",), ("?",), (None,)], "s string")
    r = profile.column_profile(df).collect()[0]
    assert (r.n_rows, r.n_nulls, r.n_distinct, r.data_type) == (4, 1, 3, "STRING")


def test_prep_reload_scores_identically(spark, mid_dir):
    rows = read_table(spark, mid_dir, "screenings")
    model = TablePrep(numericCols=["age", "priors_count"], textCols=["race", "sex"]).fit(rows)
    pm = PipelineModel(stages=[model])
    path = tempfile.mkdtemp(prefix="prep-")
    pm.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = pm.transform(rows).select("screening_id", "age", "race").orderBy("screening_id").collect()
    b = again.transform(rows).select("screening_id", "age", "race").orderBy("screening_id").collect()
    assert a == b


def test_medians_and_ranks_of_distinct_values(spark):
    draw = np.random.default_rng(9)
    columns = [draw.normal(size=5001) * 10.0 ** draw.integers(-300, 300, 5001), draw.normal(size=5001), np.repeat(7.0, 5001),
               np.r_[draw.integers(0, 3, 5000), 1e18]]
    rows = [(*map(float, r), None) for r in zip(*columns)] + [(None, 5.0, 7.0, float("nan"), None)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5)
    expected = [np.median(columns[0]), np.median(np.r_[columns[1], 5.0]), 7.0, np.median(columns[3])]
    got = prepare.column_medians(frame, list("abcde"))
    assert [got[c] for c in "abcd"] == pytest.approx(expected, rel=1e-15) and got["e"] is None
    placed = prepare.ranked(frame.select("b").where("b is not null").distinct(), ["b"]).collect()
    assert [r.b for r in sorted(placed, key=lambda r: r.place)] == sorted(r.b for r in placed)
    assert sorted(r.place for r in placed) == list(range(len(placed)))
