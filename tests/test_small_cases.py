"""Hand-computed cases for the metric definitions."""

from __future__ import annotations

import pytest

from equiaudit.operators import bias, performance as perf
from equiaudit.operators.frontier import skyline_flags


def _rows(spec):
    out = []
    for group, n, pos in spec:
        sex, race = group.split("_")
        out += [(sex, race, 1)] * pos + [(sex, race, 0)] * (n - pos)
    return out


FLOOR_CASE = [("F_A", 20, 5), ("F_B", 10, 1), ("M_A", 40, 28), ("M_B", 26, 13), ("X_A", 4, 4)]


@pytest.fixture()
def floor_df(spark):
    return spark.createDataFrame(_rows(FLOOR_CASE), "sex string, race string, y int")


def test_floor_case_metrics(floor_df):
    s = bias.bias_summary(floor_df, ["sex", "race"], "y", 10, ifs_min_n=10).collect()[0]
    assert s.spd == pytest.approx(0.434884, abs=1e-6)
    assert s.di == pytest.approx(0.186957, abs=1e-6)
    assert s.mi == pytest.approx(0.123408, abs=1e-6)
    assert s.ifs == pytest.approx(0.759264, abs=1e-6)
    assert s.n_valid == 4 and s.n_groups == 5


def test_floor_case_breakdown(floor_df):
    stats = bias.group_stats(floor_df, ["sex", "race"], "y")
    rows = {(r.sex, r.race): r for r in bias.ifs_breakdown_from_stats(stats, ["sex", "race"], 10).collect()}
    assert rows[("F_A".split("_")[0], "A")].weighted_contribution == pytest.approx(0.065, abs=1e-6)
    assert rows[("F", "B")].weighted_contribution == pytest.approx(0.045556, abs=1e-6)
    assert rows[("M", "A")].weighted_contribution == pytest.approx(0.126667, abs=1e-6)
    assert rows[("M", "B")].weighted_contribution == pytest.approx(0.003514, abs=1e-6)
    assert rows[("X", "A")].excluded and rows[("X", "A")].weighted_contribution is None


def test_high_floor_makes_metrics_undefined(floor_df):
    s = bias.bias_summary(floor_df, ["sex", "race"], "y", 30, ifs_min_n=30).collect()[0]
    assert s.spd is None and s.di is None and s.ifs is None
    assert s.mi == pytest.approx(0.123408, abs=1e-6)


def test_spd_tie_goes_to_larger_group(spark):
    df = spark.createDataFrame([("a", 1)] * 18 + [("a", 0)] * 12 + [("b", 1)] * 2 + [("b", 0)] * 8,
                               "g string, y int")
    stats = bias.group_stats(df, ["g"], "y")
    r = bias.parity_from_stats(stats, ["g"], 10).collect()[0]
    assert r.spd == pytest.approx(-0.4)
    assert r.spd_group.g == "a"


def test_di_is_null_without_positives(spark):
    df = spark.createDataFrame([("a", 0)] * 12 + [("b", 0)] * 12, "g string, y int")
    r = bias.parity_from_stats(bias.group_stats(df, ["g"], "y"), ["g"], 10).collect()[0]
    assert r.di is None and r.spd == 0.0


def test_ifs_laws(spark):
    equal = spark.createDataFrame([("a", 1), ("a", 0)] * 10 + [("b", 1), ("b", 0)] * 10, "g string, y int")
    r = bias.ifs_from_stats(bias.group_stats(equal, ["g"], "y"), ["g"], 5).collect()[0]
    assert r.ifs == pytest.approx(1.0)
    df = spark.createDataFrame(_rows(FLOOR_CASE), "sex string, race string, y int")
    flipped = df.selectExpr("sex", "race", "1 - y AS y")
    a = bias.ifs_from_stats(bias.group_stats(df, ["sex", "race"], "y"), ["sex", "race"], 10).collect()[0]
    b = bias.ifs_from_stats(bias.group_stats(flipped, ["sex", "race"], "y"), ["sex", "race"], 10).collect()[0]
    assert a.ifs == pytest.approx(b.ifs)


def test_null_group_is_its_own_group(spark):
    df = spark.createDataFrame([("F", None, 1)] * 12 + [("F", "A", 0)] * 12, "sex string, race string, y int")
    stats = bias.group_stats(df, ["sex", "race"], "y")
    assert stats.count() == 2


def test_model_audit_case(spark):
    spec = {"A": (3, 1, 2, 4), "B": (1, 3, 0, 6), "C": (0, 0, 1, 4)}
    rows = []
    for g, (tp, fn, fp, tn) in spec.items():
        rows += [(g, 1, 1)] * tp + [(g, 1, 0)] * fn + [(g, 0, 1)] * fp + [(g, 0, 0)] * tn
    df = spark.createDataFrame(rows, "g string, y int, pred int")
    p = perf.with_rates(perf.confusion_cells(df, ["g"]))
    got = {r.g: (r.accuracy, r.recall, r.selection_rate) for r in p.collect()}
    assert got["A"] == pytest.approx((0.7, 0.75, 0.5))
    assert got["B"] == pytest.approx((0.7, 0.25, 0.1))
    assert got["C"] == pytest.approx((0.8, 0.0, 0.2))
    g = perf.gaps(p).collect()[0]
    assert g.dp == pytest.approx(0.4) and g.eo == pytest.approx(0.75) and g.accuracy == pytest.approx(0.72)
    m = perf.binary_classification_metrics(df).collect()[0]
    assert m.f1_weighted == pytest.approx(0.714667, abs=1e-6)


def test_skyline(spark):
    pts = [("a", 0.02, 0.80), ("b", 0.05, 0.79), ("c", 0.10, 0.84), ("d", 0.10, 0.86), ("e", 0.20, 0.86)]
    df = spark.createDataFrame(pts, "id string, dp double, accuracy double")
    kept = {r.id for r in skyline_flags(df, "dp", "accuracy", ["id"]).filter("on_frontier").collect()}
    assert kept == {"a", "d"}
