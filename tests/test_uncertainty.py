"""Bootstrap intervals and the signed-rank test against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from equiaudit.plans import census
from tests.conftest import duck


def _brute_signed_rank(diffs):
    d = [x for x in diffs if x != 0]
    a = sorted(abs(x) for x in d)
    ranks = {}
    i = 0
    while i < len(a):
        j = i
        while j < len(a) and a[j] == a[i]:
            j += 1
        ranks[a[i]] = (i + 1 + j) / 2.0
        i = j
    wp = sum(ranks[abs(x)] for x in d if x > 0)
    wm = sum(ranks[abs(x)] for x in d if x < 0)
    n = len(d)
    ties = sum(t ** 3 - t for t in (a.count(v) for v in set(a)))
    var = n * (n + 1) * (2 * n + 1) / 24 - ties / 48
    z = (min(wp, wm) - n * (n + 1) / 4) / math.sqrt(var)
    return min(wp, wm), math.erfc(abs(z) / math.sqrt(2))


def _ifs(sex_race, y, floor=10):
    keys = {}
    for k in sex_race:
        keys.setdefault(k, len(keys))
    g = np.array([keys[k] for k in sex_race])
    n_tot, pos_tot = len(y), y.sum()
    counts = np.bincount(g, minlength=len(keys))
    pos = np.bincount(g, weights=y, minlength=len(keys))
    valid = counts >= floor
    if valid.sum() < 2:
        return None
    p = pos[valid] / counts[valid]
    q = (pos_tot - pos[valid]) / (n_tot - counts[valid])
    return float(np.clip(1 - np.sum(counts[valid] / n_tot * np.abs(p - q)), 0, 1))


def test_bootstrap_matches_row_resampling(spark, small_dir):
    got = census.income_ifs_bootstrap(spark, small_dir).collect()[0]
    con = duck(small_dir)
    from equiaudit.plans.census_sql import PREPARED_INCOME
    rows = con.execute(f"SELECT sex, race, income FROM ({PREPARED_INCOME})").fetchall()
    keys = [(s, r) for s, r, _ in rows]
    y = np.array([v for _, _, v in rows], dtype=float)
    rng = np.random.default_rng(123)
    vals = []
    for _ in range(2000):
        idx = rng.integers(0, len(rows), len(rows))
        v = _ifs([keys[i] for i in idx], y[idx])
        if v is not None:
            vals.append(v)
    vals = np.array(vals)
    sd = vals.std()
    assert got.n_valid >= 10
    assert abs(got.ifs_mean - vals.mean()) <= 0.1 * sd
    assert abs(got.std - sd) <= 0.1 * sd
    assert abs(got.ci_lower - np.percentile(vals, 2.5)) <= 0.3 * sd
    assert abs(got.ci_upper - np.percentile(vals, 97.5)) <= 0.3 * sd
    assert got.ci_lower <= got.ifs_mean <= got.ci_upper
