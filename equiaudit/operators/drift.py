"""Bias drift between two sides of the data (two tables, waves or periods).

Both sides are tagged with a ``side`` column ('A' or 'B') and audited
together: one aggregate with ``side`` as an extra grouping key yields both
sides' metrics, which are then aligned by metric or by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiaudit.operators import bias

SIDE = "side"
# Deltas smaller than this in size read as no change.
NO_CHANGE_BAND = 0.005
# Verdict thresholds: SPD and DI moves, MI moves, and the four-fifths DI floor.
SPD_MOVE = 0.05
DI_MOVE = 0.05
MI_MOVE = 0.02
DI_FLOOR = 0.8


def side_metrics(df: DataFrame, groups: Sequence[str], outcome: str, min_n: int) -> DataFrame:
    """SPD, DI and MI per side, as the data audit defines them."""
    return bias.bias_summary(df, groups, outcome, min_n, by=[SIDE])


def _metric_values(metrics: DataFrame, absolute_spd: bool = False) -> DataFrame:
    spd = F.abs(F.col("spd")) if absolute_spd else F.col("spd")
    long = metrics.select(SIDE, spd.alias("spd_v"), "di", "mi").select(
        SIDE, F.expr("stack(3, 'SPD', spd_v, 'DI', di, 'MI', mi) as (metric, value)"))
    return long.groupBy("metric").agg(
        F.max(F.when(F.col(SIDE) == "A", F.col("value"))).alias("value_a"),
        F.max(F.when(F.col(SIDE) == "B", F.col("value"))).alias("value_b"))


def _metric_names(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1).select(
        F.explode(F.array(F.lit("SPD"), F.lit("DI"), F.lit("MI"))).alias("metric"))


def metric_drift(metrics: DataFrame, absolute_spd: bool = False) -> DataFrame:
    """One row per metric: value_a, value_b, delta = b - a, and status.

    Status is null if either value is null, 'no change' within the band, and
    otherwise 'better' or 'worse'; higher is better only for DI.  SPD keeps
    its sign unless ``absolute_spd`` is set.
    """
    vals = _metric_names(metrics).join(_metric_values(metrics, absolute_spd), "metric", "left")
    delta = F.col("value_b") - F.col("value_a")
    higher_better = F.col("metric") == "DI"
    improved = F.when(higher_better, delta > 0).otherwise(delta < 0)
    status = (F.when(F.col("value_a").isNull() | F.col("value_b").isNull(), F.lit(None).cast("string"))
              .when(F.abs(delta) < NO_CHANGE_BAND, F.lit("no change"))
              .when(improved, F.lit("better")).otherwise(F.lit("worse")))
    return vals.select("metric", "value_a", "value_b", delta.alias("delta"), status.alias("status"))


def _finding(rule: str, kind: str, metric: str, fires: Column) -> Column:
    return F.when(fires, F.struct(F.lit(rule).alias("rule"), F.lit(kind).alias("kind"),
                                  F.lit(metric).alias("metric")))


def drift_findings(drift: DataFrame) -> DataFrame:
    """Issues and improvements that fire on a metric drift table.

    Each rule needs both of its values; no rows when nothing fires.
    """
    wide = drift.agg(*[
        F.max(F.when(F.col("metric") == m, F.col(c))).alias(f"{m.lower()}_{c[-1]}")
        for m in ("SPD", "DI", "MI") for c in ("value_a", "value_b")])
    d = {m: F.col(f"{m}_b") - F.col(f"{m}_a") for m in ("spd", "di", "mi")}
    both = {m: F.col(f"{m}_a").isNotNull() & F.col(f"{m}_b").isNotNull() for m in ("spd", "di", "mi")}
    rules = [
        _finding("spd_up", "issue", "SPD", both["spd"] & (d["spd"] > SPD_MOVE)),
        _finding("di_down", "issue", "DI", both["di"] & (d["di"] < -DI_MOVE)),
        _finding("di_below_0_8", "issue", "DI", both["di"] & (F.col("di_b") < DI_FLOOR)),
        _finding("mi_up", "issue", "MI", both["mi"] & (d["mi"] > MI_MOVE)),
        _finding("spd_down", "improvement", "SPD", both["spd"] & (d["spd"] < -SPD_MOVE)),
        _finding("di_up", "improvement", "DI", both["di"] & (d["di"] > DI_MOVE)),
        _finding("mi_down", "improvement", "MI", both["mi"] & (d["mi"] < -MI_MOVE)),
    ]
    fired = wide.select(F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull())).alias("f"))
    return fired.select("f.rule", "f.kind", "f.metric").join(
        drift.select("metric", "value_a", "value_b"), "metric").select(
        "rule", "kind", "metric", "value_a", "value_b")


def representation_shift(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count and percentage of each group per side, 0 when absent, and the shift."""
    counts = df.groupBy(*groups).agg(
        F.count(F.when(F.col(SIDE) == "A", F.lit(1))).alias("n_a"),
        F.count(F.when(F.col(SIDE) == "B", F.lit(1))).alias("n_b"))
    w = Window.partitionBy()
    pct_a = F.coalesce(F.try_divide(100.0 * F.col("n_a"), F.sum("n_a").over(w)), F.lit(0.0))
    pct_b = F.coalesce(F.try_divide(100.0 * F.col("n_b"), F.sum("n_b").over(w)), F.lit(0.0))
    return counts.select(
        *groups, "n_a", "n_b", F.round(pct_a, 2).alias("pct_a"), F.round(pct_b, 2).alias("pct_b"),
        F.round(pct_b - pct_a, 2).alias("shift"))


def outcome_rate_shift(df: DataFrame, groups: Sequence[str], outcome: str) -> DataFrame:
    """Mean outcome per group on each side; null where the group is absent."""
    y = F.col(outcome).cast("double")
    a, b = F.col(SIDE) == "A", F.col(SIDE) == "B"
    return df.filter(F.col(SIDE).isNotNull()).na.drop(subset=list(groups)).groupBy(*groups).agg(
        F.avg(F.when(a, y)).alias("rate_a"), F.avg(F.when(b, y)).alias("rate_b"))


def fairness_profile(metrics: DataFrame) -> DataFrame:
    """Bounded profile per side from SPD, DI and MI; nulls read as 0."""
    spd = F.coalesce(F.col("spd"), F.lit(0.0))
    di = F.coalesce(F.col("di"), F.lit(0.0))
    mi = F.coalesce(F.col("mi"), F.lit(0.0))
    return metrics.select(
        SIDE,
        F.greatest(F.lit(0.0), 1 - spd).alias("parity"),
        F.least(F.lit(1.0), di).alias("impact"),
        F.greatest(F.lit(0.0), 1 - F.least(F.lit(1.0), mi)).alias("independence"),
        F.when(F.col("di").isNull(), F.lit(0.0)).otherwise(
            F.greatest(F.lit(0.0), 1 - F.col("di"))).alias("di_gap"),
    )
