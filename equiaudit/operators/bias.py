"""Data-level bias metrics computed from group count tables.

Every metric here is arithmetic over a count table with one row per
(``by`` keys, group, outcome) cell.  The table comes from one partial and
final hash aggregate, so the large input is scanned once and only the
aggregated cells are shuffled; windows and ratios run on those cells only.

``by`` adds outer keys (a model, a drift side, a month, a replicate, a
configuration) so that one implementation serves every slice at once.

Semantics, per group g with ``n`` rows, ``p`` its mean outcome and ``q`` the
mean outcome of "the rest":

* SPD: groups under the floor are removed, also from the rest; the result is
  ``q - p`` of the group with the largest ``abs(q - p)``; ties go to the
  larger group, then to the greater group value.
* DI: same valid groups and rest; the smallest ``p / q`` over groups with
  ``q > 0``; null if none.
* MI: no floor; the group and the outcome are categories, null included.
* IFS: groups under the floor are not summed but stay in the rest and in N;
  ``1 - sum(n / N * abs(p - q))`` clipped to [0, 1].

A null outcome counts towards a group's size but not towards its mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiaudit.functions.columns import group_label

# Gaps are compared after rounding to this many decimals, so that two groups
# whose gaps are equal up to floating-point noise count as a tie.
TIE_DECIMALS = 12


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _window(by: Sequence[str]):
    return Window.partitionBy(*_cols(by)) if by else Window.partitionBy()


def outcome_cells(df: DataFrame, groups: Sequence[str], outcome: str,
                  by: Sequence[str] = ()) -> DataFrame:
    """Row count per (by, groups, outcome value) cell."""
    return df.groupBy(*by, *groups, outcome).agg(F.count(F.lit(1)).alias("n"))


def group_stats(df: DataFrame, groups: Sequence[str], outcome: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Per (by, groups): ``n`` rows, ``n_y`` non-null outcomes, ``pos`` their sum."""
    return df.groupBy(*by, *groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.col(outcome)).alias("n_y"),
        F.sum(F.col(outcome).cast("double")).alias("pos"),
    )


def stats_from_cells(cells: DataFrame, groups: Sequence[str], outcome: str,
                     by: Sequence[str] = ()) -> DataFrame:
    """Collapse an outcome cell table to group statistics.

    Columns of ``cells`` other than the keys, the outcome and ``n`` (such as
    per-key floors) must be constant within ``by`` and are carried along.
    """
    extra = [c for c in cells.columns if c not in set(by) | set(groups) | {outcome, "n"}]
    return cells.groupBy(*by, *groups, *extra).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col(outcome).isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("n_y"),
        F.sum(F.col(outcome).cast("double") * F.col("n")).alias("pos"),
    )


def _floor(min_n: int | str) -> Column:
    """A size floor given as a number, or as the name of a per-row column."""
    return F.col(min_n) if isinstance(min_n, str) else F.lit(int(min_n))


def _frame_sizes(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    return stats.groupBy(*by).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_groups"))


def parity_from_stats(stats: DataFrame, groups: Sequence[str], min_n: int | str,
                      by: Sequence[str] = ()) -> DataFrame:
    """SPD and DI per ``by`` key from group statistics.

    Returns ``by``, n_rows, n_groups, n_valid, spd, spd_group (struct of the
    group values that gave the SPD), di.  Every ``by`` key present in
    ``stats`` gets a row; undefined metrics are null.
    """
    w = _window(by)
    valid = (
        stats.filter(F.col("n") >= _floor(min_n))
        .withColumn("v_ny", F.sum("n_y").over(w))
        .withColumn("v_pos", F.sum("pos").over(w))
        .withColumn("n_valid", F.count(F.lit(1)).over(w))
        .withColumn("p", F.try_divide(F.col("pos"), F.col("n_y")))
        .withColumn("q", F.try_divide(F.col("v_pos") - F.col("pos"), F.col("v_ny") - F.col("n_y")))
        .withColumn("gap", F.col("q") - F.col("p"))
    )
    tie_key = F.struct(
        F.round(F.abs(F.col("gap")), TIE_DECIMALS).alias("size"),
        F.col("n").alias("n"),
        *[F.col(g).alias(g) for g in groups],
    )
    ratio = F.when(F.col("q") > 0, F.col("p") / F.col("q"))
    metrics = valid.groupBy(*by).agg(
        F.first("n_valid").alias("n_valid"),
        F.max_by(F.col("gap"), F.when(F.col("gap").isNotNull(), tie_key)).alias("spd"),
        F.max_by(F.struct(*_cols(groups)), F.when(F.col("gap").isNotNull(), tie_key)).alias("spd_group"),
        F.min(ratio).alias("di"),
    )
    defined = F.col("n_valid") >= 2
    out = join_by(_frame_sizes(stats, by), metrics, by)
    return out.select(
        *by, "n_rows", "n_groups",
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("long").alias("n_valid"),
        F.when(defined, F.col("spd")).alias("spd"),
        F.when(defined, F.col("spd_group")).alias("spd_group"),
        F.when(defined, F.col("di")).alias("di"),
    )


def mutual_information_from_cells(cells: DataFrame, groups: Sequence[str], outcome: str,
                                  by: Sequence[str] = ()) -> DataFrame:
    """MI in nats between the group and the outcome, both as categories.

    ``sum(n_ab / N * ln(n_ab * N / (n_a * n_b)))`` over non-empty cells.
    Returns ``by`` and ``mi``.
    """
    w_all = _window(by)
    w_a = Window.partitionBy(*_cols(by), *_cols(groups))
    w_b = Window.partitionBy(*_cols(by), F.col(outcome))
    n = F.col("n").cast("double")
    # Spark column names are case-insensitive, so the total is "n_total".
    term = (
        cells.withColumn("n_total", F.sum("n").over(w_all).cast("double"))
        .withColumn("n_a", F.sum("n").over(w_a).cast("double"))
        .withColumn("n_b", F.sum("n").over(w_b).cast("double"))
        .withColumn("t", n / F.col("n_total")
                    * F.log(n * F.col("n_total") / (F.col("n_a") * F.col("n_b"))))
    )
    return term.groupBy(*by).agg(F.sum("t").alias("mi"))


def ifs_terms(stats: DataFrame, groups: Sequence[str], min_n: int | str,
              by: Sequence[str] = ()) -> DataFrame:
    """Per-group IFS terms; small groups stay in the rest and in N.

    Returns ``by``, groups, n, positive_rate, spd, population_weight,
    weighted_contribution, excluded, plus n_valid per ``by`` key.
    """
    w = _window(by)
    valid_flag = F.col("n") >= _floor(min_n)
    t = (
        stats.withColumn("t_n", F.sum("n").over(w))
        .withColumn("t_ny", F.sum("n_y").over(w))
        .withColumn("t_pos", F.sum("pos").over(w))
        .withColumn("n_valid", F.sum(valid_flag.cast("long")).over(w))
        .withColumn("p", F.try_divide(F.col("pos"), F.col("n_y")))
        .withColumn("q", F.try_divide(F.col("t_pos") - F.col("pos"), F.col("t_ny") - F.col("n_y")))
    )
    spd = F.abs(F.col("p") - F.col("q"))
    weight = F.col("n").cast("double") / F.col("t_n")
    return t.select(
        *by, *groups, "n", "n_valid",
        F.when(valid_flag, F.col("p")).alias("positive_rate"),
        F.when(valid_flag, spd).alias("spd"),
        F.when(valid_flag, weight).alias("population_weight"),
        F.when(valid_flag, weight * spd).alias("weighted_contribution"),
        (~valid_flag).alias("excluded"),
    )


def ifs_breakdown_from_stats(stats: DataFrame, groups: Sequence[str], min_n: int | str,
                             by: Sequence[str] = ()) -> DataFrame:
    """The IFS breakdown: valid groups when IFS is defined, and excluded groups."""
    terms = ifs_terms(stats, groups, min_n, by)
    keep = F.col("excluded") | (F.col("n_valid") >= 2)
    return terms.filter(keep).drop("n_valid")


def ifs_from_stats(stats: DataFrame, groups: Sequence[str], min_n: int | str,
                   by: Sequence[str] = ()) -> DataFrame:
    """IFS per ``by`` key: ifs, weighted_bias, n_subgroups, n_excluded."""
    terms = ifs_terms(stats, groups, min_n, by)
    agg = terms.groupBy(*by).agg(
        F.sum("weighted_contribution").alias("wb"),
        F.max("n_valid").alias("n_valid"),
        F.count(F.lit(1)).alias("n_groups"),
        F.sum("n").alias("n_rows"),
    )
    defined = F.col("n_valid") >= 2
    return agg.select(
        *by, "n_rows",
        F.when(defined, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("wb")))).alias("ifs"),
        F.when(defined, F.col("wb")).alias("weighted_bias"),
        F.when(defined, F.col("n_valid")).otherwise(F.lit(0)).cast("int").alias("n_subgroups"),
        (F.col("n_groups") - F.col("n_valid")).cast("int").alias("n_excluded"),
    )


def bias_summary(df: DataFrame, groups: Sequence[str], outcome: str, min_n: int,
                 ifs_min_n: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """SPD, DI, MI and IFS of one outcome over one grouping, from one aggregate.

    The cell table is computed once; Spark reuses its shuffle for every
    metric derived from it.
    """
    return summary_of_cells(outcome_cells(df, groups, outcome, by), groups, outcome, min_n, ifs_min_n, by)


def summary_of_cells(cells: DataFrame, groups: Sequence[str], outcome: str, min_n: int,
                     ifs_min_n: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``bias_summary`` from a count table that is already there."""
    stats = stats_from_cells(cells, groups, outcome, by)
    parity = parity_from_stats(stats, groups, min_n, by)
    mi = mutual_information_from_cells(cells, groups, outcome, by)
    out = join_by(parity, mi, by)
    if ifs_min_n is not None:
        ifs = ifs_from_stats(stats, groups, ifs_min_n, by).select(*by, "ifs", "weighted_bias", "n_subgroups")
        out = join_by(out, ifs, by)
    return out


def join_by(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join of two per-``by`` results; with no keys both are one-row
    aggregates, joined on a constant so the left row survives an empty right."""
    if by:
        return left.join(right, list(by), "left")
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def outcome_rates(df: DataFrame, groups: Sequence[str], outcome: str,
                  by: Sequence[str] = (), drop_null_groups: bool = True) -> DataFrame:
    """Mean outcome per group, no size floor: ``n`` and ``rate``."""
    src = df.na.drop(subset=list(groups)) if drop_null_groups else df
    return group_stats(src, groups, outcome, by).select(
        *by, *groups, "n", F.try_divide(F.col("pos"), F.col("n_y")).alias("rate"))


def impact_vs_best(df: DataFrame, groups: Sequence[str], outcome: str,
                   threshold: float = 0.8, by: Sequence[str] = ()) -> DataFrame:
    """Each group's rate over the best group's rate; flagged under ``threshold``."""
    rates = outcome_rates(df, groups, outcome, by)
    best = F.max("rate").over(_window(by))
    ratio = F.when(best > 0, F.col("rate") / best)
    return rates.withColumn("ratio", ratio).withColumn(
        "flagged", F.when(F.col("ratio").isNotNull(), F.col("ratio") < F.lit(threshold)))


def reweigh(df: DataFrame, groups: Sequence[str], outcome: str,
            by: Sequence[str] = ()) -> DataFrame:
    """Reweighing weights ``P(g) P(y) / P(g, y)`` per (group, outcome) cell."""
    cells = outcome_cells(df, groups, outcome, by)
    n_all = F.sum("n").over(_window(by)).cast("double")
    n_g = F.sum("n").over(Window.partitionBy(*_cols(by), *_cols(groups))).cast("double")
    n_y = F.sum("n").over(Window.partitionBy(*_cols(by), F.col(outcome))).cast("double")
    n = F.col("n").cast("double")
    return cells.withColumn("weight", (n_g / n_all) * (n_y / n_all) / (n / n_all))


def with_group_label(df: DataFrame, groups: Sequence[str], name: str = "group_label") -> DataFrame:
    return df.withColumn(name, group_label(list(groups)))
