"""Fairness-accuracy frontiers over candidate tables.

Candidates are aggregated rows (models, months, threshold pairs).  The best
accuracy before each one is carried from range to range of their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiaudit.operators.ordered import max_before


def skyline_flags(candidates: DataFrame, gap: str, accuracy: str, tie: Sequence[str],
                  flag: str = "on_frontier", by: Sequence[str] = ()) -> DataFrame:
    """Flag candidates, within each ``by`` key, whose accuracy beats every candidate before them.

    Order: gap ascending, accuracy descending, then ``tie`` ascending.  The
    first candidate is always kept; a tie in gap keeps only the most
    accurate, so no kept point is beaten by one with a lower or equal gap.
    """
    order = [F.asc(gap), F.desc(accuracy)] + [F.asc(t) for t in tie]
    best_before = F.col("_best_before")
    return max_before(candidates, order, accuracy, "_best_before", by).withColumn(
        flag, best_before.isNull() | (F.col(accuracy) > best_before)).drop("_best_before")


def non_dominated_flags(candidates: DataFrame, cost: str, accuracy: str,
                        flag: str = "on_frontier") -> DataFrame:
    """Flag candidates that no other candidate dominates.

    A dominates B when A's cost is no greater and accuracy no smaller, with
    one of them strictly better.  Candidates with a null cost are never on
    the frontier.  Windows run over distinct cost values of the candidates.
    """
    valid = candidates.filter(F.col(cost).isNotNull())
    per_cost = valid.groupBy(cost).agg(F.max(accuracy).alias("_best_here"))
    w = Window.orderBy(F.asc(cost)).rowsBetween(Window.unboundedPreceding, -1)
    per_cost = per_cost.withColumn("_best_below", F.max("_best_here").over(w))
    flagged = candidates.join(per_cost, cost, "left")
    on = (F.col(cost).isNotNull()
          & (F.col(accuracy) >= F.col("_best_here"))
          & (F.col("_best_below").isNull() | (F.col(accuracy) > F.col("_best_below"))))
    return flagged.withColumn(flag, F.coalesce(on, F.lit(False))).drop("_best_here", "_best_below")
