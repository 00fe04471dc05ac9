"""Scan of every combination of group columns for compounded disadvantage."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiaudit.operators.bias import TIE_DECIMALS

FOUR_FIFTHS = 0.8


def compounded_gaps(rows: DataFrame, groups: Sequence[str], outcome: str, min_n: int) -> DataFrame:
    """Groups over each non-empty subset of ``groups``, against the rest of their subset.

    ``rows`` have no nulls in ``groups``: in the result, null stands for a
    column outside the subset that ``attributes`` names.  ``ratio`` is the
    group's mean outcome over that of the subset's other groups of at least
    ``min_n`` rows; ``broader_ratio`` the lowest ratio among the groups that
    contain it.  The rows are read once; all else runs on their count table.
    """
    subsets = [s for size in range(1, len(groups) + 1) for s in combinations(groups, size)]

    def keys(subset: Sequence[str]) -> list:
        return [(F.col(g) if g in subset else F.lit(None).cast("string")).alias(g) for g in groups]

    cells = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.sum(outcome).alias("pos"))
    of_subset = Window.partitionBy("attributes")
    others = F.try_divide(F.sum("pos").over(of_subset) - F.col("pos"), F.sum("n").over(of_subset) - F.col("n"))
    listed = (
        cells.select("n", "pos", F.explode(F.array(*[
            F.struct(F.lit(",".join(s)).alias("attributes"), *keys(s)) for s in subsets])).alias("g"))
        .groupBy("g.attributes", *[F.col(f"g.{g}").alias(g) for g in groups])
        .agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
        .where(F.col("n") >= min_n)
        .withColumn("rate", F.col("pos") / F.col("n"))
        .withColumn("others", others)
        .withColumn("ratio", F.when(F.col("others") > 0, F.col("rate") / F.col("others")))
        .drop("pos", "others")
    )
    # Each group meets the groups that contain it: the same values on fewer columns.
    containing = F.array(*[F.struct(F.lit(",".join(s)).alias("attributes"), *keys(s)) for s in subsets])
    asked = listed.select(F.col("attributes").alias("inner"), F.struct(*groups).alias("values"),
                          F.explode(containing).alias("b"))
    asked = asked.where((F.col("b.attributes") != F.col("inner")) & F.forall(
        F.split("b.attributes", ","), lambda a: F.array_contains(F.split("inner", ","), a)))
    broader = listed.select(F.col("attributes").alias("b_attributes"), *[F.col(g).alias(f"b_{g}") for g in groups],
                            F.col("ratio").alias("b_ratio"))
    same = [F.col("b.attributes") == F.col("b_attributes"),
            *[F.col(f"b.{g}").eqNullSafe(F.col(f"b_{g}")) for g in groups]]
    lowest = asked.join(broader, same).groupBy(
        F.col("inner").alias("attributes"), *[F.col(f"values.{g}").alias(g) for g in groups]).agg(
        F.min("b_ratio").alias("broader_ratio"))
    left, right = listed.alias("l"), lowest.alias("r")
    ratio, broader_ratio = F.round("ratio", TIE_DECIMALS), F.round("broader_ratio", TIE_DECIMALS)
    flagged = F.coalesce(ratio < FOUR_FIFTHS, F.lit(False))
    return left.join(right, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("attributes", *groups)], "left").select(
        "l.attributes", *[f"l.{g}" for g in groups], "n", "rate", "ratio", "broader_ratio",
        flagged.alias("flagged"), (flagged & F.coalesce(ratio < broader_ratio, F.lit(False))).alias("compounded"))
