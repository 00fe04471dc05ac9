"""Group-level row operators: counts, size floors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_counts(df: DataFrame, groups: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (null groups dropped), largest first, with a 1-based rank.

    The rank window runs over the aggregated groups only.
    """
    counts = (df.na.drop(subset=list(groups)).groupBy(*by, *groups)
              .agg(F.count(F.lit(1)).alias("n")))
    order = [F.desc("n")] + [F.asc(g) for g in groups]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def filter_min_group(df: DataFrame, groups: Sequence[str], min_n: int) -> DataFrame:
    """Rows whose group has at least ``min_n`` rows (null is a group value).

    The group sizes are an aggregate; the rows are kept with a null-safe
    left-semi join against the qualifying groups, which Spark broadcasts when
    the group table is small and shuffles otherwise.
    """
    big = (df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") >= F.lit(min_n)).drop("_n"))
    cond = [df[g].eqNullSafe(big[g]) for g in groups]
    return df.join(big, cond, "left_semi")
