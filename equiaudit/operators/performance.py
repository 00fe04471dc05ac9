"""Model-level fairness from confusion counts.

A single aggregate reduces scored rows to confusion counts per
(``by`` keys, group).  Accuracy, recall, selection rate, the parity gaps
and F1 are arithmetic over those counts; nothing else touches the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def confusion_cells(df: DataFrame, groups: Sequence[str], label: str = "y",
                    pred: str = "pred", by: Sequence[str] = ()) -> DataFrame:
    """Per (by, groups): n, n_pos (label 1), tp, n_sel (pred 1), correct."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by, *groups).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(y == 1).alias("n_pos"),
        _count_if((y == 1) & (p == 1)).alias("tp"),
        _count_if(p == 1).alias("n_sel"),
        _count_if(p == y).alias("correct"),
    )


def with_rates(cells: DataFrame) -> DataFrame:
    """Add accuracy, recall (0 for a group without positives) and selection rate."""
    return (cells
            .withColumn("accuracy", F.col("correct") / F.col("n"))
            .withColumn("recall", F.coalesce(F.try_divide(F.col("tp"), F.col("n_pos")), F.lit(0.0)))
            .withColumn("selection_rate", F.col("n_sel") / F.col("n")))


def gaps(perf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` key over its groups: dp and eo (highest minus lowest), totals.

    With two groups this is the absolute difference; with one group both
    gaps are 0.  Also returns n_rows, n_groups, pooled accuracy and
    selection rate, and min_pos (the fewest positives of any group).
    """
    return perf.groupBy(*by).agg(
        (F.max("selection_rate") - F.min("selection_rate")).alias("dp"),
        (F.max("recall") - F.min("recall")).alias("eo"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_groups"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
        (F.sum("n_sel") / F.sum("n")).alias("selection_rate"),
        F.min("n_pos").alias("min_pos"),
    )


def binary_classification_metrics(df: DataFrame, label: str = "y", pred: str = "pred",
                                  by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, support-weighted F1 over classes 0 and 1, and their mean.

    Per class c, F1 = 2 tp_c / (2 tp_c + fp_c + fn_c), 0 when undefined,
    which equals 2PR / (P + R) with undefined precision or recall read as 0.
    """
    y, p = F.col(label), F.col(pred)
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if((y == 1) & (p == 1)).alias("tp"),
        _count_if((y == 0) & (p == 1)).alias("fp"),
        _count_if((y == 1) & (p != 1)).alias("fn"),
        _count_if((y == 0) & (p != 1)).alias("tn"),
        _count_if(p == y).alias("correct"),
        _count_if(y == 1).alias("n_y1"),
        _count_if(y == 0).alias("n_y0"),
    )
    f1_pos = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    f1_neg = F.coalesce(F.try_divide(2 * F.col("tn"), 2 * F.col("tn") + F.col("fn") + F.col("fp")), F.lit(0.0))
    weighted = (F.col("n_y1") * f1_pos + F.col("n_y0") * f1_neg) / (F.col("n_y1") + F.col("n_y0"))
    acc = F.col("correct") / F.col("n_rows")
    return counts.select(
        *by, "n_rows", acc.alias("accuracy"), weighted.alias("f1_weighted"),
        ((acc + weighted) / 2).alias("score"))


def class_metrics(df: DataFrame, label: str = "y", pred: str = "pred", by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, support-weighted F1 and their mean over any number of classes.

    Per class, F1 = 2 tp / (rows of the class + rows predicted as it).
    """
    cells = df.groupBy(*by, label, pred).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    hit = F.when(F.col(label) == F.col(pred), F.col("n")).otherwise(none)
    sides = F.array(
        F.struct(F.col(label).alias("class"), F.col("n").alias("support"), none.alias("predicted"), hit.alias("tp")),
        F.struct(F.col(pred).alias("class"), none.alias("support"), F.col("n").alias("predicted"), none.alias("tp")))
    per_class = cells.select(*by, F.inline(sides)).groupBy(*by, "class").agg(
        *[F.sum(c).alias(c) for c in ("support", "predicted", "tp")])
    f1 = 2 * F.col("tp") / (F.col("support") + F.col("predicted"))
    return per_class.groupBy(*by).agg(
        F.sum("support").alias("n_rows"), (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * f1) / F.sum("support")).alias("f1_weighted"),
    ).withColumn("score", (F.col("accuracy") + F.col("f1_weighted")) / 2)


def regression_metrics(df: DataFrame, label: str, prediction: str,
                       by: Sequence[str] = ()) -> DataFrame:
    """R-squared and RMSE; R-squared is null when every label is equal."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        *by, "n_rows",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
    )
