"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import stored


def _pointed(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: neighbours of a node, on one side of it, point to the least node around it."""
    around = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    joined = around.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a <> b")


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all linked nodes but the roots themselves.

    ``links`` has columns ``a`` and ``b`` in any order.  Large-star and small-star
    steps alternate until every node points straight at its root; the links
    never leave the executors, and each round is written to the checkpoint
    folder.  A node with very many links is spread by the joins' skew handling.
    """
    state = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    summary = lambda frame: frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, summary(state)
    while before != now:
        state = stored(_pointed(_pointed(state, larger=True).distinct(), larger=False).distinct())
        before, now = now, summary(state)
    return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
