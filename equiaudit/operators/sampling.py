"""Reproducible samples and splits of exact size.

A row's draw is a seeded 64-bit hash of its key, so it depends only on the
seed and the key, never on partitioning or task retries.  Taking exactly
``round(fraction * n)`` rows per stratum needs the k-th smallest hash, which
is found without a global sort:

1. one aggregate counts rows per (stratum, top-16-bit hash bucket);
2. running sums over those few buckets locate the bucket holding the k-th
   row and how many rows of it are still needed;
3. only the rows of that one bucket per stratum are ranked.

Rows below the cut bucket are drawn, rows above are not, and the boundary
bucket holds about n / 65536 rows.  The cut table has one row per stratum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiaudit.functions.hashing import seeded_hash

BUCKET_BITS = 16


def exact_draw(df: DataFrame, keys: Sequence[str], fraction: float, seed: int,
               strata: Sequence[str] = (), flag: str = "drawn") -> DataFrame:
    """Add boolean ``flag``: exactly round(fraction * n_s) rows drawn per stratum.

    ``keys`` should identify rows; rows with equal keys draw alike.
    """
    x = (df.withColumn("_h", seeded_hash(seed, *keys))
         .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS).cast("int")))
    hist = x.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*strata) if strata else Window.partitionBy()
    w_run = (Window.partitionBy(*strata) if strata else Window.partitionBy()).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_k", F.round(F.lit(float(fraction)) * F.sum("_c").over(w_all)).cast("long"))
            .withColumn("_cum", F.sum("_c").over(w_run)))
    cuts = hist.filter((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *strata, F.col("_b").alias("_cut_b"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need"))
    # Strata whose k is 0 have no cut bucket: nothing is drawn there.
    totals = hist.groupBy(*strata).agg(F.max("_k").alias("_kk"))
    cuts = (totals.join(cuts, list(strata), "left") if strata else
            totals.withColumn("_j", F.lit(1)).join(cuts.withColumn("_j", F.lit(1)), "_j", "left").drop("_j"))
    cuts = cuts.select(*strata, F.coalesce("_cut_b", F.lit(-1)).alias("_cut_b"),
                       F.coalesce("_need", F.lit(0)).alias("_need"))
    # The cut table has one row per stratum, so it is broadcast.
    if strata:
        cuts = F.broadcast(cuts)
        cond = [x[s].eqNullSafe(cuts[s]) for s in strata]
        joined = x.join(cuts, cond, "inner").drop(*[cuts[s] for s in strata])
    else:
        cuts = F.broadcast(cuts.withColumn("_j", F.lit(1)))
        joined = x.withColumn("_j", F.lit(1)).join(cuts, "_j").drop("_j")
    inside = joined.filter(F.col("_b") != F.col("_cut_b")).withColumn(flag, F.col("_b") < F.col("_cut_b"))
    edge = joined.filter(F.col("_b") == F.col("_cut_b"))
    order = [F.col("_h")] + [F.col(k) for k in keys]
    w_edge = Window.partitionBy(*strata, "_b").orderBy(*order)
    edge = edge.withColumn(flag, F.row_number().over(w_edge) <= F.col("_need"))
    return inside.unionByName(edge).drop("_h", "_b", "_cut_b", "_need")


def sample_rows(df: DataFrame, keys: Sequence[str], fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A sample without replacement of exactly round(fraction * n) rows."""
    return exact_draw(df, keys, fraction, seed, flag="_in").filter("_in").drop("_in")


def holdout_split(df: DataFrame, keys: Sequence[str], train_fraction: float = 0.8,
                  seed: int = 42, column: str = "split") -> DataFrame:
    """Unstratified split: exactly round(train_fraction * n) rows 'train', the rest 'test'."""
    d = exact_draw(df, keys, train_fraction, seed, flag="_in")
    return d.withColumn(column, F.when(F.col("_in"), F.lit("train")).otherwise(F.lit("test"))).drop("_in")


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, test_fraction: float = 0.2,
                     seed: int = 42, column: str = "split") -> DataFrame:
    """Class-preserving split: round(test_fraction * n_c) rows of each class 'test'."""
    d = exact_draw(df, keys, test_fraction, seed, strata=[label], flag="_in")
    return d.withColumn(column, F.when(F.col("_in"), F.lit("test")).otherwise(F.lit("train"))).drop("_in")


def hash_rank(df: DataFrame, keys: Sequence[str], seed: int, strata: Sequence[str] = (),
              column: str = "hash_rank") -> DataFrame:
    """0-based position of each row within its stratum in seeded-hash order.

    The position is the number of rows in earlier hash buckets (a running sum
    over the per-bucket counts, a small table joined back by broadcast) plus
    the row's rank inside its own bucket, so no window spans a whole stratum.
    """
    x = (df.withColumn("_h", seeded_hash(seed, *keys))
         .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS).cast("int")))
    hist = x.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w_run = (Window.partitionBy(*strata) if strata else Window.partitionBy()).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = F.broadcast(hist.withColumn("_off", F.coalesce(F.sum("_c").over(w_run), F.lit(0))).drop("_c"))
    cond = [x["_b"] == offsets["_b"]] + [x[s].eqNullSafe(offsets[s]) for s in strata]
    joined = x.join(offsets, cond).drop(offsets["_b"], *[offsets[s] for s in strata])
    w_in = Window.partitionBy(*strata, "_b").orderBy(F.col("_h"), *[F.col(k) for k in keys])
    return joined.withColumn(column, F.col("_off") + F.row_number().over(w_in) - 1).drop("_h", "_b", "_off")
