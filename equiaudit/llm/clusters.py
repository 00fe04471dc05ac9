"""Clusters of vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality says

    d(x, c) * d(p, q)  >=  |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

Each vector's distances to the pivots are computed once and kept with it; each
round adds only those of the few centroids.  The best bound over fixed pivot
pairs is rounded down, so a centroid whose bound lies above a known distance
cannot be nearest.  The others are compared exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiaudit.session import run_folder

#: Pivot distances are kept as 32-bit floats; this covers their rounding and that of the bound several times over.
ROUNDING = 1e-6


def whole_components(embedding: Column, size: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for vectors of another size or with null or non-finite ones."""
    usable = (F.size(embedding) == size) & F.forall(embedding, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.array(rows.tolist(), dtype=kind)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` from the few of ``b``."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a distance that the true one does not fall below.

    The pairs are each pivot with the next one around.
    """
    first, second = np.arange(len(pivots)), np.roll(np.arange(len(pivots)), -1)
    apart = np.sqrt(((pivots[first] - pivots[second]) ** 2).sum(axis=1))
    first, second, apart = first[apart > 0], second[apart > 0], apart[apart > 0]
    best = np.zeros((len(to_pivots), len(centroids)))
    if len(apart):
        near, far = to_pivots[:, first].astype(float), to_pivots[:, second].astype(float)
        for number, reach in enumerate(np.sqrt(squared_distances(centroids, pivots))):
            a, b = near * reach[second], far * reach[first]
            best[:, number] = ((np.abs(a - b) - ROUNDING * (a + b)) / apart).max(axis=1)
    return np.maximum(best, 0)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on ties.

    The third value counts the distances that had to be computed.
    """
    bounds = lower_bounds(to_pivots, centroids, pivots)
    rows = np.arange(len(vectors))
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    possible = bounds ** 2 * (1 - ROUNDING) <= distance[:, None]
    possible[rows, cluster] = False
    for number in range(len(centroids)):
        at = np.flatnonzero(possible[:, number])
        exact = ((vectors[at] - centroids[number]) ** 2).sum(axis=1)
        better = (exact < distance[at]) | (exact == distance[at]) & (number < cluster[at])
        cluster[at[better]], distance[at[better]] = number, exact[better]
    return cluster, distance, len(vectors) + int(possible.sum())


def _moved(placed: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each component's mean; a centroid without vectors stays.

    A task returns one row of sums per batch and cluster, and one row per cluster reaches the driver.
    """
    size = centroids.shape[1]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((len(centroids), size), dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            cluster, _, _ = nearest(vectors, _matrix(batch["to_pivots"], np.float32), centroids, pivots)
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

    parts = placed.select("vector", "to_pivots").mapInPandas(sums, "cluster int, n long, total array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
        *(F.sum(F.col("total")[i]) for i in range(size))).alias("total")).collect()
    centroids = centroids.copy()
    for r in rows:
        centroids[r.cluster] = [total // r.n for total in r.total]
    return centroids


def centroid_clusters(vectors: DataFrame, start: Column, n_clusters: int = 16, rounds: int = 3,
                      size: int = 64, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``whole_components`` says
    which are usable and what their components become (sizes up to 2**26 keep
    all distances exact).  The first centroids, which also stay the pivots, are
    the vectors with the smallest ``start``, ties and repeated ids in order of
    their components; with fewer vectors there are fewer clusters.  A null
    ``vec_id`` is clustered like any other.  Repeated rows each give their row.
    Without a usable vector the result is empty.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "clusters")
    whole = vectors.select("vec_id", whole_components(F.col("embedding"), size, scale).alias("vector"),
                           start.alias("start")).where("vector is not null")
    first = whole.orderBy(F.asc_nulls_last("start"), "vector").limit(n_clusters).collect()
    pivots = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, size)

    def place(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.sqrt(squared_distances(_matrix(batch), pivots)).astype(np.float32)), dtype=object)

    if first:
        whole = whole.withColumn("to_pivots", F.pandas_udf(place, "array<float>")("vector"))
    else:
        whole = whole.withColumn("to_pivots", F.array().cast("array<float>"))
    whole.select("vec_id", "vector", "to_pivots").write.parquet(f"{folder}/vectors")
    placed = spark.read.parquet(f"{folder}/vectors")
    centroids = pivots
    for _ in range(rounds if first else 0):
        centroids = _moved(placed, centroids, pivots)

    def assign(batch: pd.Series, to_pivots: pd.Series) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame({"cluster": np.array([], dtype=np.int32), "distance": np.array([], dtype=np.int64)})
        cluster, distance, _ = nearest(_matrix(batch), _matrix(to_pivots, np.float32), centroids, pivots)
        return pd.DataFrame({"cluster": cluster.astype(np.int32), "distance": distance})

    assigned = placed.select("vec_id", F.pandas_udf(assign, "cluster int, distance long")("vector", "to_pivots").alias("c"))
    assigned.select("vec_id", "c.*").write.parquet(f"{folder}/assigned")
    return spark.read.parquet(f"{folder}/assigned"), centroids


def cluster_report(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the summed distance of each row's cluster and of all, and a digest of its centroid."""
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, sums.get(number, 0), sum(sums.values()), ",".join(map(str, row)))
            for number, row in enumerate(centroids.tolist())]
    clusters = assigned.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, components string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
