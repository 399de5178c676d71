"""K-means clusters of integer vectors, with Orchard's search for the nearest centroid.

For every centroid the others are listed by their distance from it. The search for a vector
starts at some centroid and walks down its list; whenever a nearer centroid turns up, it goes
on in that one's list. A centroid further from the current one than twice the vector's own
distance can't be nearer, nor as near, so the walk ends strictly beyond that bound.
Distances are squared and exact in whole numbers, so results don't depend on how the vectors
are divided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import read_table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
LARGEST = 1 << 27


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid, all centroids by distance from it, and the squared distances."""
    apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid; of equally near ones the first.

    All vectors take their next step together; those that are done drop out.
    """
    lists, apart = neighbour_lists(centroids)
    n, k = len(vectors), len(centroids)
    current = np.zeros(n, dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((n, k), dtype=bool)
    visited[:, 0] = True
    place = np.zeros(n, dtype=np.int64)
    walking = np.arange(n)
    while len(walking):
        inside = place[walking] < k
        walking = walking[inside]
        at, now = place[walking], current[walking]
        walking = walking[apart[now, at] <= 4 * distance[walking]]
        candidate = lists[current[walking], place[walking]]
        place[walking] += 1
        fresh = ~visited[walking, candidate]
        rows, candidate = walking[fresh], candidate[fresh]
        visited[rows, candidate] = True
        found = ((vectors[rows] - centroids[candidate]) ** 2).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (candidate < current[rows]))
        rows = rows[better]
        current[rows], distance[rows], place[rows] = candidate[better], found[better], 0
    return current, distance


def _cluster_sums(centroids: np.ndarray):
    """Partial sums of each task's vectors by nearest centroid."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().astype(np.int64).reshape(-1, centroids.shape[1])
            cluster, _ = nearest(vectors, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(axis=0)
        used = np.nonzero(count)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    return sums


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by its vectors' mean, rounded down; those without any stay."""
    parts = vectors.select("vector").mapInArrow(_cluster_sums(centroids), "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("i", "part")).groupBy("cluster", "i").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    )
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid and component
        moved[row.cluster, row.i] = int(row.total) // row.n
    return moved


def fit(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> np.ndarray:
    """Centroids after ``rounds`` rounds over ``vectors`` (vec_id, vector array<int>).

    The first centroids are the vectors with the smallest SHA-256 of seed and id; fewer
    vectors give fewer centroids. Vectors with a null id come last, repeated ids in the order
    of their vectors.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select("vector", key.alias("key")).orderBy(F.asc_nulls_last("key"), "vector").limit(clusters)
    centroids = np.array([r.vector for r in first.collect()], dtype=np.int64)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    return centroids


def assigned(vector: Column, centroids: np.ndarray) -> Column:
    """struct<cluster, distance> of the nearest centroid for a column of vectors."""

    def assign(vectors: pd.Series) -> pd.DataFrame:
        cluster, distance = nearest(np.stack(vectors.to_numpy()).astype(np.int64), centroids)
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    return F.pandas_udf(assign, "cluster int, distance long")(vector)


def whole_vectors(table: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) of the rows whose ``embedding`` has ``dimensions`` finite components.

    A component x becomes floor(scale * x). Rows with null, missing, NaN or infinite
    components are left out. A component too large for exact distances fails the job.
    """
    usable = F.expr(
        f"size(embedding) = {dimensions} and forall(embedding, x -> x is not null and not isnan(x)"
        " and abs(double(x)) < double('infinity'))"
    )
    kept = table.where(usable).select("vec_id", F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("vector"))
    too_large = F.expr(f"exists(vector, x -> abs(x) > {LARGEST})")
    message = F.lit(f"embedding components must stay below {LARGEST // scale}")
    return kept.select("vec_id", F.when(too_large, F.raise_error(message)).otherwise(F.col("vector")).cast("array<int>").alias("vector"))


def clustered(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector."""
    found = stored(vectors.select("vec_id", assigned(F.col("vector"), centroids).alias("near")).select("vec_id", "near.*"), "clusters")
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = vectors.sparkSession.createDataFrame(pa.table({
        "cluster": pa.array(range(len(digests)), pa.int32()),
        "cluster_inertia": pa.array([sums.get(i, 0) for i in range(len(digests))], pa.int64()),
        "inertia": pa.array([sum(sums.values())] * len(digests), pa.int64()),
        "centroid_sha256": pa.array(digests, pa.string()),
    }))
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", *named.columns[1:])


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every usable vector of the embeddings table."""
    vectors = stored(whole_vectors(read_table(spark, tables_dir, "embeddings")), "whole-vectors")
    return clustered(vectors, fit(vectors))
