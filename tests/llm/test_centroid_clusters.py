"""Clusters against plain k-means over all distances."""

import hashlib
import math
import random

import numpy as np

from ledgerline.llm import centroid_clusters


def test_search_finds_the_first_nearest_centroid():
    pick = np.random.default_rng(4)
    for k, span in ((1, 3), (7, 2), (40, 3), (40, 200)):
        centroids = pick.integers(-span, span, (k, 5))
        vectors = pick.integers(-span, span, (500, 5))
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = centroid_clusters.nearest(vectors, centroids)
        assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def expected(rows):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [kept[i] for i in first]

    def assign():
        away = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in kept.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in away.items()}

    for _ in range(3):
        found = assign()
        for c in range(len(centroids)):
            mine = [kept[i] for i, (cluster, _) in found.items() if cluster == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = sum(d for _, d in found.values())
    return {
        i: (c, d, sum(e for b, e in found.values() if b == c), inertia, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, (c, d) in found.items()
    }


def test_equals_plain_k_means(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(i % 5, 0.3) for _ in range(64)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 64) for i in range(40)]
    rows += [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63), (404, [float("nan")] * 64), (405, [float("-inf")] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(7)
    vectors = centroid_clusters.whole_vectors(table)
    got = centroid_clusters.clustered(vectors, centroid_clusters.fit(vectors)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected(rows)


def test_few_vectors_null_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, [1.0] * 64), (2, [0.0] * 64), (2, [0.0] * 64)], "vec_id long, embedding array<float>")
    vectors = centroid_clusters.whole_vectors(table)
    got = centroid_clusters.clustered(vectors, centroid_clusters.fit(vectors)).collect()
    assert sorted((r.vec_id is None, r.distance) for r in got) == [(False, 0), (False, 0), (True, 0)]
    none = vectors.where("false")
    assert centroid_clusters.clustered(none, centroid_clusters.fit(none)).count() == 0
