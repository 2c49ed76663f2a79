"""Clusters against plain Lloyd rounds in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm.centroid_clusters import cluster_vectors, loosening, reassign
from starhouse.llm.jobs import embedding_clusters


def lloyd(rows, clusters, rounds):
    """(vec_id, cluster, distance, centroid) of each row, comparing every vector with every centroid."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    def order(row):
        return hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]
    centroids = [v for _, v in sorted(kept, key=order)[:clusters]]
    for turn in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        own = [d.index(min(d)) for d in apart]
        if turn < rounds:
            for c in set(own):
                members = [v for (_, v), o in zip(kept, own, strict=True) if o == c]
                centroids[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted((i, o, d[o], centroids[o]) for (i, _), o, d in zip(kept, own, apart, strict=True))


@pytest.mark.parametrize(("n", "clusters"), [(400, 8), (3, 8), (60, 1)])
def test_clusters_equal_plain_rounds(spark, n, clusters):
    rnd = random.Random(n)
    middles = [[rnd.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [m + rnd.gauss(0, 0.4) for m in rnd.choice(middles)]) for i in range(n)]
    rows += [(n + i, rows[1][1]) for i in range(40)] + rows[:2]  # copies, and repeated rows
    odd = [(9001, None), (9002, []), (9003, [1.0] * 4), (9004, [1.0] * 4 + [float("nan")]), (9005, [1.0] * 4 + [None]), (9006, [float("inf")] * 5)]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cluster_vectors(table, clusters, rounds=6, dimension=5).collect()
    assert sorted(tuple(r) for r in got) == lloyd(rows, clusters, 6)


def test_the_drift_bound_holds_and_is_tighter():
    rng = np.random.default_rng(4)
    saved = 0
    for _ in range(300):
        own, old = rng.normal(size=(2, 6)) * 5
        new, radius = old + rng.normal(size=6), rng.uniform(0, 6)
        bound = loosening(own, radius, old, new)
        inside = rng.normal(size=(500, 6))
        inside = own + inside / np.linalg.norm(inside, axis=1)[:, None] * radius * rng.uniform(0.5, 1, size=(500, 1))
        assert (np.linalg.norm(inside - old, axis=1) - np.linalg.norm(inside - new, axis=1)).max() <= bound + 1e-9
        assert bound <= np.linalg.norm(new - old) + 1e-9
        saved += bound < 0.7 * np.linalg.norm(new - old)
    assert saved > 100


def test_most_vectors_of_clear_clusters_are_not_compared_again():
    rng = np.random.default_rng(1)
    middles = rng.integers(-9000, 9000, (8, 16))
    vectors = np.concatenate([m + rng.integers(-300, 300, (200, 16)) for m in middles])
    state = np.zeros(1600, np.int32), np.full(1600, np.inf), np.zeros(1600)
    *state, compared = reassign(vectors, *state, middles, middles)
    assert compared == 1600
    *_, compared = reassign(vectors, *state, middles, middles + 20)
    assert compared == 0


def test_empty_and_oversized(spark):
    table = spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")
    assert cluster_vectors(table.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(table)


def test_figures_of_the_job(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = lloyd(rows, 8, 10)
    got = embedding_clusters(spark, folder)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got.collect()) == [e[:3] for e in expected]
    digests = {hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for *_, c in expected}
    assert {r.centroid_sha256 for r in got.collect()} == digests
    assert {r.inertia for r in got.collect()} == {sum(e[2] for e in expected)}
    assert got.groupBy("cluster").agg(F.sum("distance") - F.max("cluster_inertia")).select(F.max(F.col("(sum(distance) - max(cluster_inertia))"))).first()[0] == 0
