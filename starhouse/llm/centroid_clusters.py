"""K-means over whole-number vectors, with bounds that save most distance computations.

Each vector carries an upper bound of the distance to its own centroid and a
lower bound of the distance to any other. While the first is below the second,
its cluster cannot change. When centroids move, the bounds have to be loosened.
A moved centroid can come nearer to a vector by no more than its drift, but
mostly by far less: all that counts is the angle under which the vectors of a
cluster see the move. Vectors whose bounds leave it open are compared with all
centroids exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import new_folder

LARGEST = 1 << 27  # so that squared distances of up to 64 components fit 64 bits
SLACK = 1e-7  # bounds are rounded, exact distances are not


def loosening(own: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """By how much at most the distance to a centroid shrinks as it moves from ``old`` to ``new``,
    for all points within ``radius`` of ``own``.

    For a point that is seen from the middle of the move at angle a to its direction, it is less
    than drift times cos(a), and nothing from a right angle on. In the plane through the three
    centroids, the sphere around ``own`` spans an angle of asin(radius / distance) to either side.
    """
    move = new - old
    drift = float(np.sqrt(move @ move))
    ahead = own - (old + new) / 2
    distance = float(np.sqrt(ahead @ ahead))
    if not drift or distance <= radius:
        return drift
    angle = np.arccos(np.clip(ahead @ move / (distance * drift), -1, 1)) - np.arcsin(radius / distance)
    return drift * float(np.cos(np.clip(angle, 0, np.pi / 2)))


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def reassign(vectors, cluster, upper, lower, old, new):
    """Clusters and bounds after the centroids moved; how many vectors were compared with all of them."""
    drift = np.sqrt(((new - old).astype(float) ** 2).sum(axis=1))
    for i in np.unique(cluster):
        own = cluster == i
        radius = upper[own].max()
        lower[own] -= max((loosening(old[i].astype(float), radius, old[j].astype(float), new[j].astype(float))
                           for j in range(len(old)) if j != i), default=0.0)
    upper = upper + drift[cluster]
    open_ = np.flatnonzero(upper * (1 + SLACK) + SLACK >= lower)
    upper[open_] = np.sqrt(squared_distances(vectors[open_], new[cluster[open_]]))
    open_ = open_[upper[open_] * (1 + SLACK) + SLACK >= lower[open_]]
    if len(open_):
        apart = np.column_stack([squared_distances(vectors[open_], c) for c in new])
        cluster[open_] = apart.argmin(axis=1)  # the first of equal ones
        nearest = np.sort(apart, axis=1)
        upper[open_] = np.sqrt(nearest[:, 0])
        lower[open_] = np.sqrt(nearest[:, 1]) if len(new) > 1 else np.inf
    return cluster, upper, lower, len(open_)


def _round(old: np.ndarray, new: np.ndarray):
    """The vectors with new clusters and bounds, then one row per cluster with the sum of its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total, ids = np.zeros(len(new), np.int64), np.zeros(new.shape, np.int64), None
        names = ["vec_id", "vector", "cluster", "upper", "lower", "size", "total"]
        for batch in batches:
            ids = batch.column(0)
            vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4").reshape(-1, new.shape[1]).astype(np.int64)
            state = [batch.column(i).to_numpy().copy() for i in (2, 3, 4)]
            cluster, upper, lower, _ = reassign(vectors, *state, old, new)
            for i in np.unique(cluster):
                size[i] += np.count_nonzero(cluster == i)
                total[i] += vectors[cluster == i].sum(axis=0)
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column(1), pa.array(cluster, pa.int32()), pa.array(upper), pa.array(lower),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))], names)
        if ids is not None:
            n = len(new)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(n, ids.type), pa.nulls(n, pa.binary()), pa.array(np.arange(n), pa.int32()), pa.nulls(n, pa.float64()),
                 pa.nulls(n, pa.float64()), pa.array(size), pa.array(total.tolist(), pa.list_(pa.int64()))], names)
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, with bounds that say nothing yet."""
    for batch in batches:
        n = len(batch)
        packed = [np.array(v, "<i4").tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(packed, pa.binary()), pa.array(np.zeros(n, np.int32)), pa.array(np.full(n, np.inf)), pa.array(np.zeros(n))],
            ["vec_id", "vector", "cluster", "upper", "lower"])


def whole_vectors(vectors: DataFrame, dimension: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """vec_id and vector: floor(scale * x) of every component, for vectors of ``dimension`` finite ones."""
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    def whole(x):
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) < LARGEST, scaled).otherwise(
            F.raise_error(F.concat(F.lit("component too large to cluster: "), x.cast("string"))).cast("long"))
    return vectors.where(F.coalesce((F.size(vector_column) == dimension) & finite, F.lit(False))).select(
        F.col(id_column).alias("vec_id"), F.transform(vector_column, whole).alias("vector"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimension: int = 64, scale: int = 1024,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """vec_id, cluster, squared distance to its centroid and centroid (array) of every vector.

    Vectors are turned into whole numbers, floor(scale * x) per component, and all
    sums, means and distances are exact. Vectors of another dimension or with null or
    non-finite components are left out; components of 2**27 or more after scaling
    raise. The first centroids are the vectors with the least SHA-256 of seed and id;
    with fewer vectors than ``clusters`` each is one. Equally near centroids: the lower
    number counts. A cluster that loses all vectors keeps its centroid. Repeated rows
    count each.

    A round reads the vectors with their bounds once and writes them for the next one,
    in turns to two folders. Only one sum per cluster and component reaches the driver.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimension, scale, id_column, vector_column)
    id_type = whole.schema["vec_id"].dataType.simpleString()
    state = f"vec_id {id_type}, vector binary, cluster int, upper double, lower double"
    folder = f"{new_folder(spark, 'clusters')}-{uuid.uuid4().hex[:6]}"
    by_hash = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector"]
    first = whole.orderBy(*by_hash).limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, centroid array<long>")
    old = new = np.array([r.vector for r in first], np.int64)

    whole.mapInArrow(_pack, state).write.parquet(f"{folder}/0")
    schema = f"{state}, size long, total array<long>"
    for i in range(rounds + 1):
        held = spark.read.schema(schema).parquet(f"{folder}/{i % 2}").where("size IS NULL")
        held.select("vec_id", "vector", "cluster", "upper", "lower").mapInArrow(_round(old, new), schema).write.mode(
            "overwrite").parquet(f"{folder}/{(i + 1) % 2}")
        written = spark.read.schema(schema).parquet(f"{folder}/{(i + 1) % 2}")
        if i == rounds:
            break
        sums = (written.where("size > 0").select("cluster", "size", F.posexplode("total").alias("component", "part"))
                .groupBy("cluster", "component").agg(F.sum("size").alias("size"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
        old, new = new, new.copy()
        for r in sums.collect():
            new[r.cluster, r.component] = int(r.total) // r.size

    @F.arrow_udf("long")
    def exact(packed: pa.Array, cluster: pa.Array) -> pa.Array:
        own = np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, dimension).astype(np.int64)
        return pa.array(squared_distances(own, new[cluster.to_numpy()]))

    centroids = spark.createDataFrame([(i, c) for i, c in enumerate(new.tolist())], "cluster int, centroid array<long>")
    return written.where("size IS NULL").join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", exact("vector", "cluster").alias("distance"), "centroid")
