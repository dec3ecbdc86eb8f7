"""Group vectors around moving centroids without measuring every distance again.

Each vector keeps an upper bound of the distance to its own centroid and a
lower bound of that to any other. After centroids have moved, most bounds still
tell that the vector stays; the others are scanned exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import SharedTables

#: What a component is multiplied by before it is rounded down.
SCALE = 64
#: Bounds are compared with room for rounding errors.
ROOM = 1e-9

STATE = "vec_id long, vector array<long>, cluster int, upper double, lower double"


class Step(NamedTuple):
    """Centroids (number, components), and by how much they widen the bounds of the vectors of each cluster."""

    centroids: np.ndarray
    drift: np.ndarray
    loosening: np.ndarray


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster: by how much any other centroid can have come closer to one of its vectors.

    The vectors lie in a sphere around the cluster's old centroid. Seen from
    the middle of another centroid's way, a vector at an angle t to the way
    is nearer by at most the way's length times cos t. So the sphere's edge on
    the side of the way counts, in the plane of the way and the sphere's
    centre. That is less than the whole way unless the sphere lies ahead.
    """
    ways = np.linalg.norm(new - old, axis=1)
    widest = np.zeros(len(old))
    for other in np.flatnonzero(ways):
        towards = old - (old[other] + new[other]) / 2
        distance = np.linalg.norm(towards, axis=1)
        inside = distance <= radii
        far = np.where(inside, 1.0, distance)
        angle = np.arccos(np.clip(towards @ (new[other] - old[other]) / (far * ways[other]), -1, 1))
        nearest = np.maximum(0, angle - np.arcsin(np.minimum(1, radii / far)))
        closer = ways[other] * np.where(inside, 1.0, np.maximum(0, np.cos(nearest)))
        closer[other] = 0
        widest = np.maximum(widest, closer)
    return widest


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, each to the centroid in the same row."""
    return ((vectors - centroids) ** 2).sum(1)


def assign(vectors: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, step: Step) -> int:
    """Update clusters and bounds in place; returns how many vectors were compared with all centroids."""
    upper += step.drift[cluster]
    lower -= step.loosening[cluster]
    unsure = np.flatnonzero(upper * (1 + ROOM) + ROOM >= lower)
    upper[unsure] = np.sqrt(squared(vectors[unsure], step.centroids[cluster[unsure]]))
    unsure = unsure[upper[unsure] * (1 + ROOM) + ROOM >= lower[unsure]]
    some = vectors[unsure]
    distances = (some**2).sum(1)[:, None] - 2 * (some @ step.centroids.T) + (step.centroids**2).sum(1)
    cluster[unsure] = distances.argmin(1)
    two = np.sort(distances, axis=1)[:, :2]
    upper[unsure] = np.sqrt(two[:, 0])
    lower[unsure] = np.sqrt(two[:, 1]) if len(step.centroids) > 1 else np.inf
    return len(unsure)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _assigning(step):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                state = [batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower")]
                assign(_matrix(batch), *state, step.value)
                columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, state)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "upper", "lower"])

    return run


def _summing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cluster: its vectors' sum and, in the place after the last component, their number; and its radius."""
    for batch in batches:
        if len(batch):
            vectors, cluster = _matrix(batch), batch.column("cluster").to_numpy()
            found = np.unique(cluster)
            sums = np.stack([np.append(vectors[cluster == k].sum(0), (cluster == k).sum()) for k in found])
            radii = [batch.column("upper").to_numpy()[cluster == k].max() for k in found]
            width = sums.shape[1]
            columns = [np.repeat(found, width), np.tile(np.arange(width, dtype=np.int32), len(found)), sums.ravel(), np.repeat(radii, width)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "place", "total", "radius"])


def moved(state: DataFrame, centroids: np.ndarray) -> Step:
    """Replace each centroid by the mean of its vectors, rounded down; one without vectors stays."""
    sums, radii = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64), np.zeros(len(centroids))
    parts = state.mapInArrow(_summing, "cluster int, place int, total long, radius double")
    for cluster, place, total, radius in parts.groupBy("cluster", "place").agg(F.sum("total"), F.max("radius")).collect():
        sums[cluster, place], radii[cluster] = total, radius
    count = sums[:, -1:]
    new = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)
    return Step(new, np.linalg.norm(new - centroids, axis=1), loosening(centroids, new, radii * (1 + ROOM)))


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64) -> DataFrame:
    """Group the vectors of ``rows`` (vec_id, embedding) around ``clusters`` centroids that move ``rounds`` times.

    Vectors with another number of components, or with one that is null or not
    finite, are left out. Components are multiplied by ``SCALE`` and rounded
    down, so results are exact and the same on every run; they must stay below
    2**27 for that. The first centroids are the vectors with the smallest
    hashes of their vec_id; there are fewer if there are fewer vectors. Of
    equally near centroids, the one with the smallest number counts. Repeated
    and null vec_ids are rows like others. Rows (vec_id, cluster, distance,
    cluster_inertia, inertia, centroid_sha256), with squared distances.
    """
    spark, tables = rows.sparkSession, SharedTables(rows.sparkSession)
    whole = (F.size("embedding") == components) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    vectors = rows.where(whole).select(F.col("vec_id").cast("long"), scaled)
    mark = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    step = Step(np.array([x for x, in first], np.int64), np.zeros(len(first)), np.zeros(len(first)))
    bounds = [F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    state = vectors.select("vec_id", "vector", *bounds)
    for turn in range(rounds + 1):
        state = tables.keep(f"round-{turn}", state.mapInArrow(_assigning(spark.sparkContext.broadcast(step)), STATE))
        if turn:
            tables.drop(f"round-{turn - 1}")
        if turn < rounds:
            step = moved(state, step.centroids)
    names = [(k, ",".join(map(str, c)), c) for k, c in enumerate(step.centroids.tolist())]
    last = F.broadcast(spark.createDataFrame(names, "cluster int, components string, centroid array<long>"))
    apart = F.aggregate(F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda a, b: a + b)
    near = state.join(last, "cluster").select("vec_id", "cluster", apart.alias("distance"), F.sha2("components", 256).alias("centroid_sha256"))
    inertia = near.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.select("cluster", "cluster_inertia", F.expr("sum(cluster_inertia) OVER ()").alias("inertia"))
    return near.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
