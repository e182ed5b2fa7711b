"""k-means on whole numbers, with Ptolemy's inequality to skip distances.

For a vector o, a centroid c and two pivots p and s, Ptolemy's inequality
gives ``|d(o, p) d(c, s) - d(o, s) d(c, p)| <= d(o, c) d(p, s)``. The pivots
stay fixed, so each vector's distances to them are stored once. In a round
they bound its distance to every centroid from below. Bounds are lowered by
more than their rounding error, and every centroid that a bound does not rule
out is compared exactly, in whole numbers.

A task sends one sum for each cluster and component, so a round brings a
fixed number of values to the driver, however large the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored
from fleetlens.llm.vectors import matrices

#: Components are whole numbers below this, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: More than the relative rounding error of a bound.
SLACK = 1e-13
POINTS = "vec_id long, point binary, to_pivots binary"
RESULT = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(points, c) for c in centres], 1).astype(np.float64))


def lower_bounds(to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A value below the distance of each point to each centre, from distances to the pivots alone."""
    of_centres, apart = distances(centres, pivots), distances(pivots, pivots)
    bounds = np.zeros((len(to_pivots), len(centres)))
    for p, s in combinations(range(len(pivots)), 2):
        if apart[p, s] > 0:
            one, other = np.outer(to_pivots[:, p], of_centres[:, s]), np.outer(to_pivots[:, s], of_centres[:, p])
            np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart[p, s], out=bounds)
    return bounds * (1 - SLACK)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre (of equally near ones the first) and its squared distance."""
    bounds = lower_bounds(to_pivots, centres, pivots)
    label = bounds.argmin(1)
    gap = points - centres[label]
    best = np.einsum("ij,ij->i", gap, gap)
    first = label.copy()
    for c in range(len(centres)):
        rows = np.flatnonzero((bounds[:, c] ** 2 * (1 - SLACK) <= best) & (first != c))
        found = squared(points[rows], centres[c])
        better = (found < best[rows]) | ((found == best[rows]) & (c < label[rows]))
        best[rows[better]], label[rows[better]] = found[better], c
    return label, best


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(scale * values)
    if (np.abs(whole) >= LIMIT).any():
        raise ValueError(f"a component times {scale} reaches {LIMIT}; distances would not fit 64 bits")
    return whole.astype(np.int32)


def whole_points(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """The usable vectors as whole numbers: floor(scale * x) for each component x."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in matrices(batch["vector"]):
                if values.shape[1] == dimensions and len(rows):
                    points = [p.tobytes() for p in _whole(values, scale)]
                    yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(points, pa.binary())], names=["vec_id", "point"])

    plain = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    return plain.mapInArrow(run, "vec_id long, point binary")


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["point"].to_pylist()), np.int32).reshape(-1, dimensions).astype(np.int64)


def with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = pa.array([d.tobytes() for d in distances(_points(batch, pivots.shape[1]), pivots)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["vec_id", "point", "to_pivots"])

    return points.mapInArrow(run, POINTS)


def assigned(points: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every point."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, label, best in _searched(batches, centres, pivots):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(label.astype(np.int32)), pa.array(best)], names=["vec_id", "cluster", "distance"])

    return points.mapInArrow(run, "vec_id long, cluster int, distance long")


def _searched(batches: Iterator[pa.RecordBatch], centres: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        if len(batch):
            points = _points(batch, centres.shape[1])
            to_pivots = np.frombuffer(b"".join(batch["to_pivots"].to_pylist()), np.float64).reshape(len(batch), -1)
            yield (batch, points, *nearest(points, to_pivots, centres, pivots))


def moved(points: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the exact floor of each cluster's mean; empty clusters stay."""
    k, dimensions = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 1), np.int64)  # the last column counts
        for _, values, label, _ in _searched(batches, centres, pivots):
            for c in np.unique(label):
                mine = values[label == c]
                sums[c] += [*mine.sum(0), len(mine)]
        cluster, part = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, part, sums)], names=["cluster", "part", "total"])

    sums = points.mapInArrow(run, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = {(r.cluster, r.part): int(r.total) for r in sums.collect()}
    new = centres.copy()
    for c in range(k):
        if n := total.get((c, dimensions), 0):
            new[c] = [total[c, i] // n for i in range(dimensions)]
    return new


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
            pivots: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Usable vectors have ``dimensions`` components, none NULL or non-finite;
    others are left out. Components become ``floor(scale * x)``; one that
    reaches 2**27 is an error. The first centroids are the vectors whose
    SHA-256 of "<seed>:<vec_id>" is smallest, fewer than ``clusters`` if there
    are fewer vectors. Distances are squared. Of equally near centroids the
    first counts. Repeated rows count each; a NULL identifier stays NULL and
    is chosen last. An empty table gives an empty result. Other columns are
    ignored. ``pivots`` changes the work, not the result.
    """
    spark = vectors.sparkSession
    points = whole_points(vectors, dimensions, scale, id_col, vector_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(digest.alias("digest"), "point").orderBy(F.asc_nulls_last("digest"), "point").limit(clusters).collect()
    if not first:
        empty = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], empty)
    centres = np.stack([np.frombuffer(r.point, np.int32) for r in first]).astype(np.int64)
    fixed = centres[:pivots]
    points = stored(with_pivot_distances(points, fixed), "pivot-distances")
    for _ in range(rounds):
        new = moved(points, centres, fixed)
        if (new == centres).all():
            break  # further rounds would change nothing
        centres = new
    labels = stored(assigned(points, centres, fixed), "clusters")
    sums = {r.cluster: int(r.total) for r in labels.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()) for c, total in sums.items()]
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labels.join(F.broadcast(facts), "cluster").select(RESULT)
