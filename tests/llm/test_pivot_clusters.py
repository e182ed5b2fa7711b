"""Clustering against a brute-force version with Python's whole numbers."""

import hashlib
import math

import numpy as np

from fleetlens.llm import pivot_clusters

SCHEMA = "label string, vec_id long, embedding array<double>, cluster string"


def brute_force(rows, k, rounds, dimensions):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min((gap(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for c, group in groups.items():
            centres[c] = [sum(x) // len(group) for x in zip(*group)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = {c: sum(d for _, b, d in found if b == c) for _, c, _ in found}
    digest = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest(c)) for i, c, d in found)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.4, size=4)).tolist()) for i in range(300)]
    rows += [(400 + i, [0.25, -0.25, 0.5, 0.0]) for i in range(150)]  # one vector many times
    rows += [(600, None), (601, []), (602, [1.0, None, 0.0, 0.0]), (603, [float("nan")] * 4), (604, [float("inf"), 0.0, 0.0, 0.0]), (605, [1.0] * 5), (606, [-0.0001] * 4)]
    rows += [rows[3], rows[3]]
    df = spark.createDataFrame([("x", i, v, "y") for i, v in rows], SCHEMA).repartition(5)
    for k, rounds in ((5, 4), (8, 10)):
        got = sorted(map(tuple, pivot_clusters.cluster(df, clusters=k, rounds=rounds, dimensions=4).collect()))
        assert got == brute_force(rows, k, rounds, 4)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([("x", 1, [1.0, 2.0], ""), ("x", 2, [1.0, 2.0], "")], SCHEMA)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in pivot_clusters.cluster(two, dimensions=2).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert pivot_clusters.cluster(two.limit(0), dimensions=2).collect() == []
    assert pivot_clusters.cluster(two, dimensions=3).columns == pivot_clusters.RESULT


def test_bounds_stay_below_distances_and_rule_some_out():
    rng = np.random.default_rng(1)
    points, centres = rng.integers(-900, 900, (2000, 8)), rng.integers(-900, 900, (8, 8))
    pivots = centres[:4]
    bounds = pivot_clusters.lower_bounds(pivot_clusters.distances(points, pivots), centres, pivots)
    true = pivot_clusters.distances(points, centres)
    assert (bounds <= true).all()
    assert (bounds > true.min(1, keepdims=True)).mean() > 0.05
