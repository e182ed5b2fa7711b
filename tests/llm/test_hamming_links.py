"""Vector links against all pairs, with dense groups, copies and unusable vectors."""

import math

import numpy as np

from fleetlens.llm import hamming_links

SCHEMA = "component_id string, vec_id long, embedding array<double>"


def made_up(rng, d=32):
    """Rows around shared directions: tight groups, groups near the limit, copies and lone vectors."""
    unit = lambda v: v / np.linalg.norm(v)
    vectors = [rng.normal(size=d) for _ in range(1500)]
    for size, noise in ((400, 0.05), (60, 0.2), (60, 0.27), (5, 0.1), (2, 0.15), (2, 0.2), (3, 0.25)):
        for _ in range(1 if size > 5 else 25):
            middle = unit(rng.normal(size=d))
            vectors += [3 * unit(middle + noise * unit(rng.normal(size=d))) for _ in range(size)]
    vectors += [vectors[7]] * 300
    order = rng.permutation(len(vectors))
    return [(int(i), vectors[j].tolist()) for i, j in enumerate(order)]


def all_pairs(rows, cosine):
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    while True:
        new = np.minimum(component, np.where(linked, component, len(x)).min(1))
        if (new == component).all():
            return linked.sum(1), component
        component = new


def test_finds_the_links_of_all_pairs_and_no_others(spark):
    rows = made_up(np.random.default_rng(2))
    odd = [(10_000, None), (10_001, []), (10_002, [0.0] * 32), (10_003, [float("nan")] * 32), (10_004, [None] * 32), (10_005, [float("inf")] * 32),
           (10_006, rows[0][1] + [0.0]), (10_007, [1e200 * x for x in rows[0][1]])]
    df = spark.createDataFrame([("x", *r) for r in rows + odd], SCHEMA).repartition(7)
    got = {r.vec_id: r for r in hamming_links.link_vectors(df).collect()}
    assert len(got) == len(rows) + len(odd)
    links, component = all_pairs([*rows, rows[0]], 0.95)  # the last odd one points where the first row does
    found = np.array([got[i].n_links for i in range(len(rows))] + [got[10_007].n_links])
    assert (found <= links).all()
    assert found.sum() >= 0.97 * links.sum()
    small = links <= 4
    assert found[small].sum() >= 0.9 * links[small].sum()
    assert np.mean([got[i].component_id == component[i] for i in range(len(rows))]) > 0.98
    for i, _ in odd[:-1]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_repeated_rows_and_small_tables(spark):
    v, w = [1.0, 2.0] * 8, [-2.0, 1.0] * 8
    df = spark.createDataFrame([("", 5, v), ("", 5, v), ("", 3, v), ("", 4, w), ("", None, w)], SCHEMA)
    got = sorted(map(tuple, hamming_links.link_vectors(df).collect()), key=str)
    assert got == sorted([(5, 1, 3, False), (5, 1, 3, False), (3, 1, 3, True), (4, 1, 4, True), (None, 1, 4, False)], key=str)
    assert hamming_links.link_vectors(df.limit(0)).collect() == []
    alone = hamming_links.link_vectors(df.where("vec_id = 3")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, 3, True)]


def test_codes_bring_drawn_neighbours_together():
    rng = np.random.default_rng(3)
    sample = hamming_links.units(rng.normal(size=(2000, 64)) + 2)[1]  # most of them point one way
    codes = hamming_links.learn_codes(sample, 10_000_000, 0.95, 0.97)
    side = rng.normal(size=sample.shape)
    side -= (side * sample).sum(1)[:, None] * sample
    near = 0.95 * sample + math.sqrt(1 - 0.95 ** 2) * side / np.linalg.norm(side, axis=1)[:, None]
    a, b = codes.bits(sample), codes.bits(near)
    assert (codes.keys(a) == codes.keys(b)).any(1).mean() > 0.95
    assert ((a != b).sum(1) <= codes.reach).mean() > 0.99
