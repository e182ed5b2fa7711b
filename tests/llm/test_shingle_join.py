"""The similarity join against all pairs."""

import random

import numpy as np

from fleetlens.llm import shingle_join


def brute(rows, percent):
    sets = []
    for _, t in rows:
        w = ["".join(c.lower() if c.isascii() else c for c in x) for x in (t or "").encode().split() and (t or "").replace("\x1c", "?").replace("\x85", "?").split()]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and None not in (rows[i][0], rows[j][0]) and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            smallest[find(i)] = min(d, smallest.get(find(i), d))
    return [(d, len(s), smallest[find(i)] if d is not None else None) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def test_components_match_all_pairs(spark):
    r = random.Random(8)
    words = [f"{a}{b}" for a in "kmprst" for b in "aeiou"]
    line = [r.choice(words) for _ in range(9)]  # a line that many texts share
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE\ttwo"), (905, "one two three"), (None, "one two")]
    for i in range(60):
        text = [r.choice(words) for _ in range(r.randint(5, 80))]
        if r.random() < 0.6:
            text += line
        rows.append((1000 - i * 7, " ".join(text)))
        for _ in range(r.choice([0, 0, 1, 3, 8])):
            text = list(text)
            for _ in range(r.randint(0, 3) if text else 0):
                text[r.randrange(len(text))] = r.choice(words)
            if r.random() < 0.4:
                text = text[r.randint(0, 9):]
            rows.append((r.randint(0, 5000), " ".join(text)))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node int, n int").repartition(4)
    got = shingle_join.link_documents(docs, range_chars=3000)
    want = brute(rows, 75)
    assert len({w[2] for w in want}) < len(rows) - 60
    assert sorted(map(repr, want)) == sorted(repr(tuple(x)) for x in got.collect())
    assert shingle_join.link_documents(docs.limit(0)).count() == 0


def test_tree_finds_all_pairs_in_reach():
    r = np.random.default_rng(3)
    sets = [np.unique(r.integers(0, 1 << 62, r.integers(60, 90)).astype(np.uint64)) for _ in range(75)]
    sets += [np.union1d(s[r.integers(0, 25):], r.integers(0, 1 << 62, 5).astype(np.uint64)) for s in sets]
    points = np.stack([shingle_join.group_counts(s) for s in sets])
    parities = np.stack([shingle_join.parity_bits(s) for s in sets]).view(np.uint64)
    sizes, parts, blocks = np.array([len(s) for s in sets]), np.arange(150) % 7, np.arange(150) % 2
    for b in (blocks, blocks * 0):
        apart = {(i, j) for i in range(150) for j in range(i) if parts[i] != parts[j] and (b[i] != b[j] or not b.any())}
        want = {(i, j) for i, j in apart if shingle_join.may_link(points[i], points[j], sizes[i], sizes[j], 75)
                and shingle_join.near_enough(parities[i], parities[j], sizes[i], sizes[j], 75)}
        linked = {(i, j) for i, j in apart if 175 * len(np.intersect1d(sets[i], sets[j])) >= 75 * (sizes[i] + sizes[j])}
        assert {(max(p), min(p)) for p in shingle_join.tree_pairs(points, parities, sizes, parts, b, 75)} == want
        assert linked and linked <= want


def test_parity_never_exceeds_the_difference():
    r = np.random.default_rng(5)
    for n, other in ((0, 3), (40, 50), (600, 900), (5000, 300)):
        a = np.unique(r.integers(0, 1 << 62, n).astype(np.uint64))
        b = np.union1d(a[n // 3:], r.integers(0, 1 << 62, other).astype(np.uint64))
        bits = [shingle_join.parity_bits(x) for x in (a, b)]
        size = min(map(len, bits))
        x, y = (shingle_join.folded_bits(v, size) for v in bits)
        assert 0 < np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
