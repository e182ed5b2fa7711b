"""Collocations against a plain count in Python."""

import random
import re
from collections import Counter

import numpy as np

from fleetlens.llm import phrase_trie

SCHEMA = "phrase string, text string, lang string, n string"


def brute_force(rows, min_count, top):
    out = []
    for lang in {r[1] or "und" for r in rows}:
        f, n = Counter(), 0
        for text, of in rows:
            if (of or "und") != lang:
                continue
            low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split("[.,;:!?\n-\r]", low):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_rows():
    draw = random.Random(4)
    words = ["new", "York", "city", "é", "Éa", " ", "x\x00y", "of", "the", "THE", "-", " ", "日本", "a", "b", "c"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " ! "]
    text = lambda n: "".join(draw.choice(words) + draw.choice(gaps) for _ in range(n)) + " new york city"
    rows = [(text(draw.randrange(60)), draw.choice(["en", "de", None, "und"])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), (" .\t", "fr"), (text(30_000), "en")] + [rows[0]] * 3


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([("x", *r, "y") for r in rows], SCHEMA).repartition(5)
    for min_count, top in ((10, 2000), (3, 40)):
        got = phrase_trie.collocations(df, min_count=min_count, top=top)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, min_count, top)
    assert phrase_trie.collocations(df.limit(0)).collect() == []


def count(rows, trie):
    found = Counter()
    for batch in [b for text, lang in rows for b in trie.add(lang, text.encode())] + [*trie.spill(0)]:
        for r in batch.to_pylist():
            found[r["lang"], r["phrase"]] += r["f"]
    return found


def test_a_trie_that_bursts_and_spills_counts_the_same():
    rows = [(t, lang or "und") for t, lang in made_up_rows() if t]
    counts = []
    all_pairs = np.full(phrase_trie.MARKS // 8, 255, np.uint8)
    for full_at, burst_at, part_bytes in ((10**6, 10**6, 10**9), (500, 20, 100), (50, 1, 1)):
        counts.append([count(rows, phrase_trie.PhraseTrie(full_at, burst_at, part_bytes, pairs)) for pairs in (None, all_pairs)])
    assert counts[0] == counts[1] == counts[2]


def test_scores_are_exact_beyond_64_bits(spark):
    draw = random.Random(8)
    rows, want = [], {}
    for i in range(200):
        a = draw.randrange(10, 10**12)
        left, right = a + draw.randrange(10**9), a + draw.choice([0, 1, 10**12])
        rows += [("en", f"a{i} b{i}", a), ("en", f"a{i}", left), ("en", f"b{i}", right)]
        want[f"a{i} b{i}"] = 10**6 * a * a // (left * right)
    got = phrase_trie.scored(spark.createDataFrame(rows, phrase_trie.PHRASES))
    assert {r.phrase: r.score for r in got.collect()} == want
