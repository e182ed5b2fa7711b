"""Page text: exact marginals, held-out accuracy, and odd markup."""

import itertools
import math

import numpy as np

from fleetlens.llm import page_text


def test_marginals_equal_enumeration():
    r = np.random.default_rng(1)
    parents, own, pair = [-1, 0, 0, 1, 1, 2], r.normal(size=6), r.normal(size=(2, 2))
    weight = {s: math.exp(sum(own[i] * s[i] for i in range(6)) + sum(pair[s[parents[i]], s[i]] for i in range(1, 6)))
              for s in itertools.product((0, 1), repeat=6)}
    total = sum(weight.values())
    want = [sum(w for s, w in weight.items() if s[i]) / total for i in range(6)]
    content, pairs = page_text.marginals(parents, own, pair)
    assert np.allclose(content, want) and np.isclose(pairs.sum(), 5)


def test_held_out_pages():
    weights, pair = page_text.fit(page_text.labelled_pages())
    right = total = 0
    for html in page_text.labelled_pages(60, seed=99):
        tree, labels = page_text.PageTree(html), []
        for node in tree.nodes:
            labels.append(node.label if node.label is not None else labels[node.parent] if labels else 0)
        content, _ = page_text.marginals([n.parent for n in tree.nodes], tree.features() @ weights, pair)
        right += sum((content[node] > 0.5) == labels[node] for node, _ in tree.blocks)
        total += len(tree.blocks)
    assert right / total > 0.97


def test_odd_pages(spark):
    ad = '<div class="ad">Buy it.</div>'
    pages = [
        (1, f"<!DOCTYPE html><html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><!-- x -->{ad}<article><h1>T &amp; U</h1>"
            "<p><b>One\n two<br><p>three&nbsp;four</p></article><footer>&copy; me</footer></body></html>", "T & U\n\nOne two\n\nthree four"),
        (2, "<html><head><script>var t='</p>';</script><body><nav>Menu</nav><article><h1>Cut</h1><p>off in a refer&am", "Cut\n\noff in a refer&am"),
        (3, "<html><body><article><p>cut in a tag <b class='x", "cut in a tag"), (4, None, ""), (5, "", ""), (6, "<html><body><nav>only</nav></body></html>", ""),
    ]
    docs = spark.createDataFrame([(i, "u", h, "t") for i, h, _ in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract(docs).collect()}
    assert got == {i: (t, len(t)) for i, _, t in pages}
    assert page_text.extract(docs.limit(0)).count() == 0
