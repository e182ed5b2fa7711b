"""The main text of web pages by a tree-structured graphical model.

Each block element of a page is a node that is content or not. A node's own
signs (tag, class and id words, links, length) give its potential, and every
parent-child pair of elements has one for whether the two agree. Sum-product
messages, first up the tree and then down, give exact marginals; blocks of
nodes that are more likely content than not make up the text. The weights are
fitted to labelled pages by the gradient of their likelihood.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start a block of their own.
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
             "h5 h6 header hgroup hr html li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "select", "button", "textarea", "title"}
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: What a start tag closes when still open: an element of these tags, up to a container of the given ones.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Words in tags, classes, ids and roles, by what they usually name.
SIGNS = {
    "content": "article main content post entry story body text blog".split(),
    "navigation": "nav navigation menu menubar breadcrumb breadcrumbs pagination pager toc tabs skip".split(),
    "frame": "header masthead banner topbar footer foot bottom copyright colophon contentinfo".split(),
    "side": "aside sidebar side widget complementary related recommended trending popular tags share social".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion".split(),
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay newsletter subscribe signup paywall".split(),
    "form": "form search login signin fieldset contact".split(),
    "comments": "comment comments reply replies respond discussion disqus feedback reviews".split(),
}
NAMES = ["bias", *SIGNS, "heading", "paragraph", "list", "links", "length", "generic", "root"]
SIGN_OF = {word: i + 1 for i, words in enumerate(SIGNS.values()) for word in words}


@dataclass
class Node:
    tag: str
    parent: int
    signs: set[int] = field(default_factory=set)
    chars: int = 0
    linked: int = 0
    label: int | None = None


class PageTree(HTMLParser):
    """Block elements of a page, parents first, and its blocks of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks, self.words = [Node("html", -1)], [], []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden: list[str] = []
        self.links = 0
        last = html.rfind("<")
        if last >= 0 and ">" not in html[last:] and re.match(r"</?[a-zA-Z]|<!", html[last:]):
            html = html[:last]  # a page cut off inside a tag
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.words = []

    def _close(self, index: int) -> None:
        self._end_block()
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            elif tag != "body" or self.hidden[0] != "head":
                return
            else:
                self.hidden = []  # an unclosed head ends where the body starts
        if tag in HIDDEN:
            if tag not in VOID:
                self.hidden.append(tag)
            return
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.words.append(" ")
        if tag not in BLOCKS:
            return
        if self.open[-1][0] == "p":
            self._close(len(self.open) - 1)
        inside, within = CLOSES.get(tag, (set(), set()))
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in within:
                break
            if self.open[i][0] in inside:
                self._close(i)
                break
        self._end_block()
        self.links = 0
        if tag in VOID:
            return
        values = dict(attrs)
        named = " ".join([tag, *(values.get(k) or "" for k in ("class", "id", "role", "itemprop"))])
        named = re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()
        node = Node(tag, self.open[-1][1], {SIGN_OF[w] for w in re.split(r"[^a-z]+", named) if w in SIGN_OF} if tag != "body" else set())
        if "data-main" in values:
            node.label = int(values["data-main"])
        self.nodes.append(node)
        self.open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    self._close(i)
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)
            node, n = self.nodes[self.open[-1][1]], len(data.strip())
            node.chars += n
            node.linked += n * (self.links > 0)

    def features(self) -> np.ndarray:
        total = [[n.chars, n.linked] for n in self.nodes]
        for i in range(len(self.nodes) - 1, 0, -1):
            for k in (0, 1):
                total[self.nodes[i].parent][k] += total[i][k]
        out = np.zeros((len(self.nodes), len(NAMES)))
        for i, (node, (chars, linked)) in enumerate(zip(self.nodes, total)):
            out[i, 0] = 1
            for sign in node.signs:
                out[i, sign] = 1
            out[i, -7:] = (node.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), node.tag in ("p", "blockquote", "pre"), node.tag in ("ul", "ol", "li", "dl"),
                           linked / chars if chars else 0, min(1.0, math.log1p(chars) / 8), not node.signs, node.tag in ("html", "body"))
        return out


def marginals(parents: list[int], own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product on a tree whose parents come first: P(node is content), and the mean counts of parent-child states.

    ``own`` has each node's log-odds and ``pair`` the log-potentials of (parent state, child state).
    """
    n, e = len(parents), np.exp(pair).tolist()
    up, message = [[1.0, math.exp(min(30.0, x))] for x in own], [None] * n
    for i in range(n - 1, 0, -1):  # upward
        a, b = up[i]
        m0, m1 = e[0][0] * a + e[0][1] * b, e[1][0] * a + e[1][1] * b
        s = m0 + m1
        message[i] = (m0 / s, m1 / s)
        p = up[parents[i]]
        p[0] *= m0 / s
        p[1] *= m1 / s
        s = p[0] + p[1]
        p[0] /= s
        p[1] /= s
    content, pairs = np.zeros(n), np.zeros((2, 2))
    s = up[0][0] + up[0][1]
    belief: list = [(up[0][0] / s, up[0][1] / s)]
    content[0] = belief[0][1]
    for i in range(1, n):  # downward
        p, m, (a, b) = belief[parents[i]], message[i], up[i]
        from0, from1 = p[0] / max(m[0], 1e-300), p[1] / max(m[1], 1e-300)
        joint = (from0 * e[0][0] * a, from0 * e[0][1] * b, from1 * e[1][0] * a, from1 * e[1][1] * b)
        s = sum(joint)
        belief.append(((joint[0] + joint[2]) / s, (joint[1] + joint[3]) / s))
        content[i] = belief[i][1]
        pairs += np.array(joint).reshape(2, 2) / s
    return content, pairs


def fit(pages: list[str], steps: int = 200, rate: float = 0.4, decay: float = 0.0003) -> tuple[np.ndarray, np.ndarray]:
    """Weights from pages whose elements carry ``data-main="1"`` or ``"0"``, which holds for what is inside them too."""
    data = []
    for html in pages:
        tree = PageTree(html)
        labels = []
        for node in tree.nodes:
            labels.append(node.label if node.label is not None else labels[node.parent] if labels else 0)
        x, y, parents = tree.features(), np.array(labels), [n.parent for n in tree.nodes]
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (y[parents[1:]], y[1:]), 1)
        data.append((parents, x, y, pairs))
    weights, pair = np.zeros(len(NAMES)), np.zeros((2, 2))
    size, seen, seen_pair = sum(len(d[0]) for d in data), 1e-8, 1e-8
    for _ in range(steps):
        slope, slope_pair = -decay * weights, -decay * pair
        for parents, x, y, pairs in data:
            content, expected = marginals(parents, x @ weights, pair)
            slope = slope + (y - content) @ x / size
            slope_pair = slope_pair + (pairs - expected) / size
        seen, seen_pair = seen + slope ** 2, seen_pair + slope_pair ** 2
        weights, pair = weights + rate * slope / np.sqrt(seen), pair + rate * slope_pair / np.sqrt(seen_pair)
    return weights, pair


def labelled_pages(n: int = 60, seed: int = 7) -> list[str]:
    """Pages of made-up words in common layouts, with their main part labelled."""
    r = random.Random(seed)
    text = lambda a, b: " ".join("".join(r.choices("aeioulnrst", k=r.randint(2, 9))) for _ in range(r.randint(a, b)))
    links = lambda a, b: "<ul>" + "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(r.randint(a, b))) + "</ul>"
    para = lambda: f"<p>{text(1, 80)}</p>" + r.choice(["", "", f"<h2>{text(1, 6)}</h2>", f"<ul><li>{text(2, 20)}</li><li>{text(2, 20)}</li></ul>",
                                                      f"<blockquote>{text(5, 30)}</blockquote>", f"<div>{text(5, 40)}</div>",
                                                      f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>"])
    others = [
        lambda: f'<nav data-main="0">{r.choice([links(1, 8), links(3, 8), text(1, 6)])}</nav>', lambda: f'<div class="{r.choice(["menu", "main-menu", "breadcrumb"])}" data-main="0">{links(2, 8)}</div>',
        lambda: f'<header data-main="0"><div class="logo">{text(1, 4)}</div>{links(0, 4)}</header>', lambda: f'<aside data-main="0"><h3>{text(1, 4)}</h3>{links(2, 6)}<p>{text(3, 40)}</p></aside>',
        lambda: f'<div class="{r.choice(["sidebar", "widget", "related-posts", "share"])}" data-main="0"><p>{text(2, 40)}</p>{links(0, 5)}</div>',
        lambda: f'<div class="{r.choice(["ad", "ads", "advert", "sponsored", "promo"])}" data-main="0">{r.choice([text(2, 30), f"<p>{text(5, 50)}</p>"])}</div>',
        lambda: f'<div {r.choice(["class", "id"])}="{r.choice(["cookie-banner", "notice", "newsletter", "consent"])}" data-main="0"><p>{text(4, 40)}</p></div>',
        lambda: f'<form data-main="0"><p>{text(1, 12)}</p><label>{text(1, 3)}</label><input></form>',
        lambda: f'<{(t := r.choice(["section", "div"]))} {r.choice(["class", "id"])}="comments" data-main="0"><h3>{text(1, 3)}</h3>'
                + "".join(f'<{r.choice(["div", "article"])} class="comment"><p>{text(3, 60)}</p></div>' for _ in range(r.randint(1, 5))) + f"</{t}>",
    ]
    shells = [("<article{}>", "</article>"), ("<main{}>", "</main>"), ('<div class="content"{}>', "</div>"), ('<div id="post-body"{}>', "</div>"),
              ('<section class="entry-content"{}>', "</section>"), ("<main{}><article>", "</article></main>"), ("<article{}><div class=\"text\">", "</div></article>")]
    pages = []
    for _ in range(n):
        start, end = r.choice(shells)
        body = [f"<h1>{text(2, 10)}</h1>", *(para() for _ in range(r.randint(1, 8)))]
        if r.random() < 0.4:
            body.insert(r.randint(1, len(body)), r.choice(others)())
        if r.random() < 0.2:
            body[0] = f"<header>{body[0]}</header>"
        around = [r.choice(others)() for _ in range(r.randint(1, 5))]
        around.insert(r.randint(0, len(around)), start.format(' data-main="1"') + "".join(body) + end)
        pages.append(f'<html><head><title>{text(2, 8)}</title></head><body data-main="0">{"".join(around)}<footer data-main="0">{text(3, 20)}</footer></body></html>')
    return pages


def main_text(html: str | None, weights: np.ndarray, pair: np.ndarray) -> str:
    """The content blocks in page order, parted by an empty line."""
    if not html:
        return ""
    tree = PageTree(html)
    content, _ = marginals([n.parent for n in tree.nodes], tree.features() @ weights, pair)
    return "\n\n".join(text for node, text in tree.blocks if content[node] > 0.5)


def extract(pages: DataFrame, labelled: list[str] | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row for each page: page_id, url, text, n_chars.

    NULL and empty pages, and pages without main text, give an empty text.
    Character references are decoded and white space inside a block becomes
    one space. Repeated rows are treated alike; an empty table gives none.
    """
    weights, pair = fit(labelled or labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), weights, pair) for x in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
