"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard coefficient of their sets reaches a
percentage. Documents with equal sets are one node. Sets that link must share
one of their first shingles in a common order, so only nodes that meet under
such a shingle are compared; common shingles come last in that order.

Shingles are also hashed into groups. A node's counts by group are a point,
and the summed coordinate minima of two points bound the overlap of their
sets. Points that meet form R-trees, whose corners rule out whole pages.
Pairs that survive are verified on the shingles themselves.

Of counts in many more groups only the parity is kept, one bit each. Where two
sets differ in it, they differ in at least one shingle, so the number of such
bits bounds their difference from below.

First every node is only compared with a few fixed others, which joins
clusters of near copies without listing their pairs. Then each task links what
it finds close under a shingle by the fewest pairs that connect it. At last all
pairs under a shingle that still lie in different components are searched, so
no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import BASE, from_planes, mixed, planes, row_key, stored, word_hashes

#: Groups that shingles are hashed into: a few for the pages of a tree, more for its points.
GROUPS, PAIR_GROUPS = 64, 256
#: Groups known by parity: so many travel with every node, and large sets have more.
BITS, MOST_BITS = 1024, 1 << 20
#: Counts that travel with every node are rounded up to one of these, in 4 bits; the last stands for any greater count.
STEPS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 13, 17, 24, 36, 60, 1 << 28], np.uint32)
#: Bits of the bitmap that picks texts to verify: 2 MB, whatever the corpus.
MARKS = 1 << 24
FEATURES = "doc_id long, key long, node long, n long, counts binary, parity binary, fine binary, prefix binary"
SHARED = "shingle long, node long, pivot long"


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text in lower case (A-Z only); a shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    h = np.full(n, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        h = mixed((h + words[k:k + n]) * np.uint64(BASE))
    return np.unique(h)


def group_counts(shingles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint32)


def rounded_counts(shingles: np.ndarray) -> bytes:
    """Counts by group, never less than the true ones, two in a byte."""
    steps = np.searchsorted(STEPS, group_counts(shingles, PAIR_GROUPS)).astype(np.uint8)
    half = PAIR_GROUPS // 2
    return (steps[:half] | steps[half:] << 4).tobytes()


def points_of(column: pa.Array) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PAIR_GROUPS // 2)
    return STEPS[np.concatenate([packed & 15, packed >> 4], 1)]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """The parity of the counts by group, in bytes; large sets have about two groups or more for each shingle."""
    groups = min(max(BITS, 1 << (2 * len(shingles) - 1).bit_length()), MOST_BITS) if len(shingles) else BITS
    return np.packbits(group_counts(shingles, groups).astype(np.uint8) & 1)


def folded_bits(bits: np.ndarray, size: int) -> np.ndarray:
    """The parity in fewer groups, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), 0)


def near_enough(a: np.ndarray, b: np.ndarray, size_a, size_b, percent: int, likely: bool = False) -> np.ndarray:
    """Whether parities leave room for a link: sets differ in at least as many shingles as their parities.

    With ``likely``, whether they differ no more than those of two sets that just link would on average.
    """
    differ, most = np.bitwise_count(a ^ b).sum(-1, dtype=np.int64), (100 - percent) * (size_a + size_b)
    if likely:
        groups = 8 * a.shape[-1] * a.itemsize
        return differ <= groups / 2 * -np.expm1(-2 * most / (100 + percent) / groups)
    return (100 + percent) * differ <= most


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(F.col(text_col)).alias("key"), text.cast("binary").alias("text"))


def common_shingles(rows: DataFrame, width: int, documents: int = 8_000, at_most: int = 200_000) -> np.ndarray:
    """Shingles that several of a bounded sample of documents have, the commonest last. They only set an order."""
    n = rows.count()
    part = rows.sample(documents / n, seed=1) if n > documents else rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), width).view(np.int64) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets) if sets else [], pa.int64())], names=["shingle"])

    often = part.select("text").mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 3")
    return np.array([r[0] for r in often.orderBy(F.desc("count"), "shingle").limit(at_most).collect()][::-1], np.int64).view(np.uint64)


def nodes_of(rows: DataFrame, common: np.ndarray, percent: int, width: int) -> DataFrame:
    """Each document's node, set size, group counts and first shingles; a task gives these shingles once for each node."""
    order = np.argsort(common)
    known = common[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            out = []
            for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
                s = shingle_set(text.as_py(), width)
                node, n = xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63), len(s)
                prefix = s[:0]
                if n and node not in seen and doc_id is not None:
                    seen.add(node)
                    rank = np.zeros(n, np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        rank = np.where(known[at] == s, order[at] + 1, 0)
                    prefix = s[np.argsort(rank, kind="stable")][:n - -(-percent * n // 100) + 1]
                bits = parity_bits(s)
                out.append({"doc_id": doc_id, "key": key, "node": node, "n": n, "counts": rounded_counts(s), "parity": folded_bits(bits, BITS // 8).tobytes(),
                            "fine": bits.tobytes() if len(bits) > BITS // 8 else None, "prefix": prefix.tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([(c, pa.int64()) for c in ("doc_id", "key", "node", "n")] + [(c, pa.binary()) for c in ("counts", "parity", "fine", "prefix")]))

    return rows.mapInArrow(run, FEATURES)


def shared_shingles(features: DataFrame, common: np.ndarray, ranges: int, salts: int = 16) -> DataFrame:
    """First shingles that several nodes have: shingle, node, pivot (the smallest node met).

    Shingles travel in packed arrays, by hash range. Common ones are dealt
    over ``salts`` ranges, each with a pivot of its own.
    """
    known = np.sort(common)

    def is_common(h: np.ndarray) -> np.ndarray:
        return known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h if len(known) else np.zeros(len(h), bool)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(x.as_py(), np.uint64) for x in batch["prefix"]]
            h = np.concatenate(parts) if parts else np.empty(0, np.uint64)
            node = np.repeat(batch["node"].to_numpy(), [len(p) for p in parts])
            salt = np.where(is_common(h), node.view(np.uint64) % np.uint64(salts) + np.uint64(1), np.uint64(0))
            at = mixed(h + salt * np.uint64(BASE)) % np.uint64(ranges)
            order = np.argsort(at, kind="stable")
            cuts = np.flatnonzero(np.diff(at[order])) + 1
            rows = [{"range": int(at[g[0]]), "shingles": h[g].tobytes(), "counts": planes(np.diff(np.flatnonzero(np.diff(node[g], prepend=node[g[0]] ^ 1, append=node[g[-1]] ^ 1))).astype(np.uint32)),
                     "nodes": node[g][np.diff(node[g], prepend=node[g[0]] ^ 1) != 0].tobytes()} for g in np.split(order, cuts) if len(g)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("range", pa.int64()), ("shingles", pa.binary()), ("counts", pa.binary()), ("nodes", pa.binary())]))

    def meet(group: pa.Table) -> pa.Table:
        rows = group.drop_columns(["range"]).to_pylist()
        h = np.concatenate([np.frombuffer(r["shingles"], np.uint64) for r in rows])
        node = np.concatenate([np.repeat(np.frombuffer(r["nodes"], np.int64), from_planes(r["counts"], np.uint32)) for r in rows])
        order = np.lexsort((node, h))
        h, node = h[order], node[order]
        new = np.concatenate([[True], (h[1:] != h[:-1]) | (node[1:] != node[:-1])])
        h, node = h[new], node[new]
        starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
        sizes = np.diff(np.append(starts, len(h)))
        pivot, keep = np.repeat(node[starts], sizes), (np.repeat(sizes, sizes) > 1) | is_common(h)
        return pa.table({"shingle": h[keep].view(np.int64), "node": node[keep], "pivot": pivot[keep]})

    packed = features.where("length(prefix) > 0").select("node", "prefix").mapInArrow(pack, "range long, shingles binary, counts binary, nodes binary")
    return packed.groupBy("range").applyInArrow(meet, SHARED)


def may_link(a: np.ndarray, b: np.ndarray, size_a, size_b, percent: int) -> np.ndarray:
    """Whether points leave room for a link: overlap is at most the sum of coordinate minima."""
    return (100 + percent) * np.minimum(a, b).sum(-1, dtype=np.int64) >= percent * (size_a + size_b)


def tree_pairs(points: np.ndarray, parities: np.ndarray, sizes: np.ndarray, components: np.ndarray, blocks: np.ndarray, percent: int,
               likely: bool = False, page: int = 32) -> Iterator[tuple[int, int]]:
    """Pairs of different components that may link, by an R-tree over the points in order of size.

    A page's upper corner bounds the overlap with all its points. If the
    points come from two blocks, only pairs across them are wanted. A caller
    may join components between two pairs; pairs within them are then left out.
    With ``likely``, so are pairs that could link but probably don't.
    """
    order = np.argsort(sizes, kind="stable")
    starts = np.arange(0, len(order), page)
    # Pages are compared in fewer dimensions, each the sum of several groups.
    folded = points.reshape(len(points), -1, min(GROUPS, points.shape[1])).sum(1, dtype=np.int64)
    corners = np.maximum.reduceat(folded[order], starts)
    smallest = sizes[order[starts]]
    across = len(np.unique(blocks)) > 1
    for rank, i in enumerate(order):
        # Partners come later in order and are at most 100 / percent times as large.
        pages = np.flatnonzero((starts + page > rank) & (percent * smallest <= 100 * sizes[i]))
        pages = pages[may_link(corners[pages], folded[i], smallest[pages], sizes[i], percent)]
        if not len(pages):
            continue
        later = (starts[pages][:, None] + np.arange(page)).ravel()
        js = order[later[(later > rank) & (later < len(order))]]
        js = js[(components[js] != components[i]) & ((blocks[js] != blocks[i]) | (not across))]
        js = js[near_enough(parities[js], parities[i], sizes[js], sizes[i], percent, likely)]
        for j in js[may_link(points[js], points[i], sizes[js], sizes[i], percent)]:
            if components[i] != components[j]:
                yield int(i), int(j)


def with_components(shared: DataFrame, components: DataFrame) -> DataFrame:
    rows = shared.select("shingle", "node").join(components, "node", "left")
    return rows.withColumn("component", F.coalesce("component", "node"))


class Joined:
    """Which components the pairs found so far in a task connect."""

    def __init__(self) -> None:
        self.to: dict[int, int] = {}

    def of(self, component: int) -> int:
        while (up := self.to.get(component, component)) != component:
            self.to[component] = self.to.get(up, up)
            component = up
        return component

    def all_of(self, components: np.ndarray) -> np.ndarray:
        different, at = np.unique(components, return_inverse=True)
        return np.array([self.of(int(c)) for c in different], np.int64)[at]


def pairs_across(shared: DataFrame, nodes: DataFrame, components: DataFrame, percent: int, fewest: bool, block: int = 2048) -> DataFrame:
    """Pairs of nodes under a common shingle that may link and lie in different components: a, b.

    With ``fewest`` these are pairs that probably link; a task leaves out those
    whose ends it has already connected, and large groups are only searched
    block by block. Otherwise these are all pairs.
    """
    rows = with_components(shared, components)
    mixed_groups = rows.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("met"),
                                               F.bit_xor(F.xxhash64("node")).alias("nodes")).where("least != most")
    # Shingles of one passage often have the same nodes, which then meet once.
    mixed_groups = mixed_groups.groupBy("least", "most", "met", "nodes").agg(F.min("shingle").alias("shingle")).select("shingle", "met")
    # A large group is cut into blocks, and each two blocks meet in a task of their own.
    blocks = F.ceil(F.col("met") / block).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.array("own") if fewest else F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    rows = (rows.join(mixed_groups, "shingle").withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(others))
            .join(nodes.select("node", "n", "counts", "parity"), "node")
            .select("shingle", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "node", "component", "n", "counts", "parity"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, seen, joined = None, set(), Joined()
        for batch in _with_end(batches):
            table = pa.Table.from_batches([x for x in (rest, batch) if x is not None]).combine_chunks() if batch is not None or rest is not None else None
            if table is None or not len(table):
                continue
            keys = np.stack([table[c].to_numpy() for c in ("shingle", "lo", "hi")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            end = (int(cuts[-1]) if len(cuts) else 0) if batch is not None else len(table)
            rest = table.slice(end).to_batches()[0] if end < len(table) else None
            if not end:
                continue
            points = points_of(table["counts"][:end])
            parities = np.frombuffer(b"".join(table["parity"][:end].to_pylist()), np.uint64).reshape(end, -1)
            node, size, component, own = (table[c].to_numpy() for c in ("node", "n", "component", "own"))
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(table)]):
                if b > end or b - a < 2:
                    continue
                parts = joined.all_of(component[a:b])
                for i, j in tree_pairs(points[a:b], parities[a:b], size[a:b], parts, own[a:b], percent, likely=fewest):
                    pair = tuple(sorted((int(node[a + i]), int(node[a + j]))))
                    if fewest:
                        joined.to[int(parts[j])] = int(parts[i])
                        parts[parts == parts[j]] = parts[i]
                    if pair not in seen:
                        seen.add(pair)
                        found.append(pair)
            if len(seen) > 1_000_000 or len(joined.to) > 1_000_000:
                seen, joined = set(), Joined()
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    key = ["shingle", "lo", "hi"]
    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(search, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def in_reach(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parities leave room for a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for n, a, b in zip((batch["n_a"].to_numpy() + batch["n_b"].to_numpy()).tolist(), batch["at_a"], batch["at_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
                size = min(len(a), len(b))
                good.append(bool(near_enough(folded_bits(a, size), folded_bits(b, size), n, 0, percent)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.coalesce("fine", "parity").alias(f"at_{end}")), end)
        if end == "b":
            pairs = pairs.where((percent * F.col("n_a") <= 100 * F.col("n_b")) & (percent * F.col("n_b") <= 100 * F.col("n_a")))
    return pairs.select("a", "b", "n_a", "n_b", "at_a", "at_b").mapInArrow(run, "a long, b long")


def marks(keys: DataFrame, tasks: int = 8) -> np.ndarray:
    """A bitmap of fixed size that marks hashed keys; a few other keys may be marked too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS, bool)
        for batch in batches:
            bits[batch["key"].to_numpy().view(np.uint64) % np.uint64(MARKS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["bits"])

    parts = [np.frombuffer(r.bits, np.uint8) for r in keys.repartition(tasks).mapInArrow(run, "bits binary").collect()]
    return np.bitwise_or.reduce(parts) if parts else np.zeros(MARKS // 8, np.uint8)


def sets_of(rows: DataFrame, marked: np.ndarray, width: int) -> DataFrame:
    """Shingle sets of the marked rows: doc_id, key, shingles. Other texts are read but never shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(marked).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[batch["key"].to_numpy().view(np.uint64) % np.uint64(MARKS)]))
            sets = pa.array([shingle_set(x.as_py(), width).tobytes() for x in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], sets], names=["doc_id", "key", "shingles"])

    return rows.mapInArrow(run, "doc_id long, key long, shingles binary")


def verified(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs whose shingle sets truly reach the percentage."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append((100 + percent) * both >= percent * (len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = ends.join(nodes.select("node", "doc_id", "key"), "node")
    sets = sets_of(rows, marks(ends.select("key")), width).dropDuplicates(["doc_id", "key"]).join(ends, ["doc_id", "key"])
    known = stored(sets.select("node", "shingles"), "shingle-sets")
    both = (pairs.join(known.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: node, component (one of its nodes).

    In each round every node joins its smallest neighbour and links are drawn
    anew between what they joined. Nodes are hashes, so chains of joins stay
    short and rounds grow with the logarithm of the largest component.
    """
    links = stored(links, "links")
    components = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("component"), F.least("a", "to").alias("to")), "joined")
        components = stored(components.join(joined, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        to = lambda c: joined.select(F.col("component").alias(c), F.col("to").alias(f"to_{c}"))
        links = stored(links.join(to("a"), "a").join(to("b"), "b").where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    return components


def connected_further(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links; only links between different components are searched again."""
    of = lambda end: components.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected(between.where("a != b").distinct()).select(F.col("node").alias("component"), F.col("component").alias("to"))
    new = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(components, "node", "left_anti")
    known = components.select("node", "component").union(new.select("node", F.col("node").alias("component")))
    return stored(known.join(joined, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")


def link_documents(docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text",
                   range_chars: int = 40_000_000, with_key: bool = False) -> DataFrame:
    """One row for each input row: doc_id, n_shingles, component_id (smallest identifier reachable by links).

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Texts without words have no shingles and link with nothing. Rows
    that share an identifier are documents of their own. Rows with a NULL
    identifier link with nothing and have a NULL component. An empty table
    gives none. Hashes of 64 bits stand for shingles and sets.
    ``with_key`` adds ``key``, a hash of the text that tells rows apart.
    """
    rows = _rows(docs, id_col, text_col)
    common = common_shingles(rows, width)
    features = stored(nodes_of(rows, common, percent, width), "shingle-features")
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = stored(shared_shingles(features, common, chars // range_chars + 1), "shared-shingles")
    nodes = stored(features.where("n > 0 and doc_id is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "key")).alias("first"), F.first("n").alias("n"), *(F.first(c).alias(c) for c in ("counts", "parity", "fine"))).select("node", "first.*", "n", "counts", "parity", "fine"), "nodes")

    pivots = shared.select("shingle", F.col("pivot").alias("node")).distinct()
    tops = pivots.groupBy("shingle").agg(F.min("node").alias("top"), F.count("*").alias("salted")).where("salted > 1")
    star = shared.select(F.col("pivot").alias("a"), F.col("node").alias("b")).union(pivots.join(tops, "shingle").select("top", "node"))
    star_pairs = stored(in_reach(star.where("a != b").distinct(), nodes, percent), "star-pairs")
    links = stored(verified(star_pairs, nodes, rows, percent, width), "near-links")
    components = connected(links)
    for fewest in (True, False):
        found = stored(in_reach(pairs_across(shared, nodes, components, percent, fewest), nodes, percent), "pairs-across")
        if not found.isEmpty():
            components = connected_further(components, stored(verified(found, nodes, rows, percent, width), "near-links"))

    labels = nodes.join(components, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = components.join(labels, "component").select("node", "component_id")
    alone = nodes.select("node", F.col("doc_id").alias("first_id"))
    known = alone.join(labels, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    found = features.select("doc_id", "key", "n", "node").join(known, "node", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
                        *(["key"] if with_key else []))


def keep_one_of_each(docs: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest identifier of each component; columns unchanged.

    Rows without words or identifier stay.
    """
    found = link_documents(docs, percent, width, id_col, text_col, with_key=True)
    linked = found.where("doc_id != component_id").select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).distinct()
    marked = docs.select("*", F.col(id_col).cast("long").alias("_id"), row_key(F.col(text_col)).alias("_key"))
    return marked.join(linked, ["_id", "_key"], "left_anti").select(docs.columns)
