"""Links between vectors whose cosine reaches a limit, found through short binary codes.

Iterative quantisation learns rotations on a bounded sample: the signs of a
rotated vector are its code, and each rotation is refined until codes lie
close to the vectors. Parts of the codes are the keys of Hamming tables, and
vectors that share a key in any table meet there. Parts are about as long as
the logarithm of the number of vectors, so tables stay sparse, and tables are
added until the wanted share of drawn neighbours at the limit would meet.
Pairs whose codes are close enough are compared on the vectors themselves.

Dense groups would make pairs by the square of their size. So vectors first
join the bundle of a leader they are linked with. Members within half the
limit's angle of their leader are all linked with each other and are only
counted. Then bundles meet instead of vectors, and what is left to compare
runs in blocks, as matrix products that put out counts for each vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored
from fleetlens.llm.shingle_join import connected
from fleetlens.llm.vectors import matrices

#: Tables in which vectors look for a leader.
LEADER_TABLES = 4
#: More than the rounding error of a cosine.
SLACK = 1e-9


@dataclass
class Codes:
    """Rotations fitted to a sample, the cut of their bits into table keys, and how far linked codes may lie apart."""

    mean: np.ndarray
    rotations: list[np.ndarray]
    width: int
    tables: int
    reach: int

    def bits(self, unit: np.ndarray) -> np.ndarray:
        """One row of bits for each vector; vectors of another length are cut or padded."""
        fitted = np.zeros((len(unit), len(self.mean)))
        n = min(unit.shape[1], len(self.mean))
        fitted[:, :n] = unit[:, :n]
        return np.concatenate([(fitted - self.mean) @ r > 0 for r in self.rotations], 1)

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """The key of each vector in each table."""
        parts = []
        for i in range(self.tables):
            parts.append(bits[:, i * self.width:(i + 1) * self.width] @ (1 << np.arange(self.width, dtype=np.int64)))
        return np.stack(parts, 1)


def units(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are not zero, and these at length 1."""
    top = np.abs(values).max(1)
    good = top > 0
    scaled = values[good] / top[good, None]
    return good, scaled / np.linalg.norm(scaled, axis=1)[:, None]


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, steps: int = 40) -> np.ndarray:
    """Principal axes, at most 64, turned so that the signs of the turned vectors lie closest to them."""
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:64].T
    flat = centred @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = v.T @ u.T
    return axes @ turn


def learn_codes(sample: np.ndarray, n: int, cosine: float, recall: float, seed: int = 1) -> Codes:
    """Codes under which a drawn neighbour at the limit shares a table key with the given probability."""
    rng = np.random.default_rng(seed)
    sample = np.resize(sample, (max(len(sample), 2_000), sample.shape[1]))  # a small sample gets several neighbours each
    mean = sample.mean(0)
    side = rng.normal(size=sample.shape)
    side -= (side * sample).sum(1)[:, None] * sample
    side /= np.maximum(np.linalg.norm(side, axis=1)[:, None], 1e-300)
    neighbour = cosine * sample + np.sqrt(1 - cosine ** 2) * side
    codes = Codes(mean, [], max(8, int(np.ceil(np.log2(max(n, 2)))) - 4), 0, 0)
    expected = np.arccos(cosine) / np.pi
    trial = Codes(mean, [learn_rotation(sample - mean, rng)], 1, 1, 0)
    if (trial.bits(sample) != trial.bits(neighbour)).mean() > 1.5 * expected:
        codes.mean = np.zeros_like(mean)  # vectors crowd around their mean: taking it away would push neighbours apart
    while True:
        # Plain random turns, which any neighbour survives sooner or later, end the search on samples that teach nothing.
        codes.rotations.append(learn_rotation(sample - codes.mean, rng, steps=40 if len(codes.rotations) < 16 else 0))
        if len(codes.rotations) == 16:
            codes.mean = np.zeros_like(mean)
        a, b = codes.bits(sample), codes.bits(neighbour)
        codes.tables = a.shape[1] // codes.width
        if codes.tables:
            meets = np.logical_or.accumulate(codes.keys(a) == codes.keys(b), 1).mean(0)
            if meets[-1] >= recall:
                codes.tables = max(int(np.argmax(meets >= recall)) + 1, min(LEADER_TABLES, codes.tables))
                codes.reach = int(np.quantile((a != b).sum(1), 0.999))
                return codes


def _with_row(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    plain = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    return plain.withColumn("row", F.xxhash64("vec_id", "vector"))


def _sample(rows: DataFrame, size: int) -> np.ndarray:
    """Unit vectors of the rows with the smallest hashes; of several lengths the most frequent."""
    usable = F.forall("vector", lambda x: F.abs(x) < float("inf")) & F.exists("vector", lambda x: x != 0)
    drawn = rows.where(usable).select("row", "vector").orderBy("row").limit(size).toArrow()
    column = drawn["vector"].combine_chunks()
    found = [units(values)[1] for _, values in matrices(column)]
    return max(found, key=len, default=np.empty((0, 1)))


def coded(rows: DataFrame, codes: Codes) -> DataFrame:
    """Code and table keys of every vector that can link: row, code0 ..., keys."""
    words = len(codes.rotations)
    names = [f"code{i}" for i in range(words)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in matrices(batch["vector"]):
                good, unit = units(values)
                if len(unit):
                    bits = codes.bits(unit)
                    each = bits.shape[1] // words
                    parts = [np.packbits(np.pad(bits[:, i * each:(i + 1) * each], ((0, 0), (0, 64 - each))), axis=1).view(np.int64).ravel() for i in range(words)]
                    # Vectors of different lengths never meet: the length is part of the key.
                    keys = (codes.keys(bits) * codes.tables + np.arange(codes.tables)) ^ (values.shape[1] << 44)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * codes.tables, pa.int32()), pa.array(keys.ravel()))
                    yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(at[good])), *map(pa.array, parts), lists], names=["row", *names, "keys"])

    return rows.select("row", "vector").mapInArrow(run, f"row long, {', '.join(f'{n} long' for n in names)}, keys array<long>").distinct()


def apart(a: str, b: str, names: list[str]) -> Column:
    """In how many bits two codes differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{n}").bitwiseXOR(F.col(f"{b}.{n}"))) for n in names])


def bundles(table: DataFrame, rows: DataFrame, codes: Codes, cosine: float) -> DataFrame:
    """Vectors linked with a leader: row, bundle (the leader's row), close (within half the angle of the limit)."""
    names = [f"code{i}" for i in range(len(codes.rotations))]
    keys = table.select("row", *names, F.explode(F.slice("keys", 1, LEADER_TABLES)).alias("key"))
    leaders = keys.groupBy("key").agg(F.min(F.struct("row", *names)).alias("leader"), F.count("*").alias("met")).where("met > 1")
    pairs = keys.alias("k").join(leaders.select(F.col("key").alias("leader_key"), "leader"), F.col("key") == F.col("leader_key"))
    # Half of all neighbours at the limit lie nearer than this, and those of a dense group all do.
    led = pairs.where((F.col("row") != F.col("leader.row")) & (apart("k", "leader", names) <= codes.reach // 2))
    led = led.groupBy("row").agg(F.min("leader.row").alias("bundle"))
    half = np.sqrt((1 + cosine) / 2) + SLACK

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (at, x), (_, y) in zip(matrices(batch["vector"]), matrices(batch["led_by"])):
                c = (units(x)[1] * units(y)[1]).sum(1)
                keep = pa.array(np.flatnonzero(c >= cosine))
                yield pa.RecordBatch.from_arrays([batch[n].take(pa.array(at)).take(keep) for n in ("row", "bundle")] + [pa.array(c >= half).take(keep)], names=["row", "bundle", "close"])

    once = rows.select("row", "vector")
    both = once.join(led, "row").join(once.select(F.col("row").alias("bundle"), F.col("vector").alias("led_by")), "bundle")
    found = stored(both.select("row", "bundle", "vector", "led_by").mapInArrow(compare, "row long, bundle long, close boolean").distinct(), "bundles")
    heads = found.select(F.col("bundle").alias("row")).distinct().join(found.select("row"), "row", "left_anti")
    return found.union(heads.select("row", "row", F.lit(True)))


def bundle_pairs(table: DataFrame, members: DataFrame, codes: Codes) -> DataFrame:
    """Bundles, or single vectors, that meet under a key with codes near enough for a link: a < b."""
    names = [f"code{i}" for i in range(len(codes.rotations))]
    keys = table.join(members.select("row", "bundle"), "row", "left").select(
        F.coalesce("bundle", "row").alias("bundle"), F.when(F.col("bundle").isNull(), 1).otherwise(3).alias("spread"), *names, F.explode("keys").alias("key"))
    met = keys.groupBy("key", "bundle").agg(F.min(F.struct(*names, "spread")).alias("code")).select("key", "bundle", "code.*")
    # A bundle's members lie within twice the reach of each other, so one of them stands for all.
    near = apart("a", "b", names) <= codes.reach * (F.col("a.spread") + F.col("b.spread") - 1)
    pairs = met.alias("a").join(met.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.bundle") < F.col("b.bundle")) & near)
    return pairs.select(F.col("a.bundle").alias("a"), F.col("b.bundle").alias("b")).distinct()


def counted_links(pairs: DataFrame, members: DataFrame, rows: DataFrame, cosine: float, block: int = 256) -> DataFrame:
    """Compare the vectors of each pair of bundles: row, n (links found), a, b (its own bundle and the other)."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("bundle")).distinct()
    mine = wanted.join(members, "bundle", "left").select("bundle", F.coalesce("row", "bundle").alias("row"), F.coalesce("close", F.lit(True)).alias("close"))
    blocks = mine.groupBy("bundle").agg(F.ceil(F.count("*") / block).alias("blocks"))
    vectors = mine.join(blocks, "bundle").join(rows.select("row", "vector"), "row").dropDuplicates(["row"])
    packed = stored(vectors.groupBy("bundle", "close", F.pmod(F.xxhash64("row"), F.col("blocks")).alias("block")).agg(
        F.collect_list(F.struct("row", "vector")).alias("v")).select("bundle", "close", "block", F.col("v.row").alias("rows"), F.col("v.vector").alias("vectors")), "blocks")
    side = lambda s: packed.select(F.col("bundle").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("close", "block", "rows", "vectors")))
    order = lambda s: F.struct(f"close_{s}", f"block_{s}")
    # Inside a bundle each two blocks meet once, and close members are known to be linked.
    met = pairs.join(side("a"), "a").join(side("b"), "b").where("a != b or not (close_a and close_b)").where((F.col("a") != F.col("b")) | (order("a") <= order("b")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"row": [], "n": [], "a": [], "b": []}
            for i in range(len(batch)):
                a, b = batch["a"][i].as_py(), batch["b"][i].as_py()
                x, y = (units(next(matrices(batch[f"vectors_{s}"][i].values))[1])[1] for s in "ab")
                if x.shape[1] != y.shape[1]:
                    continue
                linked = x @ y.T >= cosine
                same = a == b and all(batch[f"{c}_a"][i] == batch[f"{c}_b"][i] for c in ("close", "block"))
                if same:
                    np.fill_diagonal(linked, False)
                for s, own, other, n in (("a", a, b, linked.sum(1)), ("b", b, a, linked.sum(0)))[:1 if same else 2]:
                    hit = np.flatnonzero(n)
                    out["row"] += batch[f"rows_{s}"][i].values.to_numpy()[hit].tolist()
                    out["n"] += n[hit].tolist()
                    out["a"] += [own] * len(hit)
                    out["b"] += [other] * len(hit)
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return met.select("a", "b", "close_a", "close_b", "block_a", "block_b", "rows_a", "rows_b", "vectors_a", "vectors_b").mapInArrow(compare, "row long, n long, a long, b long")


def link_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.97, sample: int = 8_192,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each input row: vec_id, n_links, component_id (smallest identifier reachable by links), kept.

    Every reported link holds on the vectors themselves, in double precision.
    ``recall`` is the expected share of links found at the limit itself;
    closer vectors are found almost always. Vectors that are NULL, zero or
    empty, or hold a NULL or non-finite component, link with nothing, nor do
    vectors of different lengths. Rows that repeat an identifier and vector
    count as one vector and get the same result; rows that share only the
    identifier are vectors of their own. A NULL identifier never names a
    component, unless all of its members lack one. An empty table gives none.
    ``sample`` bounds the rows that the codes are fitted to.
    """
    rows = _with_row(vectors, id_col, vector_col)
    drawn = _sample(rows, sample)
    if not len(drawn):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    codes = learn_codes(drawn, rows.count(), cosine, recall)
    table = stored(coded(rows, codes), "vector-codes")
    members = stored(bundles(table, rows, codes, cosine), "bundle-members")
    mixed_bundles = members.groupBy("bundle").agg(F.count("*").alias("met"), F.count_if("close").alias("near")).where("met > near")
    pairs = stored(bundle_pairs(table, members, codes).union(mixed_bundles.select("bundle", "bundle")), "bundle-pairs")
    found = stored(counted_links(pairs, members, rows, cosine), "vector-links")

    # A bundle hangs together by its leader, which may belong to another bundle itself.
    led = members.select("bundle").distinct().join(members.select(F.col("row").alias("bundle"), F.col("bundle").alias("of")), "bundle").select("bundle", "of")
    links = found.select("a", "b").union(led).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    components = connected(links).select(F.col("node").alias("bundle"), "component")

    close = members.where("close").groupBy("bundle").agg((F.count("*") - 1).alias("others"))
    counts = members.where("close").join(close, "bundle").select("row", F.col("others").alias("n")).union(found.select("row", "n")).groupBy("row").agg(F.sum("n").alias("n"))
    linked = counts.where("n > 0").join(members.select("row", "bundle"), "row", "left").withColumn("bundle", F.coalesce("bundle", "row"))
    linked = linked.join(components, "bundle", "left").select("row", "n", F.coalesce("component", "bundle").alias("component"))
    linked = stored(rows.select("row", "vec_id").distinct().join(linked, "row"), "linked-vectors")
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = linked.join(smallest, "component").select("row", "n", "component_id")
    out = rows.select("row", "vec_id").join(known, "row", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
