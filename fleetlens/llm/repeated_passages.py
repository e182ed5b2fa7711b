"""Removal of passages that earlier documents already hold.

Every window of ``size`` words gets a Rabin-Karp hash, rolled along the
document. Spark brings equal hashes of the whole corpus together and finds
the smallest document of each. Windows of later documents are repeats; they
merge into maximal intervals of words, which are removed.

A task sends its windows in packed arrays, one for each hash range. Of a
window that many of its documents share it sends only the first document's;
the others are already known to be repeats. So a passage in a third of all
documents costs one entry for each task. Two different windows are taken for
equal only if their 64-bit hashes collide, at odds of about n * n / 2**65 for
n windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import BASE, MASK, from_planes, mixed, planes, row_key, word_hashes

ENTRIES = "ids binary, keys binary, counts binary, positions binary"
PACKED = f"range long, repeats boolean, hashes binary, {ENTRIES}"
FOUND = f"part long, {ENTRIES}"
INTERVALS = "doc_id long, key long, firsts array<long>, ends array<long>"
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def packed_entries(ids: np.ndarray, keys: np.ndarray, positions: np.ndarray) -> dict[str, bytes]:
    """Word positions with their documents, ordered by document: steps between positions compress to about a byte."""
    starts = _runs(ids, keys)
    return {"ids": ids[starts].tobytes(), "keys": keys[starts].tobytes(),
            "counts": planes(np.diff(np.append(starts, len(ids))).astype(np.uint32)),
            "positions": planes(np.diff(positions.astype(np.uint32), prepend=np.uint32(0)))}


def unpacked_entries(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = from_planes(row["counts"], np.uint32)
    return (np.repeat(np.frombuffer(row["ids"], np.int64), counts), np.repeat(np.frombuffer(row["keys"], np.int64), counts),
            np.cumsum(from_planes(row["positions"], np.uint32), dtype=np.uint32))


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _slices(starts: np.ndarray, n: int):
    return zip(starts.tolist(), [*starts[1:].tolist(), n])


class WindowHasher:
    """Rabin-Karp hashes of all windows of ``size`` words, as differences of running sums modulo 2**64."""

    def __init__(self, size: int):
        self.size, self.up, self.down = size, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        n = len(words)
        if n < self.size:
            return np.empty(0, np.uint64)
        if len(self.up) < n:
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * n, x, np.uint64))])
                                  for x in (BASE, pow(BASE, -1, MASK + 1)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes(words) * self.down[:n])])
        return mixed((sums[self.size:] - sums[:-self.size]) * self.up[:n - self.size + 1])


def repeated_intervals(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text",
                       task_windows: int = 2_000_000, range_chars: int = 12_000_000) -> DataFrame:
    """Maximal intervals of words that documents with smaller identifiers hold too: doc_id, key, firsts, ends.

    One row for each document that has any; ``key`` tells rows of equal
    identifiers apart. Words are counted from 0 and ``ends`` are exclusive.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), row_key(F.col(text_col)).alias("key"), F.col(text_col).cast("binary").alias("text"))
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = chars // range_chars + 1  # grows with the input, so that one range always fits a task
    schema = pa.schema([("range", pa.int64()), ("repeats", pa.bool_()),
                        *((c, pa.binary()) for c in ("hashes", "ids", "keys", "counts", "positions"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(size)

        def packed(ids, keys, hashes):
            h = np.concatenate(hashes)
            n = [len(x) for x in hashes]
            ids, keys = np.repeat(np.array(ids, np.int64), n), np.repeat(np.array(keys, np.int64), n)
            position = np.concatenate([np.arange(k) for k in n])
            # Of equal windows, only the smallest document's can be new; the others are repeats whatever else is found.
            order = np.argsort(h, kind="stable")
            starts = _runs(h[order])
            later = np.empty(len(h), bool)
            if len(h):
                later[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(h))))
            group = ((h >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)) * np.uint64(2) + later
            order = np.argsort(group, kind="stable")
            for a, b in _slices(_runs(group[order]), len(order)):
                at = order[a:b]
                repeats = bool(later[at[0]])
                yield {"range": int(group[at[0]]) // 2, "repeats": repeats, "hashes": b"" if repeats else h[at].tobytes(),
                       **packed_entries(ids[at], keys[at], position[at])}

        ids, keys, hashes, waiting = [], [], [], 0
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
                found = hasher(text.as_py().split())
                if len(found):
                    ids.append(doc_id)
                    keys.append(key)
                    hashes.append(found)
                    waiting += len(found)
                if waiting >= task_windows:
                    yield pa.RecordBatch.from_pylist(list(packed(ids, keys, hashes)), schema=schema)
                    ids, keys, hashes, waiting = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist(list(packed(ids, keys, hashes)), schema=schema)

    def compare(group: pa.Table) -> pa.Table:
        rows = group.drop_columns(["range"]).to_pylist()
        ids, keys, positions = map(np.concatenate, zip(*map(unpacked_entries, rows)))
        repeats = np.concatenate([np.full(len(unpacked_entries(r)[0]), r["repeats"]) for r in rows])
        new = np.flatnonzero(~repeats)
        h = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
        order = np.argsort(h, kind="stable")
        if len(h):
            starts, own = _runs(h[order]), ids[new[order]]
            repeats[new[order]] = own > np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(h))))
        ids, keys, positions = ids[repeats], keys[repeats], positions[repeats]
        part = (mixed(ids.view(np.uint64) ^ keys.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.lexsort((positions, keys, ids, part))
        cuts = _slices(_runs(part[order]), len(order))
        found = [{"part": int(part[order[a]]), **packed_entries(ids[order[a:b]], keys[order[a:b]], positions[order[a:b]])} for a, b in cuts]
        return pa.Table.from_pylist(found, pa.schema([("part", pa.int64()), *((c, pa.binary()) for c in ("ids", "keys", "counts", "positions"))]))

    def merge(group: pa.Table) -> pa.Table:
        ids, keys, positions = map(np.concatenate, zip(*map(unpacked_entries, group.drop_columns(["part"]).to_pylist())))
        order = np.lexsort((positions, keys, ids))
        ids, keys, positions = ids[order], keys[order], positions[order].astype(np.int64)
        starts = _runs(ids, keys)
        spans = [removal_intervals(positions[a:b], size) for a, b in _slices(starts, len(ids))]
        lists = pa.list_(pa.int64())
        return pa.table({"doc_id": ids[starts], "key": keys[starts], "firsts": pa.array([f for f, _ in spans], lists),
                         "ends": pa.array([e for _, e in spans], lists)})

    found = rows.mapInArrow(pack, PACKED).groupBy("range").applyInArrow(compare, FOUND)
    return found.groupBy("part").applyInArrow(merge, INTERVALS)


def removal_intervals(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and exclusive ends of the maximal intervals covered by windows at the sorted ``starts``."""
    cuts = np.flatnonzero(np.diff(starts) > size)
    return np.append(starts[:1], starts[cuts + 1]), np.append(starts[cuts], starts[-1:]) + size


def remove_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: doc_id, n_words, n_removed, kept_text (kept words joined by one space).

    Words are runs of characters other than ASCII white space. A word is
    removed if a window of ``size`` words that covers it also starts in a
    document with a smaller identifier, judged on the whole input. Documents
    under ``size`` words and NULL texts lose nothing. Rows that share an
    identifier do not remove each other's words; rows with a NULL identifier
    neither lose words nor count against others. An empty table gives none.
    """
    repeats = repeated_intervals(docs, size, id_col, text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(F.col(text_col)).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, firsts, ends in zip(batch["text"], batch["firsts"].to_pylist(), batch["ends"].to_pylist()):
                words = text.as_py().split()
                kept, at = [], 0
                for first, end in zip(firsts or [], ends or []):
                    kept += words[at:first]
                    at = end
                kept += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept_text"])

    return rows.join(repeats, ["doc_id", "key"], "left").select("doc_id", "text", "firsts", "ends").mapInArrow(cut, RESULT)
