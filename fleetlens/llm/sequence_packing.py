"""Packing tokenised documents into sequences of fixed length by best-two-fit.

A bin is filled greedily, longest documents first. Then, while it helps, its
smallest document gives way to two unpacked ones that fill the widened gap
more tightly. What fits depends on lengths alone, and there are at most
``capacity`` different ones, so bins are planned on the table of how many
pieces have each length: a plan line says "this mix of lengths, so many
times". Its size is bounded by the capacity, whatever the corpus. Pieces then
take their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import WordIds, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Mixes of lengths with their multiplicities that use up ``counts`` (pieces by length)."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    lengths = np.arange(capacity + 1)
    while left.any():
        free, gap = left.copy(), capacity
        mix: list[int] = []

        def largest(limit: int) -> int:
            """The largest free length up to ``limit``, or 0."""
            found = free[1:limit + 1].nonzero()[0]
            return int(found[-1]) + 1 if len(found) else 0

        while gap and (best := largest(gap)):
            free[best] -= 1
            mix.append(best)
            gap -= best
        while gap and len(mix) > 1:
            room = gap + mix[-1]
            # For each first length, the largest second one that still fits.
            under = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = lengths[1:room][free[1:room] > 0]
            second = under[room - first]
            second[(second == first) & (free[first] < 2)] = 0
            fill = np.where(second > 0, first + second, 0)
            if not len(fill) or fill.max() <= mix[-1]:
                break
            k = int(fill.argmax())
            free[mix.pop()] += 1
            pair = sorted((int(first[k]), int(second[k])), reverse=True)
            for length in pair:
                free[length] -= 1
            gap = room - sum(pair)
            mix = sorted(mix + pair, reverse=True)
        times = min(int(left[length]) // used for length, used in Counter(mix).items())
        for length in mix:
            left[length] -= times
        plan.append((mix, times))
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode each text, append ``end_id`` and cut it into pieces of at most ``capacity`` tokens."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = WordIds.load(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            rows = []
            for doc_id, code in zip(batch["doc_id"].to_pylist(), words.encode(x.as_py() for x in batch["text"])):
                code += end
                for piece, at in enumerate(range(0, len(code), 4 * capacity)):
                    part = code[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than ``capacity`` are cut. NULL and empty texts give
    a piece holding just the end id; repeated rows are packed each on its own;
    a NULL identifier is carried along. An empty table gives no sequences.
    Sequences are filled without gaps from offset 0.
    """
    spark = docs.sparkSession
    # Written once: ranks are given by task, so all later steps must see the same ones.
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Slot tables, ordered by length and first rank: at most a few entries for each length.
    taken: Counter = Counter()
    slots, sequence = [], 0
    for mix, times in plan_bins(counts, capacity):
        offset = 0
        for length in mix:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    slots.sort()
    by_length = {}
    for length, first, seq, offset in slots:
        by_length.setdefault(length, []).append((first, seq, offset))
    by_length = {k: np.array(v, np.int64).T for k, v in by_length.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            seq, offset = np.empty_like(rank), np.empty_like(rank)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(rows):
                    first, seqs, offsets = by_length[int(length[rows[0]])]
                    k = np.searchsorted(first, rank[rows], "right") - 1
                    seq[rows], offset[rows] = seqs[k] + rank[rows] - first[k], offsets[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(seq), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    # The rank over the whole corpus is the rank within the task plus the pieces of earlier tasks.
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(sizes.select("length", "task", earlier.alias("earlier")), ["length", "task"])
    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank"))
            .mapInArrow(place, PLACED))
