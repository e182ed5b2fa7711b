"""Token ids on disk: documents compressed one by one with a shared dictionary.

A store is a folder with two Parquet tables. ``shards`` holds rows of up to
a few thousand documents in ascending identifier order: their compressed ids
end to end in ``payload`` and, beside it, each document's identifier, byte
offset and token count. ``dictionary`` holds the shared Zstandard dictionary;
each shard names it by hash. One short document can so be read by its offset
without decompressing its neighbours.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import WordIds, row_key

SHARDS = ("part int, start long, n_tokens long, first_id long, last_id long, dictionary_sha256 string, doc_ids array<long>, "
          "offsets array<long>, counts array<long>, payload binary")
TOKENS = "part int, doc_id long, before long, n_tokens long, ids_crc32 long"


def train_dictionary(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     documents: int = 1000, longest: int = 20_000, size: int = 65_536, end_id: int = 2) -> bytes:
    """A Zstandard dictionary from the ids of at most ``documents`` sampled texts of up to ``longest`` characters.

    Too few texts to learn from give an empty dictionary, with which plain compression is used.
    """
    n = docs.count()
    part = docs.select(text_col).where(F.length(text_col).between(1, longest))
    if n > 2 * documents:
        part = part.sample(2 * documents / n, seed=1)
    end = np.array([end_id], np.uint32).tobytes()
    samples = [ids + end for ids in WordIds.load(tokenizer).encode(r[0] for r in part.limit(documents).collect())]
    try:
        return zstandard.train_dictionary(min(size, max(256, sum(map(len, samples)) // 8)), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2, level: int = 3, shard_bytes: int = 4 << 20) -> str:
    """Encode every text, append ``end_id`` and write the store ``path`` in ascending identifier order.

    NULL texts count as empty and hold only the end id. Rows with equal
    identifiers stand side by side, ordered by a hash of their text. NULL
    identifiers come first. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    trained = train_dictionary(docs, tokenizer, id_col, text_col, end_id=end_id)
    name = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(name, bytearray(trained))], "sha256 string, data binary").write.parquet(f"{path}/dictionary")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordIds.load(tokenizer), TaskContext.get().partitionId()
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                            ("dictionary_sha256", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                            ("offsets", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("payload", pa.binary())])
        end = np.array([end_id], np.uint32).tobytes()
        ids, offsets, counts, blobs, at, start = [], [], [], [], 0, 0

        def row():
            known = [i for i in ids if i is not None]
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_tokens": sum(counts), "first_id": min(known, default=None), "last_id": max(known, default=None),
                "dictionary_sha256": name, "doc_ids": ids, "offsets": offsets, "counts": counts,
                "payload": b"".join(blobs)}], schema=schema)

        for batch in batches:
            for doc_id, code in zip(batch["doc_id"].to_pylist(), words.encode(x.as_py() for x in batch["text"])):
                blob = packer.compress(code + end)
                ids.append(doc_id)
                offsets.append(at)
                counts.append(len(code) // 4 + 1)
                blobs.append(blob)
                at += len(blob)
                if at >= shard_bytes:
                    yield row()
                    start += sum(counts)
                    ids, offsets, counts, blobs, at = [], [], [], [], 0
        if ids:
            yield row()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                           row_key(F.col(text_col)).alias("key"))
               .repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key").select("doc_id", "text"))
    ordered.mapInArrow(shards, SHARDS).write.parquet(f"{path}/shards")
    return path


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r.sha256: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _unpacker(known: dict[str, bytes], name: str) -> zstandard.ZstdDecompressor:
    if hashlib.sha256(known[name]).hexdigest() != name:
        raise ValueError("the store's dictionary does not match its hash")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known[name]) if known[name] else None)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole store back: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""
    known = _dictionaries(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                unpacker, payload = _unpacker(known, shard["dictionary_sha256"]), memoryview(shard["payload"])
                ends = [*shard["offsets"][1:], len(payload)]
                raw = [unpacker.decompress(payload[a:b]) for a, b in zip(shard["offsets"], ends)]
                counts = np.array([len(x) // 4 for x in raw], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(raw), shard["part"], np.int32)), pa.array(shard["doc_ids"], pa.int64()),
                     pa.array(shard["start"] + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array([zlib.crc32(x) for x in raw], pa.int64())],
                    names=["part", "doc_id", "before", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each writing task
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    tokens = shards.mapInArrow(read, TOKENS)
    return tokens.join(before, "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The token ids of each row of one document, decompressing nothing else of its shard."""
    known, found = _dictionaries(spark, path), []
    near = spark.read.schema(SHARDS).parquet(f"{path}/shards").where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    at = F.explode(F.arrays_zip("doc_ids", "offsets", F.array_append(F.slice("offsets", 2, F.size("offsets")), F.octet_length("payload").cast("long")).alias("ends")))
    near = near.select("dictionary_sha256", "payload", at.alias("d")).where(F.col("d.doc_ids") == doc_id)
    blob = F.expr("substring(payload, cast(d.offsets + 1 as int), cast(d.ends - d.offsets as int))")
    for row in near.select("dictionary_sha256", blob.alias("blob")).collect():
        found.append(np.frombuffer(_unpacker(known, row.dictionary_sha256).decompress(bytes(row.blob)), "<u4").tolist())
    return found
