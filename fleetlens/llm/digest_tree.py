"""Exact deduplication: digests of texts, grouped up a tree of partitions.

Every partition of the input makes one run: a row of (digest, best
identifier, count) for each text it holds. In each round the runs of
neighbouring partitions are grouped by digest, ``fan_in`` at a time, until one
row remains for each digest. Runs are not sorted or merged in order: Spark's
hash aggregation needs no order and spreads the digests over all tasks. A run
holds a text once however often its partition repeats it, so a text that a
third of all rows share still reaches each task only ``fan_in`` times a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 fan_in: int = 16) -> DataFrame:
    """One row for each input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; NULL counts as empty. Two texts count as
    equal only if SHA-256, a second hash and the length all agree. ``keep``
    says whether the smallest or the largest identifier of equal texts stays.
    Rows with a NULL identifier never win over others; a group of only such
    rows has a NULL ``keep_id`` and keeps them. Rows that repeat the winning
    identifier with the same text are all marked kept. An empty table gives
    an empty result; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                    F.xxhash64(text).alias("second"), F.octet_length(text).alias("bytes"),
                    F.spark_partition_id().alias("run")), "digest-runs")
    text_key = ["text_sha256", "second", "bytes"]
    best = F.min if keep == "smallest" else F.max
    last_run = digests.agg(F.max("run")).first()[0] or 0

    runs = digests.groupBy(*text_key, "run").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    while last_run > 0:
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy(*text_key, "run").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        last_run //= fan_in

    copies = runs.where("group_size > 1").drop("run")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(copies, text_key, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; columns and whole rows otherwise unchanged.

    Of rows that repeat both identifier and text, one stays.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("none")).alias("_id")
    stay = group_copies(docs, id_col, text_col, keep).where("kept").select(name("doc_id"), F.col("text_sha256").alias("_sha")).distinct()
    marked = docs.select("*", name(id_col), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("_sha"))
    return marked.join(stay, ["_id", "_sha"], "left_semi").dropDuplicates(["_id", "_sha"]).select(docs.columns)
