"""The corpus pipeline: clean, deduplicate, mask and pack documents for training.

Each stage takes the session, the documents that the stage before kept, and
the data folder. Its result is written as Parquet and read back by the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import digest_tree, line_quality, personal_data, sequence_packing, shingle_join
from fleetlens.llm.common import stored, table, tokenizer_path


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or lose most of their text."""
    return _measured(line_quality.keep_clean(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of identical texts."""
    return digest_tree.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by three quarters of their five-word shingles."""
    return shingle_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    return _measured(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences of 4096 tokens."""
    return sequence_packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("exact dedup", drop_exact_copies),
    ("near-copy join", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
