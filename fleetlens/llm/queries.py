"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (digest_tree, hamming_links, licence_match, line_quality, page_text, personal_data, phrase_trie, pivot_clusters,
                           prefix_encoder, repeated_passages, sequence_packing, shingle_join, token_shards)
from fleetlens.llm.common import table, tokenizer_path
from fleetlens.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one of its identical copies that stays: the largest doc_id."""
    return digest_tree.group_copies(table(spark, data_dir, "documents"), keep="largest")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read every document's place and checksum back."""
    path = new_run_dir(spark, "tokens")
    token_shards.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_path(VOCABULARY), end_id=2)
    return token_shards.token_index(spark, path)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words stand in 50-word passages of earlier documents, and a digest of the rest."""
    found = repeated_passages.remove_repeats(table(spark, data_dir, "documents"), size=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return sequence_packing.pack(table(spark, data_dir, "documents"), tokenizer_path(VOCABULARY), capacity=4096, end_id=1)


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its word and line counts and whether the line-first rules keep it."""
    return line_quality.judge(table(spark, data_dir, "documents")).drop("clean_text")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the licences its notices name."""
    return licence_match.scan_licences(table(spark, data_dir, "documents"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with a SentencePiece vocabulary and decoded back: counts and checksums of ids and texts."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = prefix_encoder.decode_ids(prefix_encoder.encode_texts(table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_tokens", "ids_crc32", F.sha2("text", 256).alias("text_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, counts of the fixed patterns' findings, their digest, and all spans found."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("seeds", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
                        F.sha2(personal_data.span_text("seeds"), 256).alias("base_sha256"), personal_data.span_text("spans").alias("spans"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(table(spark, data_dir, "pages"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its component of near copies: at least 75 % of five-word shingles in common."""
    return shingle_join.link_documents(table(spark, data_dir, "documents"), percent=75, width=5)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return phrase_trie.collocations(table(spark, data_dir, "documents"))


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector, how many others have a cosine of at least 0.95 with it, and its component of such links."""
    return hamming_links.link_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors in eight clusters after ten rounds, with distances and centroid digests."""
    return pivot_clusters.cluster(table(spark, data_dir, "embeddings"), clusters=8, rounds=10)
