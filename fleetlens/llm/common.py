"""Helpers shared by the corpus operators: words, rolling hashes, token ids and stored intermediate tables."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir

#: ASCII white space separates words; every other character belongs to one.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Odd multiplier of the rolling hashes (arithmetic is modulo 2**64).
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Later steps reread the files, so a lost executor costs one task and not
    the steps before. The files stay until the folder's owner clears it.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(text) -> F.Column:
    """Tells rows apart that share an identifier but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads a rolling hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def planes(a: np.ndarray) -> bytes:
    """The bytes of an array, first those of least weight: high zero bytes then compress away in a shuffle."""
    return a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()


def from_planes(raw: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.frombuffer(raw, np.uint8).reshape(size, -1).T.copy().view(dtype).ravel()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds:
    """Token ids of texts, for tokenizers that drop white space and never merge across it.

    Each distinct run of characters between spaces is encoded once and kept,
    plain words without regard to case and to the marks that follow them.
    After ``limit`` new ones, only those met again since the last time stay.
    Ids are little-endian unsigned 32-bit integers.
    """

    _loaded: dict[str, WordIds] = {}
    #: Letters below U+0100, then ASCII marks: the vocabulary encodes the two apart, and letters in lower case.
    PLAIN = r"^(?P<word>[A-Za-zªµºÀ-ÖØ-öø-ÿ]*)(?P<marks>[!-/:-@\[-`{-~]*)$"

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model = self.tokenizer.model
        self.known, self.older = {}, {}
        # How byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        self.letters = {c: "".join(signs[b] for b in chr(c).encode()) for c in range(128, 256)}

    @classmethod
    def load(cls, path: str) -> WordIds:
        """One instance for each Python worker."""
        if path not in cls._loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, texts: Iterable[str | None], chunk_chars: int = 4_000_000) -> Iterator[bytes]:
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= chunk_chars:
                yield from self._encode(group)
                group, chars = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        runs = pc.split_pattern(pa.array([t.replace("\n", " ") for t in texts], pa.large_string()), " ")
        coded = runs.values.dictionary_encode()
        plain = pc.extract_regex(coded.dictionary, self.PLAIN)
        words = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "word")), coded.dictionary)
        marks = pc.fill_null(pc.struct_field(plain, "marks"), "")
        joined = pc.binary_join_element_wise(self._ids(words), self._ids(marks), pa.scalar(b"", pa.large_binary()))
        ids = joined.take(coded.indices)
        # The ids of all texts lie in one buffer, cut where the texts end.
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[runs.offsets.to_numpy()].tolist()
        data = data.to_pybytes() if data else b""
        return [data[i:j] for i, j in zip(cuts, cuts[1:])]

    def _ids(self, parts: pa.Array) -> pa.Array:
        coded = parts.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        return pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(coded.indices)

    def _learn(self, words: list[str]) -> None:
        """Make sure that all words are known."""
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        rare = []
        for word in words:
            if word in self.known:
                continue
            if word in self.older:
                self.known[word] = self.older[word]
            elif word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                # One unbroken run of letters: the vocabulary's own step suffices.
                self.known[word] = array("I", [x.id for x in self.model.tokenize(word.translate(self.letters))]).tobytes()
            else:
                rare.append(word)
        for word, code in zip(rare, self.tokenizer.encode_batch_fast(rare, add_special_tokens=False)):
            self.known[word] = array("I", code.ids).tobytes()
