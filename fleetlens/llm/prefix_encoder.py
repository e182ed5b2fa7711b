"""SentencePiece encoding that shares work between words with common prefixes.

A text's words, each marked by the spaces before it and apart from the
punctuation around it, are made distinct and sorted, which is the depth-first order of their trie. Going through them, the
forward states of a word's prefixes are kept on a stack and reused by the next
word as far as the two agree.

For merge-based (BPE) vocabularies a prefix has one valid segmentation: the
one in which every two neighbouring pieces would also be left apart when
merged by themselves. So the state of a prefix is that segmentation, and the
Viterbi step looks for the piece that may end it.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
ENCODED = "doc_id long, ids array<int>"


class PrefixEncoder:
    """Encodes and decodes as the library does for the same BPE model file."""

    _loaded: dict[str, PrefixEncoder] = {}

    def __init__(self, model_file: str, keep: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.codes = {model.id_to_piece(i): array("i", [i]).tobytes() for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # For each prefix of a piece, the longest piece that ends it, and for each piece the next shorter one within its end.
        tail = lambda s, skip: next((s[k:] for k in range(skip, len(s)) if s[k:] in self.codes), "")
        self.ending = {p: tail(p, 0) for p in {c[:k] for c in self.codes for k in range(len(c) + 1)}}
        self.shorter = {c: tail(c, 1) for c in self.codes}
        self.text = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.parts = self._parts(self.codes)
        self.keep, self.words, self.older = keep, {}, {}
        self.apart = lru_cache(1 << 18)(lambda a, b: self.merge(a + b) == [a, b])
        self.whole = lru_cache(None)(lambda a: self.merge(a) == [a])

    @staticmethod
    def _parts(pieces: Iterable[str]) -> re.Pattern:
        """Cuts texts at spaces and where no piece joins two characters, as mostly between letters and punctuation."""
        joined: dict[str, set[str]] = {}
        for piece in pieces:
            letters = set(piece) - {SPACE}
            if letters and not letters <= joined.get(piece[-1], set()):
                group = letters.union(*(joined.get(c, ()) for c in letters))
                joined.update(dict.fromkeys(group, group))
        largest = "".join(map(re.escape, sorted(max(joined.values(), key=len))))
        return re.compile(f" *[{largest}]+| *[^ {largest}]+| +")

    @classmethod
    def load(cls, model_file: str) -> PrefixEncoder:
        """One instance for each Python worker."""
        if model_file not in cls._loaded:
            cls._loaded[model_file] = cls(model_file)
        return cls._loaded[model_file]

    def merge(self, text: str) -> list[str]:
        """The definition: join the neighbours with the best-scored union until none is a piece."""
        parts = list(text)
        while True:
            unions = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not unions:
                return parts
            i = min(unions)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of distinct words in sorted order, as packed 32-bit integers."""
        codes, ending, shorter, whole, apart = self.codes, self.ending, self.shorter, self.whole, self.apart
        # For each prefix: its last piece ("" for a character spelled in bytes) and where that starts, or None where no piece ends; and its longest end that begins a piece.
        before, states, begun = "", [("", 0)], [""]
        for word in words:
            n = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                n += 1
            del states[n + 1:], begun[n + 1:]
            start = begun[n]
            for end, letter in enumerate(word[n:], n + 1):
                start += letter
                while start not in ending:
                    start = start[1:]
                piece, state = ending[start], None
                while piece:
                    at = end - len(piece)
                    left = states[at]
                    if left and whole(piece) and (not left[0] or apart(left[0], piece)):
                        state = piece, at
                        break
                    piece = shorter[piece]
                if not state and letter not in codes:  # unknown characters are spelled in bytes and never merge
                    state = "", end - 1
                states.append(state)
                begun.append(start)
            before = word
            ids, end = [], len(word)
            while end:
                piece, at = states[end]
                ids.append(codes[piece] if piece else array("i", [self.bytes[b] for b in word[at].encode()]).tobytes())
                end = at
            ids.reverse()
            yield word, b"".join(ids)

    def encode(self, texts: Iterable[str | None], chunk_chars: int = 2_000_000) -> Iterator[bytes]:
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= chunk_chars:
                yield from self._encode(group)
                group, chars = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        # No piece has a space after another character or reaches across a cut, so a part with the spaces before it stands for itself.
        split = [self.parts.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.words) > self.keep:  # words met again since the last change stay known
            self.words, self.older = {}, self.words
        unknown = set().union(*split) - self.words.keys()
        self.words.update((w, self.older[w]) for w in unknown & self.older.keys())
        new = {w: w.replace(" ", SPACE) for w in unknown - self.older.keys()}
        codes = dict(self.encode_sorted(sorted(new.values())))
        self.words.update((w, codes[marked]) for w, marked in new.items())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        return b"".join(filter(None, map(self.text.get, ids))).removeprefix(b" ").decode(errors="replace")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's token ids: doc_id, ids. NULL and empty texts have none; an empty table gives none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder.load(model_file)
        for batch in batches:
            codes = list(encoder.encode(x.as_py() for x in batch["text"]))
            offsets = array("i", [0])
            for code in codes:
                offsets.append(offsets[-1] + len(code) // 4)
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(codes))]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, ENCODED)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Back from ids to texts: doc_id, n_tokens, ids_crc32, text. NULL ids count as none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PrefixEncoder.load(model_file)
        for batch in batches:
            codes = [array("i", x.as_py() or []) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, codes), pa.int64()), pa.array((zlib.crc32(c.tobytes()) for c in codes), pa.int64()),
                 pa.array(map(decoder.decode, codes), pa.string())], names=["doc_id", "n_tokens", "ids_crc32", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, text string")
