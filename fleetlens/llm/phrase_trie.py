"""Phrases of two or three words that occur together more often than their parts suggest.

Each task counts its texts in a shallow trie over word numbers, whose leaves
are hash containers for ranges of first words; a container that grows too
large bursts. When the trie is full, its largest containers leave as runs in
the order of their words.

Words and pairs are counted first. Most triples occur once, and none can be
frequent unless both of its pairs are. So frequent pairs are marked in a
bitmap of fixed size, and only triples with two marked pairs are counted. In
a full bitmap chance marks let more triples through, but none is ever missed.

Runs are merged by whole phrases, not by first words: a very common word would
fill one partition with all that follows it. Only phrases that are frequent
enough, and their parts, which are at least as frequent, go further.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import BASE, mixed, stored, word_hashes

#: Characters that end a piece of text.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case, every end of a piece as a line feed, tabs as spaces.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS))
END = 0  # the number of the end of a piece
#: Bits of a word's number: three fit one integer.
BITS = 21
LOW = (1 << BITS) - 1
PHRASES = "lang string, phrase string, f long"
#: Bits of the bitmap of frequent pairs: 8 MB.
MARKS = 1 << 26


class WordNumbers(dict):
    """Numbers words in the order in which they are first met."""

    def __init__(self):
        super().__init__({b"\n": END})

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def pair_marks(words: np.ndarray, lang: str) -> np.ndarray:
    """The bit of each two words that follow each other, from the hashes of the words."""
    salt = np.uint64(xxhash.xxh3_64_intdigest(lang))
    return mixed((words[:-1] * np.uint64(BASE) + words[1:]) ^ salt) % np.uint64(MARKS)


class PhraseTrie:
    """Counts by language and the numbers of three words, packed into one integer.

    A container holds the entries of a range of first words. One that grows
    too large bursts into two with half of the range each, down to one word.
    Without ``pairs`` it counts words and pairs, else triples whose pairs are marked there.
    """

    def __init__(self, full_at: int = 500_000, burst_at: int = 50_000, part_bytes: int = 2_000_000, pairs: np.ndarray | None = None):
        self.full_at, self.burst_at, self.part_bytes = full_at, burst_at, part_bytes
        self.pairs, self.hashes = pairs, np.empty(0, np.uint64)
        self.words, self.totals = WordNumbers(), Counter()
        self.tops: dict[str, list[int]] = {}  # by language, where each container's range starts
        self.containers: dict[str, list[Counter]] = {}

    def add(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Count a text part by part; give out runs whenever the trie is full."""
        text, at, waiting = text.translate(PLAIN).replace(b"\n", b" \n "), 0, []
        while at <= len(text):
            end = text.find(b" ", at + self.part_bytes)
            end = len(text) if end < 0 else end
            waiting += filter(None, text[at:end].split(b" "))
            last = end == len(text)
            tokens = waiting + [b"\n", b"\n"] if last else waiting
            # The last two words of a part only follow others; they start phrases in the next part.
            waiting, at = tokens[-2:], end + 1
            self._count(lang, np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens)))
            if len(self.words) > self.full_at:
                yield from self.spill(0)
            elif self.size() > self.full_at:
                yield from self.spill(self.full_at // 2)

    def size(self) -> int:
        return sum(len(c) for group in self.containers.values() for c in group)

    def _count(self, lang: str, ids: np.ndarray) -> None:
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        packed, keep = first << 2 * BITS | second << BITS, first != END
        if self.pairs is None:
            self.totals[lang] += int(keep.sum())
        else:
            self.hashes = np.append(self.hashes, word_hashes([*islice(self.words, len(self.hashes), None)]))
            bit = pair_marks(self.hashes[ids], lang)
            marked = self.pairs[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
            packed |= third
            keep &= (second != END) & (third != END) & marked[:-1] & marked[1:]
        packed = np.sort(packed[keep])
        tops, group = self.tops.setdefault(lang, [0]), self.containers.setdefault(lang, [Counter()])
        cuts = np.searchsorted(packed, np.array(tops[1:], np.int64) << 2 * BITS)
        for i, mine in reversed([*enumerate(np.split(packed, cuts))]):
            group[i].update(mine.tolist())
            self._burst(tops, group, i)

    def _burst(self, tops: list[int], group: list[Counter], i: int) -> None:
        if len(group[i]) <= self.burst_at:
            return
        above = tops[i + 1] if i + 1 < len(tops) else max(group[i]) >> 2 * BITS
        middle = (tops[i] + above + 1) // 2
        if tops[i] < middle and (i + 1 == len(tops) or middle < above):
            cut = middle << 2 * BITS
            upper = Counter({k: n for k, n in group[i].items() if k >= cut})
            group[i] = Counter({k: n for k, n in group[i].items() if k < cut})
            tops.insert(i + 1, middle)
            group.insert(i + 1, upper)
            self._burst(tops, group, i + 1)
            self._burst(tops, group, i)

    def spill(self, down_to: int) -> Iterator[pa.RecordBatch]:
        """Whole containers as sorted runs, the largest first, until so many entries are left."""
        size, words = self.size(), pa.array(self.words, pa.binary())
        largest = sorted(((len(c), lang, i) for lang, group in self.containers.items() for i, c in enumerate(group)), reverse=True)
        for entries, lang, i in largest:
            if size <= down_to or not entries:
                break
            container, self.containers[lang][i] = self.containers[lang][i], Counter()
            size -= entries
            yield self._run(lang, container, words)
        if not size:
            self.words, self.hashes, self.tops, self.containers = WordNumbers(), self.hashes[:0], {}, {}

    def _run(self, lang: str, container: Counter, words: pa.Array) -> pa.RecordBatch:
        packed, counts = (np.fromiter(x, np.int64, len(container)) for x in (container.keys(), container.values()))
        order = np.argsort(packed)
        packed, counts = packed[order], counts[order]
        texts, sums = [], []
        for length in (1, 2) if self.pairs is None else (3,):
            # Entries with equal first words lie together; their sums count the shorter phrases.
            whole = packed >> BITS * (3 - length)
            new = np.flatnonzero(np.diff(whole, prepend=-1))
            real = whole[new] & LOW != END
            parts = [whole[new][real] >> BITS * i & LOW for i in reversed(range(length))]
            texts.append(pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in parts), b" "))
            sums.append(np.add.reduceat(counts, new)[real])
        phrases = pa.concat_arrays(texts).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases, pa.array(np.concatenate(sums))], names=["lang", "phrase", "f"])


def _counts(texts: DataFrame, pairs: np.ndarray | None = None, chunk_bytes: int = 2_000_000) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting = PhraseTrie(pairs=pairs), {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                size, texts = waiting.get(lang, (0, []))
                texts.append(text)
                waiting[lang] = size + len(text), texts
                if size + len(text) > chunk_bytes:
                    yield from trie.add(lang, b"\n".join(waiting.pop(lang)[1]))
        for lang, (_, texts) in waiting.items():
            yield from trie.add(lang, b"\n".join(texts))
        yield from trie.spill(0)
        yield pa.RecordBatch.from_arrays([pa.array(trie.totals, pa.string()), pa.array([""] * len(trie.totals), pa.string()), pa.array(trie.totals.values(), pa.int64())], names=["lang", "phrase", "f"])

    # The trie has already added up what repeats within a task, so runs are dealt out before they are merged.
    return texts.mapInArrow(run, PHRASES).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def marked_pairs(frequent: DataFrame, tasks: int = 4) -> np.ndarray:
    """The bitmap of all pairs of words in ``frequent``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS // 8, np.uint8)
        for batch in batches:
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                bit = int(pair_marks(word_hashes([w.encode() for w in phrase.split(" ")]), lang)[0])
                bits[bit >> 3] |= 1 << (bit & 7)
        yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()], pa.binary())], names=["bits"])

    pairs = frequent.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase")
    parts = [np.frombuffer(r.bits, np.uint8) for r in pairs.repartition(tasks).mapInArrow(run, "bits binary").collect()]
    return np.bitwise_or.reduce([np.zeros(MARKS // 8, np.uint8), *parts])


def frequent_phrases(docs: DataFrame, min_count: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Phrases of one to three words that occur so often: lang, phrase, f. The empty phrase counts all words."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    often = (F.col("f") >= min_count) | (F.col("phrase") == "")
    short = stored(_counts(texts).where(often), "frequent-pairs")
    return short.union(stored(_counts(texts, marked_pairs(short)).where(often), "frequent-triples"))


def scored(frequent: DataFrame) -> DataFrame:
    """Phrases of two or more words with a, l, r and score of their weakest cut."""
    words = F.split("phrase", " ")
    cuts = frequent.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    count = lambda name, alias: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(alias))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    # Whole-number division of decimals: the products may pass 64 bits.
    score = F.expr("cast(1000000 * (cast(a as decimal(16,0)) * cast(a as decimal(16,0))) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that mostly occur inside a longer one: at least ``percent`` % as often."""
    words = F.split("phrase", " ")
    inner = phrases.where(F.size(words) == 3).select("lang", "a", F.explode(F.array(*(F.array_join(F.slice(words, i, 2), " ") for i in (1, 2)))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    return phrases.join(longest, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (100 * F.col("inside") < percent * F.col("a"))).drop("inside")


def collocations(docs: DataFrame, min_count: int = 10, fragment_percent: int = 50, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case. Punctuation and line ends cut texts into pieces,
    spaces and tabs cut these into words. a, l and r are how often a phrase,
    its first part and the rest occur, n all words of the language. The score
    is ``floor(1000000 a a / (l r))`` at the cut where that is lowest. Higher
    scores rank first, then greater a, then the phrase in byte order. Rows
    without a language count as "und", rows without a text not at all.
    Repeated rows count each, texts of any length whole. A table without
    frequent phrases gives an empty result. Other columns are ignored.
    """
    frequent = frequent_phrases(docs, min_count, lang_col, text_col)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = without_fragments(scored(frequent), fragment_percent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = frequent.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
