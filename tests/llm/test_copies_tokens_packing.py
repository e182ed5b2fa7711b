"""Brute-force checks and round trips for copies, token files, passages and packing."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.llm import digest_tree, repeated_passages, sequence_packing, token_shards
from fleetlens.llm.common import WordIds, tokenizer_path

VOCABULARY = tokenizer_path("word_bpe_49k.json")
# Made-up texts with odd spacing, marks and special-token strings.
ODD = [None, "", " ", "a", "A a b c\x1cd\x85e", "x <|endoftext|>y<|startoftext|>", "café ́x it's  I'VE\r\n\tok", "İΣ σΣ.",
       "naïve 12345 \U0001F600\U0001F600 กำ", "w" * 5000, "Über ÀÉÎ, ßµªº ÿŸ ñandú.. Straße., x.y a,b .,", "...!!! ' 's 't", "line\nline\n\nline"]


def frame(spark, rows, extra=True):
    if extra:  # columns whose names an operator might use itself
        return spark.createDataFrame([(i, t, 1, "k", 2) for i, t in rows], "doc_id long, text string, key int, run string, length int")
    return spark.createDataFrame(rows, "doc_id long, text string")


TOKENIZER = Tokenizer.from_file(VOCABULARY)


def encode(text, end):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [end]


def corpus(seed=3, n=120):
    """Made-up documents that share passages, with copies and repeated rows."""
    r = random.Random(seed)
    word = lambda: r.choice("ab cd ef gh ij kl mn op qr st uv wx".split()) + r.choice("xyz")
    passages = [[word() for _ in range(r.randint(8, 40))] for _ in range(6)]
    rows = []
    for i in range(n):
        words = [word() for _ in range(r.randint(0, 60))]
        for _ in range(r.randint(0, 2)):
            k = r.randint(0, len(words))
            words[k:k] = r.choice(passages)
        rows.append((r.randint(0, 3 * n), " ".join(words)))
    rows += [(1000 + i, rows[i][1]) for i in range(15)] + rows[:3] + [(None, rows[0][1]), (5000, None), (5001, "")]
    rows += [(6000, "p q " * 200), (6001, "p q " * 150)]
    return rows


def test_word_ids_equal_whole_text_encoding():
    texts = ODD + [t for _, t in corpus()]
    got = [np.frombuffer(b, np.uint32).tolist() for b in WordIds(VOCABULARY, limit=20).encode(texts, chunk_chars=100)]
    assert got == [TOKENIZER.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_word_ids_encode_a_word_once_in_all_its_forms():
    words, marks = ["stone", "river", "été"], ["", ".", ",", "!!", '.")', "%%%"]
    text = " ".join(form(w) + m for w in words for form in (str.lower, str.title, str.upper) for m in marks)
    encoder = WordIds(VOCABULARY)
    assert np.frombuffer(b"".join(encoder.encode([text])), np.uint32).tolist() == encode(text, 1)[:-1]
    assert sorted(encoder.known) == sorted(words + marks)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_match_brute_force(spark, keep):
    rows = corpus() + [(7, None), (9, None)]
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    pick = min if keep == "smallest" else max
    want = []
    for i, t in rows:
        ids = groups[t or ""]
        stays = pick((x for x in ids if x is not None), default=None)
        want.append((i, stays, len(ids), i == stays, hashlib.sha256((t or "").encode()).hexdigest()))
    got = digest_tree.group_copies(frame(spark, rows).repartition(13), keep=keep, fan_in=2)
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got.collect())
    left = digest_tree.drop_copies(frame(spark, rows), keep=keep)
    assert left.columns == ["doc_id", "text", "key", "run", "length"]
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_token_files_round_trip(spark, tmp_path):
    rows = [(50 - i, t) for i, t in enumerate(ODD)] + corpus()
    path = token_shards.write_tokens(frame(spark, rows), str(tmp_path / "tokens"), VOCABULARY, shard_bytes=2000)
    got = token_shards.token_index(spark, path).orderBy("start").collect()
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    at, want = 0, {}
    for i, t in rows:
        code = np.array(encode(t, 2), "<u4").tobytes()
        want.setdefault(i, []).append((len(code) // 4, zlib.crc32(code)))
    seen = {}
    for r in got:
        assert r.start == at
        at += r.n_tokens
        seen.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in want.items()}
    assert token_shards.read_ids(spark, path, 6000) == [encode("p q " * 200, 2)]


def removed_by_brute_force(rows, size):
    split = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - size + 1):
            if i is not None:
                key = tuple(w[k:k + size])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, w in split:
        gone = {k + j for k in range(len(w) - size + 1) if i is not None and first[tuple(w[k:k + size])] < i for j in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_repeated_passages_match_brute_force(spark):
    rows = corpus()
    want = removed_by_brute_force(rows, 10)
    assert sum(r[2] for r in want) > 500
    got = repeated_passages.remove_repeats(frame(spark, rows).repartition(5), size=10)
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got.collect())
    packed_small = repeated_passages.repeated_intervals(frame(spark, rows), size=10, task_windows=300, range_chars=2000)
    whole = repeated_passages.repeated_intervals(frame(spark, rows), size=10)
    assert sorted(packed_small.collect()) == sorted(whole.collect())


def test_packing_is_gapless_complete_and_tight(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + corpus(n=300)
    got = sequence_packing.pack(frame(spark, rows).repartition(4), VOCABULARY, capacity=128, end_id=1).collect()
    want = []
    for i, t in rows:
        ids = encode(t, 1)
        for piece, at in enumerate(range(0, len(ids), 128)):
            part = ids[at:at + 128]
            want.append((i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:5]) for r in got)
    bins = {}
    for r in got:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    assert len(bins) <= 1.03 * sum(w[3] for w in want) / 128


def test_two_documents_replace_one():
    assert sequence_packing.plan_bins({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_empty_tables(spark, tmp_path):
    empty = frame(spark, [], extra=False)
    assert digest_tree.group_copies(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert sequence_packing.pack(empty, VOCABULARY).count() == 0
    path = token_shards.write_tokens(empty, os.path.join(tmp_path, "none"), VOCABULARY)
    assert token_shards.token_index(spark, path).count() == 0
