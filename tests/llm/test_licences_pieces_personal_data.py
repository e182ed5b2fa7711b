"""Licence notices, piece encoding against the library, personal data against plain patterns."""

import random
import re
import textwrap
import tracemalloc
from array import array

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlens.llm import licence_match, personal_data, prefix_encoder
from fleetlens.llm.common import tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")


def test_pieces_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    r = random.Random(2)
    texts = [None, "", " ", "   ", "  Hello  world\n x ", "<s> </s> <0x0A> ▁x", "naïve \U0001F600 กำ 梦 internationalisation", "a" * 300, "\t x\ty "]
    texts += ["".join(r.choices("etaoinshrdlu .,-'\nÉüß1 20", k=r.randint(1, 120))) for _ in range(600)]
    encoder = prefix_encoder.PrefixEncoder(MODEL, keep=50)
    got = [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts, chunk_chars=500)]
    assert got == [library.encode(t or "") for t in texts]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts[:40])], "doc_id long, text string, ids int")
    back = prefix_encoder.decode_ids(prefix_encoder.encode_texts(docs, MODEL), MODEL).orderBy("doc_id").collect()
    assert [x.text for x in back] == [(t or "").replace("▁", " ") for t in texts[:40]]
    assert prefix_encoder.encode_texts(docs.limit(0), MODEL).count() == 0


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    encoder = prefix_encoder.PrefixEncoder(MODEL)
    list(encoder.encode(["tree, tree.\nTree; (tree) tree"]))
    assert sorted(w for w in encoder.words if "ree" in w) == [" tree", "Tree", "tree"]


def test_a_long_run_without_spaces_needs_little_memory():
    text = "".join(chr(0x4E00 + i * i % 20_000) for i in range(400_000)) + "a" * 400_000
    encoder = prefix_encoder.PrefixEncoder(MODEL)
    tracemalloc.start()
    (ids,) = encoder.encode([text])
    assert tracemalloc.get_traced_memory()[1] < 600_000_000
    tracemalloc.stop()
    assert encoder.decode(array("i", ids)) == text


def test_licences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nmore"), (2, "licensed under the APACHE license version 2.0"), (3, None), (4, ""),
            (5, "The license of the driver was released."), (6, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following\nconditions are met"),
            (None, "Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: r for r in licence_match.scan_licences(spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, size int, part int")).collect()}
    assert {k: v.licences for k, v in got.items()} == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: [], 6: ["BSD-3-Clause"], None: ["CC-BY-NC-4.0"]}
    assert got[3].best_score == 0 and got[1].best_score == 1 and got[1].n_notices == 1


def test_whole_notices_and_texts_of_neighbouring_licences(spark):
    # Made-up documents around public notices.
    named = licence_match.TEMPLATES
    wrap = lambda t: "\n".join(f" * {line}" for line in textwrap.wrap(t, 70))
    cases = [("MIT", wrap(named["MIT"][3])), ("MIT", "Copyright 2021 Foo. Released under the MIT License."), ("MIT", named["MIT"][-1]),
             ("GPL-3.0", wrap(named["GPL-3.0"][2])), ("GPL-2.0", wrap(named["GPL-2.0"][-2])), ("AGPL-3.0", named["AGPL-3.0"][2]), ("LGPL-2.1", named["LGPL-2.1"][4]),
             ("MPL-2.0", named["MPL-2.0"][1]), ("Apache-2.0", wrap(named["Apache-2.0"][2])), ("BSD-2-Clause", wrap(named["BSD-2-Clause"][1])),
             ("BSD-3-Clause", named["BSD-3-Clause"][2]), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
             ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
             *((name, texts[0]) for name, texts in licence_match.full_texts().items())]
    rows = [(i, f"We went to the sea and saw the old boats there. {text}\nThe boats of the town were in use for many years.") for i, (_, text) in enumerate(cases)]
    got = {r.doc_id: (r.licences, r.n_notices) for r in licence_match.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(cases))] == [([name], 1) for name, _ in cases]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def seeds(text):
    """The plain patterns, as written without possessive forms."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return sorted(found)


def test_seeds_match_plain_patterns_and_masks(spark):
    # All identifiers here are made up for the test.
    r = random.Random(4)
    texts = [None, "", "x@y.zz", "a@b.com_x@c.d", "é\U0001F600 4111 1111 1111 1111, +1 (974) 555-3436.", "1.2.3.4.5.6.7.8 0001.2.3.256 1.2.3.004",
             "a" * 3000, "1" * 3000, "a@b" + ".c" * 20_000, "+1" * 2000]
    texts += ["".join(r.choices("ab1234567890 .-@+()_%é", weights=[2] * 12 + [6, 6, 3, 3, 2, 1, 1, 1, 1, 1], k=200)) for _ in range(150)]
    texts += ["".join(r.choices("4 0-", weights=[5, 2, 4, 1], k=40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, `end` int")
    got = {x.doc_id: x for x in personal_data.find_personal_data(docs, min_seeds=10**6).collect()}
    assert [[tuple(s) for s in got[i].seeds] for i in range(len(texts))] == [seeds(t) for t in texts]
    assert all(got[i].seeds == got[i].spans for i in got)
    found = personal_data.find_personal_data(docs.where("doc_id = 4"), carry=("text",))
    assert found.select(personal_data.masked(F.col("text"), "spans"), personal_data.span_text("spans")).first()[:] == (
        "é\U0001F600 <card>, <phone>.", "card:3:22,phone:24:41")
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_contexts_find_further_identifiers(spark):
    # Made-up account lines: the last one's number fails the card check and is known by its context alone.
    cards = [n for n in (f"4{i:015d}" for i in range(1, 300)) if luhn(n)][:20]
    wrong = next(n for n in (f"5{i:015d}" for i in range(9)) if not luhn(n))
    rows = [(i, f"so the card number: {n} on file was used") for i, n in enumerate([*cards, wrong])] + [(99, f"it made {wrong[::-1]} steps")]
    got = {x.doc_id: x.spans for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[20]] == [(20, 2, 36)] and got[99] == []


def test_contexts_pass_between_shapes_and_ignore_half_decoys(spark):
    # All numbers here are made up for the test.
    cards = [n for n in (f"4{i:015d}" for i in range(1, 9000)) if luhn(n)]
    decoys = [n for n in (f"5{i:015d}" for i in range(1, 9000)) if not luhn(n)]
    for size in (10, 200):
        texts = [f"You can phone: +1-555-{100 + i}-{4000 + i} today" for i in range(20)] + ["Or phone: 555-123-4567, not now", "Or phone: 555 123 4568, not now"]
        texts += [f"the entry {n} was stored" for pair in zip(cards[:size], decoys[:size]) for n in pair]
        got = {x.doc_id: x for x in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
        assert [[tuple(s) for s in got[i].spans] for i in (20, 21)] == [[(10, 3, 22)]] * 2
        assert all(got[i].spans == got[i].seeds for i in range(22, len(texts)))
