"""Line rules against a brute-force count."""

import random
import re
from collections import Counter

from fleetlens.llm import line_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_counts_match_brute_force(spark):
    r = random.Random(5)
    rows = [(1, None), (2, ""), (3, "a a a a a"), (4, " \n\t\n x \r\n x \r"), (5, "  \x1c \x85 é\U0001F600"), (None, "a b c a b c"),
            (6, "word. " * 30_000), (7, "a b c d e " * 11)]
    for i in range(10, 90):
        words = [r.choice("the of and a in to is it on be".split()) + r.choice(["", ".", "|", "#"]) for _ in range(r.randint(0, 150))]
        rows.append((i, "".join(w + r.choice([" ", " ", " ", "\n", "  "]) for w in words)))
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in rows], "doc_id long, text string, _words array<int>, n_words string")
    got = line_quality.judge(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(repr, ((i, *counts(t)) for i, t in rows))) == sorted(repr(tuple(r)) for r in got.select(columns).collect())


def test_lines_decide(spark):
    prose = "\n".join(f"Sentence {i} tells number {i * 7} and then word{i} of the story ends." for i in range(12))
    menu = "\n".join(f"Home{i} | News{i} | About{i} | Help{i} | More{i} | Jobs{i}" for i in range(12))
    some = prose + "\nHome | News | About\nWe use cookies.\nSentence 1 tells number 7 and then word1 of the story ends."
    docs = spark.createDataFrame([(1, prose), (2, menu), (3, some), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in line_quality.judge(docs).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert got[1].clean_text == got[3].clean_text == prose and got[2].clean_text == ""
    assert line_quality.judge(docs.limit(0)).count() == 0


def test_paragraphs_stay_apart(spark):
    line = lambda i: f"Sentence {i} tells number {i * 7} and then word{i} of the story ends."
    text = "\n\n" + "\n".join(map(line, range(8))) + "\n \t\n\n" + line(8) + "\n\nHome | News | About\n\n" + line(2) + "\n" + line(9) + "\n" + line(10) + "\n\n"
    want = "\n".join(map(line, range(8))) + "\n\n" + line(8) + "\n\n" + line(9) + "\n" + line(10)
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "short", "z")], "doc_id long, text string, k string")
    assert [tuple(r) for r in line_quality.keep_clean(docs).collect()] == [(1, want, "x")]
