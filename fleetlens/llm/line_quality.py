"""Line-first quality rules, in DataFrame expressions only.

Each line is judged by itself: lines made of separators and markup signs
(menus, tables of links), well-known boilerplate, lines without any sentence
punctuation and repeats of earlier lines are removed. A document that loses
too much of its text that way is rejected, as are documents that are too
short or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import WORD_GAP

#: Signs of markup, tables and menus, rare in prose.
SYMBOLS = "#*$%&|<>"
#: Phrases of site furniture; a short line holding one is boilerplate.
BOILERPLATE = (r"(?i)\b(accept (all )?cookies|use[sd]? cookies|enable javascript|all rights reserved|terms of (use|service)|"
               r"privacy policy|cookie policy|sign in|log in|sign up|click here|read more|skip to content|back to top|"
               r"subscribe to our newsletter|share on (facebook|twitter))\b")
#: Punctuation that ends a sentence or clause, followed by a gap, a quote or the line's end.
SENTENCE = r"[.!?…:;,。！？؟।][\"'”’»)\]]*([\x20\x09-\x0D]|$)"


def _line_passes(line: Column, max_symbols: float, boilerplate_chars: int) -> Column:
    signs = F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", ""))
    gaps = F.length(F.regexp_replace(F.trim(line), r"[^\x20]+", ""))
    return ((signs <= max_symbols * (gaps + 1)) & line.rlike(SENTENCE)
            & ~((F.length(line) <= boilerplate_chars) & line.rlike(BOILERPLATE)))


def _repeated_words(words: Column, n: Column) -> list[tuple[str, Column]]:
    """Steps that count the words in 3-word windows found twice or more.

    Windows become integers whose high bits are a hash of the three words and
    whose low bits are the position. Sorting them puts equal windows side by
    side; neighbours with equal hashes are compared word by word.
    """
    def same(a: Column, b: Column) -> Column:
        i, j = (a.bitwiseAND(F.col("_low"))).cast("int"), (b.bitwiseAND(F.col("_low"))).cast("int")
        equal = a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(F.col("_low"))) == 0
        for k in range(3):
            equal = equal & (F.get(words, i + k) == F.get(words, j + k))
        return F.coalesce(equal, F.lit(False))

    window = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1
    return [
        ("_low", low),
        ("_sorted", F.sort_array(F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0))), lambda w, i: (
            window(w, i).bitwiseAND(F.bitwise_not(F.col("_low"))).bitwiseOR(i.cast("long")))))),
        ("_at", F.sort_array(F.transform(
            F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1))),
            lambda x: x.bitwiseAND(F.col("_low"))))),
        ("n_repeat_words", F.aggregate(F.transform("_at", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_at", i + 1) - p, F.lit(3)))),
                                       F.lit(0).cast("long"), lambda total, x: total + x)),
    ]


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = 0.5, min_words: int = 50,
          max_repeated: float = 0.5, max_symbols: float = 0.2, boilerplate_chars: int = 120,
          carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts, verdict and cleaned text of each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, lost (share of characters in removed
    lines), clean_text and the columns named in ``carry``. NULL and empty texts have no words and are not
    kept. Repeated rows are each judged; an empty table gives none. Only the
    identifier and text columns are read.
    """
    text, n = F.col("_text"), F.col("n_words")
    steps = [
        ("_words", F.array_remove(F.split(text, WORD_GAP), "")),
        ("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))),
        ("n_words", F.size("_words").cast("long")),
        ("_different", F.array_distinct("_lines")),
        *_repeated_words(F.col("_words"), F.col("n_words").cast("int")),
        ("_clean", F.filter("_different", lambda x: _line_passes(x, max_symbols, boilerplate_chars))),
        ("clean_text", F.array_join("_clean", "\n")),
        ("_all_chars", F.length(F.array_join("_lines", "\n"))),
        ("word_chars", F.length(F.array_join("_words", "")).cast("long")),
        ("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")),
        ("n_dup_lines", (F.size("_lines") - F.size("_different")).cast("long")),
        ("base_failed", (n < min_words) | (F.col("n_repeat_words") > max_repeated * n)),
        ("lost", F.when(F.col("_all_chars") > 0, 1 - F.length("clean_text") / F.col("_all_chars")).otherwise(F.lit(0.0))),
        ("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost) & (F.length("clean_text") > 0)),
    ]
    out = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), *carry)
    for name, column in steps:
        out = out.withColumn(name, column)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                      "lost", "clean_text", *carry)


def paragraphs(text: Column, max_symbols: float = 0.2, boilerplate_chars: int = 120) -> list[tuple[str, Column]]:
    """Steps to ``_whole``: the lines of a text that pass, each once, with an empty line between paragraphs."""
    parts = F.split(text, r"\n[\x20\x09-\x0D]*\n")
    lines = F.flatten(F.transform(parts, lambda part, k: F.transform(F.split(part, "\n"), lambda x: F.struct(x.alias("x"), k.alias("k")))))
    return [
        ("_numbered", lines),
        # In order of their text, repeated lines lie behind the first of them.
        ("_ordered", F.array_sort(F.transform("_numbered", lambda s, i: F.struct(s["x"].alias("x"), i.alias("i"), s["k"].alias("k"))))),
        ("_firsts", F.filter("_ordered", lambda s, i: (i == 0) | (s["x"] != F.get("_ordered", i - 1)["x"]))),
        ("_passed", F.array_sort(F.transform(
            F.filter("_firsts", lambda s: s["x"].rlike(r"[^\x20\x09-\x0D]") & _line_passes(s["x"], max_symbols, boilerplate_chars)),
            lambda s: F.struct(s["i"].alias("i"), s["k"].alias("k"), s["x"].alias("x"))))),
        ("_whole", F.array_join(F.transform("_passed", lambda s, j: F.when(
            (j > 0) & (s["k"] != F.get("_passed", j - 1)["k"]), F.concat(F.lit("\n"), s["x"])).otherwise(s["x"])), "\n")),
    ]


def keep_clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without rejected rows and without the lines that failed; other columns unchanged.

    Paragraphs stay apart by one empty line.
    """
    judged = judge(docs.withColumn("_row", F.struct("*")), id_col, text_col, carry=("_row",))
    # A row number in the condition keeps Spark from copying all rules into a filter below them.
    judged = judged.withColumn("_number", F.monotonically_increasing_id()).where("kept and _number >= 0")
    for name, column in paragraphs(F.col("_row")[text_col]):
        judged = judged.withColumn(name, column)
    return judged.select(*(F.col("_whole").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))
