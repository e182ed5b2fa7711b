"""Personal data in texts, in DataFrame expressions only.

Fixed patterns find the seeds: e-mail and IP addresses, card and phone
numbers. The word before a seed and the word after it are each a context.
Contexts and the identifiers standing in them form a graph, on which trust
spreads in rounds: a context is trusted if nearly all of its identifiers are
known, and makes the others known for the next round. A context that is not
trusted passes nothing on, so no context gains from its own unknown words.
Trusted contexts mark identifiers that no fixed pattern recognises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers and the look-behinds match what the plain patterns match, but never rescan a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without a match of these have none of the patterns above.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: What could name somebody: seven digits or more, also in groups, or a word of six characters or more with a digit.
CANDIDATE = (r"(?<![^\x20\x09-\x0D])(?:(?=(?:[().+\x20-]{0,3}[0-9]){7})[(+]{0,2}[0-9](?:[().+-]{0,2}\x20?[().+-]{0,2}[0-9])*+(?![^\x20\x09-\x0D.,;!?)])"
             r"|(?=[^\x20\x09-\x0D0-9]*+[0-9])[^\x20\x09-\x0D]{6,}+)")
SPAN = "array<struct<start:long,kind:int,end:long>>"
PLACED = "array<struct<start:long,kind:int,end:long,match:string,before:string,after:string>>"
WORDS = "array<struct<start:long,kind:int,end:long,word:long,left:long,right:long>>"


def _placed(matches: Column, item, kind: str) -> Column:
    """One entry for each match, by ``item(start, match, text before, text after)``; the texts between are in ``_gaps``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("i"), F.array().cast(kind).alias("out"))

    def step(state: Column, match: Column) -> Column:
        gap = F.get(F.col("_gaps"), state["i"])
        at = state["at"] + F.length(gap)
        return F.struct((at + F.length(match)).alias("at"), (state["i"] + 1).alias("i"),
                        F.array_append(state["out"], item(at, match, gap, F.get(F.col("_gaps"), state["i"] + 1))).alias("out"))

    return F.aggregate(matches, start, step, lambda s: s["out"])


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _with_matches(df: DataFrame, name: str, pattern: str, hint: str, item, kind: str) -> DataFrame:
    text, none = F.col("_text"), F.array().cast("array<string>")
    df = df.withColumn("_found", F.when(text.rlike(hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none))
    df = df.withColumn("_gaps", F.when(F.size("_found") > 0, F.split(text, pattern, -1)).otherwise(none))
    return df.withColumn(name, _placed(F.col("_found"), item, kind)).drop("_found", "_gaps")


def _scan(docs: DataFrame, id_col: str, text_col: str, carry: list[str]) -> DataFrame:
    """Seeds and candidate words of every text, written once: row, doc_id, seeds, words."""
    out = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), *carry)
    for k, kind in enumerate(KINDS):
        def span(at, match, before, after):
            return F.struct(at.alias("start"), F.lit(k).alias("kind"), (at + F.length(match)).alias("end"), match.alias("match"),
                            F.right(before, F.lit(60)).alias("before"), F.substring(after, 1, 60).alias("after"))

        out = _with_matches(out, f"_{kind}", PATTERNS[kind], HINTS[kind], span, PLACED)
        out = out.withColumn(f"_{kind}", F.filter(f"_{kind}", lambda s: _valid(kind, s["match"])))

    def word(at, match, before, after):
        return F.struct(at.alias("start"), F.lit(None).cast("int").alias("kind"), (at + F.length(match)).alias("end"), match.alias("match"),
                        F.right(before, F.lit(60)).alias("before"), F.substring(after, 1, 60).alias("after"))

    def in_context(s):
        left = F.lower(F.regexp_extract(s["before"], r"([\p{L}0-9]+)[^\p{L}0-9]*$", 1))
        right = F.lower(F.regexp_extract(s["after"], r"^[^\p{L}0-9]*([\p{L}0-9]+)", 1))
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.xxhash64(s["match"]).alias("word"),
                        F.when(left != "", F.xxhash64(F.lit("left"), left)).alias("left"), F.when(right != "", F.xxhash64(F.lit("right"), right)).alias("right"))

    out = _with_matches(out, "_other", CANDIDATE, "[0-9]", word, PLACED)
    out = out.withColumn("_seeds", F.concat(*(F.col(f"_{k}") for k in KINDS)))
    other = F.filter("_other", lambda w: ~F.exists("_seeds", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    seeds = F.array_sort(F.transform("_seeds", lambda s: F.struct(s["start"], s["kind"], s["end"])).cast(SPAN))
    words = F.transform(F.concat("_seeds", other), in_context).cast(WORDS)
    return stored(out.select(F.monotonically_increasing_id().alias("row"), "doc_id", seeds.alias("seeds"), words.alias("words"), *carry), "personal-data")


def learn_contexts(edges: DataFrame, rounds: int = 3, min_seeds: int = 5, trust: float = 0.8) -> DataFrame:
    """Trusted contexts with the kind they mark: context, kind, trust.

    ``edges`` has distinct (context, word, kind), kind NULL where no fixed
    pattern knows the word. A context counts one word more than it has, so
    rare ones stay doubtful, and needs ``min_seeds`` different words that a
    fixed pattern knows.
    """
    def trusted(known: DataFrame) -> DataFrame:
        return (known.groupBy("context").agg((F.count_if("known") / (F.count("*") + 1)).alias("trust"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("kind"))
                .where((F.col("trust") >= trust) & (F.col("seeds") >= min_seeds)).select("context", "kind", "trust"))

    known = edges.withColumn("known", F.col("kind").isNotNull())
    for _ in range(rounds):
        found = known.join(trusted(known).select("context"), "context", "left_semi").where("not known").select("word", F.lit(True).alias("found")).distinct()
        known = stored(known.join(found, "word", "left").select("context", "word", "kind", (F.col("known") | F.col("found").isNotNull()).alias("known")), "known-words")
    return trusted(known)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, min_seeds: int = 5,
                       trust: float = 0.8, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row for each input row: doc_id, seeds, spans, and the columns named in ``carry``.

    ``seeds`` are the fixed patterns' spans and ``spans`` those and the ones
    found by context, both as (start, kind, end) in code points, ends
    exclusive, ordered by start; ``kind`` is a place in ``KINDS``. NULL and
    empty texts have none. Repeated rows are treated alike; an empty table
    gives none. Columns in ``carry`` must not be called row, seeds or words.
    """
    found = _scan(docs, id_col, text_col, list(carry))
    words = found.select("row", F.explode("words").alias("w")).select("row", "w.*")
    words = words.select("row", "start", "end", "word", "kind", F.explode(F.array("left", "right")).alias("context")).where("context is not null")
    edges = words.groupBy("context", "word").agg(F.max("kind").alias("kind"))
    trusted = learn_contexts(edges, rounds, min_seeds, trust)
    new = (words.where("kind is null").join(trusted.withColumnRenamed("kind", "new_kind"), "context")
           .groupBy("row", "start", "end").agg(F.max_by("new_kind", F.struct("trust", "new_kind")).alias("kind"))
           .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).cast(SPAN).alias("new")))
    spans = F.array_sort(F.concat("seeds", F.coalesce("new", F.array().cast(SPAN))))
    return found.join(new, "row", "left").select("doc_id", "seeds", spans.alias("spans"), *carry)


def span_text(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: str | Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        piece = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(piece, F.get(names, s["kind"])))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    whole = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in its texts replaced by its kind; other columns unchanged."""
    found = find_personal_data(docs.withColumn("_row", F.struct("*")), id_col, text_col, carry=("_row",))
    text = F.col("_row")[text_col]
    return found.select(*(masked(text, "spans").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))
