"""Licence notices and licence texts in documents, in DataFrame expressions only.

Lines, sentences, paragraphs, whole texts and stretches as long as a template
are normalised and compared with licence templates by the Dice coefficient of
their sets of word pairs. A stretch can only reach a coefficient if the sizes
of both sets are close and if it has one of the template's anchors: so many of
its pairs that no match can do without all of them. Anchors also show where a
stretch would begin. Licences with nearly the same words count only if the
words that tell them apart agree.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
        " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
        "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
        " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
        " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
        "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
        "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
        "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
        "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu(kind: str, version: str, what: str = "program") -> list[str]:
    name = f"GNU {kind}General Public License"
    opening = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
    ends = [f"either version {version} of the License, or (at your option) any later version.", f"version {version} of the License."]
    rest = (f" This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.")
    return [f"This work is licensed under the {name}, version {version}.", f"Licensed under the {name} version {version}.",
            *(opening + end for end in ends), *(opening + end + rest for end in ends)]


def _creative_commons() -> dict[str, list[str]]:
    words = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    out = {}
    for version, area in (("4.0", "International"), ("3.0", "Unported")):
        for parts in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]):
            short, long = "-".join(["BY", *parts]), "-".join(["Attribution", *(words[p] for p in parts)])
            out[f"CC-{short}-{version}"] = [f"Licensed under CC {short} {version}.",
                                            f"This work is licensed under a Creative Commons {long} {version} {area} License."]
    return out


#: Public notices by which works name their licence, and short licences in full. GPL stands for a notice without a version.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", _MIT[0], _MIT[0] + _MIT[1], "".join(_MIT)],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser ", "3", "library"),
    "BSD-2-Clause": [_BSD[0] + _BSD[1], _BSD[0] + _BSD[1] + _BSD[3]],
    "BSD-3-Clause": [_BSD[0], _BSD[0] + _BSD[1] + _BSD[2], "".join(_BSD)],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    **_creative_commons(),
}
#: Words and versions that tell licences of nearly the same wording apart, in normalised text.
TELLING = r"\b(?:affero|lesser|library general|endorse|remote network|non ?commercial|share ?alike|no ?deriv[a-z]*|by(?: (?:nc|nd|sa))+)\b"
VERSION = r"\b(?:version|v|gpl|by|nc|nd|sa|attribution|commercial|noncommercial|alike|sharealike|derivatives|noderivatives|derivs) ?([0-9]+(?: [1-9]\b)?)\b"
PLACE = "array<struct<start:int,end:int>>"
MATCHES = "array<struct<shared:int,score:double,licence:string,start:int,end:int>>"


def full_texts() -> dict[str, list[str]]:
    """The longer licences in full, up to the end of their terms."""
    return {p.stem: [re.split("END OF TERMS AND CONDITIONS", p.read_text())[0]] for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))}


def _template(licence: str, text: str, at_least: float) -> tuple:
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    times = Counter(pairs)
    # Dice d of sets sized a and b needs a * d / (2 - d) <= b <= a * (2 - d) / d, and as many shared pairs as the lower bound.
    least, most = math.ceil(len(times) * at_least / (2 - at_least) - 1e-9), math.floor(len(times) * (2 - at_least) / at_least + 1e-9)
    # Long pairs are rare in other texts; those that come once show where the template would begin.
    anchors = sorted(times, key=lambda p: (times[p] > 1, -len(p), p))[:len(times) - least + 1]
    plain = " ".join(words)
    marks = sorted({m.replace(" ", "") for m in re.findall(TELLING, plain)} | set(re.findall(VERSION, plain)))
    return licence, list(times), anchors, [pairs.index(p) for p in anchors], marks, len(words), least, most


def _words(text: Column) -> Column:
    """Normalised words: lower case, letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _places(text: Column, gap: str) -> Column:
    """First word and exclusive end of each piece of ``text`` between matches of ``gap``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(PLACE).alias("out"))

    def step(state: Column, n: Column) -> Column:
        end = state["at"] + n
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(state["at"].alias("start"), end.alias("end"))).alias("out"))

    return F.aggregate(F.transform(F.split(text, gap), lambda p: F.size(_words(p))), start, step, lambda s: s["out"])


def _marks(words: Column) -> Column:
    plain = F.array_join(words, " ")
    kinds = F.transform(F.regexp_extract_all(plain, F.lit(TELLING), F.lit(0)), lambda m: F.replace(m, F.lit(" "), F.lit("")))
    return F.array_sort(F.array_distinct(F.concat(kinds, F.regexp_extract_all(plain, F.lit(VERSION), F.lit(1)))))


def _apart(found: Column) -> Column:
    """Matches from the one with most shared pairs down, without those that overlap one before."""
    def step(kept: Column, x: Column) -> Column:
        return F.when(F.exists(kept, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])), kept).otherwise(F.array_append(kept, x))

    return F.aggregate(F.sort_array(found, False), F.array().cast(MATCHES), step)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = 0.8,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each identifier: doc_id, licences (sorted), best_score, n_notices.

    ``n_notices`` counts the places that reach ``at_least``; of overlapping
    ones the one that shares most with its template counts. Documents without
    any, also NULL and empty ones, have an empty list, score 0 and count 0.
    Rows that share an identifier are reported together. An empty table gives
    none.
    """
    spark = docs.sparkSession
    rows = [_template(name, text, at_least) for group in ([templates] if templates else [TEMPLATES, full_texts()])
            for name, texts in group.items() for text in texts]
    table = spark.createDataFrame(rows, "licence string, template array<string>, anchors array<string>, offsets array<int>, marks array<string>, "
                                        "length int, least int, most int")
    # Short templates have few anchors, so one look rules most texts out; long ones need long texts.
    short = [r for r in rows if r[6] < 300]
    long_least = min((r[6] for r in rows if r[6] >= 300), default=2**31 - 1)
    any_anchor = sorted({a for r in short for a in r[2]})

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), _words(text).alias("words"), F.monotonically_increasing_id().alias("row"))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    texts = texts.select("*", pairs.alias("pairs"), F.monotonically_increasing_id().alias("_once")).where(
        F.arrays_overlap("pairs", F.array(*map(F.lit, any_anchor)).cast("array<string>")) | (F.size("pairs") >= long_least))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.size("words").alias("end")))
    places = F.array_distinct(F.concat(_places(F.col("text"), "\n"), _places(F.col("text"), r"[.!?;][\x20\x09-\x0D]+"),
                                       _places(F.col("text"), r"\n[\x20\x09-\x0D]*\n"), whole.cast(PLACE)))
    # The templates are a fixed list, whatever the corpus.
    near = texts.join(F.broadcast(table), (F.size("pairs") >= F.col("least")) & F.arrays_overlap("pairs", "anchors")
                      & (F.size(F.array_intersect("pairs", "template")) >= F.col("least")))

    hits = F.filter(F.transform("pairs", lambda p, i: F.struct(i.alias("i"), F.array_position("anchors", p).cast("int").alias("k"))), lambda h: h["k"] > 0)
    begins = F.array_distinct(F.transform(hits, lambda h: h["i"] - F.get("offsets", h["k"] - 1)))
    stretches = F.transform(begins, lambda b: F.struct(F.greatest(b, F.lit(0)).alias("start"), F.least(b + F.col("length"), F.size("words")).alias("end")))
    near = near.withColumn("tried", F.filter(F.array_union(places, stretches.cast(PLACE)), lambda p: p["end"] - p["start"] > F.col("least")))
    sets = F.transform("tried", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"),
                                                   F.array_distinct(F.slice("pairs", p["start"] + 1, p["end"] - p["start"] - 1)).alias("pairs")))
    sets = F.filter(sets, lambda s: F.size(s["pairs"]).between(F.col("least"), F.col("most")))
    shared = F.transform(sets, lambda s: F.struct(F.size(F.array_intersect(s["pairs"], F.col("template"))).alias("shared"), F.size(s["pairs"]).alias("size"),
                                                  s["start"].alias("start"), s["end"].alias("end")))
    scored = F.transform(shared, lambda s: F.struct(s["shared"].alias("shared"), (2 * s["shared"] / (s["size"] + F.size("template"))).alias("score"),
                                                    F.col("licence").alias("licence"), s["start"].alias("start"), s["end"].alias("end")))
    agreeing = F.filter(scored, lambda s: (s["score"] >= at_least) & (_marks(F.slice("words", s["start"] + 1, s["end"] - s["start"])) == F.col("marks")))
    matches = (near.select("doc_id", "row", F.explode_outer(agreeing).alias("m")).where("m is not null")
               .groupBy("doc_id", "row").agg(_apart(F.collect_list("m").cast(MATCHES)).alias("found"))
               .select("doc_id", F.explode_outer("found").alias("m"))
               .groupBy("doc_id").agg(F.array_sort(F.collect_set("m.licence")).alias("licences"), F.max("m.score").alias("best_score"), F.count("*").alias("n_notices")))
    ids = docs.select(F.col(id_col).alias("doc_id")).distinct()
    found = ids.join(matches.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return found.select("doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
                        F.coalesce("best_score", F.lit(0.0)).alias("best_score"), F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"))
