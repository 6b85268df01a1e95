"""License scan: whole texts and their lines looked up among known license texts.

Texts are brought to a canonical form in which copies of a license agree: lower case, no
copyright lines, no punctuation, one spelling for words that licenses spell in two ways,
single spaces, no title, one name for all holders.  Its digest is joined with the digests of known texts.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# License id and one wording of its text or of the notice that stands for it; longer texts are in license_texts.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
)
# Spellings that licenses use for one word, and the one kept; as whole words, lower case.
SPELLINGS = (
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("noninfringment", "noninfringement"), ("merchantibility", "merchantability"), ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("organisation", "organization"), ("authorised", "authorized"), ("ver", "version"), ("v", "version"),
    ("https", "http"),
)
# Words after "copyright" or "(c)" at the start of a line that continue a sentence or a list and name no holder.
_PROSE = r"""(?:holders?|owners?|ownership|notices?|laws?|lines?|disclaimers?|interests?|treaty|treaties|statements?|permissions?|patents?|
    licen[sc]es?|doctrines?|and|or|on|in|of|to|if|is|are|also|as|for|then|more|like|including|resulting|those|protection|rights?|
    you|under|representations|the\s+(?:software|library|program|work|licen[sc]es?))\b"""
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright\b|\(c\)|©)(?![^\p{L}\p{N}\n]*" + re.sub(r"\n\s*", "", _PROSE)
                   + r")[^\p{L}\p{N}\n]*[\p{L}\p{N}_]|all rights reserved)[^\n]*$")
# What copies of one license differ in, in the form without marks, and what is kept of it.  Every license concerned says "as is".
_VARIABLE = (
    (r"^(?:(?:the )?(?:(?:mit|isc|expat|x11|zlib|boost software|(?:(?:new|modified|revised|simplified|original) )?bsd(?: [234] clause)?"
     r"(?: (?:new or revised|new|revised|modified|simplified))?|[234] clause bsd) license(?: (?:mit|isc|expat|x11|bsd|bsd [234] clause))?|mit|this software is released under the mit license) )+"
     r"(?=\S)", ""),
    (r"\bneither the names? .{1,200}? nor the names? of (?:its|their|any|the|other) contributors\b",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bthis software is provided by .{1,200}? as is and any express\b",
     "this software is provided by the copyright holders and contributors as is and any express"),
    (r"\bas is and .{1,200}? disclaims? all warranties\b", "as is and the author disclaims all warranties"),
    (r"\bin no event shall .{1,200}? be liable\b", "in no event shall the copyright holders be liable"),
    (r"\b(?:51 franklin|59 temple|675 mass) .{1,60}? usa\b ?", ""),
)


def canonical(text: Column) -> Column:
    """The form in which copies of a license agree; empty for a text of copyright lines or marks only."""
    lowered = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.concat(F.lit(" "), F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, kept in SPELLINGS:
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {kept} "))
    return F.trim(out)


def digest_of(form: Column) -> Column:
    """Digest of a canonical form without title, names of holders and postal addresses."""
    settled = form
    for pattern, kept in _VARIABLE:
        settled = F.regexp_replace(settled, pattern, kept)
    return F.sha1(F.when(F.contains(form, F.lit(" as is ")), settled).otherwise(form).cast("binary"))


@cache
def known_texts() -> tuple[tuple[str, str], ...]:
    """`KNOWN_TEXTS` and the full texts in ``license_texts``, each also without its appendix and its list numbers.

    A file is named after its license; what follows an underscore tells wordings apart.
    """
    full = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text("utf-8")) for f in files("lading.llm").joinpath("license_texts").iterdir()
            if f.name.endswith(".txt")]
    terms = [(name, part) for name, text in full for part in _parts(text)]
    return tuple(dict.fromkeys((*KNOWN_TEXTS, *terms, *((name, re.sub(r"(?m)^\s*\d+\.\s+", "", text)) for name, text in terms))))


def _parts(text: str) -> list[str]:
    """A full text and what copies of it often consist of: its terms without appendix, or without the words around them."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    parts = [text, terms, terms + end] if end else [text]
    ruled = re.split(r"(?m)^={20,}$", text)
    return parts + ([ruled[2], ruled[0] + ruled[2]] if len(ruled) > 3 else [])


def known_digests(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """(digest, license_id), one row per canonical text."""
    known = spark.createDataFrame(list(texts or known_texts()), "license_id string, text string")
    forms = known.select("license_id", F.explode(F.array(canonical(F.col("text")))).alias("form"))
    return forms.groupBy(digest_of(F.col("form")).alias("digest")).agg(F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Every known license text in ``docs``: (id, license_id, scope, line_no, digest).

    ``scope`` is ``text`` when the whole text is the license (``line_no`` is then null) and
    ``line`` for a line that is one within a longer text, counted from 1.  Null and empty texts match
    nothing, repeated rows match each, other columns are ignored.  ``texts`` is the list of
    known texts, small enough to be sent to every task; by default `known_texts`.
    """
    # Each line is brought to its form once; the form of the whole text is made of them.
    forms = F.transform(F.split("text", "\n"), canonical)
    whole = F.array_join(F.filter("forms", lambda form: form != ""), " ")
    unit = "struct<line_no:int,form:string>"
    units = F.concat(F.array(F.struct(F.lit(None).cast("int").alias("line_no"), whole.alias("form")).cast(unit)),
                     F.when(F.size("forms") > 1, F.transform("forms", lambda x, i: F.struct((i + 1).alias("line_no"), x.alias("form"))))
                     .otherwise(F.array()).cast(f"array<{unit}>"))
    rows = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .select("id", forms.alias("forms")).select("id", F.inline(units))
            .withColumn("digest", digest_of(F.col("form"))))
    return rows.join(F.broadcast(known_digests(docs.sparkSession, texts)), "digest").select(
        F.col("id").alias(id_col), "license_id", F.when(F.col("line_no").isNull(), "text").otherwise("line").alias("scope"),
        "line_no", "digest")
