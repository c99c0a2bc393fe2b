"""Finding texts that are a known licence, by a digest of their canonical form.

Lower case, without copyright notices, with one spelling for words, names and marks that licences write in
several ways, and with single spaces for line breaks and punctuation, copies of a licence become equal. Their
digests are joined with those of the known licences, a table of full texts to which others can be added. The whole document is looked up, and so is each of its lines that
mentions a licence, as a text of its own: such lines are how documents usually state their terms.

Null and empty texts are no licence. Repeated rows are each reported.
"""

from __future__ import annotations

import json
import pkgutil
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import computed, documents

#: Spellings that mean the same in licences, as patterns over lower-case text with single spaces.
SPELLINGS = {
    r"neither the names? of .{1,100}? nor the names? of .{1,20}? ?contributors": "neither holder nor contributors",
    r"provided by .{1,80}?\bas is\b": "provided as is",
    r"in no event shall .{1,100}? be liable": "in no event shall holders be liable",
    r"\(?\b[1-4][.)] (?=redistributions|neither)": "",
    r"\b(675 mass|59 temple|51 franklin) .{5,80}?\busa\b": " ",
    r"licence": "license",
    r"sub-license": "sublicense",
    r"&": " and ",
    r"https?://(www\.)?": " ",
    r"\b(gpl|gnu gpl)\b": "gnu general public license",
    r"\bcc[ -]by": "creative commons by",
    r"\bv(ersion)?\.? ?(?=[0-9])": "version ",
    r"(?<=version [0-9])\.0\b": "",
    r"non-?commercial": "nc",
}
#: How a copyright notice begins: with a sign, a year or a name. "Copyright holders" and the like are licence text.
_NOTICE_BEGINS = (
    r"(?:(?i:copyright)[\s:]*(?:\((?i:c)\)|©|[\[<(]?(?:[0-9]{4}|(?i:yyyy|year))\b)|\((?i:c)\)\s*[0-9]{4}\b|©"
    r"|(?i:copyright)\s+(?:(?i:by)\s+)?(?=\p{Lu})(?!(?i:and|are|conventions?|disclaimer|doctrines|holders?|if|in|interests?|is|laws?|licen[cs]es?"
    r"|notices?|of|on|or|owners?|ownership|permission|statements?|to|treaty)\b))"
)
#: What follows a notice in licences, perhaps on its last line.
_LICENCE_GOES_ON = (
    r"(?i:\s*\b(?:permission|redistribution|everyone\s+is|licensed\s+under|released\s+under|all\s+rights\s+reserved"
    r"|this\s+(?:program|library|software|file|work)|gnomovision\s+comes))"
)
#: Words that set terms. They are never part of a notice, so a licence with terms of its own is another one.
_TERMS = (
    r"(?i:\b(?:may|must|shall|not|nor|only|uses?|used|using|commercial|non-?commercial|prohibited|forbidden|permitted|restricted|except"
    r"|without|provided)\b)"
)
#: A notice ends where the licence goes on, whatever its line breaks, or else with its line.
_NOTICE = (
    rf"{_NOTICE_BEGINS}(?:(?:(?!{_TERMS})[\s\S]){{0,200}}?(?={_LICENCE_GOES_ON})|[^\n]*?(?={_TERMS}|\n|\z))"
    r"|(?i:all\s+rights\s+reserved)"
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Short licences with their usual titles, and the usual one-line statements of terms.
KNOWN = (
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


_LAST_TERMS = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The text in the form in which copies of a licence are equal. Words keep their order."""
    plain = F.regexp_replace(text, _NOTICE, " ")
    # line breaks may be followed by the marks of a comment
    plain = F.lower(F.regexp_replace(plain, r"\s[\s*#/;]*", " "))
    plain = reduce(lambda t, s: F.regexp_replace(t, s[0], s[1]), SPELLINGS.items(), plain)
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and statements that come with this package. Licences with instructions
    for their use after the terms are known with and without these."""
    stored = pkgutil.get_data(__package__, "licence_texts.jsonl").decode().splitlines()
    full = [(row["licence"], row["text"]) for row in map(json.loads, stored)]
    terms = [(name, text[: text.index(_LAST_TERMS) + len(_LAST_TERMS)]) for name, text in full if _LAST_TERMS in text]
    names, texts = zip(*KNOWN, *full, *terms, strict=True)
    return spark.createDataFrame(pa.table({"licence": names, "text": texts}))


def known_digests(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """(digest, licence) of the known texts, a table (licence, text); by default ``known_licences``."""
    texts = known_licences(spark) if texts is None else texts
    digest = F.sha2(canonical(F.col("text")), 256)
    return texts.groupBy(digest.alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence, stated): the licence that the whole text is, or null, and those that lines of it
    state, sorted. ``known`` has one row for each digest."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.lower(line).rlike("licen[cs]e"))
    # rows are numbered, as doc_id may repeat
    digests = computed(
        docs.select("doc_id", "text"),
        whole=F.sha2(canonical(text), 256),
        lines=F.array_distinct(F.transform(lines, lambda line: F.sha2(canonical(line), 256))),
    ).drop("text")
    texts = digests.join(F.broadcast(known.select(F.col("digest").alias("whole"), "licence")), "whole", "left")
    table = F.broadcast(known.agg(F.map_from_entries(F.collect_list(F.struct("digest", "licence"))).alias("names")))
    stated = F.filter(F.transform("lines", lambda d: F.col("names")[d]), lambda n: n.isNotNull())
    return texts.join(table).select("doc_id", "licence", F.array_sort(F.array_distinct(stated)).alias("stated"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licences in every document."""
    return find_licences(documents(spark, root), known_digests(spark))
