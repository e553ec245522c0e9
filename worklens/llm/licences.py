"""Licence scan: whole texts and single lines matched to known licences by a canonical digest.

Two texts with the same words count as the same licence whatever their case, punctuation, line
breaks, title, copyright lines, named owners and British or American spelling. Each text and each of its
lines is brought to that canonical form, hashed, and joined to the digests of the known licence texts.
Short texts and notices stand in this module, long texts as published in the folder ``licence_texts``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short licences as published, without their copyright lines.
LICENCE_TEXTS = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
)

# Names by which one-line notices call a licence.
LICENCE_NAMES = (
    ("MIT", ("the MIT License", "MIT", "the MIT licence terms")),
    ("Apache-2.0", ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0")),
    ("GPL-2.0", ("the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0")),
    ("GPL-3.0", ("the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0")),
    ("LGPL-3.0", ("the GNU Lesser General Public License, version 3", "LGPL-3.0")),
    ("AGPL-3.0", ("the GNU Affero General Public License, version 3", "AGPL-3.0")),
    ("MPL-2.0", ("the Mozilla Public License, version 2.0", "MPL-2.0")),
    ("BSD-2-Clause", ("the BSD 2-Clause License", "BSD-2-Clause")),
    ("BSD-3-Clause", ("the BSD 3-Clause License", "BSD-3-Clause")),
    ("CC0-1.0", ("CC0 1.0", "CC0")),
    ("CC-BY-4.0", ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License")),
    ("CC-BY-SA-4.0", ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License")),
    ("CC-BY-NC-4.0", ("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License")),
    ("CC-BY-ND-4.0", ("CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License")),
)

# Wordings of one-line notices.
NOTICES = (
    "Licensed under {}.", "Released under {}.", "Distributed under {}.", "Available under {}.",
    "This work is licensed under {}.", "This file is licensed under {}.", "This software is released under {}.",
    "Licensed under the terms of {}.", "SPDX-License-Identifier: {}",
)

# Spellings that count as equal, as a pattern and its one canonical form, over lower-case words.
SPELLINGS = (
    (r"\blicence(s|d|e|es)?\b", "license$1"),
    (r"\bsub[ -]license", "sublicense"),
    (r"\bnon[ -](commercial|infringement)", "non$1"),
    (r"\backnowledgement", "acknowledgment"),
    (r"(\p{L}{3})is(e|es|ed|ing|ation|ations)\b", "$1iz$2"),
    (r"\b(fav|hon|lab|col)our", "$1or"),
    (r"\bhttps://", "http://"),
    (r"gnu\.org/philosophy/why-not", "gnu.org/licenses/why-not"),
)

# What differs between copies of one licence: the owners it names, list numbers and the publisher's address.
BLANKS = (
    (r"\bneither\s+the\s+name\b[\s\S]{1,150}?\bnor\s+the\s+names?\s+of\b[\s\S]{1,80}?\bcontributors\b", "neither the name"),
    (r"\b(software\s+is\s+provided)\s+by\b[\s\S]{1,150}?(\W+as\s+is\b)", "$1$2"),
    (r"\bas\s+is\b(\W+)and\b[\s\S]{1,150}?\b(disclaims?\s+all)\b", "as is$1$2"),
    (r"\b(in\s+no\s+event\s+shall)\b[\s\S]{1,150}?\b(be\s+liable)\b", "$1 $2"),
    (r"\b[1-4][.)]\s*(redistributions|neither\s+the\s+name|the\s+origin\s+of|altered\s+source|this\s+notice\s+may)\b", "$1"),
    (r"\b(?:51\s+franklin\s+st|59\s+temple\s+pl|675\s+mass\s+ave)[\s\S]{0,60}?\b\d{5}(?:-\d{4})?(?:,?\s+usa)?\b", ""),
)

_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright\b(?! notice| holder| owner| licen[cs]e| law| statement| disclaimer| and | or )"
                   r"|©|c\) ?\d)[^\n]*$")

# Lines in canonical form that only name a licence, its version or its end.
_TITLE_LINE = (
    r"^(?:(?:the )?(?:mit|x11|expat|isc|zlib|0bsd|apache|mozilla public|gnu (?:lesser |library |affero )?general public"
    r"|(?:new |modified |revised |simplified )?bsd|(?:the )?(?:bsd )?(?:zero|[023]) clause(?: bsd)?(?: new or revised| simplified)?) license"
    r"(?: (?:mit|x11|expat|isc|zlib|0bsd))?(?: version \d(?: \d)?)?(?: (?:\d{1,2} )?\p{L}+ \d{4})?"
    r"|version \d(?: \d)?(?: \d{1,2})? \p{L}+ \d{4}|http www apache org licenses|all rights reserved|end of terms and conditions"
    r"|creative commons legal code|cc0 1 0 universal|(?:creative commons )?attribution [\p{L} ]*4 0 international(?: public license)?)$")


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without titles, copyright lines and lines without a word."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    for pattern, form in (*SPELLINGS, *BLANKS):
        out = F.regexp_replace(out, pattern, form)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(out, "\n"), lambda line: F.trim(line)),
                    lambda line: (line != "") & ~line.rlike(_TITLE_LINE))


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def published_texts() -> list[tuple[str, str]]:
    """``licence, text`` of the long licences as published, and without the advice that follows their terms."""
    files = sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda file: file.name)
    whole = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]
    terms = [(licence, re.split(r"(?m)^\s*END OF TERMS AND CONDITIONS\s*$", text)[0]) for licence, text in whole]
    return list(dict.fromkeys(whole + terms))


def known_licences(spark: SparkSession, texts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``licence, digest`` of every known text; the built-in texts and notices by default."""
    if texts is None:
        texts = [*LICENCE_TEXTS, *published_texts(), *((licence, notice.format(name)) for licence, names in LICENCE_NAMES
                                   for name in names for notice in NOTICES)]
    rows = spark.createDataFrame(list(texts), "licence string, text string")
    words = rows.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("words")).where("words != ''")
    return words.groupBy(_digest(F.col("words")).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(documents: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licences per document: ``<id_col>, licences, whole_text``.

    ``licences`` lists, in order and without repeats, those whose text is the whole document or one
    of its lines; ``whole_text`` is the licence that the document consists of, else NULL. A NULL or
    empty text has no licence. Rows that share an id each get the licences of all of them, and other
    columns of ``documents`` are ignored. ``known`` replaces the built-in table of
    :func:`known_licences`; Spark broadcasts it only if its size is under the session's limit.
    """
    known = known_licences(documents.sparkSession) if known is None else known
    lines = documents.select(F.col(id_col).alias("_id"), canonical_lines(F.col(text_col)).alias("_lines"))
    units = lines.select("_id", F.posexplode(F.concat(
        F.array(F.array_join("_lines", " ")), F.array_distinct("_lines"))).alias("_at", "_unit"))
    found = (units.select("_id", (F.col("_at") == 0).alias("_whole"), _digest(F.col("_unit")).alias("digest"))
             .join(known.select("digest", "licence"), on="digest")
             .groupBy("_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"),
                                 F.min(F.when(F.col("_whole"), F.col("licence"))).alias("whole_text")))
    ids = documents.select(F.col(id_col).alias("_key"))
    return (ids.join(found, on=ids["_key"] == found["_id"], how="left")
            .select(F.col("_key").alias(id_col), F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
                    "whole_text"))
