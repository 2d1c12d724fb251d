"""Recognise licence texts and notices by canonical digests.

Whole texts are compared, never parts of them: a document as such, and each of its
lines and paragraphs, since a notice usually stands on its own. Case, punctuation,
copyright lines and equivalent spellings don't matter.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by which works state their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "MIT": ["Released under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
}

# What the licences tell authors to put at the head of each file: first lines and paragraphs.
_GNU = (
    "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at",
    ],
    "GPL-2.0": [_GNU.format(";", 2)],
    "GPL-3.0": [_GNU.format(":", 3)],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
        " with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
}

# Short whole licences, without their copyright lines. Longer ones are files in licence_texts, named by their identifiers.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
}

# Equivalent spellings, each with the one used in digests. They are applied to words parted by single spaces.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "organisation": "organization",
    "favour": "favor",
    "fulfil": "fulfill",
    "merchantability and fitness": "merchantability fitness",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "owner": "holder",
    "per cent": "percent",
    "v2 0": "version 2 0",
    "whilst": "while",
}

TERMS_END = "END OF TERMS AND CONDITIONS"
COPYRIGHT_LINE = r"(?mi)^(?:[^\p{L}\p{N}\n(©]*(?:copyright|©|\(c\))|[^\p{L}\p{N}\n]*all rights reserved)[^\n]*(?:\n|\z)"
# Larger tables of known digests are joined by a shuffle instead of being sent to every task.
MOST_BROADCAST = 100_000


def _respelt(words: Column, spellings: dict[str, str]) -> Column:
    for other, ours in spellings.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {ours} "))
    return words


def canonical_lines(text: Column) -> Column:
    """Lower-case words in one spelling, without copyright lines: single spaces around each word, line feeds kept."""
    spaced = F.concat(F.lit(" "), F.replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    return _respelt(F.regexp_replace(F.lower(spaced), r"[^\p{L}\p{N}\n]+", " "), SPELLINGS)


def joined_lines(lines: Column) -> Column:
    """Canonical lines as one; spellings of several words may only now stand together."""
    return _respelt(F.replace(lines, F.lit("\n "), F.lit("")), {other: ours for other, ours in SPELLINGS.items() if " " in other})


def digest(words: Column) -> Column:
    """SHA-256 of canonical words."""
    return F.sha2(words, 256)


def whole_licences() -> list[tuple[str, str]]:
    """Identifier and text of each whole licence, also without the advice that follows its terms."""
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("cityflow.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    terms = [(name, text[: text.index(TERMS_END) + n]) for name, text in stored if TERMS_END in text for n in (0, len(TERMS_END))]
    return [*TEXTS.items(), *stored, *terms]


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)``: the licences and notices that this module knows."""
    rows = [(name, t) for notices in (NOTICES, HEADERS) for name, texts in notices.items() for t in texts]
    return spark.createDataFrame(rows + whole_licences(), "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which known licence each document is, and which it names on a line or in a paragraph.

    ``known`` has ``licence`` and ``text``. Returns one row per ``key`` with
    ``text_digest``, ``licence`` (the document is this licence as a whole; null if
    none) and ``notices`` (licences found on single lines and paragraphs, sorted). Null, empty and
    wordless texts match nothing. Rows that share a key count as one document; an
    empty table gives no rows.
    """
    names = known.select("licence", joined_lines(canonical_lines(F.col("text"))).alias("words")).where("words != ' '")
    names = names.groupBy(digest(F.col("words")).alias("digest")).agg(F.min("licence").alias("licence"))
    if names.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        names = F.broadcast(names)
    # Each text is made canonical once. Lines without words part its paragraphs.
    texts = docs.select(F.col(key).alias("key"), F.coalesce(canonical_lines(F.col(text)), F.lit(" ")).alias("lines"))
    paragraphs = F.filter(F.split("lines", r"\n(?: \n)+"), lambda p: p.contains("\n"))
    parts = F.concat(F.array(joined_lines(F.col("lines"))), F.split("lines", "\n"), F.transform(paragraphs, joined_lines))
    parts = texts.select("key", F.posexplode(parts).alias("at", "words")).where("at = 0 or words != ' '")
    parts = parts.select("key", (F.col("at") == 0).alias("whole"), F.when(F.col("words") != " ", digest(F.col("words"))).alias("digest"))
    return (
        parts.join(names, "digest", "left")
        .where("whole or licence is not null")
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
        )
        .withColumnRenamed("key", key)
    )
