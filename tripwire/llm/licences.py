"""Licence scanning by sentence rules.

A text is split into sentences, each sentence is normalised and looked up
among known licence sentences, and the sequence of identifiers found is
matched against ordered rules: a licence is present if its sentences follow
each other in the rule's order, with no other licence sentence between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm.lines import let

#: Known licence sentences, normalised (lower case, letters and digits only); % stands for any words.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not "
                    "limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "mit-named": "% under the mit license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "% of source code must retain the above copyright notice this list of conditions and the following "
                  "disclaimer",
    "bsd-binary": "% in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of % may be used to endorse or promote products derived from this software "
                   "without specific prior written permission",
    "bsd-warranty": "this software is provided by % as is and any express or implied warranties % are disclaimed",
    "apache-2-grant": "licensed under the apache license version 2 0 the license you may not use this file except in "
                      "compliance with the license",
    "apache-2-named": "% under the apache license version 2 0",
    "gpl-2-grant": "% under the terms of the gnu general public license as published by the free software foundation "
                   "either version 2 of the license or at your option any later version",
    "gpl-3-grant": "% under the terms of the gnu general public license as published by the free software foundation "
                   "either version 3 of the license or at your option any later version",
    "lgpl-2-1-grant": "% under the terms of the gnu lesser general public license as published by the free software "
                      "foundation either version 2 1 of the license or at your option any later version",
    "lgpl-3-grant": "% under the terms of the gnu lesser general public license as published by the free software "
                    "foundation either version 3 of the license or at your option any later version",
    "agpl-3-grant": "% under the terms of the gnu affero general public license as published by the free software "
                    "foundation either version 3 of the license or at your option any later version",
    "gpl-2-named": "% under the gnu general public license version 2",
    "gpl-3-named": "% under the gnu general public license version 3",
    "lgpl-2-1-named": "% under the gnu lesser general public license version 2 1",
    "lgpl-3-named": "% under the gnu lesser general public license version 3",
    "agpl-3-named": "% under the gnu affero general public license version 3",
    "mpl-2-named": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-named": "% under cc by 4 0",
    "cc-by-sa-named": "% under cc by sa 4 0",
    "cc-by-nc-named": "% under cc by nc 4 0",
    "cc-by-nc-sa-named": "% under cc by nc sa 4 0",
    "cc-by-nd-named": "% under cc by nd 4 0",
    "cc0-named": "% under cc0 1 0",
    "rights-reserved": "all rights reserved",
    "rights-reserved-notice": "copyright % all rights reserved",
}

#: Licences (SPDX identifiers where there is one) with the sentences that make them up, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-named"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-warranty"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("GPL-2.0-or-later", ["gpl-2-grant"]),
    ("GPL-3.0-or-later", ["gpl-3-grant"]),
    ("LGPL-2.1-or-later", ["lgpl-2-1-grant"]),
    ("LGPL-3.0-or-later", ["lgpl-3-grant"]),
    ("AGPL-3.0-or-later", ["agpl-3-grant"]),
    ("GPL-2.0-only", ["gpl-2-named"]),
    ("GPL-3.0-only", ["gpl-3-named"]),
    ("LGPL-2.1-only", ["lgpl-2-1-named"]),
    ("LGPL-3.0-only", ["lgpl-3-named"]),
    ("AGPL-3.0-only", ["agpl-3-named"]),
    ("MPL-2.0", ["mpl-2-named"]),
    ("CC-BY-4.0", ["cc-by-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-named"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-named"]),
    ("CC0-1.0", ["cc0-named"]),
    ("all rights reserved", ["rights-reserved"]),
    ("all rights reserved", ["rights-reserved-notice"]),
]

#: Creative Commons licences by their full names.
for _code, _name in {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial",
                     "BY-NC-SA": "attribution noncommercial sharealike", "BY-ND": "attribution noderivatives",
                     "BY-NC-ND": "attribution noncommercial noderivatives"}.items():
    for _version in ("4.0", "3.0"):
        _id = f"cc-{_code.lower()}-{_version[0]}-spelled"
        SENTENCES[_id] = f"% under % creative commons {_name} {_version.replace('.', ' ')}%"
        RULES.append((f"CC-{_code}-{_version}", [_id]))

#: Licences that are found by their SPDX identifiers alone, besides those above.
IDENTIFIED = ["0BSD", "Artistic-2.0", "BSL-1.0", "CDDL-1.0", "EPL-1.0", "EPL-2.0", "MPL-1.1", "Unlicense", "Zlib"]
#: Identifiers that SPDX has replaced.
REPLACED = {name: f"{name}-only" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")}
for _name in dict.fromkeys([*(name for name, _ in RULES if " " not in name), *IDENTIFIED, *REPLACED]):
    _id = f"spdx-{_name.lower()}"
    SENTENCES[_id] = "spdx license identifier " + _name.lower().replace("-", " ").replace(".", " ")
    RULES.append((REPLACED.get(_name, _name), [_id]))

#: Every known sentence holds one of these cues, so texts and sentences without any need no look-up.
CUES = "license|permission|redistribution|copyright|rights reserved|under cc|provided|creative commons"

#: What begins a line of a comment.
COMMENT_MARKS = r"(?m)^[ \t]*(?:(?:/\*+|\*+/?|//+|#+|;+|--+|<!--+|%+|dnl\b|rem\b)[ \t]*)++"
#: A line that names the owner of a copyright is a sentence, unless its last words go on in the next line.
COPYRIGHT_LINE = (r"(?m)^([ \t]*(?:copyright\b(?! (?:notices?|holders?|owners?|laws?|licen[sc]es?|statements?|and|or|in|is|of|to|for)\b)"
                  r"|\(c\)|©)[^\n]*\S)(?<!\ball)(?<!\ball rights)[ \t\r]*\n")

#: A sentence ends at a stop before white space; a line break ends it too, unless lines are wrapped.
LINE_BREAKS = r"(?<=[.:!?])\s+|\n"
WRAPPED_LINES = r"(?<=[.:!?])\s+|\n\s*\n"


def known_ids(sentences: Column, spdx: bool) -> Column:
    """The identifiers of the known ones among normalised sentences, in order."""
    known = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(p).alias("pattern"))
                      for i, p in SENTENCES.items() if i.startswith("spdx-") == spdx])
    ids = F.transform(sentences, lambda s: F.get(F.filter(known, lambda k: F.like(s, k["pattern"])), 0)["id"])
    return F.filter(ids, lambda i: i.isNotNull())


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, "[^a-z0-9]+", " "))


def plain_text(text: Column) -> Column:
    """`text` in lower case without comment marks, and with a blank line after copyright lines."""
    text = F.regexp_replace(F.lower(text), COMMENT_MARKS, "")
    return F.regexp_replace(F.regexp_replace(text, r"\bv\.\s+(?=\d)", "v "), COPYRIGHT_LINE, "$1\n\n")


def sentence_ids(text: Column, breaks: str) -> Column:
    """The identifiers of the known sentences in a plain text, in order."""
    sentences = F.transform(F.split(text, breaks), normalised)
    return known_ids(F.filter(sentences, lambda s: s.rlike(CUES)), spdx=False)


def spdx_ids(text: Column) -> Column:
    """The identifiers of the licences in a plain text's SPDX lines, which may name several."""
    lines = F.regexp_extract_all(text, F.lit(r"spdx-license-identifier:[ \t]*([^\n]*)"), 1)
    names = F.flatten(F.transform(lines, lambda line: F.split(line, r"[^a-z0-9.+-]+")))
    return known_ids(F.transform(names, lambda name: F.concat(
        F.lit("spdx license identifier "), normalised(F.regexp_replace(name, r"\+$", "-or-later")))), spdx=True)


def scan_licences(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `df` and licence found in its text: `key`, `licence`
    and `sentences`, the identifiers of the matched rule's sentences.

    Texts are read twice: with every line break ending a sentence, as in
    notices of one line, and with wrapped lines joined, as in licence files.
    Comment marks are left out. Lines with SPDX identifiers are read on their own.
    Null and empty texts hold no licence. A licence met several times in a
    text is listed once, by the first rule that matches; repeated rows are
    scanned each for itself."""
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, ids)).alias("sentences"))
                      for name, ids in RULES])
    found = (df.select(F.col(key).alias("key"), F.col(text).alias("text"))
             .where(F.lower("text").rlike(CUES.replace(" ", "[^a-z0-9]+"))))
    readings = let(plain_text(F.col("text")), lambda own: F.array(
        sentence_ids(own, LINE_BREAKS), sentence_ids(own, WRAPPED_LINES), spdx_ids(own)))
    spelled = F.transform(readings, lambda ids: F.concat(F.lit(","), F.array_join(ids, ","), F.lit(",")))
    matched = let(spelled, lambda own: F.filter(rules, lambda rule: F.exists(own, lambda ids: F.contains(
        ids, F.concat(F.lit(","), F.array_join(rule["sentences"], ","), F.lit(","))))))
    first = let(matched, lambda own: F.filter(
        own, lambda rule, i: F.array_position(own["licence"], rule["licence"]) == i + 1))
    return (found.select("key", F.inline(first))
            .select(F.col("key").alias(key), "licence", "sentences"))
