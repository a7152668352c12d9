"""Finding licence notices by recognising sentences and matching their order against rules.

Texts are reduced to their words and the places where a sentence may end, and known licence sentences
are looked up between such places. Inside a known sentence these places do not count, so notices are
found however their lines are wrapped or commented out. The identifiers found form a sequence, which ordered rules are matched against: a rule that needs more sentences
comes before those it contains, and sentences that a rule has used are not used again. All of it is
one pass of column expressions over each text, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import id_or_marker, marker_to_null

#: Known sentences by identifier; case and punctuation do not count. "..." stands for one to twelve words,
#: [words] may be absent, and a|b is either word.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-condition": ["The above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of the Software"],
    "isc-grant": ["Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "0bsd-grant": ["Permission to use, copy, modify, and [or] distribute this software for any purpose with or without fee is hereby granted"],
    "apache-condition": ["you may not use this file except in compliance with the License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following acknowledgement|acknowledgment"],
    "bsd-names": ["Neither the name of ... nor the names of its|other contributors may be used to endorse or promote products derived from this software without specific prior written permission",
                  "The name|names of ... may not be used to endorse or promote products derived from this software without specific prior written permission"],
    "mpl-2-grant": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc0-dedication": ["To the extent possible under law, ... waived all copyright and related or neighboring rights to ...",
                       "To the extent possible under law, the author [s] have|has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
}
#: Licences by the sentences that state them, in the order in which they are tried.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice", "apache-condition"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl-2-grant"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("Unlicense", ["unlicense-grant"]),
]


def _add_notices(notice: str, licence: str, names: list[str], *more: str) -> None:
    """Add the one-line notices of a licence, and other sentences that state it alone."""
    SENTENCES[notice] = [f"[This ... is] licensed|released|distributed|available under [the|a] [terms of the] {name}" for name in names]
    SENTENCES[notice] += [f"SPDX-License-Identifier: {licence}", *more]
    RULES.append((licence, [notice]))


_add_notices("mit-notice", "MIT", ["MIT License|Licence"])
_add_notices("apache-notice", "Apache-2.0", ["Apache License [Version] 2.0 [the License]", "Apache 2.0 License"])
_add_notices("mpl-2-notice", "MPL-2.0", ["Mozilla Public License [Version|v] 2.0"])
_add_notices("bsd-2-notice", "BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License"])
_add_notices("bsd-3-notice", "BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License"])
_add_notices("isc-notice", "ISC", ["ISC License"])
_add_notices("cc0-notice", "CC0-1.0", ["CC0 1.0 [Universal] [License]"])
for _short, _name, _versions in ("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser|Library", ("2.0", "2.1", "3.0")), ("AGPL", "Affero", ("3.0",)):
    for _version in _versions:
        _number = _version.replace(".0", " [0]")
        _gnu, _later = f"GNU {_name} General Public License", "or [at your option] any later version"
        # what stands before "you can" names the program and ends with a colon or semicolon
        _grant = f"[This program|library is free software] you can redistribute it and/or modify it under the terms [and conditions] of the {_gnu}"
        _published = "as published by the Free Software Foundation"
        _names, _notice = [f"{_gnu} [Version|v] {_number}", f"[GNU] {_short} [Version|v] {_number}", f"{_short}v{_number}"], f"{_short.lower()}-{_version.replace('.0', '')}"
        _add_notices(f"{_notice}-notice", f"{_short}-{_version}", _names, f"SPDX-License-Identifier: {_short}-{_version}-only",
                     f"{_grant} version {_number} [only] {_published}", f"{_grant} {_published} version {_number} [of the License] [only]")
        _add_notices(f"{_notice}-later-notice", f"{_short}-{_version}-or-later", [f"{x} or [at your option] [any] later [version]" for x in _names],
                     f"{_grant} {_published} [either] version {_number} of the License {_later}")
for _kind, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives|NoDerivs", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives|NoDerivs"}.items():
    for _version in "34":
        _add_notices(f"cc-{_kind.lower()}-{_version}-notice", f"CC-{_kind}-{_version}.0", [
            f"CC {_kind} {_version}.0", f"Creative Commons {_name} {_version}.0 [International|Unported] License"])

#: Where a sentence may start or end: at a mark that no word follows directly, around comments and list numbers, and at
#: a line's end unless the next line goes on in lower case, after a comment mark or without one.
SENTENCE_END = (r"[.!?:;](?![\p{L}\p{N}])|/\*|\*/|<!--|-->|(?<![\p{L}\p{N}]{2})\)"
                r"|\n(?![^\S\n]*+(?:[#/%;>|]++[^\S\n]*+)?\p{Ll})")


def _pattern(sentence: str) -> str:
    """A known sentence as a regular expression; a space or the sign of a sentence's end stands before each word."""
    signs = {"...": r"(?:[ \x01][^ \x01]+){1,12}?", "[": "(?:", "]": ")?"}
    parts = re.findall(r"\.\.\.|[\[\]]|[^\W_]+(?:\|[^\W_]+)*", sentence.lower())
    return "".join(signs.get(x) or rf"[ \x01](?:{x})" for x in parts)


def _marked(text: Column) -> Column:
    """The words in lower case, with one sign between them: \\x01 where a sentence may end, or a space."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, SENTENCE_END, "\x01")), r"[^\p{L}\p{N}\x01]+", " ")
    return F.regexp_replace(F.concat(F.lit("\x01"), words, F.lit("\x01")), r" ?\x01[ \x01]*+", "\x01")


def scan_licenses(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """The licences that each text states.

    Takes (doc_id, text) and returns one row per input row: doc_id, licenses (names in the order of
    the rules, each once), sentence_ids (licence sentences in the order of the text) and unmatched
    (those that no rule used, such as half of a notice). A rule fits where its sentences follow each
    other with no other licence sentence in between; other text may stand there.

    Null and empty texts, and those without licence sentences, have empty lists. Rows may repeat and
    doc_id may be null. Other columns are ignored.
    """
    known = {name: "|".join(map(_pattern, texts)) for name, texts in sentences.items()}
    pieces = F.regexp_extract_all(_marked(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(rf"(?=\x01)(?:{'|'.join(known.values())})(?=\x01)"), F.lit(0))
    found = F.transform(pieces, lambda s: F.coalesce(*(F.when(F.rlike(s, F.lit(f"^(?:{x})$")), F.lit(name)) for name, x in known.items())))
    out = docs.select(id_or_marker().alias("doc_id"), found.alias("sentence_ids"))
    # each identifier stands between bars, so that one rule's sentences cannot match within a longer name
    out = out.withColumn("_left", F.concat(F.lit("|"), F.array_join(F.transform("sentence_ids", lambda x: F.concat(x, F.lit("|"))), "|")))
    fits = []
    for i, (name, sequence) in enumerate(rules):
        pattern = "|" + "||".join(sequence) + "|"
        out = out.withColumns({f"_fit{i}": F.when(F.contains("_left", F.lit(pattern)), F.lit(name)), "_left": F.replace("_left", F.lit(pattern), F.lit("|"))})
        fits.append(f"_fit{i}")
    return out.select(
        marker_to_null().alias("doc_id"), F.array_distinct(F.array_compact(F.array(*fits))).alias("licenses"), "sentence_ids",
        F.filter(F.split("_left", r"\|+"), lambda x: x != "").alias("unmatched"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
