"""Recognise licences by the sentences they consist of.

Sentences are compared as bare lower-case words and mapped to identifiers;
the sequence of identifiers of a text is then matched against ordered rules,
longer ones first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from periodlake.llm.common import python_ready, read_table

# Known sentences of licence texts and notices.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-condition": "You may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "reserved": "All rights reserved",
}

# Licence and the sentences that make it, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]), ("Apache-2.0", ["apache-notice-2", "apache-condition"]),
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-grant"]),
    ("Apache-2.0", ["apache-notice-2"]), ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]), ("BSD", ["bsd-grant"]),
    # BSD texts reserve all rights before they grant some.
    ("BSD", ["reserved", "bsd-grant"]), ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-grant"]), ("Proprietary", ["reserved"]),
]

# Names by which notices call each licence.
NAMES = {
    "MIT": ["the MIT License"], "ISC": ["the ISC License"], "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"], "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0"],
    "Unlicense": ["the Unlicense"], "CC0-1.0": ["CC0 1.0", "CC0"],
}
_GNU = {"GPL": ("", ["2", "3"]), "LGPL": ("Lesser ", ["2.1", "3"]), "AGPL": ("Affero ", ["3"])}
for short, (kind, versions) in _GNU.items():
    for number in versions:
        licence, name = f"{short}-{number if '.' in number else number + '.0'}", f"the GNU {kind}General Public License"
        NAMES[licence] = [f"{name}, version {number}", f"{name} v{number}", f"the GNU {short}, version {number}", f"the GNU {short}v{number}"]
        for what in ("program", "library", "software"):
            grant = f"This {what} is free software: you can redistribute it and/or modify it under the terms of {name}"
            for k, end in enumerate([
                    f" as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version",
                    f" as published by the Free Software Foundation, version {number}",
                    f" version {number} as published by the Free Software Foundation"]):
                SENTENCES[f"{licence}-{what}-{k}"] = grant + end
                RULES.append((licence, [f"{licence}-{what}-{k}"]))
for terms, full in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for number in ("2.0", "2.5", "3.0", "4.0"):
        area = "International" if number == "4.0" else "Unported"
        whole = f"Creative Commons {full} {number}"
        NAMES[f"CC-{terms}-{number}"] = [f"CC {terms} {number}", whole, *(f"{a} {whole} {b}License" for a in ("a", "the") for b in ("", f"{area} "))]
for licence, names in NAMES.items():
    for k, notice in enumerate(f"{lead} {name}" for name in names for lead in (
            "Released under", "Licensed under", "Distributed under", "This work is licensed under", "This project is licensed under",
            "This software is licensed under", "This program is licensed under")):
        SENTENCES[f"{licence}-notice-{k}"] = notice
        RULES.append((licence, [f"{licence}-notice-{k}"]))

_GAP = "[^A-Za-z0-9]{1,40}"
# A sentence ends before a full stop or the like, a line's end, or the text's.
_END = re.compile(r"[^A-Za-z0-9\n]*(?:[.!?:;,](?=\s|$)|\n|$)")
_BEGIN = re.compile(r"(?:^|[\n.!?:;]\s*)[^A-Za-z0-9\n]*$")


def _words(text: str) -> list[str]:
    return re.findall("[A-Za-z0-9]+", text)


_KNOWN = sorted(((name, re.compile(_GAP.join(_words(s)), re.I)) for name, s in SENTENCES.items()),
                key=lambda x: -len(SENTENCES[x[0]]))
_HEADS = re.compile(r"\b(?:" + "|".join(sorted({_GAP.join(_words(s)[:2]) for s in SENTENCES.values()})) + r")\b", re.I)


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifier, start and end of each known sentence of a text, in order."""
    found, past = [], 0
    for head in _HEADS.finditer(text):
        at = head.start()
        if at < past or not _BEGIN.search(text[max(0, at - 20) : at] if at > 20 else text[:at]):
            continue
        for name, pattern in _KNOWN:
            if (match := pattern.match(text, at)) and _END.match(text, match.end()):
                found.append((name, at, match.end()))
                past = match.end()
                break
    return found


# SPDX tags name their licences by an expression: "MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)".
_ID = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?"
_TERM = rf"[( \t]*{_ID}(?:[ \t]+WITH[ \t]+{_ID})?(?:[ \t]*\))*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_TERM}(?:[ \t]+(?:AND|OR)[ \t]+{_TERM})*)", re.I)
_USUAL = {licence.lower(): licence for licence, _ in RULES}


def tagged_licences(text: str) -> list[tuple[str, int, int]]:
    """Each licence that SPDX tags name, with start and end of the tag up to it; "or later" is left out of its name."""
    found = []
    for tag in _TAG.finditer(text):
        if _BEGIN.search(text[max(0, tag.start() - 20) : tag.start()]) and _END.match(text, tag.end()):
            for one in re.finditer(rf"(?<![^\s(])(?!(?:AND|OR|WITH)\b)(?<!WITH ){_ID}", tag[1], re.I):
                name = re.sub(r"(?:-only|-or-later|\+)$", "", one[0], flags=re.I)
                found.append((_USUAL.get(name.lower(), name), tag.start(), tag.start(1) + one.end()))
    return found


def match_rules(sentences: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Licence, start and end of each rule that the sequence of sentences meets, from left to right."""
    out, i = [], 0
    names = [name for name, _, _ in sentences]
    rules = sorted(RULES, key=lambda r: -len(r[1]))
    while i < len(names):
        rule = next((r for r in rules if names[i : i + len(r[1])] == r[1]), None)
        if rule:
            out.append((rule[0], sentences[i][1], sentences[i + len(rule[1]) - 1][2]))
        i += len(rule[1]) if rule else 1
    return out


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences named in every whole text of ``docs`` (doc_id, text): doc_id, licence, start, end in characters.

    Texts without a licence, null and empty texts have no row; repeated rows
    are reported each; other columns are ignored.
    """
    python_ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist())
                    for hit in match_rules(known_sentences(text or "")) + tagged_licences(text or "")]
            i, licence, start, end = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(i, pa.int64())), pa.array(licence, pa.string()),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "licence", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licence string, start long, end long")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name, with the place of each."""
    return find_licences(read_table(spark, folder, "documents"))
