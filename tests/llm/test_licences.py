from periodlake.llm import licences
from tests.conftest import data_dir


def test_sentences_and_rules():
    s = licences.SENTENCES
    text = f"Words\n# {s['mit-grant'].upper()}:\n * {s['mit-condition']}.\nOther. Licensed under CC  BY-NC 4.0.\nLicensed under CC BY 4.0"
    assert [x[0] for x in licences.match_rules(licences.known_sentences(text))] == ["MIT", "CC-BY-NC-4.0", "CC-BY-4.0"]
    for other in ["It is not Released under the MIT License", "Released under the MIT Licensed terms", "", "x" * 100_000]:
        assert licences.known_sentences(other) == []


def test_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    lines = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
             "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    expected = {(r["doc_id"], name) for r in docs.collect() for line, name in lines.items() if line in r["text"].split("\n")}
    got = {(r["doc_id"], r["licence"]) for r in licences.find_licences(docs).collect()}
    assert expected and expected <= got


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "Released under the MIT License.", 1), (2, "", 0)], "doc_id int, text string, start int")
    assert [tuple(r) for r in licences.find_licences(docs).collect()] == [(None, "MIT", 0, 30)]
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_every_licence_line_of_the_documents_is_known(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    named = {r["doc_id"] for r in docs.where("text rlike '(?i)licen[sc]e|rights reserved'").collect()}
    found = licences.find_licences(docs).collect()
    assert named and named == {r["doc_id"] for r in found} and "Proprietary" in {r["licence"] for r in found}


def test_common_licences():
    def names(text):
        return [x[0] for x in licences.match_rules(licences.known_sentences(text)) + licences.tagged_licences(text)]

    # Made-up notices.
    for text, expected in {
        "Copyright 2020 Someone. All rights reserved.": ["Proprietary"],
        f"All rights reserved.\n\n{licences.SENTENCES['bsd-grant']}:": ["BSD"],
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Released under the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "This project is licensed under the GNU AGPLv3.": ["AGPL-3.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Licensed under the Mozilla Public License 2.0": ["MPL-2.0"], "Released under the ISC License.": ["ISC"],
        "// SPDX-License-Identifier: mit": ["MIT"], "/* SPDX-License-Identifier: GPL-3.0-or-later */": ["GPL-3.0"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause": ["GPL-2.0", "BSD-3-Clause"],
        "SPDX-License-Identifier: see the file": [], "Not all rights reserved": [],
    }.items():
        assert names(text) == expected, text
