import re

from tidemark.llm.licenses import HINT, RULES, SENTENCES, find_licences, licences_of

from texts import SCHEMA, documents


def test_rules_need_their_sentences_in_order():
    grant, condition = SENTENCES["mit-grant"][0], SENTENCES["mit-condition"][0]
    wrapped = f"Copyright (c) 2020 Ann\n\n{grant.replace(' of ', ' of\n')}\n\n{condition}\n"
    assert [x[0] for x in licences_of(wrapped)] == ["MIT"]
    assert licences_of(f"{condition}\n\n{grant}") == []
    bsd = [SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    bsd[3] = bsd[3].replace("*", "the copyright holder")
    listed = f"{bsd[0]}\n\n1. {bsd[1]}\n2. {bsd[2]}\n\n3. {bsd[3]}"
    assert [x[0] for x in licences_of(listed)] == ["BSD-3-Clause"]
    assert [x[0] for x in licences_of(listed[: listed.index("3. ")])] == ["BSD-2-Clause"]


def test_places_and_odd_rows(spark):
    text = "Some words.\nReleased under the MIT License.\nthe licence of life\nAll rights reserved."
    df = documents(spark, [(1, text, "en", "s", 1), (2, None, None, None, None), (3, "", None, None, 0), (3, "all rights", None, None, 0)])
    got = find_licences(df).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["MIT", "All-Rights-Reserved"], [], [], []]
    assert [text[s.start : s.end] for s in got[0].licence_spans] == ["Released under the MIT License.", "All rights reserved."]
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_known_sentence_is_found_in_plain_text_and_in_comments():
    for licence, rule in RULES:
        for i in range(max(len(SENTENCES[name]) for name in rule)):
            text = "\n".join(SENTENCES[name][i % len(SENTENCES[name])] for name in rule).replace("*", "Example Widgets Inc.")
            wrapped = re.sub(r"((?:\S+ ){8})", r"\1\n", text)
            for mark in ("", "# ", " * ", "// "):
                block = "Some code\n" + "".join(f"{mark}{line}\n" for line in wrapped.split("\n")) + "more code"
                assert [x[0] for x in licences_of(block)] == [licence], block
            assert re.search(HINT, text)


def test_licence_tags():
    assert [x[0] for x in licences_of("// SPDX-License-Identifier: MIT\nimport x;")] == ["MIT"]
    assert [x[0] for x in licences_of("# SPDX-License-Identifier: (GPL-2.0-or-later OR Apache-2.0)")] == ["GPL-2.0-or-later", "Apache-2.0"]
    assert [x[0] for x in licences_of("/* SPDX-License-Identifier: LGPL-3.0-only */")] == ["LGPL-3.0"]


def test_sentences_on_one_line():
    line = "Licensed under the MIT License. All rights reserved. L\u0131censed under nothing."
    assert [x[0] for x in licences_of(line)] == ["MIT", "All-Rights-Reserved"]
    assert licences_of("Nothing here is licensed under the MIT License.") == []


def test_common_notices_and_names():
    bsd = [SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary")]
    for owner in ("Google Inc.", "the University of Somewhere, its regents,"):
        clause = f"Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived"
        listed = "\n".join([*bsd, f"{clause} from this software without specific prior written permission."])
        assert [x[0] for x in licences_of(listed)] == ["BSD-3-Clause"]
    for notice, licence in {
        "This project is licensed under the MIT License - see the LICENSE.md file for details": "MIT",
        "This software is distributed under the terms of the MIT license.": "MIT",
        "The MIT License (MIT)\n\nCopyright (c) 2020 Ann": "MIT",
        "Released under the Apache License 2.0, see LICENSE.": "Apache-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    }.items():
        assert [x[0] for x in licences_of(notice)] == [licence], notice
    assert licences_of("The MIT License office is closed.") == []
