from itertools import product
from re import _parser

from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    get_executed_plan,
    prose,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows
from treeledger.llm import queries
from treeledger.llm.license_rules import (
    LICENSE_KEYWORDS,
    LEGAL_TERMS,
    VERSION_QUALIFIERS,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from treeledger.llm.licenses import scan_licenses

# The copyright holders in these notices are fictional.
BSD_2 = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display a notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products\n * derived from this software.\n"
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\r\n# obtaining a copy of this software.\r\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be\n# included in all copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """You can redistribute it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License."""
# A synthetic, abridged full license text that mentions other licenses between its opening and closing sentences.
FULL_LGPL = f"""GNU LESSER GENERAL PUBLIC LICENSE
Version 2.1, February 1999

Copyright (C) 1991, 1999 Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies of this license document.
Most software is covered by the GNU General Public License. {"This License has a further clause. " * 150}
{GNU.format("", 2)} Example Inc. hereby disclaims all copyright interest in the library.
"""
MPL_DEFINITION = """"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General
Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those."""

LICENSE_CASES = {
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_2
    + " * Ask us for other licensing.\n"
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_2
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    BSD_ENDORSEMENT_CLAUSE + BSD_ADVERTISING_CLAUSE: ([], "unknown"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER + "\n" + MIT_NOTICE: (["MIT-0"], "permissive"),
    GNU.format("", 2): (["GPL-2.0"], "copyleft"),
    GNU.format("Lesser ", 2.1): (["LGPL-2.1"], "copyleft"),
    GNU.format("Affero ", 3): (["AGPL-3.0"], "copyleft"),
    GNU.format("", 2)[:-1]
    + ", or (at your option) any later version.": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: GPL-2.0-only OR LGPL-2.1+": (
        ["GPL-2.0-only", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    "Use it under version 3 of the GNU Affero General Public License.": (
        ["AGPL-3.0"],
        "copyleft",
    ),
    FULL_LGPL: (["LGPL-2.1"], "copyleft"),
    FULL_LGPL
    + "The tools are released under the GPLv3.\n\n"
    + FULL_LGPL: (["GPL-3.0", "LGPL-2.1"], "copyleft"),
    MPL_DEFINITION: (["MPL-2.0"], "copyleft"),
    "Subject to the Mozilla Public License Version 1.1.": (["MPL-1.1"], "copyleft"),
    "Text: GNU Free Documentation License, Version 1.3 or any later version.": (
        ["GFDL-1.3-or-later"],
        "copyleft",
    ),
    "The Python Software Foundation License is compatible with the GPL v3.": (
        ["PSF-2.0"],
        "permissive",
    ),
    "Compatible with any license. Released under the GPL.": (["GPL"], "copyleft"),
    "This file is hereby placed in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "This file is not in the public domain, and was never placed in the public domain.": (
        [],
        "unknown",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "Formerly released under the GPL, and now under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Picture: CC BY-SA 2.5": (["CC-BY-SA-2.5"], "copyleft"),
    "Released under the GPLv3": (["GPL-3.0"], "copyleft"),
    "Distributed under the GNU GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This is subject to the terms of the Mozilla Public\nLicence, v. 2.0. If not, ask.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "Photos: CC BY-ND. Text: CC BY 4.0.": (["CC-BY-4.0", "CC-BY-ND"], "no_derivatives"),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "All rights reserved.\nReleased under the MIT License.": (
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        "permissive",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She lost her driving license.": ([], "unknown"),
    "Er kam mit dem Rad vom MIT, an Apache helicopter.": ([], "none"),
    f"{prose(1, 30_000)}\nRELEASED UNDER THE MIT LICENSE": (["MIT"], "permissive"),
}


def test_detects_licenses_from_notices_and_clause_order(spark):
    scanned_df = scan_licenses(
        make_dataframe(spark, DOCS_SCHEMA, enumerate(LICENSE_CASES))
    )
    expected = [
        (doc_id, *findings) for doc_id, findings in enumerate(LICENSE_CASES.values())
    ]
    assert_rows_equal(scanned_df.select("doc_id", "licenses", "category"), expected)
    ((sentence_ids,),) = collect_rows(scanned_df.filter("doc_id = 0"), "sentence_ids")
    assert sentence_ids == [
        "copyright",
        "rights-reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]
    assert "Exchange" not in get_executed_plan(scanned_df)


def assert_detected_licenses(spark, cases, **options):
    scanned_df = scan_licenses(
        make_dataframe(spark, DOCS_SCHEMA, enumerate(cases)), **options
    )
    assert_rows_equal(
        scanned_df.select("text", "licenses", "category"),
        [(text, *findings) for text, findings in cases.items()],
    )


def generate_pattern_examples(parsed_pattern) -> list[str]:
    """Return an example string for every combination of branches and optional parts in a parsed regex."""

    def expand_node(opcode: str, value) -> list[str]:
        match opcode:
            case "LITERAL":
                return [chr(value)]
            case "RANGE":
                return [chr(value[0])]
            case "ANY":
                return [""]
            case "IN":
                return [
                    text
                    for member in value
                    for text in generate_pattern_examples([member])
                ]
            case "BRANCH":
                return [
                    text
                    for branch in value[1]
                    for text in generate_pattern_examples(branch)
                ]
            case "SUBPATTERN":
                return generate_pattern_examples(value[-1])
            case "MAX_REPEAT":
                return [
                    text * count
                    for count in {value[0], max(value[0], 1)}
                    for text in generate_pattern_examples(value[2])
                ]
        assert opcode.startswith("ASSERT")
        return [""]

    return sorted(
        {
            "".join(parts)
            for parts in product(
                *(
                    set(expand_node(opcode.name, value))
                    for opcode, value in parsed_pattern
                )
            )
        }
    )


def test_detects_licenses_with_missing_or_line_wrapped_legal_terms(spark):
    cases = {
        "Released under MIT.": (["MIT"], "permissive"),
        "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
        "MPL-2.0": (["MPL-2.0"], "copyleft"),
        "Available under ODbL 1.0.": (["ODbL-1.0"], "copyleft"),
        "Creative\nCommons Attribution-NonCommercial 4.0": (
            ["CC-BY-NC-4.0"],
            "non_commercial",
        ),
        "# placed in the public\r\n# domain": (
            ["LicenseRef-Public-Domain"],
            "public_domain",
        ),
        "An artistic example, released under pressure. It runs on BSD 4 or later, in room 5 only.": (
            [],
            "none",
        ),
        "Released under the GPL v2. It needs Python 3 or later.": (
            ["GPL-2.0"],
            "copyleft",
        ),
    }
    assert_detected_licenses(spark, cases)


def test_known_sentences_pass_prefilter_and_match_their_patterns(spark):
    examples = {
        name: generate_pattern_examples(_parser.parse(pattern))
        for name, pattern in SENTENCE_PATTERNS.items()
        if name not in VERSION_QUALIFIERS
    }
    terms = [*LEGAL_TERMS, *(f" {keyword} " for keyword in LICENSE_KEYWORDS)]
    assert [
        text
        for texts in examples.values()
        for text in texts
        if not any(term in f" {text} " for term in terms)
    ] == []
    shortest_examples = [
        (name, min(texts, key=len).replace(" ", separator))
        for name, texts in examples.items()
        for separator in " \n"
    ]
    scanned_df = scan_licenses(
        make_dataframe(spark, "name string, text string", shortest_examples)
    )
    assert [
        text
        for name, text, sentence_ids in collect_rows(
            scanned_df, "name", "text", "sentence_ids"
        )
        if name not in sentence_ids
    ] == []


def test_custom_sentence_patterns_do_not_require_legal_terms(spark):
    cases = {
        "Buy me a\nbeer in return.": (["Beerware"], "permissive"),
        "Buy me a book.": ([], "none"),
    }
    rules = [LicenseRule("Beerware", "permissive", "beer")]
    assert_detected_licenses(
        spark, cases, sentences={"beer": "buy me a beer"}, rules=rules
    )


def test_match_can_span_any_number_of_unknown_sentences(spark):
    cases = {}
    for count in (4, 5000):
        unknown = " * Ask us for other licensing.\n" * count
        cases[BSD_2 + unknown + BSD_ENDORSEMENT_CLAUSE] = (
            ["BSD-3-Clause"],
            "permissive",
        )
        cases[BSD_2.replace(" * 2.", f"{unknown} * 2.")] = (
            ["BSD-2-Clause"],
            "permissive",
        )
        cases[FULL_LGPL.replace("Most software", f"{unknown}Most software")] = (
            ["LGPL-2.1"],
            "copyleft",
        )
    assert_detected_licenses(spark, cases)


def test_handles_edge_case_rows_and_empty_table(spark):
    scanned_df = scan_licenses(
        make_dataframe(
            spark, f"{DOCS_SCHEMA}, licenses int, matched int, row int", EDGE_CASE_DOCS
        )
    )
    assert_rows_equal(
        scanned_df.drop("matched", "row"),
        [(*doc, [], [], "none") for doc in EDGE_CASE_DOCS],
    )
    assert scan_licenses(make_dataframe(spark, DOCS_SCHEMA)).collect() == []


def test_query_detects_sample_license_notices(spark, large_sample):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    docs = read_parquet_rows(large_sample, "documents", "doc_id", "text")
    expected = [
        (doc_id, [name for name, notice in notices.items() if notice in text])
        for doc_id, text in docs
    ]
    assert_rows_equal(
        queries.license_findings(spark, large_sample).select("doc_id", "licenses"),
        expected,
    )
