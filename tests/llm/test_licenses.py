"""Tests for detecting common forms of licence notice. All copyright holders are fictional."""

from __future__ import annotations

from collections import Counter

from tests.llm.texts import (
    bag,
    make_table_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tillwise.llm import queries
from tillwise.llm.license_rules import RULES, SENTENCE_PATTERNS
from tillwise.llm.licenses import scan_licenses

BSD_PREAMBLE = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
COPYRIGHT_HEADER = "Copyright (c) 2020 Made-up Works. All rights reserved.\n\n"

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "LICENSED!! UNDER!! THE!! APACHE!!": [],
    "menu | home |\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licenced under the GNU General Public Licence, version 3.": [
        "GPL-3.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike licence.": [
        "CC-BY-NC-SA"
    ],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "Distributed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
    "You can modify it under the terms of the GNU General Public License as published by\n# the Free Software"
    " Foundation; either version 2 of the License, or (at your option) any later version.": [
        "GPL-2.0-or-later"
    ],
    "Dual licensed under the Apache License 2.0 or the MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "All rights reserved.": ["All-Rights-Reserved"],
    COPYRIGHT_HEADER
    + BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    COPYRIGHT_HEADER
    + BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [],
    BSD_PREAMBLE + BSD_SOURCE_CLAUSE + prose(1, 110) + " " + BSD_BINARY_CLAUSE: [],
    "This file is not licensed under the MIT License.": [],
    "A student at MIT lost a driving licence.": [],
}


def test_detects_notices_embedded_in_prose(spark):
    docs = make_table_with_conflicting_columns(
        spark,
        enumerate(f"{prose(2, 44)}\n{notice}\n\n{prose(3, 22)}" for notice in NOTICES),
    )
    results = scan_licenses(docs).orderBy("doc_id").collect()
    assert dict(zip(NOTICES, (row.licenses for row in results))) == NOTICES
    assert (
        results[-1].n_unknown,
        results[-1].sentence_ids,
        results[0].sentence_ids,
    ) == (1, [], ["mit_named"])


def test_reports_strictest_license_and_null_for_edge_case_rows(spark, folder_of):
    mit = "Released under the MIT License.\n"
    apache = "Licensed under the Apache License, Version 2.0.\n"
    rows = [
        (1, mit + apache),
        (2, mit + prose(1, 50_000) + "\nLicensed under CC BY-ND 4.0."),
        *make_edge_case_documents(),
    ]
    expected = Counter(
        (doc_id, "", None, None) for doc_id, _ in make_edge_case_documents()
    )
    expected.update(
        [
            (1, "MIT,Apache-2.0", "MIT", "permissive"),
            (2, "MIT,CC-BY-ND", "CC-BY-ND", "restricted"),
        ]
    )
    result = queries.license_scan(spark, folder_of(documents=rows))
    assert bag(result, "doc_id", "licenses", "license", "category") == expected
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_table_with_conflicting_columns(spark, [])).isEmpty()
