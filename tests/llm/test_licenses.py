"""Tests that licenses are detected from ordered sentence patterns and that incidental mentions are ignored."""

from shelfrank.llm import jobs
from shelfrank.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from shelfrank.llm.licenses import scan_licenses
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    uses_python_udf,
    load_texts,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan, rows

# Excerpts from public licenses. The copyright holders and surrounding texts are synthetic.
COPYRIGHT_HEADER = "Copyright (c) 2020 Example Owner. All rights reserved.\n\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal in the Software without
# restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
"""
BSD_PARAGRAPHS = [
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n   notice in the documentation.",
    "3. Neither name may be used to endorse or promote products derived from this software without permission.",
]
CASES = {
    COPYRIGHT_HEADER + MIT: ["MIT"],
    COPYRIGHT_HEADER + "\n".join(BSD_PARAGRAPHS): ["BSD-3-Clause"],
    "\n\n".join(BSD_PARAGRAPHS[:3]): ["BSD-2-Clause"],
    "\n\n".join(
        [
            BSD_PARAGRAPHS[0],
            BSD_PARAGRAPHS[1],
            "Other licences may apply.",
            BSD_PARAGRAPHS[2],
        ]
    ): ["BSD-2-Clause"],
    "\n\n".join([BSD_PARAGRAPHS[0], BSD_PARAGRAPHS[2], BSD_PARAGRAPHS[1]]): [],
    COPYRIGHT_HEADER: ["All-Rights-Reserved"],
    "Released under the MIT License.\nSome text.\nAll rights reserved.": [
        "MIT",
        "All-Rights-Reserved",
    ],
    ' * Licensed under the Apache\n * Licence, Version 2.0 (the "License");': [
        "Apache-2.0"
    ],
    "no full stop here\nThis work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
    " by the Free Software Foundation; either version 2.1 of the License,"
    " or any later version.": ["LGPL-2.1-or-later"],
    "Licensed under the GPL, version 3 or (at your option) any later version.": [
        "GPL-3.0-or-later"
    ],
    "SPDX-License-Identifier: GPL-2.0-only OR MIT": ["GPL-2.0-only", "MIT"],
    "SPDX-License-Identifier: LGPL-3.0-only OR GPL-2.0-or-later": [
        "LGPL-3.0-only",
        "GPL-2.0-or-later",
    ],
    "Licensed under CC BY-SA 4.0 and CC BY 3.0.": ["CC-BY-SA-4.0", "CC-BY-3.0"],
    "Licensed under CC BY 4.0 or CC0.": ["CC-BY-4.0", "CC0-1.0"],
    "Distributed under GPLv2.": ["GPL-2.0"],
    "Released under the GPL.": ["GPL-1.0-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Title\nLicense: AGPL-3.0": ["AGPL-3.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.": [
        "CC-BY-SA-3.0"
    ],
    "Published under CC BY-NC-SA.": ["CC-BY-NC-SA"],
    "This is not licensed under the MIT License.": [],
    "They studied at MIT under a grant. The GPL is a licence. Er kam mit dem Apache 2 Hubschrauber.": [],
}


def test_rules_reference_known_sentences_and_categories():
    assert all(
        set(rule.sentences) <= set(SENTENCE_PATTERNS) and rule.category in CATEGORIES
        for rule in RULES
    )


def test_detects_licenses_and_most_restrictive_category(spark):
    results_by_text = {
        row.text: row for row in scan_licenses(make_docs_df(spark, CASES)).collect()
    }
    assert {text: row.licenses for text, row in results_by_text.items()} == CASES
    assert results_by_text[COPYRIGHT_HEADER + MIT].license_sentences == [
        "copyright",
        "reserved",
        "mit_grant",
        "mit_notice",
    ]
    conflict = results_by_text[
        "Released under the MIT License.\nSome text.\nAll rights reserved."
    ]
    assert (conflict.license, conflict.license_category) == ("MIT", "proprietary")


def test_handles_edge_cases_and_long_texts(spark):
    suffix = " Released under the MIT License."
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000) + suffix,
        "!" * 10**5 + suffix,
        "licensed under " * 5000 + "." + suffix,
    ]
    actual = rows(
        scan_licenses(make_docs_df(spark, texts)).select(
            "doc_id", "license", "licenses", "license_category"
        )
    )
    assert [row[1:] for row in actual] == [(None, [], None)] * len(EDGE_CASE_TEXTS) + [
        ("MIT", ["MIT"], "permissive")
    ] * 3


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs = with_clashing_columns(
        frame(spark, [(None, MIT)] * 2, DOCS_SCHEMA), "sequence", "matched", "license"
    )
    assert (
        rows(scan_licenses(docs).select("sequence", "matched", "row", "license"))
        == [("own",) * 3 + ("MIT",)] * 2
    )
    assert scan_licenses(make_docs_df(spark, [])).count() == 0


def test_report_detects_every_license_notice_without_python_udf_or_shuffle(
    spark, sample_dir
):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    report = jobs.document_licenses(spark, sample_dir)
    texts = load_texts(sample_dir)
    licenses_by_doc = {row.doc_id: set(row.licenses) for row in report.collect()}
    for doc_id, text in texts.items():
        assert licenses_by_doc[doc_id] >= {
            name for notice, name in license_by_notice.items() if notice in text
        }
        assert (
            not licenses_by_doc[doc_id]
            or "under" in text.lower()
            or "reserved" in text.lower()
        )
    assert not uses_python_udf(
        [get_physical_plan(report)]
    ) and "Exchange" not in get_physical_plan(report)
