"""Tests for license detection on notices and near misses. The copyright holders are fictional."""

import random

from pisolake.llm import jobs, licenses
from pisolake.llm.corpus import DOCUMENTS
from pisolake.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_documents,
    edge_case_rows,
    edge_case_texts,
)
from tests.samples import read_rows

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software say so.\n"
BSD_ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.'

SHORT_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = {text: [name] for text, name in SHORT_NOTICES.items()} | {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    f"(c) Example\nAll rights reserved\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}": [
        "BSD-3-Clause",
        "All-Rights-Reserved",
    ],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [],
    BSD_GRANT + BSD_SOURCE_CLAUSE + "One. Two. Three. " + BSD_BINARY_CLAUSE: [],
    MIT_GRANT
    + MIT_NOTICE_CLAUSE
    + WARRANTY_DISCLAIMER
    + " Released under the MIT licence": ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_GRANT: [],
    "# SPDX-License-Identifier: LGPL-2.1-or-later\n// SPDX-License-Identifier: MIT\nint x;": [
        "MIT",
        "LGPL-2.1",
    ],
    "You can redistribute it and/or modify\nit under the terms of the GNU General Public License "
    "as published by\nthe Free Software Foundation; either version 2 of the License.": [
        "GPL-2.0"
    ],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Published under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": [
        "CC-BY-NC-SA-3.0"
    ],
    "Text is available under CC BY-SA; code is released under the GNU GPL.": [
        "GPL",
        "CC-BY-SA",
    ],
    "Released under GPLv3": ["GPL-3.0"],
    "Tous droits réservés": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License. It isn't released under CC BY 4.0 either.": [],
    "The Apache License, Version 2.0 is long. It was published under MIT supervision.": [],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: (GPL-2.0-only AND MIT)\nint x;": ["MIT", "GPL-2.0"],
    "Name: example\nLicense: MIT\nVersion: 3": ["MIT"],
    '{"license": "BSD-3-Clause"}': ["BSD-3-Clause"],
    "Licensed under either the MIT License or the Apache License 2.0": [
        "MIT",
        "Apache-2.0",
    ],
    "Released under the GNU Lesser General Public License version 3": ["LGPL-3.0"],
    "   Apache License\n  Version 2.0, January 2004\n": ["Apache-2.0"],
    "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["GPL-3.0"],
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": ["LGPL-3.0"],
    "The licenses for most software are designed to take away your freedom. By contrast, the GNU "
    "General Public License is intended to guarantee it.": ["GPL-2.0"],
    "It is made available under the terms of the Eclipse Public License v1.0 here.": [
        "EPL-1.0"
    ],
    "Nothing here is licensed under the MIT License": [],
    "A driving licence: apply in person.": [],
    f"{edge_case_texts()[-1]}\nDistributed under CC0": ["CC0-1.0"],
}


def test_detects_notices_and_handles_edge_case_rows(spark):
    rows = make_documents([*CASES, *edge_case_texts()]) + edge_case_rows()
    scanned_rows = scan_licenses(make_dataframe(spark, rows)).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        expected = CASES.get(row.text, [])
        assert (row.licenses, row.license) == (
            expected,
            next(iter(expected), None),
        ), row.text[-80:]
        assert row.words == "extra"


def test_matches_brute_force_on_shuffled_sentences(spark):
    rng = random.Random(1)
    fragments = [
        BSD_GRANT + BSD_SOURCE_CLAUSE,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ADVERTISING_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        MIT_GRANT,
        MIT_NOTICE_CLAUSE,
        WARRANTY_DISCLAIMER,
        "So. ",
    ] * 6
    fragments += [f"{text}\n\n" for text in CASES if len(text) < 500]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)]
    expected = [
        brute_force.licenses(text, licenses.SENTENCE_PATTERNS, licenses.LICENSE_RULES)
        for text in texts
    ]
    scanned_df = scan_licenses(make_dataframe(spark, make_documents(texts)))
    assert_same_rows(scanned_df.select("doc_id", "licenses"), enumerate(expected))


def test_supports_custom_sentence_patterns_and_rules(spark):
    docs_df = make_dataframe(spark, make_documents(["Take it! Thank us. Take it."]))
    patterns = {"take": "take it", "thank": "thank us"}
    rules = [("Thanks", ("take", "thank"))]
    row = scan_licenses(docs_df, patterns, [*rules, ("Gift", ("take",))], ["t"]).first()
    assert (row.licenses, row.license_sentences) == (
        ["Thanks", "Gift"],
        ["take", "thank", "take"],
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_dataframe(spark, [])).collect() == []


def test_job_detects_notices_in_all_documents(spark, large_lake):
    expected = [
        (
            doc["doc_id"],
            [name for text, name in SHORT_NOTICES.items() if text in doc["text"]],
        )
        for doc in read_rows(large_lake, DOCUMENTS)
    ]
    assert_same_rows(
        jobs.document_licenses(spark, large_lake)["doc_id", "licenses"], expected
    )
