"""Tests for license detection. The test notices are assembled from the public license texts."""

from __future__ import annotations

import random

from cleansheet.llm.license_catalog import LicenseRule
from cleansheet.llm.licenses import scan_licenses
from cleansheet.llm.queries import document_licenses, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
)
from tests.support.frames import physical_plan

_BSD_LICENSE = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
_NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software without permission."
_MIT_LICENSE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to use it. "
_MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
_WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
_GPL_LICENSE = """# You can redistribute it and/or modify it under the terms of the GNU
# General Public License as published by the Free Software Foundation; either version 2"""

_CASES = {
    _BSD_LICENSE: (["BSD-2-Clause"], "permissive"),
    _BSD_LICENSE + _NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    f"{_BSD_LICENSE} Here is something else entirely. {_NON_ENDORSEMENT_CLAUSE}": (
        ["BSD-2-Clause"],
        "permissive",
    ),
    _MIT_LICENSE + _MIT_NOTICE + _WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    _MIT_LICENSE + _WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    _MIT_NOTICE + _MIT_LICENSE: ([], None),
    _GPL_LICENSE: (["GPL-2.0"], "copyleft"),
    f"{_GPL_LICENSE} of the License, or\n# (at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "weak-copyleft",
    ),
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "Released under the MIT Licence. Photos are available under CC BY-NC-SA 4.0. Released under the MIT License.": (
        ["MIT", "CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "© 2020 Example. All rights\nreserved.": (["All-Rights-Reserved"], "proprietary"),
    "This file is not licensed under the MIT License.": ([], None),
    "They compared the Apache License, Version 2.0 with the MIT License.": ([], None),
}


def test_detects_licenses_from_sentence_sequences(spark):
    scanned = scan_licenses(make_corpus(spark, _CASES))
    rows = collect_sorted_by_id(scanned)
    assert [(row.licenses, row.category) for row in rows] == list(_CASES.values())
    assert rows[0].sentence_ids == [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]
    assert [row.sentence_ids for row in rows[-2:]] == [["DENIAL"], ["UNKNOWN"]]
    assert not any(
        operator in physical_plan(scanned)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_handles_edge_case_and_long_texts(spark):
    long_text = (
        f"{random_text(random.Random(19), 200_000)}.\n"
        + "Some words. " * 20_000
        + "Released under the MIT License."
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        "x" * 500_000 + " licensed under CC0",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            make_corpus(spark, texts, ids=[*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
        )
    )
    assert [row.licenses for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        ["MIT"],
        ["MIT"],
        ["CC0-1.0"],
    ]
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_supports_custom_catalog(spark):
    rules = [LicenseRule("House", "restricted", "STAFF SHARING?")]
    documents = make_corpus(spark, ["For staff only! No sharing.", "No sharing."])
    scanned = scan_licenses(
        documents,
        {"STAFF": "staff only", "SHARING": "no sharing"},
        rules,
        ["staff", "sharing"],
    )
    assert [row.licenses for row in collect_sorted_by_id(scanned)] == [["House"], []]


def test_detects_all_notices_in_sample_corpus(spark, samples):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    source = str(samples / "sf0.01")
    for row in (
        document_licenses(spark, source)
        .join(read_table(spark, source), "doc_id")
        .collect()
    ):
        assert set(row.licenses) == {
            name for name, notice in notices.items() if notice in row.text
        }


def test_detects_every_license_in_multi_license_grants(spark):
    cases = {
        "// SPDX-License-Identifier: MIT AND GPL-3.0-only": (
            ["MIT", "GPL-3.0"],
            "copyleft",
        ),
        "SPDX-License-Identifier: (Apache-2.0 OR MIT OR MPL-2.0)": (
            ["Apache-2.0", "MIT", "MPL-2.0"],
            "weak-copyleft",
        ),
        "SPDX-License-Identifier: GPL-2.0-or-later OR ISC": (
            ["GPL-2.0-or-later", "ISC"],
            "copyleft",
        ),
        "Dual licensed under the MIT and GPL licenses.": (["MIT", "GPL"], "copyleft"),
        "Released under the MIT License and/or under CC BY-NC 4.0.": (
            ["MIT", "CC-BY-NC-4.0"],
            "restricted",
        ),
        "Released under the MIT License and GPL compatible.": (["MIT"], "permissive"),
        "This is not licensed under the MIT or GPL licenses.": ([], None),
        "It was published under a pen name and MIT bought it.": ([], None),
        "Compare the ISC and MIT licenses.": ([], None),
    }
    rows = collect_sorted_by_id(scan_licenses(make_corpus(spark, cases)))
    assert [(row.licenses, row.category) for row in rows] == list(cases.values())
