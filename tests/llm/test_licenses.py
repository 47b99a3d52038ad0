"""Tests for license detection. The names and years in these notices are fictional."""

from __future__ import annotations

from random import Random

import pytest

from minutebook.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, random_prose

BSD_HEADER = """/* Copyright (c) 2019 Ada Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. The name of the author may not be used to endorse or promote\n * products.\n"
)
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be
# included in all copies."""
GNU_HEADER_TEMPLATE = """// This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
// Public License as published by the Free Software Foundation; either version {} of the License, or (at your
// option) any later version."""

CASES = [
    (BSD_HEADER, ["BSD-2-Clause"], "permissive"),
    (BSD_HEADER + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (BSD_ENDORSEMENT_CLAUSE + BSD_HEADER, ["BSD-2-Clause"], "permissive"),
    (MIT, ["MIT"], "permissive"),
    (GNU_HEADER_TEMPLATE.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU_HEADER_TEMPLATE.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU_HEADER_TEMPLATE.format("Affero ", "3"), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under the GPL. The license server is at version 3.",
        ["GPL"],
        "copyleft",
    ),
    ("released under GPLv2+", ["GPL-2.0-or-later"], "copyleft"),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!", ["MIT"], "permissive"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This code is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "int x;\n// SPDX-License-Identifier: MIT OR Apache-2.0\nint y;",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "Licensed under GPL-3.0 or the Apache License 2.0.",
        ["Apache-2.0", "GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY 4.0. Art: shared under CC BY-NC-ND 2.0.",
        ["CC-BY-4.0", "CC-BY-NC-ND-2.0"],
        "restricted",
    ),
    (
        "© 2024 Example Ltd. All rights reserved.",
        ["all-rights-reserved"],
        "proprietary",
    ),
    ("Licensed under the Example Community Terms.", ["unknown"], "unknown"),
    ("This file is not licensed under the MIT License.", [], "none"),
    (
        "We compared the MIT License with the GPL. Das ist subject to mit dem Hund.",
        [],
        "none",
    ),
    (
        f"{random_prose(Random(1), 40_000)}\nReleased under the MIT License.\n" * 2,
        ["MIT"],
        "permissive",
    ),
    ("licensed terms " * 20_000, [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark) -> list[dict]:
    return collect_sorted(
        scan_licenses(documents(spark, [text for text, _, _ in CASES]))
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_license_kind(scanned, case):
    assert (scanned[case]["licenses"], scanned[case]["license_kind"]) == CASES[case][1:]


def test_license_sentences_are_in_document_order(scanned):
    expected = [
        "Copyright",
        "RightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
        "BsdEndorsement",
    ]
    assert scanned[1]["license_sentences"] == expected
