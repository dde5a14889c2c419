from tests.llm.texts import EDGE_CASE_DOCS, generate_text
from tests.support import assert_rows
from tillscope.llm.licences import scan_licences

# The copyright holders are fictional and the licence notices are abridged.
MIT = """\
# Copyright (c) 2020 Example Inc. All rights reserved.
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
BSD_GRANT = """\
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY EXAMPLE INC. AND CONTRIBUTORS "AS IS".\n'
)

CASES = [
    (MIT, "permissive", ["MIT"]),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        "permissive",
        ["BSD-2-Clause"],
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        "permissive",
        ["BSD-3-Clause"],
    ),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        "unrecognised",
        [],
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + " * 3. Only on Tuesdays.\n"
        + BSD_DISCLAIMER,
        "unrecognised",
        [],
    ),
    (
        "a line without a stop\nReleased under the MIT Licence.\nmore text",
        "permissive",
        ["MIT"],
    ),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "permissive",
        ["Apache-2.0"],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "copyleft",
        ["GPL-3.0"],
    ),
    (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either version 2.1 of the License.",
        "weak_copyleft",
        ["LGPL-2.1"],
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "weak_copyleft",
        ["MPL-2.0"],
    ),
    ("// SPDX-License-Identifier: GPL-2.0-only\nint main;", "copyleft", ["GPL-2.0"]),
    (
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
        "noncommercial",
        ["CC-BY-NC-4.0", "MIT"],
    ),
    (f"{MIT}\nReleased under the MIT License.", "permissive", ["MIT"]),
    (
        generate_text(1, 100_000).replace("tu ", "tu. ")
        + ". Licensed under CC BY-SA 3.0.",
        "copyleft",
        ["CC-BY-SA-3.0"],
    ),
    ("ALL RIGHTS RESERVED", "proprietary", []),
    ("This file is not licensed under the MIT License.", "none", []),
    ("They studied software at MIT. The Apache License is popular.", "none", []),
]


def test_detects_licences_by_ordered_sentence_matching(docs):
    rows = [(i, text) for i, (text, _, _) in enumerate(CASES)]
    expected = [
        (i, (licences or [None])[0], category, licences)
        for i, (_, category, licences) in enumerate(CASES)
    ]
    expected += [(doc_id, None, "none", []) for doc_id, _ in EDGE_CASE_DOCS]
    assert_rows(
        scan_licences(docs(rows + EDGE_CASE_DOCS)).drop("sentence_ids"), expected
    )


def test_returns_matched_sentence_ids(docs):
    result = scan_licences(docs([(1, MIT)])).first()
    assert result.sentence_ids == [
        "all_rights_reserved",
        "mit_grant",
        "mit_notice",
        "as_is",
    ]


def test_empty_input_returns_no_licences(docs):
    assert scan_licences(docs([])).collect() == []
