"""Test licence detection on wording not covered by its templates. The surrounding texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from prodrome.llm.licence_notices import TEMPLATES
from prodrome.llm.licences import scan_licences, split_paragraphs, train_licence_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_prose,
    table,
    with_clashing_columns,
)

NOTICES = {
    "This library is made available under the MIT license, see COPYING.": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");\n# you may not use this file': "Apache",
    "Our code is published under the GNU General Public License, version 3 or later.": "GPL",
    "Shared under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server comes under the GNU Affero General Public License.": "AGPL",
    "Photo licensed under CC BY-SA 4.0 by its maker.": "CC-BY-SA",
    "Photo licensed under CC BY 4.0 by its maker.": "CC-BY",
    "This article is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his license after the public hearing.": "unknown",
    "Der Zug fährt mit Verspätung, Version 2.0 kommt mit.": "unknown",
    "Distributed under the Common Development and Distribution License, version 1.0.": "unknown",
    "We reserved all the tables and knew our rights.": "unknown",
    "Apache helicopters flew over the commons.": "unknown",
}


@pytest.fixture(scope="module")
def model():
    return train_licence_model()


def test_splits_paragraphs_at_line_breaks_except_in_wrapped_sentences():
    texts = ["one.\r\ntwo is\nwrapped\n\nthree", "", "x" * 101 + "\nfour", "\n"]
    paragraphs, offsets = split_paragraphs(pa.array(texts))
    assert paragraphs.to_pylist() == [
        b"one.\r\n",
        b"two is\nwrapped\n\n",
        b"three",
        b"x" * 101 + b"\n",
        b"four",
        b"\n",
    ]
    assert offsets.tolist() == [0, 3, 3, 5, 6]


def test_classifies_templates_and_reworded_notices_but_not_near_misses(spark, model):
    expected = NOTICES | {
        f"{text}.": family for family, texts in TEMPLATES.items() for text in texts
    }
    rows = [
        (notice, f"{generate_prose(40, 0)}\n{notice}\n{generate_prose(40, 1)}")
        for notice in expected
    ]
    result_df = scan_licences(table(spark, rows, "notice string, text string"), model)
    assert dict(result_df.select("notice", "licence").collect()) == expected


def test_prediction_requires_template_confirmation(spark, model):
    text = "Hello.\nThe GNU Affero General.\nAll rights reserved.\nReleased under the MIT License."
    [row] = scan_licences(table(spark, [(1, text)]), model).collect()
    assert [finding[:2] for finding in row["findings"]] == [
        (1, "AGPL"),
        (2, "proprietary"),
        (3, "MIT"),
    ]
    assert row["families"] == ["MIT", "proprietary"]


def test_edge_case_rows_have_no_licence_and_trailing_notice_is_detected(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, f"{generate_prose(30_000, 1)} All rights reserved")]
    result_df = scan_licences(
        with_clashing_columns(table(spark, rows), "licence", "findings"), model
    )
    expected = [(doc_id, "unknown", ()) for doc_id, _ in EDGE_CASE_ROWS] + [
        (7, "proprietary", ("proprietary",))
    ]
    assert to_multiset(
        result_df.select("doc_id", "licence", "families")
    ) == to_multiset(expected)
    assert model.findings(pa.array(["", ""])).to_pylist() == [[], []]
