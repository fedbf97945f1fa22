"""Tests for license detection, using synthetic statements that are not in the training set."""

import re

import pytest

from footfall.llm.license_model import UNKNOWN, fit_license_model, standard_examples
from footfall.llm.licenses import document_licenses, find_licenses
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.support.samples import make_df, collect_sorted

STATEMENTS = {
    "Our widget is released under the MIT licence; see the file for details.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining\n"
    "a copy of this software and associated documentation files, to deal\n"
    "in the Software without restriction, including the right to sell.": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "THE TOOLKIT IS LICENSED UNDER APACHE LICENSE VERSION 2.0": "Apache",
    "Everything here is available under the Mozilla Public License 2.0.": "MPL",
    "The game is distributed under the GNU General Public License, version 2 or later.": "GPL",
    "The parser is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server was released under the GNU Affero General Public License in 2020.": "AGPL",
    "Photo by A. Nobody, licensed under CC BY 4.0.": "CC-BY",
    "Text is available under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "These slides are licensed under CC BY-ND 4.0.": "CC-BY-ND",
    "The course notes are licensed under CC BY-NC-SA 4.0!": "CC-BY-NC",
    "This map is dedicated to the public domain.": "public-domain",
    "© 2019 Example Ltd. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnicator Shared Terms, version 2.0.": UNKNOWN,
    "He lost his license after the Apache trail was closed to the public.": UNKNOWN,
    "Ich gehe mit dir und mit ihr.": UNKNOWN,
    "We reserved all the tables and defended our rights.": UNKNOWN,
    "The general released version 3 of the public report.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(standard_examples(spark))


def test_classifies_unseen_statements_without_false_positives(spark, model):
    texts = [
        f"{generate_text(text)}\n{text}\n\n{generate_text(1)}" for text in STATEMENTS
    ]
    licenses_df = document_licenses(documents(spark, enumerate(texts)), model)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(licenses_df)
    )
    actual = [family for _, family in collect_sorted(licenses_df, "doc_id", "license")]
    assert dict(zip(STATEMENTS, actual)) == STATEMENTS


def test_classifies_paragraphs_independently_with_duplicate_rows(spark, model):
    text = "Released under the MIT License.\r\nNothing here.\n \nAll rights reserved."
    docs = documents(spark, [(1, text), (2, text), (2, text), (None, text)])
    findings = collect_sorted(find_licenses(docs, model))
    assert [row[1:3] for row in findings[:2]] == [(0, "MIT"), (2, "proprietary")]
    assert [row[1:] for row in findings] == [row[1:] for row in findings[:2]] * 3


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    [row] = document_licenses(
        documents(spark, [(1, "the Apache license debate")]), model
    ).collect()
    assert (row.license, row.families) == (UNKNOWN, [])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("Apache", False)
    ]


def test_training_examples_require_license_family(spark):
    with pytest.raises(ValueError, match="no licence family"):
        fit_license_model(
            make_df(spark, "family string, text string", [("X", None), (None, "x")])
        )


def test_classifies_texts_with_same_doc_id_independently(spark, model):
    texts = [
        "Released under the MIT License.",
        "All rights reserved.",
        generate_text(1),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id in (None, 1) for text in texts])
    actual = collect_sorted(document_licenses(docs, model), "doc_id", "license")
    assert [family for _, family in actual] == ["MIT", "proprietary", UNKNOWN] * 2
