"""Tests for licence scanning, using notices that are not in the classifier's training data."""

import pytest

from runsheet.llm.documents import read_documents
from runsheet.llm.licences import scan_licences, train_licence_model
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import collect_dict, collect_tuples

HELD_OUT_SAMPLES = {
    "Widget is available under the MIT licence; see COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Distributed under the BSD 3-Clause License, like its parent.": "BSD",
    "You may share it under the GNU General Public License (version 3 or later).": "GPL",
    "It is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "THE SERVER USES THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photo by a reader, CC BY 4.0": "CC-BY",
    "Text is available under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "This article is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC",
    "Copyright 2024 Example Ltd. All Rights Reserved": "proprietary",
    f"{random_text(1, 80)} Released under the MIT License. {random_text(2, 80)}": "MIT",
    "My driving license was issued by the general office.": "unknown",
    "A team from MIT released a study on public health.": "unknown",
    "Licensed under the Boost Software License, Version 1.0.": "unknown",
    "The Apache helicopter is a version of an older one.": "unknown",
    "They reserved a table and talked about human rights all night.": "unknown",
}


@pytest.fixture(scope="module")
def samples(spark, data_folder):
    return read_documents(spark, str(data_folder / "sf0.01"))


@pytest.fixture(scope="module")
def model(samples):
    return train_licence_model(samples)


def test_classifies_held_out_samples(spark, model):
    assert (
        collect_dict(
            scan_licences(documents(spark, *HELD_OUT_SAMPLES), model), "text", "licence"
        )
        == HELD_OUT_SAMPLES
    )


def test_detects_all_sample_notices_without_false_positives(samples, model):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "general",
        "MIT": "released",
        "proprietary": "reserved",
    }
    scanned = collect_tuples(scan_licences(samples, model), "text", "licences")
    assert {family for _, families in scanned for family in families} == set(keywords)
    for text, families in scanned:
        assert families == [
            family for family, keyword in keywords.items() if keyword in text.lower()
        ]


def test_prediction_requires_template_confirmation(spark, model):
    docs = documents(
        spark,
        "Hello\nAll rights reserved.\n\nAffero fans love GNU and the AGPL\nMIT License",
    )
    fields = ["notices.paragraph", "notices.family", "notices.confirmed", "licences"]
    assert collect_tuples(scan_licences(docs, model), *fields) == [
        (
            [1, 3, 4],
            ["proprietary", "AGPL", "MIT"],
            [True, False, True],
            ["MIT", "proprietary"],
        )
    ]


def test_handles_edge_case_rows(spark, model):
    scanned = scan_licences(edge_case_documents(spark), model)
    assert (
        collect_tuples(scanned, "licence", "confidence", "notices")
        == [("unknown", None, [])] * 9
    )
    duplicate = {"doc_id": None, "text": "MIT License"}
    scanned = scan_licences(
        documents(spark, "MIT License", duplicate, duplicate), model
    )
    first, *others = collect_tuples(scanned, "licence", "confidence")
    assert first[0] == "MIT" and others == [first, first]
