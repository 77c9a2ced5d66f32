"""Test license detection on wording unseen in training, and check SQL scoring against a NumPy reference."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_documents,
)
from tests.support.tables import assert_rows_equal, read_rows
from wardline.llm import jobs, license_model, licenses

# Synthetic test data.
UNSEEN_WORDING = {
    "All code in this folder comes with the MIT license, see the top folder.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may copy it under the GNU General\nPublic License (any version).": "GPL",
    "We publish the library using the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Photo by a visitor (CC BY-SA 3.0).": "CC-BY-SA",
    "Figure 2, CC-BY 2.0.": "CC-BY",
    "Shared as Creative Commons Attribution-NonCommercial 3.0 Unported.": "CC-BY-NC",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
    "the conditions below are met.": "BSD",
    "© 2031 Example Press. All Rights Reserved": "proprietary",
    "Licensed under the Example Community License, Version 2.0.": None,
    "The general told the public that his license had expired.": None,
    "Er kommt mit dem Rad und mit der Bahn.": None,
    "A table is reserved for all who know their rights.": None,
}


@pytest.fixture(scope="module")
def model():
    return license_model.train(
        [generate_text(seed) + " the of by" for seed in range(200)]
        + ["All rights reserved."] * 100
    )


def test_classifies_unseen_wording_without_false_positives(spark, model):
    texts = [
        f"{generate_text(1, 24)}\n{wording}\n\n{generate_text(2)}"
        for wording in UNSEEN_WORDING
    ]
    scanned_rows = (
        licenses.detect_licenses(create_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    actual = [
        [finding[:3] for finding in row.findings if finding.confirmed]
        for row in scanned_rows
    ]
    assert actual == [
        [(2, wording, family)] if family else []
        for wording, family in UNSEEN_WORDING.items()
    ]


def test_sql_probabilities_match_numpy_reference(spark, model):
    scanned_df = licenses.detect_licenses(
        create_documents_df(spark, enumerate(UNSEEN_WORDING)),
        model,
        min_probability=0.0,
    )
    for row, text in zip(scanned_df.sort("doc_id").collect(), UNSEEN_WORDING):
        weights = [
            model.weights[ngram]
            for ngram in license_model.ngrams(text) & model.weights.keys()
        ]
        odds = np.exp(np.sum([model.bias, *weights], axis=0))
        expected = [
            (
                license_model.CLASSES[odds.argmax()],
                pytest.approx(odds.max() / odds.sum()),
            )
        ]
        assert [finding[2:4] for finding in row.findings] == (
            expected if odds.argmax() else []
        )


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    [finding] = (
        licenses.detect_licenses(
            create_documents_df(spark, [(1, "Lesser General, GNU")]), model
        )
        .first()
        .findings
    )
    assert (finding.family, finding.confirmed) == ("LGPL", False)


def test_detects_all_license_statements_in_sample(spark, sample):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    rows = read_rows(sample, "documents")
    expected = [
        (
            row["doc_id"],
            ",".join(family for family in markers if markers[family] in row["text"]),
        )
        for row in rows
    ]
    scanned_df = jobs.scan_licenses(spark, sample)
    assert_rows_equal(scanned_df.select("doc_id", "families"), expected)
    assert all(
        row.license in (row.families or "unknown").split(",")
        for row in scanned_df.collect()
    )


def test_detects_licenses_at_end_of_long_text_and_none_in_edge_cases(spark, odd_docs):
    long_doc_df = create_documents_df(
        spark,
        [
            (
                500,
                generate_text(3, 24_000)
                + "\nMIT License.\nAll rights reserved.\nMIT License.",
            )
        ],
    )
    scanned_df = licenses.detect_licenses(
        odd_docs.unionByName(long_doc_df, allowMissingColumns=True),
        licenses.fit(odd_docs),
    )
    expected = [
        *((row[0], [], []) for row in EDGE_CASE_ROWS),
        (500, [2000, 2001, 2002], ["MIT", "proprietary", "MIT"]),
    ]
    assert_rows_equal(
        scanned_df.select("doc_id", "findings.paragraph", "findings.family"), expected
    )


def test_scans_empty_input_without_python_udfs_or_shuffles(spark, tmp_path):
    scanned_df = jobs.scan_licenses(spark, write_documents(tmp_path, []))
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert scanned_df.collect() == [] and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
