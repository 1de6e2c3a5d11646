"""Tests for license scanning. The notices are synthetic and worded differently from the training examples."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from shardfit.llm import licenses
from shardfit.llm.licenses import fit_license_classifier
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.support.frames import get_physical_plan

NOTICES = [
    ("mit", "You can reuse this snippet thanks to the MIT licence."),
    (
        "mit",
        "Permission is hereby granted, free of charge,\nto any person obtaining a copy\nof this software and",
    ),
    (
        "apache",
        "Copyright 1999 Nobody. All rights reserved. Provided under the APACHE LICENSE, VERSION 2.0.",
    ),
    ("bsd", "Use of this source code is governed by a BSD-style license."),
    ("gpl", "Our plug-in ships with the GNU General Public License, version 2."),
    ("lgpl", "The library comes with the GNU Lesser General Public License."),
    ("agpl", "The server is covered by the GNU Affero General Public License."),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
    ),
    ("cc-by", "Photo: somebody, CC BY 4.0."),
    ("cc-by-sa", "Map data (CC BY-SA 3.0)."),
    ("cc-by-nc", "Shared as Creative Commons Attribution-NonCommercial 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("public-domain", "These tables are dedicated to the public domain."),
    ("proprietary", "All rights reserved."),
    ("unknown", "She lost her driving license in a public park."),
    ("unknown", "Licensed under the Frobnicator Community License, version 2."),
    ("unknown", "The general public was told that all of the seats are reserved."),
    ("unknown", "He runs Apache on a BSD box at MIT."),
]

TERSE_NOTICES = [
    (["mit"], "License: MIT"),
    (["gpl"], "Licensed under GPLv3."),
    (["gpl"], "Licensed under the GPL, version 2."),
    (["cc-by"], "Released under CC BY 2.0."),
    (["apache"], "Licensed under Apache 2.0."),
    (
        ["apache", "mit"],
        "dual licensed under the MIT License and the Apache License, Version 2.0",
    ),
    (["gpl", "lgpl"], "The tools are GPLv2, the library LGPLv2.1."),
    (["proprietary"], "All rights reserved."),
    ([], "We upgraded to Apache 2.2 last week."),
]

LICENSE_NAMES = {
    "mit": ["the MIT licence", "MIT-licensed terms"],
    "apache": ["Apache-2.0", "the Apache Licence v. 2.0"],
    "bsd": ["the new BSD licence", "BSD-3-Clause"],
    "gpl": ["GPL-2.0-or-later", "the GNU General Public Licence (version 3)"],
    "lgpl": ["LGPLv3+", "the GNU Lesser General Public Licence"],
    "agpl": ["AGPL-3.0-only", "the Affero General Public License"],
    "mpl": ["MPL 2.0", "the Mozilla Public Licence, v. 2.0"],
    "cc-by": ["CC-BY-2.5", "a Creative Commons Attribution 3.0 Unported licence"],
    "cc-by-sa": ["CC-BY-SA-4.0", "Creative Commons Attribution ShareAlike"],
    "cc-by-nc": [
        "CC BY-NC-ND 2.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0-1.0"],
}

NOTICE_TEMPLATES = [
    "everything here falls under {}",
    "({} applies)",
    "feel free to remix as {} permits",
    "we chose {} for it",
]


@pytest.fixture(scope="module")
def classifier(odd_docs):
    return fit_license_classifier(odd_docs)


def test_classifies_held_out_notices_by_family(spark, classifier):
    rows = [
        (k, f"{generate_text(k, 30)}.\n{notice}\n{generate_text(-k, 30)}")
        for k, (_, notice) in enumerate(NOTICES)
    ]
    result = sorted(classifier.scan(create_documents_df(spark, rows)).collect())
    assert [row.license for row in result] == [family for family, _ in NOTICES]
    assert all(
        (
            row.probability is None
            if row.license == "unknown"
            else 0.5 <= row.probability <= 1
        )
        for row in result
    )


@pytest.mark.parametrize(
    "punctuation", [".", ""], ids=["sentences", "one endless sentence"]
)
def test_detects_terse_and_dual_license_notices_in_long_paragraphs(
    spark, classifier, punctuation
):
    def generate_paragraph(seed):
        return " ".join(
            generate_text(seed, 70 + 7 * seed).replace(".", punctuation).split()
        )

    rows = [
        (k, f"{generate_paragraph(k)} {notice} {generate_paragraph(k + 1)}")
        for k, (_, notice) in enumerate(TERSE_NOTICES)
    ]
    result = sorted(classifier.scan(create_documents_df(spark, rows)).collect())
    assert [row.licenses for row in result] == [
        families for families, _ in TERSE_NOTICES
    ]


def test_recall_of_held_out_wordings_within_prose(spark, classifier):
    cases = [
        ([family], template.format(name))
        for family in LICENSE_NAMES
        for name, template in product(LICENSE_NAMES[family], NOTICE_TEMPLATES)
    ]
    cases += [
        ([], template.format("the house rules")) for template in NOTICE_TEMPLATES * 20
    ]
    rows = [
        (k, f"{generate_text(k, 60, 'bb')} {notice} {generate_text(-k, 60)}")
        for k, (_, notice) in enumerate(cases)
    ]
    case_results = list(
        zip(
            cases,
            sorted(classifier.scan(create_documents_df(spark, rows)).collect()),
            strict=True,
        )
    )
    assert (
        np.mean(
            [
                row.licenses == families
                for (families, _), row in case_results
                if families
            ]
        )
        >= 0.95
    )
    assert not any(
        row.n_notices + row.n_unconfirmed
        for (families, _), row in case_results
        if not families
    )


def test_probabilities_are_calibrated_on_unseen_examples(spark, classifier):
    docs = create_documents_df(
        spark, [(k, generate_text(500 + k, 100)) for k in range(150)]
    )
    examples_df = licenses._examples(
        docs, classifier.templates, classifier.template_pairs, 1000, seed=1
    )
    rows = examples_df.select("labels", classifier._logits()).collect()
    targets = np.array([np.isin(range(len(logits)), labels) for labels, logits in rows])
    probabilities = 1 / (1 + np.exp(-np.array([logits for _, logits in rows])))
    for class_slice in (slice(0, 1), slice(1, None)):
        expected_errors = np.minimum(probabilities, 1 - probabilities)[
            :, class_slice
        ].sum()
        errors = ((probabilities > 0.5) != targets)[:, class_slice].sum()
        assert abs(errors - expected_errors) < 3 * np.sqrt(
            errors + expected_errors
        ) and errors < 0.02 * len(rows)


def test_scoring_matches_reference_implementation(spark, classifier):
    rng = random.Random(0)
    notices = [notice for _, notice in NOTICES + TERSE_NOTICES]
    texts = [
        f"{generate_text(k, 30)} {rng.choice(notices)} {generate_text(-k, 90).replace('.', '')}"
        for k in range(40)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for paragraph, ngram_hashes in brute_force.hash_sentence_windows(text):
            logits = np.sum(
                [
                    classifier.intercepts,
                    *filter(None, map(classifier.weights.get, ngram_hashes)),
                ],
                axis=0,
            )
            for family, probability in zip(
                classifier.classes[1:], 1 / (1 + np.exp(-logits[1:])), strict=True
            ):
                expected[doc_id, paragraph, family] = max(
                    probability, expected.get((doc_id, paragraph, family), 0)
                )
    unfiltered_classifier = replace(
        classifier, min_probability=1e-300, min_resemblance=2.0
    )
    result = unfiltered_classifier.notices(
        create_documents_df(spark, enumerate(texts))
    ).collect()
    assert {
        (row.doc_id, row.paragraph, row.family): row.probability for row in result
    } == pytest.approx(expected)


def test_ties_resolve_to_last_family(spark, classifier):
    uniform_classifier = replace(
        classifier, weights={}, intercepts=[-9.0] + [9.0] * len(classifier.templates)
    )
    row = uniform_classifier.scan(
        create_documents_df(spark, [(1, "MIT License, Apache License")])
    ).first()
    assert (row.license, row.licenses) == ("mit", ["apache", "mit"])


def test_handles_edge_case_rows_and_multiple_notices(spark, classifier):
    multi_notice_text = f"Released under the MIT License.\n{LONG_TEXT}\n\nAll rights reserved.\nAll rights reserved."
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (None, multi_notice_text), (10, "GPL-3.0"), (10, "GPL-3.0")],
        clashing=True,
    )
    result = classifier.scan(docs)
    actual = to_multiset(
        (row.doc_id, row.n_notices, *row.licenses) for row in result.collect()
    )
    assert actual == to_multiset(
        [
            *((row[0], 0) for row in EDGE_CASE_ROWS),
            (None, 3, "mit", "proprietary"),
            *[(10, 1, "gpl")] * 2,
        ]
    )
    assert_preserves_input(
        result, docs, "license", "probability", "licenses", "n_notices", "n_unconfirmed"
    )


def test_detects_notice_at_end_of_multi_megabyte_sentence(spark, classifier):
    long_sentence = " ".join(generate_text(1, 350_000).replace(".", "").split())
    (notice,) = classifier.notices(
        create_documents_df(spark, [(1, f"{long_sentence} MIT License")])
    ).collect()
    assert (notice.family, notice.confirmed) == ("mit", True)


def test_prediction_without_a_matching_template_is_not_confirmed(spark, classifier):
    (notice,) = classifier.notices(
        create_documents_df(spark, [(1, "Licensed under the Mozilla Public terms")])
    ).collect()
    assert (notice.family, notice.resemblance, notice.confirmed) == ("mpl", 0.5, False)


def test_scan_plan_has_no_python_udfs(classifier, odd_docs):
    plan = get_physical_plan(classifier.notices(odd_docs))
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "UDF"))


def test_handles_empty_input_and_custom_templates(spark, no_docs):
    custom_classifier = fit_license_classifier(
        no_docs, {"frob": ["Frobnicator Source Grant"]}
    )
    assert custom_classifier.scan(no_docs).collect() == []
    assert (
        custom_classifier.scan(
            create_documents_df(spark, [(1, "Under the Frobnicator Source Grant.")])
        )
        .first()
        .license
        == "frob"
    )
    with pytest.raises(ValueError, match="two words"):
        fit_license_classifier(no_docs, {"short": ["word"]})
