"""Test licence detection on unseen notice wordings and hard negatives."""

import re

import numpy as np
import pytest

from cachetally.llm.fitting import softmax
from cachetally.llm.licences import (
    UNKNOWN,
    classify_paragraphs,
    fit_licence_model,
    scan_licences,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)

# Synthetic paragraphs mapped to their expected licence family.
_HELD_OUT_EXAMPLES = {
    "This project is made available under the MIT licence.": "MIT",
    "# You can use it under the\n# Apache License, Version 2.0, as you like.": "Apache",
    "Our code follows the GNU General Public License v3 or later.": "GPL",
    "The library comes under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is covered by the GNU Affero General Public License.": "AGPL",
    "Photo by A. Example, CC BY-SA 3.0.": "CC-BY-SA",
    "Shared with a CC BY-NC 2.0 licence.": "CC-BY-NC",
    "Figures may be reused (CC BY 4.0).": "CC-BY",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "// SPDX-License-Identifier: BSD-3-Clause\n": "BSD",
    "Licensed under the Frobnicator Public License, Version 2.0.": UNKNOWN,
    "He left MIT before his fishing license came.": UNKNOWN,
    "The Apache lived here long before the general store was public.": UNKNOWN,
    "All tables were reserved.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        documents(spark, [generate_text(seed) for seed in range(200)])
    )


def test_classifies_held_out_notices_embedded_in_documents(spark, model):
    texts = [
        f"{generate_text(0)}\n{paragraph}\n{generate_text(1)}"
        for paragraph in _HELD_OUT_EXAMPLES
    ]
    rows = collect_sorted_by_id(scan_licences(documents(spark, texts), model))
    assert [row.licence for row in rows] == list(_HELD_OUT_EXAMPLES.values())
    assert [row.evidence for row in rows] == [
        None if family == UNKNOWN else paragraph.rstrip()
        for paragraph, family in _HELD_OUT_EXAMPLES.items()
    ]


def test_computes_model_probabilities_without_python_udfs_or_shuffles(
    spark, model, capsys
):
    classified_df = classify_paragraphs(
        documents(spark, [*_HELD_OUT_EXAMPLES, "none of it"]), model
    )
    for row in classified_df.collect():
        words = re.findall(
            "[a-z0-9]+", row.paragraph.lower().replace("licence", "license")
        )
        ngrams = {*words, *map(" ".join, zip(words, words[1:]))} & model.weights.keys()
        logits = np.sum([model.intercepts, *map(model.weights.get, ngrams)], axis=0)
        assert row.probability == pytest.approx(
            softmax(logits[None])[0, model.families.index(row.family)]
        )
    classified_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_reports_multiple_confirmed_families_separately_from_suspected(spark, model):
    texts = [
        f"All rights reserved.\n{generate_text(0, 30_000)}\nReleased under the MIT License.",
        "Permission hereby granted free of charge to a person obtaining documentation.",
    ]
    rows = collect_sorted_by_id(scan_licences(documents(spark, texts), model))
    assert [(row.families, row.suspected) for row in rows] == [
        (["MIT", "proprietary"], []),
        ([], ["MIT"]),
    ]


def test_edge_case_rows_yield_one_unknown_result_per_id(spark):
    docs_df = create_edge_case_documents(spark)
    result_df = scan_licences(docs_df, fit_licence_model(docs_df)).select(
        "doc_id", "licence", "probability"
    )
    assert_same_rows(
        result_df, {(doc_id, UNKNOWN, None) for doc_id, _, _ in EDGE_CASE_ROWS}
    )


def test_model_fitted_on_empty_corpus_detects_licences(spark):
    model = fit_licence_model(documents(spark, []))
    assert scan_licences(documents(spark, []), model).collect() == []
    result_df = scan_licences(
        documents(spark, ["MIT License", generate_text(0)]), model
    )
    assert [row.licence for row in collect_sorted_by_id(result_df)] == ["MIT", UNKNOWN]
