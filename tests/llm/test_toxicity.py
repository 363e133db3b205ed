"""Tests for exact top-k search and k-NN toxicity classification. The insults are synthetic."""

from random import Random

import numpy as np
import pytest

from cachetally.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from cachetally.llm.block_max import BlockMaxIndex, SparseVectors
from cachetally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    labels,
    create_edge_case_documents,
    generate_text,
    encode_utf8,
)

_INSULTS = ["grok", "zarg", "blorp", "snivelwit", "snivelguts"]


def _to_sparse(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        lengths_to_offsets((matrix > 0).sum(axis=1)), terms, matrix[rows, terms]
    )


def _to_dense(vectors: SparseVectors, dimensions: int) -> np.ndarray:
    matrix = np.zeros((vectors.size, dimensions))
    matrix[offsets_to_parent_indices(vectors.offsets), vectors.terms] = vectors.weights
    return matrix


def _generate_sample_text(number: int) -> str:
    insults = Random(number).choices(_INSULTS, k=3) if number % 5 == 0 else []
    return " ".join([generate_text(number, 40 + number % 90), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, list(map(_generate_sample_text, range(400))))
    return fit_toxicity_model(
        docs_df, labels(spark, [int(n % 5 == 0) for n in range(300)])
    )


@pytest.mark.parametrize("count", [0, 3, 700])
def test_index_search_matches_brute_force_including_ties(count):
    rng = np.random.default_rng(0)
    indexed, queries = (
        rng.integers(1, 4, (num_rows, 40)) * (rng.random((num_rows, 40)) < 0.06) / 4
        for num_rows in (count, 200)
    )
    ids, scores = BlockMaxIndex(_to_sparse(indexed), 40).search(_to_sparse(queries), 5)
    for exact, actual_ids, actual_scores in zip(
        queries @ indexed.T, ids, scores, strict=True
    ):
        expected_ids = [
            row for row in np.argsort(-exact, kind="stable")[:5] if exact[row] > 0
        ]
        assert actual_ids.tolist() == expected_ids + [-1] * (5 - len(expected_ids))
        assert (
            actual_scores[: len(expected_ids)].tolist() == exact[expected_ids].tolist()
        )


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(_to_sparse(np.arange(1.0, 641)[:, None]), 1)
    visited, score_blocks = [], index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda q, blocks: visited.extend(blocks) or score_blocks(q, blocks),
    )
    assert index.search(_to_sparse(np.ones((1, 1))), 2)[0].tolist() == [[639, 638]]
    assert visited == [9]


def test_classifies_unseen_texts_by_exact_nearest_neighbours(spark, model):
    texts = list(map(_generate_sample_text, range(300, 400)))
    rows = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    assert [round(row.score) for row in rows] == [1, 0, 0, 0, 0] * 20
    assert "snivel*" in {term for row in rows for term in row.terms}

    dimensions = len(model.space.terms) + 1
    queries = _to_dense(model.space.vectors(encode_utf8(texts)), dimensions)
    similarities = queries @ _to_dense(model.examples, dimensions).T
    for row, exact in zip(rows, similarities, strict=True):
        assert [n.similarity for n in row.neighbours] == pytest.approx(
            sorted(exact)[::-1][:10]
        )


def test_document_frequencies_include_unlabelled_documents(model):
    doc_freq = sum("grok" in _generate_sample_text(number) for number in range(400))
    idf = dict(zip(model.space.terms.to_pylist(), model.space.idf, strict=True))
    assert idf[b"grok"] == pytest.approx(1 + np.log(401 / (doc_freq + 1)))


def test_long_text_is_dropped_for_toxic_suffix_but_not_single_insult(spark, model):
    long_text = generate_text(0, 20_000)
    docs_df = documents(
        spark, [f"{long_text} {' '.join(_INSULTS * 150)}", f"{long_text} grok"]
    )
    assert [row.doc_id for row in drop_toxic(docs_df, model).collect()] == [1]


def test_edge_case_documents_are_non_toxic_and_unchanged(spark, model):
    docs_df = create_edge_case_documents(spark)
    assert_same_rows(drop_toxic(docs_df, model), docs_df)
    assert (
        score_toxicity(docs_df, model).filter("score < 0.1").count() == docs_df.count()
    )


def test_fit_handles_edge_case_labels_and_respects_max_examples(spark):
    labels_df = frame(
        spark,
        [(1, 0), (2, None), (None, 1), (6, 0), (6, 1), (99, 1)],
        "doc_id int, label int",
    )
    model = fit_toxicity_model(create_edge_case_documents(spark), labels_df)
    assert score_toxicity(documents(spark, [None]), model).first().neighbours == [
        (1, 1.0, 0.75)
    ]

    capped_model = fit_toxicity_model(
        documents(spark, ["a", "b"]), labels(spark, [0, 1]), max_examples=1
    )
    (neighbour,) = (
        score_toxicity(documents(spark, ["a"]), capped_model).first().neighbours
    )
    assert neighbour.toxic_share in (0, 1)


def test_score_is_zero_without_training_examples(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(documents(spark, ["grok"]), model).first().score == 0
