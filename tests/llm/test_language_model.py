"""Test that the GRU matches its equations, learns word order, and outputs valid probabilities."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from cachetally.llm import language_model
from cachetally.llm.arrays import lengths_to_offsets
from cachetally.llm.gru import END, Network
from cachetally.llm.language_model import score_documents, train_language_model
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    collect_sorted_by_id,
    documents,
    create_edge_case_documents,
)


@pytest.fixture
def network():
    network = Network(hidden=3, classes=3)
    network.values[:] = np.random.default_rng(0).normal(0, 0.7, len(network.values))
    return network


def _compute_reference_log_likelihood(network: Network, token_ids) -> float:
    """Compute the log-likelihood directly from the GRU equations in double precision."""
    state, prev_token_id, total = None, END, 0.0
    for token_id in map(int, token_ids):
        state = np.zeros(network.hidden) if prev_token_id == END else state
        input_proj = np.split(
            network.inward @ network.embedding[prev_token_id].astype(float)
            + network.bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-2 * (input_proj[i] + hidden_proj[i]))) for i in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token_id, network.classes)
        for layer, target in ((network.classes, class_id), (class_id, index_in_class)):
            logits = network.outward[layer] @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
        prev_token_id = token_id
    return total


def test_hidden_state_persists_across_windows_until_document_end(network):
    rng = np.random.default_rng(1)
    lengths = [1, 700, 2, 257, 256, *range(1, 40)]
    token_ids = np.uint16(
        np.concatenate([[*rng.integers(1, 9, n - 1), END] for n in lengths])
    )
    offsets = lengths_to_offsets(lengths)
    expected = [
        _compute_reference_log_likelihood(network, token_ids[start:stop])
        for start, stop in pairwise(offsets)
    ]
    assert network.log_likelihoods(token_ids, offsets) == pytest.approx(
        expected, rel=1e-5
    )


def test_fixed_length_sequence_probabilities_sum_to_one(network):
    pairs = np.indices((9, 9), np.uint16).reshape(2, -1).T
    log_likelihoods = network.log_likelihoods(pairs.ravel(), 2 * np.arange(82))
    assert np.exp(log_likelihoods).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    targets = np.array([[3, 8, END, 5, 5, 1], [7, 2, 4, 6, 3, 3]], np.uint16).T
    inputs = np.vstack([np.zeros_like(targets[:1]), targets[:-1]])
    loss_mask = np.arange(6)[:, None] < [6, 5]
    gradient, _ = network.gradient(
        inputs, targets, np.zeros((3, 2), np.float32), loss_mask
    )

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = Network(3, 3, network.values + delta)
        return -_compute_reference_log_likelihood(
            perturbed, targets[:, 0]
        ) - _compute_reference_log_likelihood(perturbed, targets[:5, 1])

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) * 2**9
        for delta in np.eye(len(gradient)) / 2**10
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    def generate_cyclic_words(start: int) -> list[str]:
        return [WORDS[(start + step) % 23] for step in range(60)]

    train_df = documents(
        spark, [" ".join(generate_cyclic_words(start)) for start in range(600)]
    ).coalesce(3)
    model = train_language_model(train_df, classes=6)
    texts = [
        " ".join(generate_cyclic_words(5)).replace("b", "B"),
        " ".join(Random(0).sample(generate_cyclic_words(5), 60)),
    ]
    ordered, shuffled = collect_sorted_by_id(
        score_documents(documents(spark, texts), model)
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.score < shuffled.base_score


def test_edge_case_counts_are_exact_with_low_broadcast_limit(spark):
    tokenised_docs = [
        [*(text or "").encode().lower().split(), b""] for _, text, _ in EDGE_CASE_ROWS
    ]
    vocabulary, counts = np.unique(
        np.array(sum(tokenised_docs, []), object), return_counts=True
    )
    log_probs = dict(
        zip(
            vocabulary,
            np.log10((counts + 1) / (counts.sum() + len(counts) + 1)),
            strict=True,
        )
    )
    docs_df = create_edge_case_documents(spark)
    scores_df = score_documents(
        docs_df, train_language_model(docs_df, max_broadcast_words=5)
    )
    assert_same_rows(
        scores_df.selectExpr(
            "doc_id", "n_tokens", "n_known", "base_score", "score < 0"
        ),
        [
            (row[0], len(tokens), len(tokens), sum(map(log_probs.get, tokens)), True)
            for row, tokens in zip(EDGE_CASE_ROWS, tokenised_docs)
        ],
    )


def test_word_count_join_salts_skewed_key_without_duplicating_rows(spark):
    word_expr = "binary(IF(id % 3 = 0, 'footer', string(id)))"
    words_df = spark.range(3000).selectExpr(
        "id AS row", f"{word_expr} AS text", "1L AS times"
    )
    joined_rows = language_model._join_word_counts(
        words_df, words_df.groupBy("text").count()
    ).collect()
    assert sorted((row["row"], row["count"]) for row in joined_rows) == [
        (row_id, 1 if row_id % 3 else 1000) for row_id in range(3000)
    ]
    assert (
        max(Counter(row.salt for row in joined_rows if row.text == b"footer").values())
        < 600
    )


def test_empty_training_set_yields_uniform_distribution(spark):
    model = train_language_model(documents(spark, []), classes=10)
    scores = score_documents(documents(spark, ["a b"]), model).first()
    assert scores[1:] == pytest.approx((3, 0, 0.0, -6.0, 100.0))
    assert score_documents(documents(spark, []), model).collect() == []
