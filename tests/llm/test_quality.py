"""Test line-cleaning rules and rule ensemble training. The low-quality examples are synthetic."""

from random import Random

import numpy as np
import pytest

from cachetally.llm.fitting import fit_logistic, softmax
from cachetally.llm.line_cleaning import CleaningRules, clean_lines
from cachetally.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    labels,
    create_edge_case_documents,
    generate_text,
)

_LABELED_LINES = {
    "Home | News | About us | Contact.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "Back to top.": "navigation",
    "This site USES COOKIES.": "boilerplate",
    generate_text(0).split("\n")[0]: "boilerplate",
    "a line that just stops": "punctuation",
    "BUY!! NOW!! WIN$$$ BIG### TODAY!!": "punctuation",
    "She asked: “Is it over?”\r": None,
    "これは文です。": None,
    "It rained. We stayed in. Write to ann@example.org": None,
    "In a shell, a | b | c passes the output of each command on to the next one in the row.": None,
    " \t": None,
}


def test_each_rule_removes_only_matching_lines(spark):
    texts = [
        f"{generate_text(0)}\n{line}\n{generate_text(1)}" for line in _LABELED_LINES
    ]
    for rule, row in zip(
        _LABELED_LINES.values(),
        collect_sorted_by_id(clean_lines(documents(spark, texts))),
        strict=True,
    ):
        triggered_rules = [
            name
            for name in ("navigation", "boilerplate", "punctuation")
            if row[f"{name}_lines"]
        ]
        assert triggered_rules == ([rule] if rule else [])
        assert row.clean_text == (
            f"{generate_text(0)}\n{generate_text(1)}" if rule else row.text
        )
        assert row.kept


def test_rejects_document_when_more_than_half_is_removed(spark):
    docs_df = documents(spark, ["Néné.\nstops", "Néné.\nstops2"])
    rows = collect_sorted_by_id(clean_lines(docs_df, CleaningRules(min_words=1)))
    assert [(row.lost_share, row.kept) for row in rows] == [
        (0.5, True),
        (7 / 13, False),
    ]


def test_short_or_repetitive_documents_fail_base_checks(spark):
    texts = [
        generate_text(0, 50),
        generate_text(0, 49),
        *[f"{'go ' * n}{generate_text(0, 30)}" for n in (30, 31)],
    ]
    rows = collect_sorted_by_id(clean_lines(documents(spark, texts)))
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (True, False),
    ] * 2


def test_cleaning_handles_edge_case_rows(spark):
    cleaned_df = clean_lines(create_edge_case_documents(spark))
    assert_same_rows(
        cleaned_df.filter("kept").select("doc_id"), zip([4, 6, 6, 6, None, 2**63 - 1])
    )
    blank_df = cleaned_df.filter("doc_id IN (1, 2, 3)").select(
        "clean_text", "n_words", "kept", "score"
    )
    assert_same_rows(
        blank_df, [(text, 0, False, "mine") for text in ("", "", " \t\n\v\f\r")]
    )
    assert clean_lines(documents(spark, [])).collect() == []


def _generate_labeled_example(number: int) -> tuple[str, int]:
    """Generate a (text, label) pair, labeled 0 only if the text is both uppercase and symbol-heavy."""
    rng = Random(number)
    text = generate_text(number, 30 + number % 50)
    is_uppercase = rng.random() < 0.5
    has_symbols = rng.random() < 0.5
    text = (text.upper() if is_uppercase else text).replace(
        " ", "# " if has_symbols else " "
    )
    return text, int(not (is_uppercase and has_symbols))


def test_ensemble_learns_conjunction_with_few_rules(spark):
    texts, y_true = zip(*map(_generate_labeled_example, range(400)), strict=True)
    docs_df = documents(spark, texts)
    model = fit_rule_ensemble(docs_df, labels(spark, y_true[:300]), max_examples=200)
    assert (
        tuple(
            round(row.score)
            for row in collect_sorted_by_id(score_quality(docs_df, model))
        )
        == y_true
    )
    assert 0 < len(model.weights) < 8
    assert "capital_share" in str(model).splitlines()[1] and " and " in str(model)


def test_score_is_sigmoid_of_summed_rule_weights(spark):
    is_short = Condition("words", False, 2)
    has_no_symbols = Condition("symbols_per_word", False, 0)
    model = RuleEnsemble(1.0, {(is_short,): -3.0, (is_short, has_no_symbols): 0.5})
    rows = collect_sorted_by_id(
        score_quality(documents(spark, ["a b c", "a #", "a b", None]), model)
    )
    assert [row.score for row in rows] == pytest.approx(
        1 / (1 + np.exp([-1, 2, 1.5, 1.5]))
    )


def test_lasso_recovers_true_weights_and_zeroes_noise_features():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 6)) < 0.5
    probabilities = softmax(np.outer(2 * features[:, 0] - 1.0, [0, 1]))
    weights, intercepts = fit_logistic(features, probabilities, l1=0.001)
    assert (np.diff(weights)[0, 0], np.diff(intercepts)[0]) == pytest.approx(
        (2, -1), abs=0.05
    )
    assert not weights[1:].any()


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([None, 1, 1], 0.75)])
def test_edge_case_rows_get_smoothed_prior_when_a_class_is_missing(spark, given, score):
    docs_df = create_edge_case_documents(spark)
    model = fit_rule_ensemble(docs_df, labels(spark, given))
    assert_same_rows(
        score_quality(docs_df, model).select("score"), [(score,)] * docs_df.count()
    )
    assert score_quality(documents(spark, []), model).collect() == []
