"""An interpretable quality classifier based on RuleFit (Friedman and Popescu 2008).

Shallow gradient-boosted trees are fitted on text features. Every path from a root is a candidate
rule, and L1-regularised logistic regression selects a sparse subset. The selected rules compile
to a single Spark expression, so scoring needs no model on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.llm.fitting import fit_logistic, sample_labelled_docs
from cachetally.llm.text_counts import with_counts

# Features available to rules, as SQL expressions over the columns of `with_counts`.
FEATURE_EXPRESSIONS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / n_lines",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_punctuation / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}

_LEARNING_RATE = 0.3
_SUBSAMPLE_FRACTION = 0.5
_MIN_SAMPLES_PER_LEAF = 2


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, values):
        """Evaluate the condition on feature values in an array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]
_FeatureTable = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are `intercept` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rule_lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rule_lines])

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the `with_counts` columns."""
        terms = []
        for rule, weight in self.weights.items():
            predicate = reduce(
                and_, [cond.holds(_feature_column(cond.statistic)) for cond in rule]
            )
            terms.append(F.when(predicate, weight).otherwise(0.0))
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on the features of at most `max_examples` labelled documents.

    See `sample_labelled_docs` for the format of `labels`. A higher `l1_penalty` selects fewer
    rules. Rows are deduplicated. Unless both classes are present, the model has no rules and its
    intercept is the smoothed prior log-odds.
    """
    docs_with_counts = with_counts(sample_labelled_docs(docs, labels, max_examples))
    examples = docs_with_counts.select(
        "doc_id", "label", *map(_feature_column, FEATURE_EXPRESSIONS)
    ).distinct()
    sample = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    features = {name: sample[name].to_numpy() for name in FEATURE_EXPRESSIONS}
    is_positive = sample["label"].to_numpy() == 1
    prior_log_odds = float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)))
    rules = _generate_candidate_rules(
        features, is_positive, prior_log_odds, num_trees, max_depth
    )
    if not rules:
        return RuleEnsemble(prior_log_odds, {})

    activations = np.column_stack([_evaluate_rule(features, rule) for rule in rules])
    patterns, pattern_indices = np.unique(
        np.packbits(activations, axis=1), axis=0, return_inverse=True
    )
    class_counts = np.bincount(
        2 * pattern_indices + is_positive, minlength=2 * len(patterns)
    ).reshape(-1, 2)
    patterns = np.unpackbits(patterns, axis=1, count=len(rules))
    weights, intercepts = fit_logistic(
        patterns, class_counts, l1=l1_penalty, steps=1500
    )
    weighted_rules = zip(rules, np.diff(weights)[:, 0].tolist(), strict=True)
    return RuleEnsemble(
        np.diff(intercepts).item(), {rule: w for rule, w in weighted_rules if w}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the `with_counts` columns and `score`, the probability of label 1.

    Null and empty texts are also scored, with all features equal to 0.
    """
    return with_counts(docs).withColumn("score", model.probability())


def _feature_column(name: str) -> Column:
    return F.expr(FEATURE_EXPRESSIONS[name]).cast("double").alias(name)


def _evaluate_rule(features: _FeatureTable, rule: Rule) -> np.ndarray:
    return reduce(and_, [cond.holds(features[cond.statistic]) for cond in rule])


def _generate_candidate_rules(
    features: _FeatureTable,
    is_positive: np.ndarray,
    prior_log_odds: float,
    num_trees: int,
    max_depth: int,
) -> list[Rule]:
    """Return boosted-tree paths, keeping only the shortest of those matching the same examples."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(is_positive), prior_log_odds)
    paths = []
    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals = is_positive - probabilities
        hessians = probabilities * (1 - probabilities)
        row_indices = np.flatnonzero(rng.random(len(is_positive)) < _SUBSAMPLE_FRACTION)
        tree_paths = list(_grow_tree(features, residuals, row_indices, (), max_depth))
        internal_paths = {path[:-1] for path in tree_paths}
        for leaf_mask in (
            _evaluate_rule(features, path)
            for path in tree_paths
            if path not in internal_paths
        ):
            log_odds[leaf_mask] += (
                _LEARNING_RATE
                * residuals[leaf_mask].sum()
                / (hessians[leaf_mask].sum() + 1)
            )
        paths += tree_paths
    longest_first = sorted(paths, key=len, reverse=True)
    return list(
        {
            np.packbits(_evaluate_rule(features, p)).tobytes(): p for p in longest_first
        }.values()
    )


def _grow_tree(
    features: _FeatureTable,
    residuals: np.ndarray,
    row_indices: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit a regression tree to the residuals and yield the path to each node below `path`."""
    if len(path) == max_depth or not (
        split := _find_best_split(features, residuals, row_indices)
    ):
        return
    for above in (False, True):
        condition = split._replace(above=above)
        child_indices = row_indices[
            condition.holds(features[condition.statistic][row_indices])
        ]
        yield (*path, condition)
        yield from _grow_tree(
            features, residuals, child_indices, (*path, condition), max_depth
        )


def _find_best_split(
    features: _FeatureTable, residuals: np.ndarray, row_indices: np.ndarray
) -> Condition | None:
    if len(row_indices) < 2 * _MIN_SAMPLES_PER_LEAF:
        return None
    centred_residuals = residuals[row_indices] - residuals[row_indices].mean()
    left_counts = np.arange(1, len(row_indices))
    meets_min_samples = (
        np.minimum(left_counts, left_counts[::-1]) >= _MIN_SAMPLES_PER_LEAF
    )
    best_split, best_gain = None, 1e-12
    for name, column in features.items():
        order = np.argsort(column[row_indices])
        values = column[row_indices[order]]
        gains = np.cumsum(centred_residuals[order])[:-1] ** 2 / (
            left_counts * left_counts[::-1]
        )
        gains *= meets_min_samples & (values[:-1] < values[1:])
        if gains[idx := gains.argmax()] > best_gain:
            best_split = Condition(name, True, float(values[idx : idx + 2].mean()))
            best_gain = gains[idx]
    return best_split
