"""Shared training utilities: bounded sampling of labelled examples, and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_examples` labelled ids, sampled by hash.

    `labels_df` has `doc_id` and a `label` of 0 or 1. Rows in which either is null are ignored, and
    an id with both labels counts as 1. Only the sampled ids are broadcast; no text is shuffled.
    """
    sampled_df = (
        labels_df.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs_df.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    counts: np.ndarray,
    *,
    l1: float = 0.0,
    l2: float = 0.0,
    steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a regularised logistic regression; return weights (feature by class) and intercepts.

    `counts[i, c]` is how often row `i` of `features` was observed with class `c`. The solver is
    accelerated proximal gradient descent (Beck and Teboulle 2009), so `l1` gives exact zeros.
    """
    frequencies = (counts / counts.sum()).astype(np.float32)
    sample_weights = frequencies.sum(axis=1, keepdims=True)
    features = features.astype(np.float32)
    means = sample_weights[:, 0] @ features
    design = np.hstack([np.ones_like(sample_weights), features - means])
    step_size = 1 / (_estimate_max_eigenvalue(design, sample_weights) / 2 + l2)

    coefs = lookahead = np.zeros((design.shape[1], frequencies.shape[1]), np.float32)
    for step in range(steps):
        new_coefs = lookahead - step_size * (
            design.T @ (softmax(design @ lookahead) * sample_weights - frequencies)
        )
        new_coefs[1:] -= step_size * l2 * lookahead[1:]
        new_coefs[1:] -= np.clip(new_coefs[1:], -step_size * l1, step_size * l1)
        coefs, lookahead = new_coefs, new_coefs + step / (step + 3) * (
            new_coefs - coefs
        )
    return coefs[1:].astype(float), (coefs[0] - means @ coefs[1:]).astype(float)


def _estimate_max_eigenvalue(design: np.ndarray, sample_weights: np.ndarray) -> float:
    """Estimate the weighted Gram matrix's top eigenvalue by power iteration, plus a 10% margin."""
    eigenvector = np.random.default_rng(0).random((design.shape[1], 1), np.float32)
    for _ in range(30):
        eigenvector = design.T @ (
            sample_weights * (design @ (eigenvector / np.linalg.norm(eigenvector)))
        )
    return 1.1 * float(np.linalg.norm(eigenvector))
