"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

from collections import Counter
from functools import partial
from itertools import combinations
from math import log

import numpy as np
import pytest

from cachetally.llm import families, near_duplicates, shingles
from cachetally.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from cachetally.llm.shingles import Similarity, weighted_samples
from cachetally.operators.joins import look_up
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_words,
    create_edge_case_documents,
    generate_text,
)


def _cluster_by_brute_force(texts: list[str], similarity: Similarity) -> list[int]:
    def count_shingles(words):
        starts = range(max(1, len(words) - similarity.width + 1))
        return Counter(tuple(words[i : i + similarity.width]) for i in starts)

    counts_by_text = {
        text: count_shingles(text.encode().lower().split()) for text in texts
    }
    doc_freq = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        shingle: (1 + log(len(counts_by_text) / n)) ** similarity.idf_power
        for shingle, n in doc_freq.items()
    }
    vectors = [
        {s: (1 + log(tf)) * idf[s] for s, tf in counts_by_text[text].items()}
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(vectors), 2):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        if intersection >= similarity.threshold * (
            sum(a.values()) + sum(b.values()) - intersection
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


def _generate_corpus() -> list[str]:
    """Generate a large loose cluster, an edit chain, small clusters, duplicates and partial overlaps."""
    texts = [
        replace_words(generate_text(1, 150), seed % 6, seed) for seed in range(120)
    ]
    texts.append(generate_text(2, 200))
    for seed in range(12):
        texts.append(replace_words(texts[-1], 3, seed))
    texts += [
        replace_words(generate_text(seed // 3 + 10, 120), seed % 5, seed)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 40)}" for seed in range(100, 120)
    ]
    return texts + [
        "two words",
        "Two  words",
        "words two",
        "go on " * 90,
        "go on " * 100,
        "go on " * 4,
    ]


@pytest.mark.parametrize(
    ("similarity", "cell_size"),
    [(Similarity(), 128), (Similarity(idf_power=1), 3)],
    ids=["whole cells", "split into tiles"],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, cell_size):
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_BUCKET", 20_000)
    texts = _generate_corpus()
    expected = _cluster_by_brute_force(texts, similarity)
    rows = collect_sorted_by_id(
        duplicate_classes(documents(spark, texts), similarity, cell_size=cell_size)
    )
    assert [row.class_id for row in rows] == expected
    assert [row.class_size for row in rows] == list(map(expected.count, expected))
    assert 20 < expected.count(0) < 120 and expected.count(120) == 13


def test_sample_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = rng.integers(2**48, size=600, dtype=np.uint64)
    weights_a = rng.lognormal(0, 1.5, 600)
    for noise in (0.2, 1.0):
        weights_b = weights_a * rng.lognormal(0, noise, 600)
        collisions = np.equal(
            *[
                weighted_samples(features, weights, 4000)
                for weights in (weights_a, weights_b)
            ]
        )
        expected = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert collisions.mean() == pytest.approx(expected, abs=0.025)


def test_assigns_cluster_to_every_edge_case_row(spark):
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 4, 5, 6, None, -(2**63))]
    empty_docs = [(doc_id, 1, 3) for doc_id in (1, 2, None)]
    duplicates = [(doc_id, 6, 3) for doc_id in (6, 6, 2**63 - 1)]
    assert_same_rows(
        duplicate_classes(create_edge_case_documents(spark)),
        singletons + empty_docs + duplicates,
    )


def test_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = create_edge_case_documents(spark)
    drop_condition = (
        f"doc_id <=> 2 OR doc_id <=> {2**63 - 1} OR (doc_id IS NULL AND text IS NULL)"
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        docs_df.filter(f"NOT ({drop_condition})").distinct(),
    )


def test_empty_input_returns_no_rows(spark):
    assert duplicate_classes(documents(spark, [])).collect() == []


def test_postings_are_independent_of_input_order(spark, monkeypatch):
    # A task retried after executor loss must reference the same batches.
    monkeypatch.setattr(shingles, "map_groups", lambda df, *_: df)
    texts_df = (
        documents(spark, _generate_corpus())
        .selectExpr("unhex(md5(text)) AS node", "text")
        .distinct()
    )
    rows, schema = texts_df.collect(), texts_df.schema
    forward_df, reversed_df = (
        shingles.shingle_vectors(
            frame(spark, ordered_rows, schema).coalesce(1), Similarity(), 1, 10**7
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_vectors_are_independent_of_bucket_count(spark):
    texts_df = (
        documents(spark, _generate_corpus())
        .selectExpr("unhex(md5(text)) AS node", "text")
        .distinct()
    )
    baseline, *other_results = (
        sorted(
            shingles.shingle_vectors(texts_df, Similarity(), 1000, byte_count).collect()
        )
        for byte_count in (1, 10**9, 10**14)
    )
    assert len(baseline) > 100
    assert other_results == [baseline, baseline]


def test_whitespace_only_corpus_clusters_only_exact_duplicates(spark):
    rows = collect_sorted_by_id(duplicate_classes(documents(spark, [" ", "\n", " "])))
    assert [row.class_id for row in rows] == [0, 1, 0]


def test_deduplicates_when_tables_are_too_large_to_broadcast(spark, monkeypatch):
    for module in (families, near_duplicates):
        monkeypatch.setattr(module, "look_up", partial(look_up, max_broadcast_bytes=-1))
    texts = [generate_text(0, 150)] * 40 + [
        replace_words(generate_text(0, 150), 1, 0),
        generate_text(1),
        generate_text(2),
        generate_text(2),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, texts)).select("doc_id"), zip([0, 41, 42])
    )
