"""Test corpus plans against reference SQL and evaluate their models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cachetally.llm import plans
from cachetally.scratch import materialise
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    fetch_sql_rows,
)


def _assert_columns_match(result_df, sql: str, folder: str) -> None:
    assert_matches_sql(
        result_df.select(run_sql(f"FROM ({sql}) LIMIT 0", folder).column_names),
        sql,
        folder,
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.benchmark_overlap, plans.BENCHMARK_OVERLAP_SQL),
        (plans.line_cleaning_verdicts, plans.BASE_COUNTS_SQL),
        (plans.source_mixture, plans.SOURCE_SIZES_SQL),
    ],
    ids=["benchmark overlap", "base counts", "source sizes"],
)
def test_exact_columns_match_reference_sql(spark, odd_folder, plan, sql):
    _assert_columns_match(plan(spark, odd_folder), sql, odd_folder)


def test_language_model_counts_match_sql_and_held_out_score_beats_baseline(
    spark, odd_folder
):
    scores_df = materialise(plans.language_model_scores(spark, odd_folder))
    _assert_columns_match(scores_df, plans.UNIGRAM_SCORES_SQL, odd_folder)
    held_out_df = scores_df.filter("held_out AND doc_id >= 0")
    model_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert baseline_score < model_score < 0


@pytest.mark.parametrize(
    ("plan", "label"),
    [(plans.toxicity_scores, "toxic"), (plans.quality_scores, "quality")],
)
def test_classifiers_are_accurate_and_calibrated_on_held_out_labels(
    spark, data_root, plan, label
):
    folder = str(data_root / "sf0.1")
    labeled_df = (
        plan(spark, folder)
        .filter("held_out")
        .join(plans.read_table(spark, folder, "labels"), "doc_id")
    )
    y_true, y_pred, y_score = np.array(
        labeled_df.select(label, "predicted", "score").collect()
    ).T
    assert (y_true == y_pred).mean() > 0.98
    assert min(y_pred[y_true == 1].mean(), 1 - y_pred[y_true == 0].mean()) > 0.88
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_line_cleaning_keeps_high_quality_and_rejects_low_quality_documents(
    spark, folder
):
    labeled_df = plans.line_cleaning_verdicts(spark, folder).join(
        plans.read_table(spark, folder, "labels"), "doc_id"
    )
    retention_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1


def test_detects_all_licence_notices_without_false_positives(spark, folder):
    expected_sql = """
        SELECT doc_id, family FROM documents JOIN (VALUES
            ('GNU General', 'GPL'), ('rights reserved', 'proprietary'), ('CC BY-NC', 'CC-BY-NC'),
            ('MIT License', 'MIT'), ('Apache License', 'Apache')) notices(words, family)
        ON contains(text, words)"""
    result_df = plans.licence_families(spark, folder).select(
        "doc_id", F.explode("families")
    )
    assert_same_rows(result_df, fetch_sql_rows(expected_sql, folder))


def test_shards_contain_all_documents_and_are_balanced_within_one_document(
    spark, odd_folder
):
    sharded_df = materialise(plans.balanced_shards(spark, odd_folder))
    expected_sizes = fetch_sql_rows(
        "SELECT doc_id, coalesce(strlen(text), 0) + 16 FROM documents", odd_folder
    )
    assert_same_rows(sharded_df.select("doc_id", "size"), expected_sizes)
    shard_ids, sizes = np.array(sharded_df.select("shard", "size").collect()).T
    deviations = (
        np.bincount(shard_ids, sizes, plans.SHARDS) - sizes.sum() / plans.SHARDS
    )
    assert abs(deviations).max() <= sizes.max()
