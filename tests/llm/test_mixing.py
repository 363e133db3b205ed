"""Test source mixing targets, epochs and sampling against a reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cachetally.llm import mixing, sharding
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_edge_case_documents, generate_text

_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def _create_corpus_df(spark, docs_per_source: dict, word_count_fn=lambda doc_id: 10):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return frame(
        spark,
        [
            (i, generate_text(i, word_count_fn(i)), source)
            for i, source in enumerate(sources)
        ],
        _DOCS_SCHEMA,
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 1, 2, 3, 1. The third source is capped only after redistribution.
    keyed_df = mixing.with_sampling_keys(
        _create_corpus_df(spark, {"a": 60, "～": 1, "\U0001f600": 16, None: 23})
    )
    plan_df = mixing.plan_mixture(keyed_df, mixing.round_robin_weights([1, 2, 3]))
    assert_same_rows(
        plan_df.select("source", "source_size", "target", "epochs"),
        [
            ("a", 600, 245.0, 0),
            ("～", 10, 30.0, 3),
            ("\U0001f600", 160, 480.0, 3),
            (None, 230, 245.0, 1),
        ],
    )


def test_fills_target_with_full_epochs_then_lowest_sampling_keys(spark):
    docs_df = _create_corpus_df(
        spark, {"hot": 600, "small": 150, "unnamed": 50}, lambda doc_id: doc_id % 37
    )
    keyed_df = mixing.with_sampling_keys(docs_df)
    plan_df = mixing.plan_mixture(
        keyed_df, mixing.fixed_weights({"hot": 1, "small": 1})
    )
    rows_by_source = defaultdict(list)
    for row in sorted(
        mixing.with_copy_counts(keyed_df, plan_df).collect(), key=lambda row: row.draw
    ):
        rows_by_source[row.source].append(row)

    for rows in rows_by_source.values():
        epochs, remaining = divmod(rows[0].target, rows[0].source_size)
        for row in rows:
            assert row.copies == epochs + (row.size / 2 < remaining)
            remaining -= row.size
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            rows[0].target, abs=18
        )
    copy_counts = {
        source: {row.copies for row in rows} for source, rows in rows_by_source.items()
    }
    assert copy_counts == {"hot": {0, 1}, "small": {2, 3}, "unnamed": {0}}


def test_sampling_is_quality_weighted_and_deterministic_per_seed(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )

    def sample_ids(df, seed):
        options = {
            "share": 0.05,
            "quality": F.expr("1 + 2 * (doc_id % 2)"),
            "seed": seed,
        }
        return {
            row.doc_id
            for row in mixing.mix(
                df, mixing.fixed_weights({"a": 1}), **options
            ).collect()
        }

    baseline_ids = sample_ids(docs_df, 0)
    assert len(baseline_ids) == 1000
    assert sum(doc_id % 2 for doc_id in baseline_ids) == pytest.approx(745, abs=50)
    assert (
        baseline_ids == sample_ids(docs_df.repartition(3), 0) != sample_ids(docs_df, 1)
    )


def test_edge_case_rows_are_upsampled_unchanged_without_python_udfs(spark, capsys):
    docs_df = create_edge_case_documents(spark)
    mixed_df = mixing.mix(docs_df, mixing.round_robin_weights([1]), share=3)
    non_blank_rows = docs_df.filter("source IS NOT NULL AND source != 'a'").collect()
    assert Counter(mixed_df.collect()) == Counter(3 * non_blank_rows)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_epoch_column_distributes_document_copies_across_shards(spark):
    docs_df = _create_corpus_df(spark, {"a": 200}).withColumn("epoch", F.lit("mine"))
    mixed_df = mixing.mix(
        docs_df, mixing.fixed_weights({"a": 1}), share=2.5, with_epoch=True
    )
    rows = sharding.shard(mixed_df, 20, order=F.xxhash64("doc_id", "epoch")).collect()
    assert Counter(row.epoch for row in rows) == {0: 200, 1: 200, 2: 100}
    assert len({(row.doc_id, row.epoch) for row in rows}) == 500
    assert len({(row.doc_id, row.shard) for row in rows}) > 450


def test_empty_input_returns_no_rows(spark):
    mixed_df = mixing.mix(
        frame(spark, [], _DOCS_SCHEMA), mixing.round_robin_weights([1, 2])
    )
    assert (mixed_df.columns, mixed_df.count()) == (["doc_id", "text", "source"], 0)
