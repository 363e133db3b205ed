"""Test that each pipeline stage removes exactly the expected documents. All texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from cachetally.scratch import stored
from cachetally.session import run_concurrently
from tests.building import frame
from tests.llm.corpus import (
    replace_words,
    create_edge_case_documents,
    generate_text,
    write_tables,
)

_BENCHMARK_TEXT = generate_text(1000, 30)
_CLEAN = range(100)
_TOXIC = range(100, 130)
_COPIES = range(130, 140)
_LEAKS = range(140, 145)


@pytest.fixture(scope="module")
def tables(spark):
    texts = [generate_text(doc_id, 150) for doc_id in _CLEAN]
    texts += [f"{generate_text(doc_id)} you grok, you zarg." for doc_id in _TOXIC]
    texts += [
        replace_words(texts[doc_id % 5], doc_id % 2, doc_id) for doc_id in _COPIES
    ]
    texts += [f"{generate_text(doc_id)} {_BENCHMARK_TEXT[20:]}" for doc_id in _LEAKS]
    docs = [
        (doc_id, text, "rare" if doc_id % 4 == 0 else "common")
        for doc_id, text in enumerate(texts)
    ]
    return {
        "documents": frame(spark, docs, "doc_id bigint, text string, source string"),
        "labels": frame(
            spark,
            [(i, int(i in _TOXIC)) for i in range(120)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": frame(
            spark, [(1, _BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }


@pytest.fixture(scope="module")
def planted_folder(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def test_each_stage_processes_previous_stage_output(spark, tables, planted_folder):
    docs_df, id_counts = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == tables["documents"].dtypes
        docs_df = stored(stage(spark, docs_df, planted_folder))
        id_counts[name] = Counter(row.doc_id for row in docs_df.collect())

    assert id_counts["toxicity"] == Counter([*_CLEAN, *_COPIES, *_LEAKS])
    assert id_counts["near_dedup"] == Counter([*_CLEAN, *_LEAKS])
    assert id_counts["decontamination"] == Counter(_CLEAN)
    assert id_counts["sharding"] == id_counts["mixing"]
    assert Counter(row.source for row in docs_df.collect()) == {
        "common": 33,
        "rare": 67,
    }
    assert {row.shard for row in docs_df.collect()} == set(range(40))


def test_every_stage_handles_edge_case_rows(spark, planted_folder):
    docs_df = create_edge_case_documents(spark)
    stages = dict(corpus_pipeline.STAGES)
    results = run_concurrently(
        spark, lambda name: stored(stages[name](spark, docs_df, planted_folder)), stages
    )
    counts = {name: df.filter("`a.b` = 'mine'").count() for name, df in results.items()}
    assert counts == {
        "toxicity": 12,
        "near_dedup": 8,
        "decontamination": 12,
        "mixing": 20,
        "sharding": 12,
    }
    assert all(df.dtypes == docs_df.dtypes for df in list(results.values())[:-1])


def test_empty_tables_produce_no_shards(spark, tables, tmp_path):
    folder = write_tables(
        tmp_path, **{name: df.limit(0) for name, df in tables.items()}
    )
    sharded_df = corpus_pipeline.run(spark, folder)
    assert (sharded_df.columns, sharded_df.count()) == (
        ["doc_id", "text", "source", "shard", "slot"],
        0,
    )
