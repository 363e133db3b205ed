"""Test automaton-based contamination detection against brute-force n-gram matching."""

from random import Random

import pytest

from cachetally.llm.decontamination import drop_contaminated, find_contamination
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)


def _create_items_df(spark, texts):
    return frame(spark, list(enumerate(texts)), "item_id bigint, text string")


@pytest.mark.parametrize(
    "max_automaton_bytes", [2**20, 50], ids=["one automaton", "several"]
)
def test_hits_and_item_ids_match_brute_force(spark, max_automaton_bytes):
    rng = Random(0)
    items = [rng.choices("abc", k=rng.randint(3, 9)) for _ in range(12)]
    docs = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(200)]
    result_df = find_contamination(
        documents(spark, list(map(" ".join, docs))).coalesce(2),
        _create_items_df(spark, map(" ".join, items)),
        window=5,
        max_automaton_bytes=max_automaton_bytes,
    )
    for words, row in zip(docs, collect_sorted_by_id(result_df), strict=True):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(5, len(item))
            ngrams = [item[i : i + width] for i in range(len(item) - width + 1)]
            for start in (
                i for i in range(len(words)) if words[i : i + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert {
            span.first_word + i for span in row.spans for i in range(span.words)
        } == hit_positions


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic benchmark item.
    item_rows = [("q1", "Who wrote “Été”?", "Zoë B. Müller")]
    items_df = frame(spark, item_rows, "item_id string, question string, answer string")
    texts = [
        "ä " * 9,
        "\U0001f600 so -- WHO,\n wrote: “Été”!! it was zoë b-müller.",
        "zoË b müller",
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts).coalesce(1), items_df, fields=["question", "answer"]
        )
    )
    assert [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ] == [
        [],
        ["WHO,\n wrote: “Été”", "zoë b-müller"],
        [],
    ]


def test_uncontaminated_edge_case_rows_are_unchanged(spark):
    docs_df = create_edge_case_documents(spark)
    items_df = frame(
        spark,
        [(None, generate_text(6)), (1, None), (2, "...")],
        "item_id int, text string",
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        docs_df.filter(~docs_df.text.eqNullSafe(generate_text(6))),
    )
    result_df = find_contamination(docs_df, items_df).filter("doc_id IN (1, 2, 4, 6)")
    assert_same_rows(
        result_df.select("n_words", "n_hit", "item_ids"),
        [(0, 0, [])] * 2 + [(60_000, 0, []), (80, 0, [])] + [(80, 80, [])] * 2,
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), _create_items_df(spark, ["a"])
        ).collect()
        == []
    )
    row = find_contamination(
        documents(spark, ["a b"]), _create_items_df(spark, [])
    ).first()
    assert (row.n_words, row.contaminated) == (2, False)
