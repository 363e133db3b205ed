"""Test that packed sequences decode losslessly and tree-based bin packing matches a linear search."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cachetally.llm import plans
from cachetally.llm.packing import best_fit_decreasing, pack_documents, to_matrix
from cachetally.llm.tokenising import Tokeniser
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    encode_utf8,
)

_TEXT_FRAGMENTS = [
    *"a B1'.\n\t\r\v\x1c\x85\xa0  　é€\U0001f600",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokeniser():
    return Tokeniser.load()


def _validate_and_extract_segments(
    sequences_df, length: int, end_id: int
) -> list[tuple]:
    """Validate each sequence's layout and return (doc ID, chunk index, token IDs) per segment."""
    rows, segments = sequences_df.collect(), []
    assert len({row.sequence_id for row in rows}) == len(rows)
    matrices = (
        to_matrix([row[name] for row in rows], length)
        for name in ("input_ids", "position_ids")
    )
    for row, token_ids, positions in zip(rows, *matrices, strict=True):
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (token_ids[row.n_tokens :] == end_id).all() and not positions[
            row.n_tokens :
        ].any()
        for segment, (start, stop) in zip(
            row.segments, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            segments.append((*segment, token_ids[start:stop].tolist()))
    return segments


@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(tokeniser, texts):
    token_ids, offsets = tokeniser.encode(encode_utf8(texts))
    expected = [
        [*tokeniser.encoding.encode_ordinary(text), tokeniser.end_id] for text in texts
    ]
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(deadline=None, database=None)
def test_best_fit_decreasing_free_space_matches_linear_search(case):
    capacity, sizes = case
    free_space = []
    for size in sorted(sizes, reverse=True):
        if not any(space >= size for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= size))
        ] -= size
    bins, _ = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(capacity - np.bincount(bins, sizes)) == sorted(free_space)


def test_packed_corpus_round_trips_with_minimal_padding(spark, folder, tokeniser):
    sequences_df = plans.packed_sequences(spark, folder)
    tokens_by_doc = defaultdict(list)
    for doc_id, chunk_index, token_ids in sorted(
        _validate_and_extract_segments(sequences_df, 2048, tokeniser.end_id)
    ):
        assert len(tokens_by_doc[doc_id]) == 2048 * chunk_index
        tokens_by_doc[doc_id] += token_ids
    assert sum(map(len, tokens_by_doc.values())) > 0.99 * 2048 * sequences_df.count()
    decoded = {
        doc_id: tokeniser.encoding.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == dict(
        plans.read_table(spark, folder).select("doc_id", "text").collect()
    )


def test_packs_all_edge_case_rows(spark, tokeniser):
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_ids = [*tokeniser.encoding.encode_ordinary(text or ""), tokeniser.end_id]
        expected += [
            (doc_id, i // 500, token_ids[i : i + 500])
            for i in range(0, len(token_ids), 500)
        ]
    packed_df = pack_documents(
        create_edge_case_documents(spark), tokeniser, length=500, pool_bytes=2000
    )
    assert sorted(
        _validate_and_extract_segments(packed_df, 500, tokeniser.end_id), key=str
    ) == sorted(expected, key=str)
    assert pack_documents(documents(spark, []), tokeniser).collect() == []


def test_invalid_utf8_bytes_are_replaced(spark, tokeniser):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'6120FF62') AS text")
    [(_, _, token_ids)] = _validate_and_extract_segments(
        pack_documents(docs_df, tokeniser, length=9), 9, tokeniser.end_id
    )
    assert tokeniser.encoding.decode(token_ids[:-1]) == "a \ufffdb"
