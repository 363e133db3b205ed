"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised identically: A to Z are lower-cased, and
non-alphanumeric ASCII characters are word delimiters. The automaton contains every word n-gram of
every item, so one scan of a text finds all matches, including overlapping ones. Each word is
encoded as three symbols, which keeps the automaton small and maps matches directly to word
indices, and from there to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.llm.arrays import build_list_array, build_struct_array
from cachetally.llm.tasks import Columns, text_bytes, with_text_columns
from cachetally.llm.words import (
    UTF8_CONTINUATION_BYTES,
    NOT_ALPHANUMERIC,
    Words,
    encode,
    lookup_indices,
)
from cachetally.scratch import materialise

_SYMBOLS_PER_WORD = 3
_SPANS_TYPE = "array<struct<start:bigint,end:bigint,first_word:bigint,words:bigint>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_bytes: int = 2**20,
) -> DataFrame:
    """Add the columns `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated`.

    `items_df` has an `item_id` and the text columns `fields`, such as a question and an answer.
    Every n-gram of `window` words in a field is a search pattern. Shorter fields are matched in
    full, and fields that are null or have no words are skipped. `n_hit` counts the words covered
    by any match. `spans` are the maximal runs of matched words, as `start:end` code point slices
    of the original text. `item_ids` are distinct and sorted as strings; an item with a null id
    still matches but isn't listed.

    Each automaton is built from at most `max_automaton_bytes` of text, or a single item, and uses
    about 250 times that much memory per worker. Larger benchmarks are split into chunks, with one
    scan per chunk and the same result.
    """
    result_df = docs_df.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_index, chunk in enumerate(_parts(items_df, fields, max_automaton_bytes)):
        result_df = _scan_for_matches(
            materialise(result_df) if chunk_index else result_df,
            _Matcher(chunk, window),
        )
    return result_df.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs_df: DataFrame, items_df: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the other rows unchanged."""
    nested_df = docs_df.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(nested_df, items_df, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _parts(
    items_df: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield size-bounded chunks of (item id, text) pairs. Always yields at least one chunk."""
    texts_df = items_df.select("item_id", F.explode(F.array(*fields)).alias("text"))
    chunk, chunk_bytes = [], 0
    for item_id, text in texts_df.select(
        texts_df.item_id.cast("string"), text_bytes()
    ).toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        if text:
            chunk.append((item_id, bytes(text)))
            chunk_bytes += len(text)
    yield chunk


def _scan_for_matches(df: DataFrame, matcher: "_Matcher") -> DataFrame:
    broadcast_matcher = df.sparkSession.sparkContext.broadcast(matcher)
    prior_columns = [F.col("spans"), F.col("item_ids")]
    return with_text_columns(
        df,
        lambda *batch: broadcast_matcher.value.scan(*batch),
        _CONTAMINATION_SCHEMA,
        *prior_columns,
    )


class _Matcher:
    """N-gram matcher, broadcast as encoded item texts. Each worker builds the automaton lazily."""

    def __init__(self, items: list[tuple], window: int):
        self._item_ids = [item_id for item_id, _ in items]
        words = _normalise(pa.array([text for _, text in items], pa.binary()))
        self._codes, self._vocabulary = encode(words.to_arrow())
        self._offsets = words.offsets
        self._window = window

    def scan(
        self, texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array
    ) -> Columns:
        """Find matches in `texts` and merge them with those from previous benchmark chunks."""
        words = _normalise(texts)
        flat_spans = prior_spans.flatten()
        starts = words.offsets[prior_spans.value_parent_indices().to_numpy()]
        starts += flat_spans.field("first_word").to_numpy()
        starts, stops = (
            starts.tolist(),
            (starts + flat_spans.field("words").to_numpy()).tolist(),
        )
        id_sets_by_doc = defaultdict(set)
        for start, stop, item_ids in self._occurrences(words):
            starts.append(start)
            stops.append(stop)
            id_sets_by_doc[words.owners[start]].add(item_ids)

        item_ids = prior_ids.to_pylist()
        for doc_index, id_sets in id_sets_by_doc.items():
            item_ids[doc_index] = sorted(set(item_ids[doc_index]).union(*id_sets))
        doc_indices, spans = _merge_spans(
            words, np.array(starts, int), np.array(stops, int)
        )
        n_hit = np.bincount(doc_indices, spans.field("words").to_numpy(), len(texts))
        return {
            "n_words": words.counts,
            "n_hit": n_hit.astype(np.int64),
            "spans": build_list_array(doc_indices, len(texts), spans),
            "item_ids": item_ids,
        }

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the word range and item ids of each match that lies within a single document."""
        if not len(self._codes):
            return
        encoded = self._spell(lookup_indices(words.to_arrow(), self._vocabulary))
        for end, (length, item_ids) in self._automaton.iter(encoded):
            stop = end // _SYMBOLS_PER_WORD + 1
            if words.owners[stop - length] == words.owners[stop - 1]:
                yield stop - length, stop, item_ids

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        encoded = self._spell(self._codes)
        ids_by_ngram = defaultdict(set)
        offsets = (self._offsets * _SYMBOLS_PER_WORD).tolist()
        for item_id, start, end in zip(
            self._item_ids, offsets, offsets[1:], strict=False
        ):
            if width := min(self._window * _SYMBOLS_PER_WORD, end - start):
                for pos in range(start, end - width + 1, _SYMBOLS_PER_WORD):
                    ids_by_ngram[encoded[pos : pos + width]].add(item_id)
        automaton = ahocorasick.Automaton()
        for ngram, item_ids in ids_by_ngram.items():
            length = len(ngram) // _SYMBOLS_PER_WORD
            automaton.add_word(ngram, (length, frozenset(item_ids - {None})))
        automaton.make_automaton()
        return automaton

    def _spell(self, codes: np.ndarray) -> str:
        """Encode `codes` as digits. A separate alphabet per position keeps matches word-aligned."""
        base = ceil((len(self._vocabulary) + 2) ** (1 / _SYMBOLS_PER_WORD))
        positions = np.arange(_SYMBOLS_PER_WORD)
        digits = np.arange(len(self._vocabulary) + 1)[:, None] // base**positions % base
        symbols = (digits + base * positions + 1).astype("<u2")
        return symbols.take(codes, axis=0).tobytes().decode("utf-16-le")


def _normalise(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


def _merge_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge overlapping or adjacent word ranges per document; return document indices and spans."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > stops[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_gap[:-1]]
    doc_indices = doc_indices[is_gap[:-1]]
    stops = stops[is_gap[1:]]

    byte_offsets = np.array(
        [words.texts.offsets[doc_indices], words.starts[starts], words.ends[stops - 1]]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        words.texts.find(UTF8_CONTINUATION_BYTES), byte_offsets
    )
    return doc_indices, build_struct_array(
        start=start - doc_start,
        end=end - doc_start,
        first_word=starts - words.offsets[doc_indices],
        words=stops - starts,
    )
