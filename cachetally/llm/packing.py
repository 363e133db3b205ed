"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al. 2024).

Documents are split only if they exceed the sequence length, and are never truncated. Each task
packs its own partition in pools of a few thousand documents, which keeps padding negligible and
avoids a shuffle. To randomise document order, shard the documents first.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    build_struct_array,
)
from cachetally.llm.tasks import SLICE_BYTES, Columns, map_slices, text_bytes
from cachetally.llm.tokenising import Tokeniser
from cachetally.llm.words import Strings

_SEQUENCES = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "segments array<struct<doc_id:bigint,piece:int>>"
)


def pack_documents(
    docs: DataFrame,
    tokeniser: Tokeniser,
    *,
    length: int = 2048,
    pool_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per packed sequence of `length` tokens, with a unique `sequence_id`.

    - `input_ids` and `position_ids` are binary-encoded matrix rows; see `to_matrix`. Positions
      restart at 0 in each segment. Entries after `n_tokens` are EOS padding with position 0.
    - `cu_seqlens` holds the cumulative segment lengths, from 0 to `n_tokens`.
    - `segments` holds each segment's `doc_id` and `piece`, its zero-based chunk index.

    Concatenating a document's chunks in order gives its token ids followed by one EOS token; null
    or empty text gives only EOS. Duplicate rows are packed once per occurrence, and other columns
    are dropped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    tokeniser_broadcast = docs.sparkSession.sparkContext.broadcast(tokeniser)
    sanitised_docs = docs.withColumn("text", F.make_valid_utf8("text"))
    texts = sanitised_docs.select(F.col("doc_id").cast("long"), text_bytes())
    sequences = map_slices(
        texts, partial(_pack_pools, tokeniser_broadcast, length), _SEQUENCES, pool_bytes
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write the output of `pack_documents` to a new Parquet directory and read it back."""
    # Matrix rows are distinct, so dictionary encoding would only waste memory.
    sequences.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="zstd"
    )
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def to_matrix(rows: Sequence[bytes], length: int) -> np.ndarray:
    """Decode `input_ids` or `position_ids` into a matrix of little-endian unsigned integers."""
    itemsize = len(rows[0]) // length if len(rows) else 1
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(-1, length)


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset, assigning items largest first to the best-fit bin."""
    bin_ids, bin_offsets = np.empty((2, len(sizes)), np.int64)
    open_bins = _CapacitySegmentTree(capacity)
    bin_count = 0
    for item_idx in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item_idx])
        bin_id, free_space = open_bins.take_tightest(size) or (bin_count, capacity)
        bin_ids[item_idx], bin_offsets[item_idx], bin_count = (
            bin_id,
            capacity - free_space,
            max(bin_count, bin_id + 1),
        )
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bin_ids, bin_offsets


class _CapacitySegmentTree:
    """Segment tree of bins indexed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 2 ** capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its id and free space, or None if none fits."""
        if self._most[node := 1] < size:
            return None
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < size)
        bin_id = self._bins[free_space := node - self._leaves].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        self._most[node := self._leaves + free_space] = (
            free_space if self._bins[free_space] else 0
        )
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _pack_pools(
    shared: Broadcast, length: int, pools: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokeniser: Tokeniser = shared.value
    position_range = np.arange(length, dtype="<u2" if length <= 2**16 else "<u4")
    for pool in pools:
        token_ids, doc_offsets = tokeniser.encode(pool["text"])
        chunk_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // length))
        doc_indices = offsets_to_parent_indices(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        starts = doc_offsets[doc_indices] + chunk_indices * length
        sizes = np.minimum(doc_offsets[doc_indices + 1] - starts, length)
        bin_ids, bin_offsets = best_fit_decreasing(sizes, length)

        num_sequences = bin_ids.max() + 1
        input_ids = np.full((num_sequences, length), tokeniser.end_id, token_ids.dtype)
        position_ids = np.zeros((num_sequences, length), position_range.dtype)
        for row, offset, start, size in np.column_stack(
            [bin_ids, bin_offsets, starts, sizes]
        ).tolist():
            input_ids[row, offset : offset + size] = token_ids[start : start + size]
            position_ids[row, offset : offset + size] = position_range[:size]

        order = np.lexsort((bin_offsets, bin_ids))
        row_indices = bin_ids[order]
        row_starts = np.flatnonzero(bin_offsets[order] == 0)
        cu_seqlens = pa.array(np.insert((bin_offsets + sizes)[order], row_starts, 0))
        segments = build_struct_array(
            doc_id=pool["doc_id"].take(doc_indices[order]), piece=chunk_indices[order]
        )
        yield {
            "n_tokens": np.bincount(bin_ids, sizes).astype(np.int32),
            "input_ids": _encode_matrix_rows(input_ids),
            "position_ids": _encode_matrix_rows(position_ids),
            "cu_seqlens": build_list_array(
                np.insert(row_indices, row_starts, row_indices[row_starts]),
                num_sequences,
                cu_seqlens,
            ),
            "segments": build_list_array(row_indices, num_sequences, segments),
        }


def _encode_matrix_rows(matrix: np.ndarray) -> pa.Array:
    return Strings(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).to_arrow()
