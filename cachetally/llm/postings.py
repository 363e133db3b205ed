"""Serialise blocks of postings as binary values for shuffles and stored tables.

As the corpus grows, each batch of texts is split into more blocks, down to one posting per block.
Compressing such small blocks would cost far more than it saves, so they are sliced uncompressed
from a single buffer. This bounds the cost per posting regardless of the number of blocks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from cachetally.llm.arrays import lengths_to_offsets, concat_ranges
from cachetally.llm.words import Strings

POSTING_DTYPE = np.dtype(
    [("shingle", "<u8"), ("text", "<u2"), ("tf", "<u4"), ("df", "<u4")]
)

_MIN_COMPRESSED_POSTINGS = 32

# The last byte of a block identifies its encoding.
_PLAIN, _COMPRESSED = b"p", b"z"


def pack(postings: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice `offsets[i]:offsets[i + 1]` as a block. Each must be sorted by shingle."""
    sizes = np.diff(offsets)
    should_compress = sizes >= _MIN_COMPRESSED_POSTINGS
    plain_sizes = np.where(should_compress, 0, sizes)
    plain_postings = postings.take(concat_ranges(offsets[:-1], plain_sizes))
    payloads = Strings(
        plain_postings.tobytes(),
        lengths_to_offsets(plain_sizes) * POSTING_DTYPE.itemsize,
    ).to_arrow()
    blocks = Strings.of(payloads, _PLAIN).to_arrow().cast(pa.binary())
    compressed_blocks = [
        _compress(postings[offsets[block_idx] : offsets[block_idx + 1]]) + _COMPRESSED
        for block_idx in np.flatnonzero(should_compress)
    ]
    return pc.replace_with_mask(
        blocks, should_compress, pa.array(compressed_blocks, pa.binary())
    )


def unpack(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode `blocks` and return the concatenated postings with per-block offsets."""
    is_compressed = pc.ends_with(blocks, _COMPRESSED).to_numpy()
    payloads = pc.binary_slice(blocks, 0, -1)
    plain_payloads = Strings.of(payloads.filter(~is_compressed).combine_chunks())
    byte_planes = [
        _decompress_byte_planes(payload)
        for payload in payloads.filter(is_compressed).to_pylist()
    ]

    sizes = np.empty(len(blocks), np.int64)
    sizes[~is_compressed] = np.diff(plain_payloads.offsets) // POSTING_DTYPE.itemsize
    sizes[is_compressed] = [block.shape[1] for block in byte_planes]
    offsets = lengths_to_offsets(sizes)

    posting_bytes = np.empty((offsets[-1], POSTING_DTYPE.itemsize), np.uint8)
    postings = posting_bytes.reshape(-1).view(POSTING_DTYPE)
    postings[np.repeat(~is_compressed, sizes)] = np.frombuffer(
        plain_payloads.data, POSTING_DTYPE
    )
    for block, start in zip(byte_planes, offsets[:-1][is_compressed], strict=True):
        block_slice = slice(start, start + block.shape[1])
        posting_bytes[block_slice] = block.T
        postings["shingle"][block_slice] = np.cumsum(postings["shingle"][block_slice])
    return postings, offsets


def _compress(postings: np.ndarray) -> bytes:
    """Delta-encode the shingles, transpose into byte planes and compress with Zstandard."""
    delta_encoded = postings.copy()
    delta_encoded["shingle"][1:] -= postings["shingle"][:-1]
    return zstandard.compress(
        delta_encoded.view(np.uint8).reshape(-1, POSTING_DTYPE.itemsize).T.copy(), 1
    )


def _decompress_byte_planes(payload: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        POSTING_DTYPE.itemsize, -1
    )
