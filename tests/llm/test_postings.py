"""Test that posting blocks round-trip losslessly through pack and unpack."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cachetally.llm.arrays import lengths_to_offsets
from cachetally.llm.postings import POSTING_DTYPE, pack, unpack


def _generate_random_postings(count: int) -> np.ndarray:
    random_bytes = np.random.default_rng(count).bytes(count * POSTING_DTYPE.itemsize)
    return np.sort(np.frombuffer(random_bytes, POSTING_DTYPE), order="shingle")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 80), max_size=12))
def test_mixed_size_blocks_round_trip(sizes):
    postings = _generate_random_postings(sum(sizes))
    offsets = lengths_to_offsets(np.array(sizes, int))
    blocks = pack(postings, offsets)
    unpacked_postings, unpacked_offsets = unpack(
        pa.chunked_array([blocks[:3], blocks[3:]])
    )
    assert unpacked_postings.tolist() == postings.tolist()
    assert unpacked_offsets.tolist() == offsets.tolist()


def test_large_block_compresses_below_raw_shingle_size():
    postings = np.ones(10_000, POSTING_DTYPE)
    postings["shingle"] = _generate_random_postings(10_000)["shingle"] >> 16
    assert pack(postings, lengths_to_offsets([10_000])).nbytes < 6 * 10_000
