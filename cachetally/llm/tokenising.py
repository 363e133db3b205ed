"""Byte-level BPE using a public rank file. Each distinct word is encoded once per slice."""

import os
from base64 import b64decode
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from cachetally.llm.arrays import lengths_to_offsets
from cachetally.llm.words import WHITE_SPACE, Strings, encode

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenisation regex that the rank files expect, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), list(WHITE_SPACE + b"\xc2\xe1\xe2\xe3")
)


class Tokeniser:
    """Lossless BPE tokeniser. The end-of-document token, `end_id`, is the highest rank plus one."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.end_id = max(ranks.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def __reduce__(self):
        return Tokeniser, (self._ranks,)

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Tokeniser":
        """Load a local rank file, defaulting to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`."""
        path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = [
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        ]
        return cls({b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets.

        The texts must be valid UTF-8. The pattern always splits before a space followed by
        non-whitespace, so the segments between such spaces can be encoded independently.
        """
        strings = Strings.of(texts)
        data = np.frombuffer(strings.data, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        boundaries = np.append(
            spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]], strings.offsets
        )
        boundaries.sort(kind="stable")
        codes, distinct_segments = encode(Strings(strings.data, boundaries).to_arrow())
        ids = Strings.of(self._encode_each(distinct_segments).take(codes))
        offsets = (
            ids.offsets[np.searchsorted(boundaries, strings.offsets)]
            // self.id_type.itemsize
        )
        terminated_ids = np.insert(
            np.frombuffer(ids.data, self.id_type), offsets[1:], self.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        """Return each segment's ids as bytes, batching those that start at a guaranteed split."""
        padded = Strings.of(segments, b"  ")
        data = np.frombuffer(padded.data, np.uint8)
        starts = padded.offsets[:-1]
        can_batch = (data[starts] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
            data[starts + 1]
        ]

        words = Strings.of(segments.filter(can_batch))
        ids = self._ids(words.data)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )
        batched = Strings(ids.tobytes(), offsets * ids.itemsize).to_arrow()
        unbatched = [
            self._ids(seg).tobytes() for seg in segments.filter(~can_batch).to_pylist()
        ]
        order = (
            np.where(
                can_batch, np.cumsum(can_batch), len(batched) + np.cumsum(~can_batch)
            )
            - 1
        )
        return pa.concat_arrays([batched, pa.array(unbatched, batched.type)]).take(
            order
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.end_id, np.int64)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    def _ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode()).astype(self.id_type)
