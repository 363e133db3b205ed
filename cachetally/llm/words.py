"""Split a slice of UTF-8 texts into words or lines without creating a Python object for each.

Separators are always ASCII, so texts can be split at the byte level without decoding.
"""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cachetally.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, mix64

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The bytes that follow the lead byte of a multi-byte UTF-8 character.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_PLAIN_WORD_LENGTH = 32


class Strings:
    """Byte strings stored contiguously in `data` and delimited by `offsets`."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, texts: pa.Array, suffix: bytes = b"") -> "Strings":
        """Build from a binary array with no nulls, appending `suffix` to each value."""
        dtype = pa.large_binary()
        joined = pc.binary_join_element_wise(
            texts.cast(dtype), pa.scalar(suffix, dtype), pa.scalar(b"", dtype)
        )
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        return cls(data[: offsets[-1]].to_pybytes(), offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def find(self, byte_set: bytes) -> np.ndarray:
        """Return the positions in `data` of all bytes that are in `byte_set`."""
        is_member = bytes(byte in byte_set for byte in range(256))
        return np.flatnonzero(np.frombuffer(self.data.translate(is_member), bool))

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Count the `positions` that fall within each string. They must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each string that are in `byte_set`."""
        return self.tally(self.find(byte_set))


class Words:
    """The words of all `texts` in input order, split on `separators`.

    Word `i` is `texts.data[starts[i]:ends[i]]`; text `t` has words `offsets[t]:offsets[t + 1]`.
    `lower` lower-cases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, *, lower: bool = False
    ):
        table = bytes(0x20 if byte in separators else byte for byte in range(256))
        joined = Strings.of(texts, b" ")
        self.texts = Strings(
            joined.data.translate(table.lower() if lower else table), joined.offsets
        )
        is_word_byte = np.frombuffer(self.texts.data, np.uint8) != 0x20
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, joined.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def to_arrow(self) -> pa.Array:
        word_bytes = self.texts.data.translate(None, b" ")
        return Strings(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        data = self.texts.data
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_PLAIN_WORD_LENGTH, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ block)
            pending = pending[remaining > 8]
        spans = zip(
            self.starts[pending].tolist(), self.ends[pending].tolist(), strict=True
        )
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans
        ]
        return hashes


class Lines(Strings):
    """The newline-terminated lines of all `texts`. Byte positions match those of `Words`."""

    def __init__(self, texts: pa.Array):
        self.texts = Strings.of(texts, b"\n")
        super().__init__(self.texts.data, np.append(0, self.texts.find(b"\n") + 1))
        self.owners = offsets_to_parent_indices(
            np.searchsorted(self.offsets, self.texts.offsets)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-line integer `values` for each text."""
        return np.bincount(self.owners, values).astype(np.int64)

    @cached_property
    def is_repeat(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        codes, distinct = encode(self.to_arrow())
        is_duplicate = np.ones(len(codes), bool)
        is_duplicate[
            np.unique(self.owners * len(distinct) + codes, return_index=True)[1]
        ] = False
        return is_duplicate


def encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the codes and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
