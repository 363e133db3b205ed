"""Test vectorised tokenisation, counting and slicing against plain Python equivalents."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cachetally.llm.tasks import ROW_BYTES, slices
from cachetally.llm.text_counts import base_counts
from cachetally.llm.words import NOT_ALPHANUMERIC, Lines, Words
from tests.llm.corpus import encode_utf8

_TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\v",
    "\r",
    "\0",
    "|",
    "É",
    " ",
    "x" * 15,
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=5,
)
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@given(_TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokenises_and_lowercases_each_text(texts):
    words = Words(encode_utf8(["sliced off", *texts])[1:], NOT_ALPHANUMERIC, lower=True)
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert words.to_arrow().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


def test_hashes_are_equal_iff_words_are_equal():
    tokens = ["x" * n + suffix for n in range(70) for suffix in ("a", "b", "\0", "a\0")]
    hashes = (
        Words(encode_utf8([" ".join(tokens), "\n".join(tokens)]))
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all()
    assert len(set(hashes[0])) == len(tokens)


@given(_TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_base_counts_match_reference_implementation(texts):
    counts = base_counts(Words(encode_utf8(texts)), Lines(encode_utf8(texts)))
    for text_index, text in enumerate(texts):
        words = _WORD_PATTERN.findall(text)
        lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        starts = [
            i for i, trigram in enumerate(trigrams) if Counter(trigrams)[trigram] > 1
        ]
        assert {name: values[text_index] for name, values in counts.items()} == {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": text.count("|"),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {start + offset for start in starts for offset in range(3)}
            ),
        }


def test_slices_are_size_limited_without_splitting_texts():
    texts = pa.array([b"x" * size for size in (5000, 0, 10, 0, 0, 900, 0)])
    bounds = [(batch.start, batch.stop) for batch in slices(texts, 3 * ROW_BYTES + 10)]
    assert bounds == [(0, 1), (1, 4), (4, 5), (5, 6), (6, 7)]
