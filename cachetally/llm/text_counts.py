"""Exact text statistics for the quality operators.

Words are split on ASCII whitespace and lines on line feeds. Comparisons are case-sensitive.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cachetally.llm.tasks import Columns, with_text_columns
from cachetally.llm.words import UTF8_CONTINUATION_BYTES, Lines, Words, encode

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = string.punctuation.encode()

BASE_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_EXTRA_COUNTS_SCHEMA = (
    "n_lines bigint, n_capitals bigint, n_digits bigint, n_punctuation bigint"
)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add `base_counts`, `n_lines`, and counts of ASCII capitals, digits and punctuation."""
    return with_text_columns(
        docs, _compute_all_counts, f"{BASE_COUNTS_SCHEMA}, {_EXTRA_COUNTS_SCHEMA}"
    )


def base_counts(words: Words, lines: Lines) -> Columns:
    """Count the words, code points within words, `SYMBOLS` and repetitions in each text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a trigram that is repeated within the text, including its first occurrence.
    """
    word_bytes = np.bincount(words.owners, words.ends - words.starts, len(words.counts))
    return {
        "n_words": words.counts,
        "word_chars": word_bytes.astype(np.int64)
        - lines.texts.count(UTF8_CONTINUATION_BYTES),
        "n_symbols": lines.texts.count(SYMBOLS),
        "n_dup_lines": lines.total(lines.is_repeat & (lines.tally(words.starts) > 0)),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def _compute_all_counts(texts: pa.Array) -> Columns:
    lines = Lines(texts)
    return {
        **base_counts(Words(texts), lines),
        "n_lines": np.bincount(lines.owners),
        "n_capitals": lines.texts.count(string.ascii_uppercase.encode()),
        "n_digits": lines.texts.count(string.digits.encode()),
        "n_punctuation": lines.texts.count(PUNCTUATION),
    }


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    codes, vocabulary = encode(words.to_arrow())
    # Dictionary-encode the bigrams first so that a trigram and its text index fit in one integer.
    bigram_codes, bigrams = encode(pa.array(codes[:-1] * len(vocabulary) + codes[1:]))
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigram_keys = words.owners[starts] * len(bigrams) + bigram_codes[starts]
    trigram_keys = bigram_keys * len(vocabulary) + codes[starts + 2]

    order = np.argsort(trigram_keys)
    duplicates = np.flatnonzero(np.diff(trigram_keys[order]) == 0)
    repeated_starts = starts[order[np.append(duplicates, duplicates + 1)]]
    is_covered = np.zeros(len(words), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
