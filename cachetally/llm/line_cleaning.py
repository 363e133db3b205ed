"""Line-level cleaning: remove lines that violate a rule, then flag which documents to keep."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cachetally.llm.arrays import build_list_array
from cachetally.llm.tasks import Columns, with_text_columns
from cachetally.llm.text_counts import BASE_COUNTS_SCHEMA, PUNCTUATION, base_counts
from cachetally.llm.words import UTF8_CONTINUATION_BYTES, Lines, Words

_SENTENCE_END_PATTERN = r"(?:[.!?:;…。！？؟।])[\x22'”’»)\]]*[\s\v]*$"
_TWO_SENTENCES_PATTERN = r"[.!?] .*[.!?] "
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"
_MENU_ENTRY_PATTERN = (
    r"^\W*(?:home|menu|next|previous|search|share|log ?in|sign (?:in|up)|read more|back to top"
    r"|skip to (?:main )?content)[\s[:punct:]]*$"
)

# Common web page boilerplate: consent banners, legal footers and prompts.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_RESULT_SCHEMA = (
    "clean_text string, navigation_lines bigint, boilerplate_lines bigint, "
    "punctuation_lines bigint, lost_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for removing lines and rejecting documents.

    A line is *navigation* if it is a single menu entry, or has two or more separators such as `|`
    with at most `max_words_per_entry` words per entry. It is *boilerplate* if it duplicates an
    earlier line, or contains one of `phrases` and at most `max_boilerplate_words` words. It fails
    on *punctuation* if it has neither terminal punctuation nor two complete sentences, or if it
    has more punctuation marks than `free_marks` plus `max_marks_per_word` per word.
    """

    max_words_per_entry: float = 4.0
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    free_marks: int = 6
    max_marks_per_word: float = 1.0
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add `clean_text`, removed line counts per rule, `lost_share`, the base counts and `kept`.

    A line is counted under the first rule it violates, and lines without words are never removed.
    `base_failed` flags texts that are too short or too repetitive before cleaning, including null
    and empty ones. Any other text is `kept` unless it loses over `max_lost_share` of its
    characters. No rows are dropped.
    """
    return with_text_columns(
        docs, partial(_clean_texts, rules), f"{BASE_COUNTS_SCHEMA}, {_RESULT_SCHEMA}"
    )


def _clean_texts(rules: CleaningRules, texts: pa.Array) -> Columns:
    words, lines = Words(texts), Lines(texts)
    n_words = lines.tally(words.starts)
    result = dict(base_counts(words, lines))
    keep_mask = np.ones(len(n_words), bool)
    for rule, violations in _find_rule_violations(rules, lines, n_words).items():
        is_removed = violations & keep_mask & (n_words > 0)
        result[f"{rule}_lines"] = lines.total(is_removed)
        keep_mask &= ~is_removed

    n_chars = np.diff(lines.offsets) - lines.count(UTF8_CONTINUATION_BYTES)
    lost_share = lines.total(n_chars * ~keep_mask) / lines.total(n_chars)
    is_repetitive = (
        100 * result["n_repeat_words"] > rules.max_repeat_percent * words.counts
    )
    base_failed = (words.counts < rules.min_words) | is_repetitive
    kept_lines = pc.binary_slice(lines.to_arrow().filter(keep_mask), 0, -1).cast(
        pa.binary()
    )
    clean_text = pc.binary_join(
        build_list_array(lines.owners[keep_mask], len(texts), kept_lines), b"\n"
    )
    return result | {
        "clean_text": clean_text.view(pa.string()),
        "lost_share": lost_share,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
    }


def _find_rule_violations(
    rules: CleaningRules, lines: Lines, n_words: np.ndarray
) -> dict[str, np.ndarray]:
    strings = lines.to_arrow().view(pa.large_string())

    def matches(pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(strings, pattern, ignore_case=True)
        return is_match.to_numpy(zero_copy_only=False)

    n_separators = pc.count_substring_regex(strings, _MENU_SEPARATOR_PATTERN).to_numpy()
    has_short_entries = n_words - n_separators <= rules.max_words_per_entry * (
        n_separators + 1
    )
    has_phrase = matches("|".join(map(re.escape, rules.phrases))) & bool(rules.phrases)
    has_excess_punctuation = (
        lines.count(PUNCTUATION) > rules.free_marks + rules.max_marks_per_word * n_words
    )
    return {
        "navigation": ((n_separators >= 2) & has_short_entries)
        | matches(_MENU_ENTRY_PATTERN),
        "boilerplate": lines.is_repeat
        | (has_phrase & (n_words <= rules.max_boilerplate_words)),
        "punctuation": has_excess_punctuation
        | ~matches(f"{_SENTENCE_END_PATTERN}|{_TWO_SENTENCES_PATTERN}"),
    }
