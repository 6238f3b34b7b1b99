"""Count-based text quality signals, computed in a single pass over words and lines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from grovecast.llm.batches import apply_text_udf
from grovecast.llm.words import (
    SENTENCE_END_PATTERN,
    Words,
    lengths_to_offsets,
    mix64,
    find_run_starts,
)

# Signals that count the words matching a regex.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"^\pP?\pL[\pL\pM'’-]*\pP?$",
    "n_marked_words": r"[!?#*$%&|<>~^=]{2}",
    "n_sentence_ends": SENTENCE_END_PATTERN,
}
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_capital_words",
    *_WORD_PATTERNS,
)


def _compute_frequency_stats(items: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct items, and the count of its most frequent one."""
    keys = np.sort(items.owners << 32 | items.codes)
    run_starts = find_run_starts(keys)
    text_indices = keys[run_starts] >> 32
    max_counts = np.zeros(items.n_texts, np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(text_indices, minlength=items.n_texts), max_counts


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by duplicate n-grams within each text, including first occurrences."""
    vocab_hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    ngram_starts, ngram_hashes = words.windows(vocab_hashes, _REPEAT_WINDOW_WORDS)
    keys = ngram_hashes + words.owners[ngram_starts].view(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    duplicate_starts = ngram_starts[
        np.asarray(pc.is_in(keys, value_set=duplicate_keys))
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW_WORDS):
        is_covered[duplicate_starts + offset] = True
    return np.diff(lengths_to_offsets(is_covered)[lengths_to_offsets(words.counts)])


def _compute_word_signals(words: Words) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    codes = words.codes
    text_indices = words.owners
    lengths = np.asarray(pc.utf8_length(vocabulary))
    n_distinct, n_top_word = _compute_frequency_stats(words)
    is_consecutive_repeat = (codes[1:] == codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": n_distinct,
        "n_top_word": n_top_word,
        "n_stutters": np.bincount(
            text_indices[1:][is_consecutive_repeat], minlength=words.n_texts
        ),
        "n_capital_words": words.total(
            np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 1)
        ),
        **{
            name: words.total(pc.match_substring_regex(vocabulary, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    }


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_rtrim_whitespace(lines.vocabulary)
    has_word = np.asarray(pc.binary_length(trimmed))[lines.codes] > 0
    lines = Words(
        lines.vocabulary, lines.codes[has_word], lines.owners[has_word], len(texts)
    )
    suffixes = pc.utf8_slice_codeunits(trimmed, -3)
    return {
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _compute_frequency_stats(lines)[0],
        "n_ended_lines": lines.total(
            pc.match_substring_regex(suffixes, SENTENCE_END_PATTERN)
        ),
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Return a struct of all ``SIGNALS`` for each text. Blank lines are not counted."""
    signals = _compute_word_signals(Words.of(texts)) | _compute_line_signals(texts)
    return pa.StructArray.from_arrays(
        [pa.array(signals[name]) for name in SIGNALS], SIGNALS
    )


def quality_signals() -> Column:
    """Apply ``measure`` to the full ``text``, returning a struct column; all zeros for null text."""
    return apply_text_udf(measure, ", ".join(f"{name} bigint" for name in SIGNALS))
