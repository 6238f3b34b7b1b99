"""Stores the words of a text batch as flat arrays for vectorized processing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Matches a word ending in terminal punctuation, optionally followed by closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a text batch, in order, split on ASCII whitespace by default.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Computations that
    depend only on the word run once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from pre-split texts, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(word_lists),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.owners, np.arange(self.n_texts + 1)))

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        prefix_sums = lengths_to_offsets(np.asarray(vocab_values)[self.codes])
        return np.diff(prefix_sums[lengths_to_offsets(self.counts)])

    def windows(
        self, vocab_hashes: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the word n-grams within each text, given one hash per vocabulary entry.

        Returns the index of each n-gram's first word and the n-gram's hash.
        """
        word_hashes = vocab_hashes[self.codes]
        n_starts = max(len(word_hashes) - ngram_size + 1, 0)
        ngram_hashes = np.zeros(n_starts, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += word_hashes[offset : offset + n_starts]
        starts = np.flatnonzero(self.owners[:n_starts] == self.owners[ngram_size - 1 :])
        return starts, mix64(ngram_hashes[starts])
