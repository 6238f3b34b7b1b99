"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

Based on Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grovecast.llm.words import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    lengths_to_offsets,
    mix64,
    find_run_starts,
)

_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)
_COLUMNS_PER_PRODUCT = 2048
# Prevents rounding error in an upper bound from pruning a pair exactly at the threshold.
ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, weighted by their frequency in that text.

    The shingles of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``, in ascending order.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build lowercase shingles of ``width`` words. A shorter text yields a single shingle."""
        words = Words.of(texts)
        vocab_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        is_short = words.counts < width
        shingle_counts = np.maximum(words.counts - width + 1, 1)
        offsets = lengths_to_offsets(shingle_counts)

        hashes = np.empty(offsets[-1], np.uint64)
        hashes[np.repeat(~is_short, shingle_counts)] = words.windows(
            vocab_hashes, width
        )[1]
        hashes[offsets[:-1][is_short]] = _hash_whole_texts(
            words, vocab_hashes, is_short, width
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        run_starts = find_run_starts(
            hashes, np.repeat(np.arange(len(texts)), shingle_counts)
        )
        weights = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], weights, np.searchsorted(run_starts, offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @property
    def shares(self) -> np.ndarray:
        """Shingle weights, normalised to sum to 1 within each text."""
        return (
            self.weights / np.add.reduceat(self.weights, self.offsets[:-1])[self.owners]
        )

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at the given indices.

        For weights x and y it is the sum, over shared shingles i, of
        ``1 / sum_j max(x[j] / x[i], y[j] / y[i])``. If no shingle repeats, this equals the standard
        Jaccard similarity. Sorting by ``x / y`` turns the inner sums into cumulative sums.
        """
        left, right = (
            slice(*self.offsets[text_idx : text_idx + 2])
            for text_idx in (left_idx, right_idx)
        )
        x, y = self.weights[left], self.weights[right]
        positions = np.searchsorted(self.hashes[right], self.hashes[left]).clip(
            max=len(y) - 1
        )
        is_shared = self.hashes[right][positions] == self.hashes[left]
        shared_x = x[is_shared]
        shared_y = y[positions[is_shared]]
        order = np.argsort(shared_x / shared_y)
        shared_x = shared_x[order]
        shared_y = shared_y[order]
        x_dominant_sums = x.sum() - shared_x.cumsum()
        y_dominant_sums = y.sum() - shared_y.sum() + shared_y.cumsum()
        return round(
            float(
                np.sum(1 / (x_dominant_sums / shared_x + y_dominant_sums / shared_y))
            ),
            12,
        )

    def upper_bounds(self) -> np.ndarray:
        """Compute similarity upper bounds for all pairs of different texts using matrix products.

        If shared shingles make up fractions s and t of the two texts' weights, the similarity is at
        most ``s t / (s + t - s t)``, with equality if no shingle repeats.
        """
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(find_run_starts(self.hashes[order]), append=len(order))
        shared_indices = order[np.repeat(doc_freqs > 1, doc_freqs)]
        columns = np.repeat(
            np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
        )
        text_indices = self.owners[shared_indices]
        weight_fractions = self.shares[shared_indices]

        overlap = np.zeros((len(self), len(self)), np.float32)
        chunk_ids, columns = np.divmod(columns, _COLUMNS_PER_PRODUCT)
        for start, end in pairwise([*find_run_starts(chunk_ids), len(shared_indices)]):
            matrix = np.zeros((len(self), columns[end - 1] + 1), np.float32)
            matrix[text_indices[start:end], columns[start:end]] = weight_fractions[
                start:end
            ]
            overlap += matrix @ np.sign(matrix).T
        product = overlap * overlap.T
        return np.divide(
            product,
            overlap + overlap.T - product,
            out=np.zeros_like(product),
            where=product > 0,
        )

    def spanning_links(self, threshold: float) -> np.ndarray:
        """Return the edges of a spanning forest over pairs with similarity >= ``threshold``.

        The graph traversal computes exact similarity only for pairs that pass the upper bound and
        lead to an unvisited text.
        """
        is_candidate = self.upper_bounds() >= threshold - ROUNDING_TOLERANCE
        is_unvisited = np.ones(len(self), bool)
        edges = []
        for root in range(len(self)):
            stack = [root] if is_unvisited[root] else []
            is_unvisited[root] = False
            while stack:
                node = stack.pop()
                for candidate in np.flatnonzero(is_candidate[node] & is_unvisited):
                    if self.similarity(node, candidate) >= threshold:
                        is_unvisited[candidate] = False
                        stack.append(candidate)
                        edges.append((candidate, node))
        return np.array(edges, np.int64).reshape(-1, 2)

    def signatures(self, size: int) -> np.ndarray:
        """Return a ProbMinHash signature of ``size`` registers for each text.

        Two texts match in a register with probability ``similarity``. Each shingle generates a
        Poisson process of arrivals, seeded by its hash and with its weight as the rate. Each arrival
        maps to a random register, which stores the shingle that arrives first. A shingle stops once
        its arrival time passes the maximum over its text's registers, so a text needs about
        ``shingles + size * log(size)`` arrivals instead of their product.
        """
        min_times = np.full((len(self), size), np.inf)
        registers = np.zeros((len(self), size), np.uint64)
        stop_times = np.full(len(self), np.inf)
        hashes = self.hashes
        weights = self.weights
        text_indices = self.owners
        last_times = np.zeros(len(hashes))
        n_arrivals = 0
        while len(hashes):
            # Only short texts need many rounds, so generate more arrivals in later rounds.
            steps = np.arange(
                n_arrivals, n_arrivals + 1 + n_arrivals // 3, dtype=np.uint64
            )
            random_bits = mix64(hashes + steps[:, None] * GOLDEN_GAMMA)
            intervals = -np.log(((random_bits >> _HALF_BITS) + 0.5) / 2**32) / weights
            times = last_times + (
                intervals.cumsum(axis=0) if len(steps) > 1 else intervals
            )
            register_indices = text_indices * size + (
                (random_bits & _LOW_HALF_MASK) * np.uint64(size) >> _HALF_BITS
            ).view(np.int64)

            np.minimum.at(min_times.ravel(), register_indices.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times.ravel()[register_indices] == times)
            registers.ravel()[register_indices.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            active_texts = text_indices[find_run_starts(text_indices)]
            stop_times[active_texts] = min_times[active_texts].max(axis=1)
            remaining = np.flatnonzero(times[-1] < stop_times[text_indices])
            hashes = hashes[remaining]
            weights = weights[remaining]
            text_indices = text_indices[remaining]
            last_times = times[-1][remaining]
            n_arrivals += len(steps)
        return registers


def _hash_whole_texts(
    words: Words, vocab_hashes: np.ndarray, is_short: np.ndarray, width: int
) -> np.ndarray:
    text_starts = lengths_to_offsets(words.counts)[:-1][is_short]
    word_counts = words.counts[is_short]
    text_hashes = np.zeros(len(word_counts), np.uint64)
    for position in range(width - 1):
        has_word = word_counts > position
        word_hashes = vocab_hashes[words.codes[text_starts[has_word] + position]]
        text_hashes[has_word] = text_hashes[has_word] * GOLDEN_GAMMA + word_hashes
    return mix64(text_hashes)
