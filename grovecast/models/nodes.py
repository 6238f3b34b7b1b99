"""Task-local decision tree operations: build histograms, split nodes and route rows.

Splits maximize the reduction in squared error, which is equivalent to Gini gain for 0/1 labels.
"""

import io
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from grovecast.models.bins import Bins

LEAF = -1

# Split nodes in batches of about this many values so the arrays stay in the CPU cache.
_VALUES_PER_RUN = 2**17
# Nodes with at least this many rows are aggregated individually, in cache-sized slices.
_LARGE_NODE_ROWS = 1024
_BYTES_PER_SLICE = 2**19
_SPLIT_CACHE_SIZE = 1024
_LEVELS_PER_STRIDE = 5


class Splits(NamedTuple):
    """Each node's split (or ``LEAF``), gain, and left-child and total sums of each statistic."""

    column: np.ndarray
    code: np.ndarray
    slot: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    total: np.ndarray


class Candidates:
    """Randomly sampled feature slots and their source columns for a batch of nodes."""

    def __init__(
        self, bins: Bins, n_nodes: int, subset_size: int, rng: np.random.Generator
    ):
        sort_keys = rng.random((n_nodes, len(bins.slot_columns)))
        slots = np.argpartition(sort_keys, subset_size - 1)[:, :subset_size]
        self._bins = bins
        self._reads_all = subset_size >= len(bins.widths)
        self._drawn = np.zeros((n_nodes, sort_keys.shape[1] + 1), bool)
        np.put_along_axis(self._drawn, slots, True, axis=1)
        if self._reads_all:
            self._columns = np.tile(np.arange(len(bins.widths)), (n_nodes, 1))
        else:
            self._columns = bins.slot_columns[np.sort(slots)]
        sizes = bins.sizes[self._columns]
        self._starts = sizes.cumsum().reshape(sizes.shape) - sizes
        self._size = sizes.sum()

    def histograms(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        counts: Sequence[int],
        stats: Sequence,
    ) -> list[np.ndarray]:
        """Sum each statistic by node, column and bin code. ``rows`` must be ordered by node."""
        counts = np.asarray(counts)
        is_small = counts < _LARGE_NODE_ROWS
        ends = counts.cumsum()
        if is_small.all():
            return self._of_small_nodes(codes, rows, counts, stats)
        idx = np.flatnonzero(is_small.repeat(counts))
        totals = self._of_small_nodes(
            codes, rows[idx], counts * is_small, [s[idx] for s in stats]
        )
        step = max(
            _BYTES_PER_SLICE // (self._bins.row_bytes + 8 * len(stats)),
            _LARGE_NODE_ROWS,
        )
        for node in np.flatnonzero(~is_small):
            for start in range(ends[node] - counts[node], ends[node], step):
                chunk = slice(start, min(start + step, ends[node]))
                self._add(
                    totals,
                    node,
                    codes.take(rows[chunk], axis=0),
                    [s[chunk] for s in stats],
                )
        return totals

    def _of_small_nodes(
        self, codes: np.ndarray, rows: np.ndarray, counts: np.ndarray, stats: Sequence
    ) -> list[np.ndarray]:
        """Build histograms for many nodes at once, at the cost of several integers per code."""
        if self._reads_all:
            row_codes = codes.take(rows, axis=0)
        else:
            flat_idx = np.repeat(self._columns, counts, axis=0)
            flat_idx += (rows * codes.shape[1])[:, None]
            row_codes = codes.take(flat_idx)
        idx = np.repeat(self._starts, counts, axis=0)
        idx += row_codes
        totals = [
            np.bincount(idx.ravel(), s.repeat(row_codes.shape[1]), self._size)
            for s in stats
        ]
        return [total.astype(float, copy=False) for total in totals]

    def _add(self, totals: list, node: int, codes: np.ndarray, stats: Sequence) -> None:
        """Add a slice of one node's rows to its histograms, one column at a time."""
        columns = self._columns[node]
        start = self._starts[node, 0]
        binned = [
            (codes[:, i].astype(np.intp), self._bins.sizes[i]) for i in columns.tolist()
        ]
        for total, stat in zip(totals, stats):
            stat = stat.astype(float, copy=False)
            bin_sums = np.concatenate(
                [np.bincount(column, stat, size) for column, size in binned]
            )
            total[start : start + len(bin_sums)] += bin_sums

    def best(self, histograms: Sequence[np.ndarray]) -> Splits:
        """Find each node's best split. The first two statistics are weights and weighted labels."""
        bins = self._bins
        starts = self._starts.ravel()
        cols_per_node = self._starts.shape[1]
        columns = self._columns.ravel()
        nonempty = np.flatnonzero(histograms[0] > 0)
        offsets = np.searchsorted(nonempty, starts)
        lengths = np.diff(offsets, append=len(nonempty))
        node_offsets = offsets[::cols_per_node]
        is_category = bins.is_category[columns]

        stats = np.array([histogram.take(nonempty) for histogram in histograms])
        left = stats.cumsum(axis=1)
        totals = np.add.reduceat(stats, offsets, axis=1)
        left -= (left.take(offsets, axis=1) - stats.take(offsets, axis=1)).repeat(
            lengths, axis=1
        )
        allowed = True
        # If only sampled numeric columns were read, every bin edge is a valid threshold.
        if self._reads_all or bins.is_category.any():
            code = nonempty - starts.repeat(lengths)
            in_category = is_category.repeat(lengths)
            np.copyto(left, stats, where=in_category)
            idx = np.arange(0, self._drawn.size, self._drawn.shape[1]).repeat(
                cols_per_node
            )
            idx = (idx + bins.first_slots[columns]).repeat(lengths) + code * in_category
            allowed = self._drawn.take(idx) & (
                code < (bins.sizes[columns] - 1).repeat(lengths)
            )
        weight, total = totals[:2].repeat(lengths, axis=1)
        scale = left[0] * (weight - left[0]) * weight
        gain = left[1] * weight
        gain -= total * left[0]
        gain *= gain
        gain *= (scale > 0) & allowed
        gain /= np.maximum(scale, 1, out=scale)

        max_gain = np.maximum.reduceat(gain, node_offsets)
        ties = np.flatnonzero(
            gain == max_gain.repeat(np.diff(node_offsets, append=len(nonempty)))
        )
        best_idx = ties[np.searchsorted(ties, node_offsets)]
        column_idx = np.searchsorted(offsets, best_idx, side="right") - 1
        column = columns[column_idx]
        code = nonempty[best_idx] - starts[column_idx]
        slot = bins.first_slots[column] + code * is_category[column_idx]
        best_col = np.where(max_gain > 0, column, LEAF)
        return Splits(
            best_col,
            code,
            slot,
            max_gain,
            left[:, best_idx],
            totals[:, ::cols_per_node],
        )


def _goes_right(
    bins: Bins, column: np.ndarray, code: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return (values > code) | (bins.is_category[column] & (values < code))


def route_rows(
    bins: Bins, trunk: Sequence, by_column: np.ndarray, rows: np.ndarray
) -> Iterator:
    """Yield the rows at each leaf of ``trunk``, a breadth-first list of (column, code) pairs."""
    queue = deque([rows])
    for column, code in trunk:
        rows = queue.popleft()
        if column == LEAF:
            yield rows
        else:
            row_codes = by_column[column].take(rows)
            right = row_codes != code if bins.is_category[column] else row_codes > code
            queue += rows.compress(~right), rows.compress(right)
    yield from queue


def make_right_mask_fn(
    bins: Bins, codes: np.ndarray
) -> Callable[[int, int], np.ndarray]:
    """Return a cached function, shared by all trees, giving a split's right-child row bitmask."""
    by_column = codes.T.copy()

    @lru_cache(_SPLIT_CACHE_SIZE)
    def get_right_mask(column: int, code: int) -> np.ndarray:
        row_codes = by_column[column]
        return np.packbits(
            row_codes != code if bins.is_category[column] else row_codes > code
        )

    return get_right_mask


def get_sampled_rows_at_nodes(
    trunk: Sequence, right_mask_fn: Callable, is_sampled: np.ndarray, nodes: Sequence
) -> list:
    """Return the sampled rows at the given frontier nodes of a partially grown trunk."""
    queue = deque([np.packbits(is_sampled)])
    for column, code in trunk:
        mask = queue.popleft()
        if column != LEAF:
            right = mask & right_mask_fn(column, code)
            queue += mask ^ right, right
    return [np.flatnonzero(np.unpackbits(queue[node]).view(bool)) for node in nodes]


class Branch(NamedTuple):
    """Subtrees in breadth-first order: a column per node, a code per split and a value per leaf."""

    column: np.ndarray
    code: np.ndarray
    value: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the arrays in ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Branch":
        """Deserialize the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def predict(
        self, bins: Bins, codes: np.ndarray, rows: np.ndarray, counts: Sequence[int]
    ):
        """Return the leaf value for each row. ``rows`` must be ordered by root."""
        n_splits = np.cumsum(self.column != LEAF)
        node = np.repeat(np.arange(len(counts)), counts)
        idx = np.arange(len(rows))
        starts = rows.astype(np.intp) * codes.shape[1]
        values = np.empty(len(rows))
        while len(node):
            column = self.column.take(node).astype(np.intp)
            rank = n_splits.take(node)
            if len(at_leaf := np.flatnonzero(column == LEAF)):
                values[idx[at_leaf]] = self.value[node[at_leaf] - rank[at_leaf]]
                keep = np.flatnonzero(column != LEAF)
                idx = idx[keep]
                starts = starts[keep]
                column = column[keep]
                rank = rank[keep]
            right = _goes_right(
                bins, column, self.code[rank - 1], codes.take(starts + column)
            )
            node = 2 * rank + (len(counts) - 2) + right
        return values


class Tree:
    """A trunk merged with its branches, so one vectorized traversal covers all of them."""

    def __init__(
        self,
        bins: Bins,
        trunk: Sequence,
        leaf_ids: Sequence,
        branches: Sequence[Branch],
    ):
        column, code = np.array(trunk).T
        parts = [
            Branch(column.astype(np.int32), code[column != LEAF], np.empty(0)),
            *branches,
        ]
        links, roots, n_nodes, n_leaves = [], [], 0, 0
        for part, n_roots in zip(parts, [1, *map(len, leaf_ids)]):
            n_splits = np.cumsum(part.column != LEAF)
            child = n_nodes + n_roots + 2 * (n_splits - 1)
            leaf = n_leaves + np.arange(len(n_splits)) - n_splits
            links.append(np.where(part.column == LEAF, leaf, child).astype(np.int32))
            roots.append(n_nodes + np.arange(n_roots))
            n_nodes = n_nodes + len(n_splits)
            n_leaves = n_leaves + len(part.value)

        self.values = np.concatenate([part.value for part in parts])
        self._column = np.concatenate([part.column for part in parts])
        # A split node links to its left child, and a leaf to its index in ``values``.
        self._link = np.concatenate(links)
        self._high = np.zeros(n_nodes, bins.dtype)
        self._high[self._column != LEAF] = np.concatenate([part.code for part in parts])
        trunk_leaves = np.flatnonzero(column == LEAF)[np.concatenate(leaf_ids)]
        for array in (self._column, self._link, self._high):
            array[trunk_leaves] = array[np.concatenate(roots[1:])]
        self._low = self._high * bins.is_category[self._column]
        self._has_categories = bins.is_category.any()

        # Leaves route every row left, to themselves, which avoids a leaf check at every level.
        leaf_nodes = np.flatnonzero(self._column == LEAF)
        self._leaf = np.full(n_nodes, LEAF, np.int32)
        self._leaf[leaf_nodes], self._link[leaf_nodes] = (
            self._link[leaf_nodes],
            leaf_nodes,
        )
        self._column[leaf_nodes], self._low[leaf_nodes] = 0, 0
        self._high[leaf_nodes] = np.iinfo(bins.dtype).max
        self._high -= self._low

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf as an index into ``values``."""
        node, leaves = np.zeros((2, len(codes)), np.intp)
        rows = np.arange(len(codes))
        while len(node):
            starts = rows * codes.shape[1]
            for _ in range(_LEVELS_PER_STRIDE):
                code = codes.take(starts + self._column.take(node))
                if self._has_categories:
                    # Codes are unsigned, so those below the split category wrap and go right.
                    code -= self._low.take(node)
                node = np.add(
                    self._link.take(node), code > self._high.take(node), dtype=np.intp
                )
            leaves[rows] = leaf_idx = self._leaf.take(node)
            active = np.flatnonzero(leaf_idx == LEAF)
            node, rows = node.take(active), rows.take(active)
        return leaves


def grow_branch(
    bins: Bins,
    subset_size: int,
    examples: Sequence[np.ndarray],
    remaining_depth: np.ndarray,
    rng: np.random.Generator,
) -> tuple[Branch, np.ndarray]:
    """Grow a subtree from each root, and return the branch and the total gain per feature slot.

    ``examples`` holds each row's root, codes, weight and weighted label. When a level's histograms
    are smaller than its row data, they are cached so that only the smaller child of each split is
    scanned. Its sibling is derived by histogram subtraction.
    """
    return next(grow_to_depths(bins, subset_size, examples, remaining_depth[None], rng))


def grow_to_depths(
    bins: Bins,
    subset_size: int,
    examples: Sequence[np.ndarray],
    remaining_depth: np.ndarray,
    rng: np.random.Generator,
    resume_state: tuple | None = None,
) -> Iterator[tuple[Branch, np.ndarray]]:
    """Yield the ``grow_branch`` result for each row of ``remaining_depth``, shallowest first.

    Shared levels are grown once. When its depth limit first prevents a split, a shallower branch
    forks and continues independently from ``resume_state``.
    """
    node, codes, weights, sums = examples
    if resume_state:
        rows, counts, cached, levels, gains = resume_state
    else:
        rows = np.argsort(node, kind="stable")
        counts = np.bincount(node)
        cached = None
        levels = []
        gains = np.zeros(len(bins.slot_columns))
    means = sums / weights
    n_columns = len(bins.widths)
    reads_all = subset_size >= n_columns
    while len(rows):
        offsets = counts.cumsum() - counts
        labels = means.take(rows)
        is_impure = np.minimum.reduceat(labels, offsets) < np.maximum.reduceat(
            labels, offsets
        )
        splittable = np.flatnonzero(is_impure & (remaining_depth[-1] > 0))
        while (remaining_depth[0, splittable] <= 0).any():
            state = rows, counts, cached, levels.copy(), gains.copy()
            shallowest, remaining_depth = np.split(remaining_depth, [1])
            yield from grow_to_depths(
                bins, subset_size, examples, shallowest, deepcopy(rng), state
            )
        column = np.full(len(counts), LEAF)
        code = np.zeros(len(counts), bins.dtype)
        should_cache = (
            reads_all and len(splittable) * bins.sizes.sum() < len(rows) * n_columns
        )
        level_hists = []

        costs = (counts[splittable] + int(bins.sizes.mean())) * min(
            subset_size, n_columns
        )
        batch_starts = np.flatnonzero(
            np.diff(costs.cumsum() // _VALUES_PER_RUN, prepend=-1)
        )
        for nodes in np.split(splittable, batch_starts)[1:]:
            scanned = (
                nodes if cached is None else nodes ^ (counts[nodes ^ 1] < counts[nodes])
            )
            idx = rows.take(_concat_ranges(offsets[scanned], counts[scanned]))
            batch = Candidates(bins, len(nodes), subset_size, rng)
            stats = (weights[idx], sums[idx])
            histograms = batch.histograms(codes, idx, counts[scanned], stats)
            by_node = (
                [hist.reshape(len(nodes), -1) for hist in histograms]
                if reads_all
                else []
            )
            derived = np.flatnonzero(scanned != nodes)
            for hist, parent_hist in zip(by_node, cached or ()):
                hist[derived] = parent_hist[nodes[derived] // 2] - hist[derived]
            if should_cache:
                level_hists.append(by_node)
            splits = batch.best(histograms)
            column[nodes], code[nodes] = splits.column, splits.code
            gains += np.bincount(splits.slot, splits.gain, len(gains) + 1)[:-1]

        is_split = column != LEAF
        cached = [
            np.concatenate(hist)[is_split[splittable]] for hist in zip(*level_hists)
        ] or None
        sizes = counts[~is_split]
        leaf_rows = rows.take(_concat_ranges(offsets[~is_split], sizes))
        starts = sizes.cumsum() - sizes
        values = np.add.reduceat(sums[leaf_rows], starts) / np.add.reduceat(
            weights[leaf_rows], starts
        )
        levels.append((column, code[is_split], values))
        rows = rows[is_split.repeat(counts)]
        splits = (column[is_split], code[is_split])
        rows, counts = _partition_rows_by_child(
            bins, codes, rows, counts[is_split], *splits
        )
        remaining_depth = (remaining_depth[:, is_split] - 1).repeat(2, axis=1)
    column, code, values = map(np.concatenate, zip(*levels))
    branch = Branch(column.astype(np.min_scalar_type(-n_columns)), code, values)
    yield from [(branch, gains)] * len(remaining_depth)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + (starts + lengths - lengths.cumsum()).repeat(
        lengths
    )


def _partition_rows_by_child(
    bins: Bins,
    codes: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
    column: np.ndarray,
    code: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows of split nodes ordered by child, and the row count of each child."""
    row_codes = codes.take(rows * codes.shape[1] + column.repeat(counts))
    low = code * bins.is_category[column]
    right = (row_codes > code.repeat(counts)) | (row_codes < low.repeat(counts))
    n_right = np.add.reduceat(right, counts.cumsum() - counts, dtype=np.intp)
    counts = np.column_stack([counts - n_right, n_right]).ravel()
    is_right = np.tile([False, True], len(code)).repeat(counts)
    ordered = np.empty_like(rows)
    ordered[~is_right], ordered[is_right] = rows.compress(~right), rows.compress(right)
    return ordered, counts
