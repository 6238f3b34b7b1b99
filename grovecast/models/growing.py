"""Distributed random forest training into a table of branches, so no process holds the full model.

A tree's *trunk* consists of its nodes with many rows, which are split using histograms aggregated
across all tasks. The rows of smaller nodes are shuffled to a single task, which grows their
subtrees as a *branch*. Only the few trunk nodes therefore need a histogram in every task,
regardless of tree depth.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovecast.models.bins import CODES, Bins
from grovecast.models.encoder import Encoder
from grovecast.models.nodes import (
    LEAF,
    Candidates,
    Splits,
    grow_to_depths,
    make_right_mask_fn,
    route_rows,
    get_sampled_rows_at_nodes,
)
from grovecast.storage import materialize, make_scratch_path

BRANCHES_SCHEMA = (
    "tree int, branch int, n_bytes bigint, gains array<double>, nodes binary"
)

ROWS_PER_BRANCH = 2**18
BYTES_PER_BRANCH = 32 * 2**20
# Rows are shuffled for one batch of trees at a time to limit peak disk usage.
BYTES_PER_SHUFFLE = 2**30

_ROWS_PER_TASK = 250_000
_BYTES_PER_BLOCK = 12 * 2**20
_STATS_BYTES = 16
# A trunk level is cheap per partition, so each histogram task handles up to this many partitions.
_PARTITIONS_PER_COUNT = 4


@dataclass(frozen=True)
class BinnedExamples:
    """Row counts grouped by bin codes and label, partitioned and sorted deterministically."""

    bins: Bins
    counts: DataFrame

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: str | Encoder,
        label: str,
        n_rows: int,
        max_bins: int,
    ) -> "BinnedExamples":
        """Bin all rows once, for reuse by any forest with the same ``max_bins``."""
        bins = Bins.fit(df, features, n_rows, max_bins)
        binned_df = bins.coded(df, features).select(CODES, F.col(label).cast("double"))
        counts = binned_df.toDF(CODES, "label").groupBy(CODES, "label").count()
        return cls._arranged(bins, counts, n_rows)

    def using(self, columns: Sequence[int], n_rows: int) -> "BinnedExamples":
        """Project the binned examples onto ``columns`` without re-encoding the rows."""
        bins = self.bins.using(columns)
        stride = self.bins.dtype.itemsize
        spans = []
        for start in (column * stride for column in columns):
            if spans and sum(spans[-1]) == start:
                spans[-1][1] += bins.dtype.itemsize
            else:
                spans.append([start, bins.dtype.itemsize])
        # Codes are little-endian, so taking the leading bytes downcasts them to a narrower dtype.
        codes = F.concat(
            *[F.substring(CODES, start + 1, length) for start, length in spans]
        )
        counts = self.counts.groupBy(codes.alias(CODES), "label").agg(
            F.sum("count").alias("count")
        )
        return self._arranged(bins, counts, n_rows)

    @classmethod
    def _arranged(cls, bins: Bins, counts: DataFrame, n_rows: int) -> "BinnedExamples":
        n_tasks = math.ceil(max(math.sqrt(n_rows / 10_000), n_rows / _ROWS_PER_TASK))
        # Salt the key with a label hash when there are too few codes to fill the partitions.
        n_salts = max(n_tasks // math.prod(bins.sizes.tolist()), 1)
        salted_df = counts.repartition(
            n_tasks, CODES, F.pmod(F.xxhash64("label"), F.lit(n_salts))
        )
        return cls(bins, materialize(salted_df.sortWithinPartitions(CODES, "label")))

    def bagged(self, num_trees: int, seed: int) -> RDD:
        """Return blocks of distinct codes with per-tree bootstrap weights and weighted label sums.

        Each row gets a Poisson(1) weight per tree, so n duplicates get a combined Poisson(n)
        weight. Rows with identical codes, which no split can separate, are aggregated only after
        sampling.
        """
        bins = self.bins

        def serialize_block(chunks: list) -> pa.RecordBatch:
            codes, weights, sums = map(np.concatenate, zip(*chunks))
            buffer = io.BytesIO()
            for array in (codes, weights.T, sums.T):
                np.save(buffer, np.ascontiguousarray(array))
            return pa.record_batch({"arrays": [buffer.getvalue()]})

        def bootstrap_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rng, chunks = _create_rng(seed, 0, TaskContext.get().partitionId()), []
            for batch in batches:
                codes = bins.to_matrix(batch[CODES])
                labels = batch["label"].to_numpy(zero_copy_only=False)[:, None]
                if not np.isfinite(labels).all():
                    raise ValueError("Labels must be finite")
                weights = rng.poisson(
                    batch["count"].to_numpy()[:, None], (len(codes), num_trees)
                )
                run_starts = np.flatnonzero(
                    np.append(True, (codes[1:] != codes[:-1]).any(axis=1))
                )
                totals = [
                    np.add.reduceat(stat, run_starts)
                    for stat in (weights, weights * labels)
                ]
                chunks.append((codes[run_starts], *map(_downcast_integers, totals)))
                if (
                    sum(array.nbytes for chunk in chunks for array in chunk)
                    >= _BYTES_PER_BLOCK
                ):
                    yield serialize_block(chunks)
                    chunks = []
            if chunks:
                yield serialize_block(chunks)

        def deserialize_block(block) -> tuple:
            buffer = io.BytesIO(block.arrays)
            return np.load(buffer), np.load(buffer), np.load(buffer)

        return self.counts.mapInArrow(bootstrap_partition, "arrays binary").rdd.map(
            deserialize_block
        )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless integer dtype, or return the values unchanged."""
    min_value, max_value = values.min(), values.max()
    for dtype in (np.uint8, np.int16, np.int32):
        if np.iinfo(dtype).min <= min_value and max_value <= np.iinfo(dtype).max:
            downcast = values.astype(dtype)
            return downcast if np.array_equal(downcast, values) else values
    return values


def _create_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


@dataclass
class Trunk:
    """A tree's upper nodes, with the row count and depth of each end node (a subtree root)."""

    level: list[int]
    gains: np.ndarray
    nodes: list[tuple[int, int]] = field(default_factory=list)
    ends: list[tuple[int, int]] = field(default_factory=list)
    # For each sibling pair in the deepest level, the parent's index among the active nodes.
    parents: list[int] = field(default_factory=list)

    def smaller(self, node: int) -> int:
        """Return the given node of the deepest level, or its sibling if that has fewer rows."""
        return min(node, node ^ 1, key=self.level.__getitem__)

    def extend(
        self, active_nodes: list[int], splits: Splits | None, depth: int
    ) -> None:
        """Finalize the deepest level, given the ``splits`` evaluated for its ``active_nodes``."""
        row_counts, self.level, self.parents = self.level, [], []
        index_by_node = {node: i for i, node in enumerate(active_nodes)}
        for node, n_rows in enumerate(row_counts):
            idx = index_by_node.get(node)
            if idx is None or splits.column[idx] == LEAF:
                self.nodes.append((LEAF, 0))
                self.ends.append((n_rows, depth))
            else:
                self.nodes.append((int(splits.column[idx]), int(splits.code[idx])))
                self.gains[splits.slot[idx]] += splits.gain[idx]
                self.parents.append(idx)
                self.level += int(splits.left[2, idx]), n_rows - int(
                    splits.left[2, idx]
                )


def _split_level(
    blocks: RDD,
    above: RDD | None,
    bins: Bins,
    n_drawn: int,
    seed: int,
    depth: int,
    work: dict,
) -> tuple[dict, RDD]:
    """Split the active nodes of all trees in one pass, and return the splits and histograms.

    ``work`` maps each tree to its trunk and active nodes. If the parent histograms in ``above``
    cover all columns, the larger sibling's histogram is computed by subtracting the smaller one's
    from the parent's. This skips most rows when splits isolate one category at a time.
    """
    use_subtraction = above is not None and n_drawn >= len(bins.widths)
    trunk_nodes = {}
    scan_nodes = {}
    is_derived = {}
    parents = {}
    for tree, (trunk, active) in work.items():
        trunk_nodes[tree] = list(trunk.nodes)
        scan_nodes[tree] = (
            list(map(trunk.smaller, active)) if use_subtraction else active
        )
        if use_subtraction:
            is_derived[tree] = np.not_equal(scan_nodes[tree], active)
            parents[tree] = [trunk.parents[node // 2] for node in active]
    total_bins = bins.sizes.sum()

    def sample_candidates(tree: int) -> Candidates:
        return Candidates(
            bins, len(scan_nodes[tree]), n_drawn, _create_rng(seed, 1, tree, depth)
        )

    def build_histograms(blocks: Iterable[tuple]) -> Iterable[tuple]:
        candidates = {tree: sample_candidates(tree) for tree in scan_nodes}
        totals = {}
        for codes, weights, sums in blocks:
            right_mask_fn = make_right_mask_fn(bins, codes)
            for tree, nodes in scan_nodes.items():
                node_rows = get_sampled_rows_at_nodes(
                    trunk_nodes[tree], right_mask_fn, weights[tree] > 0, nodes
                )
                rows = np.concatenate(node_rows)
                counts = list(map(len, node_rows))
                stats = weights[tree][rows], sums[tree][rows], np.ones(len(rows))
                block_histograms = np.array(
                    candidates[tree].histograms(codes, rows, counts, stats)
                )
                totals[tree] = totals.get(tree, 0) + block_histograms
        for tree in totals.keys() & is_derived.keys():
            totals[tree][:, is_derived[tree].repeat(total_bins)] *= -1
        return totals.items()

    def select_parent_histograms(pair: tuple) -> Iterator[tuple]:
        tree, histograms = pair
        if tree in parents:
            by_node = histograms.reshape(len(histograms), -1, total_bins)[
                :, parents[tree]
            ]
            yield tree, (by_node * is_derived[tree][:, None]).reshape(
                len(histograms), -1
            )

    partial_histograms = blocks.mapPartitions(build_histograms)
    if use_subtraction:
        partial_histograms = partial_histograms.union(
            above.flatMap(select_parent_histograms)
        )
    histograms = partial_histograms.reduceByKey(
        add, blocks.getNumPartitions() // 16 + 1
    )
    splits = histograms.map(
        lambda pair: (pair[0], sample_candidates(pair[0]).best(pair[1]))
    )
    return splits.collectAsMap(), histograms


def _grow_trunks(
    blocks: RDD, bins: Bins, n_drawn: int, max_depth: int, max_rows: int, seed: int
) -> list[Trunk]:
    row_counts = blocks.map(lambda block: np.count_nonzero(block[1], axis=1)).reduce(
        add
    )
    trunks = [
        Trunk([int(n_rows)], np.zeros(len(bins.slot_columns))) for n_rows in row_counts
    ]
    n_tasks = math.ceil(blocks.getNumPartitions() / _PARTITIONS_PER_COUNT)
    histograms = None
    blocks = blocks.coalesce(max(n_tasks, blocks.context.defaultParallelism))
    for depth in range(max_depth + 1):
        threshold = max_rows if depth < max_depth else math.inf
        active = [
            [node for node, n in enumerate(trunk.level) if n > threshold]
            for trunk in trunks
        ]
        work = {
            tree: (trunks[tree], nodes) for tree, nodes in enumerate(active) if nodes
        }
        splits = {}
        if work:
            splits, histograms = _split_level(
                blocks, histograms, bins, n_drawn, seed, depth, work
            )
        for tree, trunk in enumerate(trunks):
            trunk.extend(active[tree], splits.get(tree), depth)
    return trunks


def _plan_branches(
    trunk: Trunk, max_depth: int, max_rows: int
) -> tuple[np.ndarray, list]:
    """Return the remaining depth of each end node, and the end nodes assigned to each branch.

    An end node that still exceeds ``max_rows`` is a leaf, so its rows only need to be aggregated.
    """
    levels_left = np.array(
        [0 if n > max_rows else max_depth - depth for n, depth in trunk.ends]
    )
    branches, capacity = [[]], max_rows
    for end_node, (n_rows, _) in enumerate(trunk.ends):
        required_rows = n_rows if levels_left[end_node] else 0
        if required_rows > capacity:
            branches.append([])
            capacity = max_rows
        branches[-1].append(end_node)
        capacity -= required_rows
    return levels_left, branches


def _grow_branches(
    blocks: RDD, bins: Bins, n_drawn: int, seed: int, plans: dict, depths: list[int]
) -> RDD:
    """Shuffle the planned trees' rows into one partition per branch and grow it to each depth."""
    tasks = [
        (tree, branch_id)
        for tree, plan in plans.items()
        for branch_id in range(len(plan[2]))
    ]

    def key_by_task(partition_id: int, blocks: Iterable[tuple]) -> Iterator[tuple]:
        for block_id, (codes, weights, sums) in enumerate(blocks):
            by_column = codes.T.copy()
            for task, (tree, branch_id) in enumerate(tasks):
                trunk, levels_left, branches = plans[tree]
                if branch_id == 0:
                    sampled_rows = np.flatnonzero(weights[tree] > 0)
                    node_rows = list(
                        route_rows(bins, trunk.nodes, by_column, sampled_rows)
                    )
                for root, end_node in enumerate(branches[branch_id]):
                    rows = node_rows[end_node]
                    stats = [weights[tree][rows], sums[tree][rows]]
                    if not levels_left[end_node]:
                        stats = [stat.sum(dtype=float, keepdims=True) for stat in stats]
                        rows = rows[:1]
                    if len(rows):
                        yield task, (
                            (root, partition_id, block_id),
                            codes.take(rows, axis=0),
                            *stats,
                        )

    def grow_branch(task: int, records: Iterable[tuple]) -> Iterator[tuple]:
        if not (chunks := sorted((chunk for _, chunk in records), key=itemgetter(0))):
            return
        tree, branch_id = tasks[task]
        trunk, levels_left, branches = plans[tree]
        sort_keys, codes, *stats = zip(*chunks)
        roots = np.repeat([key[0] for key in sort_keys], list(map(len, codes)))
        arrays = [
            roots,
            np.concatenate(codes),
            *(np.concatenate(s, dtype=float) for s in stats),
        ]
        rng = _create_rng(seed, 2, tree, branch_id)
        limits = np.add.outer(
            np.subtract(depths, depths[-1]), levels_left[branches[branch_id]]
        )
        results = grow_to_depths(bins, n_drawn, arrays, limits, rng)
        for depth, (branch, gains) in zip(depths, results):
            serialized = branch.to_bytes()
            gains = gains + trunk.gains * (branch_id == 0)
            yield tree, branch_id, len(serialized), gains.tolist(), serialized, depth

    shuffled_rdd = blocks.mapPartitionsWithIndex(key_by_task).partitionBy(
        len(tasks), int
    )
    return shuffled_rdd.mapPartitionsWithIndex(grow_branch)


def grow_forest(
    examples: BinnedExamples, num_trees: int, max_depth: int, n_drawn: int, seed: int
) -> tuple[list[dict], DataFrame]:
    """Train a forest and return its per-tree metadata and the table of branches.

    The metadata holds each tree's ``trunk`` and the end nodes assigned to its ``branches``. Each
    node is split on the best of ``n_drawn`` randomly sampled feature slots.
    """
    return grow_forests(examples, num_trees, [max_depth], n_drawn, seed)[max_depth]


def grow_forests(
    examples: BinnedExamples,
    num_trees: int,
    max_depths: Iterable[int],
    n_drawn: int,
    seed: int,
) -> dict[int, tuple[list[dict], DataFrame]]:
    """Return the ``grow_forest`` result for each maximum depth.

    Forests that extend below the deepest forest's trunks share those trunks, the shuffle and the
    upper levels of every branch.
    """
    blocks, forests = (
        examples.bagged(num_trees, seed).persist(StorageLevel.DISK_ONLY),
        {},
    )
    pending_depths = sorted(set(max_depths))
    try:
        while pending_depths := [
            depth for depth in pending_depths if depth not in forests
        ]:
            forests |= _grow_deepest(examples, blocks, pending_depths, n_drawn, seed)
    finally:
        blocks.unpersist()
    return forests


def _grow_deepest(
    examples: BinnedExamples, blocks: RDD, depths: list[int], n_drawn: int, seed: int
) -> dict[int, tuple[list[dict], DataFrame]]:
    """Train the deepest forest (last in ``depths``) and all others that share its trunks."""
    spark = examples.counts.sparkSession
    bins = examples.bins
    max_depth = depths[-1]
    row_bytes = bins.row_bytes + _STATS_BYTES
    max_rows = min(ROWS_PER_BRANCH, BYTES_PER_BRANCH // row_bytes)
    trunks = _grow_trunks(blocks, bins, n_drawn, max_depth, max_rows, seed)
    max_trunk_depth = max(depth for trunk in trunks for _, depth in trunk.ends)
    depths = [
        depth for depth in depths if depth > max_trunk_depth or depth == max_depth
    ]

    path = make_scratch_path(spark, "branches")
    schema = f"{BRANCHES_SCHEMA}, depth int"
    plans = [(trunk, *_plan_branches(trunk, max_depth, max_rows)) for trunk in trunks]
    n_bytes = row_bytes * sum(n_rows for trunk in trunks for n_rows, _ in trunk.ends)
    n_batches = min(math.ceil(n_bytes / BYTES_PER_SHUFFLE), len(plans))
    for batch_id in range(n_batches):
        batch_plans = {
            tree: plans[tree] for tree in range(batch_id, len(plans), n_batches)
        }
        branch_rdd = _grow_branches(blocks, bins, n_drawn, seed, batch_plans, depths)
        spark.createDataFrame(branch_rdd, schema).write.parquet(
            path, "append", compression="zstd"
        )
        branch_rdd.cleanShuffleDependencies()
    trees = [
        {"trunk": trunk.nodes, "branches": branches} for trunk, _, branches in plans
    ]
    table = spark.read.schema(schema).parquet(path)
    return {
        depth: (trees, table.filter(table.depth == depth).drop("depth"))
        for depth in depths
    }
