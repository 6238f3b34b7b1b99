"""A random forest stored in a DataFrame and scored by shuffle, or by broadcast when small."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from operator import itemgetter
from threading import Lock
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.models.bins import CODES, Bins
from grovecast.models.encoder import Encoder
from grovecast.models.growing import (
    BRANCHES_SCHEMA,
    BinnedExamples,
    grow_forest,
    grow_forests,
)
from grovecast.models.nodes import Branch, Tree, route_rows
from grovecast.operators.skew import JOIN_ROWS_PER_TASK, salted_join
from grovecast.storage import materialize

# Each scoring task holds one branch group and runs about VISITS_PER_TASK row traversals.
BYTES_PER_GROUP = 16 * 2**20
VISITS_PER_TASK = 2_000_000
ROWS_PER_BLOCK = 50_000
# Forests with at most this many groups are broadcast to avoid the shuffle.
GROUPS_PER_BROADCAST = 2

_MEAN_VOTE = "_mean_vote"
_BROADCAST_LOCK = Lock()
_BROADCAST_CACHE: WeakKeyDictionary[DataFrame, Broadcast] = WeakKeyDictionary()


class StoredForestModel(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    MLReadable,
    MLWritable,
):
    """A random forest model of any size, with the same output columns as MLlib's."""

    outline = Param(
        Params._dummy(), "outline", "the bins, the trunks and the kind of forest"
    )
    branches: DataFrame

    @classmethod
    def grow(
        cls,
        examples: BinnedExamples,
        classify: bool,
        num_trees: int,
        max_depth: int,
        seed: int,
    ) -> "StoredForestModel":
        """Fit a forest, sampling n/3 of the n feature slots per node (sqrt(n) for classifiers)."""
        forest = grow_forest(
            examples,
            num_trees,
            max_depth,
            _feature_subset_size(examples.bins, classify),
            seed,
        )
        return cls._of(examples.bins, classify, max_depth, *forest)

    @classmethod
    def grow_each(
        cls,
        examples: BinnedExamples,
        classify: bool,
        num_trees: int,
        depths: Sequence[int],
        seed: int,
    ) -> list["StoredForestModel"]:
        """Fit the same forest as ``grow`` for each depth, computing shared levels only once."""
        forests = grow_forests(
            examples,
            num_trees,
            depths,
            _feature_subset_size(examples.bins, classify),
            seed,
        )
        return [
            cls._of(examples.bins, classify, depth, *forests[depth]) for depth in depths
        ]

    @classmethod
    def _of(
        cls,
        bins: Bins,
        classify: bool,
        max_depth: int,
        trees: list[dict],
        branches: DataFrame,
    ) -> "StoredForestModel":
        model = cls()
        params = {"classify": classify, "max_depth": max_depth}
        model.branches = branches
        return model._set(outline={"bins": asdict(bins), "trees": trees, **params})

    def _part(self, name: str):
        return self.getOrDefault(self.outline)[name]

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self._part("trees"))

    def getMaxDepth(self) -> int:
        """Return the maximum tree depth allowed during training."""
        return self._part("max_depth")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature slot's share of a tree's impurity reduction, averaged over trees."""
        by_slot = self.branches.select("tree", F.posexplode("gains")).groupBy(
            "tree", "pos"
        )
        gains = np.zeros((self.getNumTrees, sum(self._part("bins")["widths"])))
        for tree, slot, gain in by_slot.agg(F.sum("col")).collect():
            gains[tree, slot] = gain
        shares = sum(
            (tree / tree.sum() for tree in gains if tree.any()),
            np.zeros(gains.shape[1]),
        )
        return DenseVector(shares / (shares.sum() or 1))

    def with_mean_vote(
        self, df: DataFrame, features: str | Encoder, output_col: str
    ) -> DataFrame:
        """Add the mean tree prediction, computed from a vector column or an encoder's inputs."""
        bins = Bins(**self._part("bins"))
        trees = self._part("trees")
        binned_df = bins.coded(df, features)
        group_ids = _group_branches(self.branches)
        if df.isStreaming or max(group_ids.values()) < GROUPS_PER_BROADCAST:
            scored_df = binned_df.withColumn(
                _MEAN_VOTE, _score_with_broadcast(self.branches, group_ids, bins, trees)
            )
        else:
            counts_df = materialize(binned_df.groupBy(CODES).count())
            means_df = _score_with_shuffle(
                counts_df.select(CODES), self.branches, group_ids, bins, trees
            )
            scored_df = _join_mean_votes(binned_df, counts_df, means_df)
        return scored_df.select(*df.columns, F.col(_MEAN_VOTE).alias(output_col))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.with_mean_vote(dataset, self.getFeaturesCol(), _MEAN_VOTE)
        mean = F.col(_MEAN_VOTE)
        outputs = {self.getPredictionCol(): mean}
        if self._part("classify"):
            votes = F.array((1 - mean) * self.getNumTrees, mean * self.getNumTrees)
            outputs = {
                self.getRawPredictionCol(): array_to_vector(votes),
                self.getProbabilityCol(): array_to_vector(F.array(1 - mean, mean)),
                self.getPredictionCol(): (mean > 0.5).cast("double"),
            }
        output_cols = [column.alias(name) for name, column in outputs.items() if name]
        return scored_df.select(*dataset.columns, *output_cols)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves a copy of the branches with the model."""
        return _StoredForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader. The loaded model reads its branches lazily from the saved directory."""
        return _StoredForestReader(cls)


class _StoredForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        writer = self.instance.branches.write.option("maxRecordsPerFile", 1)
        writer.parquet(f"{path}/branches", compression="zstd")


class _StoredForestReader(DefaultParamsReader):
    def load(self, path: str) -> StoredForestModel:
        model = super().load(path)
        model.branches = self.sparkSession.read.schema(BRANCHES_SCHEMA).parquet(
            f"{path}/branches"
        )
        return model


def _feature_subset_size(bins: Bins, classify: bool) -> int:
    n_slots = sum(bins.widths)
    return math.ceil(math.sqrt(n_slots) if classify else n_slots / 3)


def _group_branches(branches: DataFrame) -> dict[tuple[int, int], int]:
    """Map each (tree, branch) to a group ID, grouping consecutive branches that fit in one task."""
    group_ids, n_bytes = {}, 0
    for tree, branch, size in sorted(
        branches.select("tree", "branch", "n_bytes").collect()
    ):
        group_ids[tree, branch] = n_bytes // BYTES_PER_GROUP
        n_bytes += size
    return group_ids


def _route_to_branches(
    bins: Bins, trees: list[dict], codes: np.ndarray
) -> Iterator[tuple]:
    """Yield each branch's key, the rows routed to it, and the row count per root."""
    by_column = codes.T.copy()
    rows = np.arange(len(codes))
    for tree_id, tree in enumerate(trees):
        rows_by_leaf = list(route_rows(bins, tree["trunk"], by_column, rows))
        for branch, leaf_ids in enumerate(tree["branches"]):
            rows_by_root = [rows_by_leaf[leaf_id] for leaf_id in leaf_ids]
            yield (tree_id, branch), np.concatenate(rows_by_root), list(
                map(len, rows_by_root)
            )


def _sum_votes(
    bins: Bins, branches: dict, blocks: Sequence, routes: Sequence
) -> list[np.ndarray]:
    """Sum the votes of serialized branches for each block of codes, given each block's routes.

    Block and branch counts both grow with the data, so each branch scores all blocks in one batch.
    """
    codes = np.concatenate(blocks)
    starts = np.cumsum([0, *map(len, blocks)])
    votes = np.zeros(len(codes))
    rows_by_branch = defaultdict(list)
    for start, block_routes in zip(starts, routes):
        for key, rows, counts in block_routes:
            rows_by_branch[key].append((rows.astype(np.intp) + start, counts))
    for key in sorted(rows_by_branch):
        rows, counts = zip(*rows_by_branch[key])
        roots = np.tile(np.arange(len(counts[0])), len(counts)).repeat(np.ravel(counts))
        rows = np.concatenate(rows)[np.argsort(roots, kind="stable")]
        branch = Branch.from_bytes(branches[key])
        votes[rows] += branch.predict(bins, codes, rows, np.sum(counts, axis=0))
    return np.split(votes, starts[1:-1])


def _join_mean_votes(
    df: DataFrame, counts_df: DataFrame, means_df: DataFrame
) -> DataFrame:
    """Join rows to their scores. The scores grow with the input, so they are never broadcast."""
    means_df = means_df.hint("merge")
    if counts_df.filter(F.col("count") > JOIN_ROWS_PER_TASK).isEmpty():
        return df.join(means_df, CODES, "left")
    return salted_join(
        df, means_df, [CODES], "left", F.spark_partition_id(), JOIN_ROWS_PER_TASK
    )


def _broadcast_branches(branches: DataFrame) -> Broadcast:
    """Broadcast and cache the branches, one forest at a time since this makes several copies."""
    sc = branches.sparkSession.sparkContext
    nodes_df = branches.select("tree", "branch", "nodes")
    with _BROADCAST_LOCK:
        if branches not in _BROADCAST_CACHE:
            _BROADCAST_CACHE[branches] = sc.broadcast(
                {row[:2]: row.nodes for row in nodes_df.collect()}
            )
        return _BROADCAST_CACHE[branches]


def _score_with_broadcast(
    branches: DataFrame, group_ids: dict, bins: Bins, trees: list[dict]
) -> Column:
    """Broadcast all branches to score in one pass without a shuffle, as streaming requires."""
    broadcast = _broadcast_branches(branches)
    tree_cache = []

    def build_tree(tree_id: int, tree: dict) -> tuple[Tree, np.ndarray]:
        keys = [(tree_id, branch) for branch in range(len(tree["branches"]))]
        parts = [Branch.from_bytes(broadcast.value[key]) for key in keys]
        groups = np.array([group_ids[key] for key in keys], np.int32)
        leaf_groups = groups.repeat([len(part.value) for part in parts])
        return Tree(bins, tree["trunk"], tree["branches"], parts), leaf_groups

    @F.arrow_udf("double")
    def mean_vote(values: pa.Array) -> pa.Array:
        if not tree_cache:
            tree_cache.extend(
                [build_tree(tree_id, tree) for tree_id, tree in enumerate(trees)]
            )
        codes = bins.to_matrix(values)
        rows = np.arange(len(values))
        # Sum by group so floating-point rounding matches shuffle-based scoring exactly.
        votes = np.zeros((max(group_ids.values()) + 1, len(codes)))
        for tree, leaf_groups in tree_cache:
            leaves = tree.leaves(codes)
            votes[leaf_groups[leaves], rows] += tree.values[leaves]
        return pa.array(sum(votes) / len(trees))

    return mean_vote(CODES)


def _score_with_shuffle(
    distinct_df: DataFrame,
    branches: DataFrame,
    group_ids: dict,
    bins: Bins,
    trees: list[dict],
) -> DataFrame:
    """Return the mean vote per row of codes, shuffling it once to each branch group it reaches.

    Votes are summed in a fixed order, so a row's score does not depend on the other rows.
    """
    if not (n_rows := distinct_df.count()):
        return distinct_df.withColumn(_MEAN_VOTE, F.lit(0.0))
    n_groups = max(group_ids.values()) + 1
    n_blocks = math.ceil(n_rows / ROWS_PER_BLOCK)
    n_replicas = min(
        math.ceil(n_rows * len(trees) / n_groups / VISITS_PER_TASK), n_blocks
    )

    def pack_block(block: pa.Table) -> pa.Table:
        # Votes are matched to rows by position, so the order must be stable across recomputation.
        codes = bins.to_matrix(block[CODES].combine_chunks().sort())
        return pa.table({"block": block["block"][:1], "codes": [codes.tobytes()]})

    def route_block(block: tuple) -> Iterator[tuple]:
        block_id = block[0]
        codes = np.frombuffer(block[1], bins.dtype).reshape(-1, len(bins.widths))
        by_group = defaultdict(list)
        idx_dtype = np.min_scalar_type(len(codes))
        for key, rows, counts in _route_to_branches(bins, trees, codes):
            if len(rows):
                by_group[group_ids[key]].append((key, rows, counts))
        for group, routes in by_group.items():
            in_group = np.bincount(np.concatenate([rows for _, rows, _ in routes])) > 0
            idx, remap = (
                np.flatnonzero(in_group).astype(idx_dtype),
                in_group.cumsum() - 1,
            )
            routes = [
                (key, remap[rows].astype(idx_dtype), counts)
                for key, rows, counts in routes
            ]
            yield group * n_replicas + block_id % n_replicas, (
                None,
                (block_id, idx, codes[idx], routes),
            )

    def replicate_branch(row) -> Iterator[tuple]:
        for replica in range(n_replicas):
            yield group_ids[row[:2]] * n_replicas + replica, (row[:2], row.nodes)

    def score(partition_id: int, records: Iterable[tuple]) -> Iterator[tuple]:
        items = [item for _, item in records]
        group = {key: data for key, data in items if key}
        if requests := [request for key, request in items if not key]:
            block_ids, idx, codes, routes = zip(*requests)
            for block_id, rows, votes in zip(
                block_ids, idx, _sum_votes(bins, group, codes, routes)
            ):
                yield block_id, (partition_id, rows, votes)

    def average_votes(records: Iterable[tuple]) -> Iterator[tuple]:
        if items := sorted((item for _, item in records), key=itemgetter(0)):
            (_, codes), *partial_sums = items
            total = np.zeros(len(codes) // bins.row_bytes)
            for _, rows, votes in partial_sums:
                total[rows] += votes
            yield codes, (total / len(trees)).tobytes()

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            means = np.frombuffer(block["means"])
            yield pa.record_batch(
                {CODES: bins.to_binary(block["codes"]), _MEAN_VOTE: means}
            )

    bucketed_df = distinct_df.withColumn(
        "block", F.pmod(F.xxhash64(CODES), F.lit(n_blocks))
    )
    grouped = bucketed_df.repartition(n_blocks, "block").groupBy("block")
    blocks = grouped.applyInArrow(pack_block, "block bigint, codes binary").rdd
    replicas = branches.select("tree", "branch", "nodes").rdd.flatMap(replicate_branch)
    routed = (
        blocks.flatMap(route_block)
        .union(replicas)
        .partitionBy(n_groups * n_replicas, int)
    )
    votes = routed.mapPartitionsWithIndex(score).union(
        blocks.mapValues(lambda codes: (-1, codes))
    )
    means = votes.partitionBy(n_blocks, int).mapPartitions(average_votes)
    packed_df = distinct_df.sparkSession.createDataFrame(
        means, "codes binary, means binary"
    )
    scores_df = materialize(
        packed_df.mapInArrow(unpack, f"{CODES} binary, {_MEAN_VOTE} double")
    )
    means.cleanShuffleDependencies()
    return scores_df
