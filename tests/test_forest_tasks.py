"""Test how large-forest training and scoring are divided among tasks, using synthetic data."""

import numpy as np

from grovecast.models import growing, stored_forest
from grovecast.models.bins import Bins
from grovecast.models.nodes import LEAF, Branch, grow_branch


def test_branch_is_traversed_once_for_all_blocks(monkeypatch):
    rng = np.random.default_rng(7)
    bins = Bins([1, 9], [[0.5], None])
    codes = rng.integers(bins.sizes, size=(900, 2)).astype(bins.dtype)
    labels = codes @ [10.0, 1.0]
    examples = codes[:, 0], codes, np.ones(900), labels
    branch, _ = grow_branch(bins, 10, examples, np.array([30, 30]), rng)
    trees = [{"trunk": [(0, 0), (LEAF, 0), (LEAF, 0)], "branches": [[0, 1]]}]
    blocks = np.split(codes, [1, 200, 450])
    routes = [
        list(stored_forest._route_to_branches(bins, trees, block)) for block in blocks
    ]

    predict_calls, predict = [], Branch.predict
    monkeypatch.setattr(
        Branch, "predict", lambda *args: predict_calls.append(1) or predict(*args)
    )
    votes = stored_forest._sum_votes(bins, {(0, 0): branch.to_bytes()}, blocks, routes)
    assert list(map(list, votes)) == list(map(list, np.split(labels, [1, 200, 450])))
    assert len(predict_calls) == 1


def test_trunk_level_split_processes_multiple_partitions_per_task(spark, monkeypatch):
    sc = spark.sparkContext
    task_counts = []
    split_level = growing._split_level

    def spy_split_level(blocks_rdd, *args):
        task_counts.append(blocks_rdd.getNumPartitions())
        return split_level(blocks_rdd, *args)

    monkeypatch.setattr(growing, "_split_level", spy_split_level)
    n_blocks = 2 * sc.defaultParallelism
    block = (
        np.array([[0], [1], [2]], "u1"),
        np.ones((1, 3)),
        np.array([[0.0, 9.0, 1.0]]),
    )
    blocks_rdd = sc.parallelize([block] * n_blocks, n_blocks)
    (trunk,) = growing._grow_trunks(blocks_rdd, Bins([2], [None]), 2, 1, 1, 0)
    assert trunk.nodes[0] == (0, 1) and trunk.ends == [(n_blocks, 1), (2 * n_blocks, 1)]
    assert task_counts == [sc.defaultParallelism]
