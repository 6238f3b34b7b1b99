"""Test the memory and runtime costs of large forests using synthetic data."""

import time
import tracemalloc

import numpy as np
import pytest

from grovecast.models import forest as forests
from grovecast.models.bins import CODES, Bins
from grovecast.models.design import Design
from grovecast.models.encoder import FEATURES, Encoder
from grovecast.models.forest import ForestSettings, TrainingSet, fit_forest
from grovecast.models.nodes import LEAF, Candidates, Tree, grow_branch, grow_to_depths
from grovecast.models.parallel import run_in_parallel
from grovecast.storage import materialize

MODEL_SPEC = Design(("size", "kind", "constant", "series", "flag"), "amount")
SETTINGS = ForestSettings(num_trees=3, max_depth=6, max_bins=16)
N_ROWS = 600


@pytest.fixture(scope="module", autouse=True)
def every_forest_is_stored():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "MAX_ROWS_IN_MEMORY", 0)
        yield


@pytest.fixture(scope="module")
def rows(spark):
    input_df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id",
        "id % 97 - 9 AS size",
        "concat('é', id % 5) AS kind",
        "'same' AS constant",
        "array(id % 7 / 3, -id / 9) AS series",
        "id % 3 = 0 AS flag",
        "id % 97 + 20 * (id % 5) AS amount",
    )
    return materialize(input_df)


def test_stored_forest_fits_and_predicts_without_building_feature_vectors(
    rows, monkeypatch
):
    monkeypatch.delattr(Encoder, "encode")
    predictions_df = fit_forest(rows, MODEL_SPEC, SETTINGS).predict(rows)
    assert predictions_df.corr("amount", "prediction") > 0.8


@pytest.mark.parametrize("max_bins", [16, 300])
def test_binning_raw_inputs_matches_binning_feature_vectors(spark, rows, max_bins):
    encoder = Encoder.fit(rows, MODEL_SPEC.inputs)
    bins = Bins.fit(rows, encoder, N_ROWS, max_bins)
    assert bins == Bins.fit(encoder.encode(rows), FEATURES, N_ROWS, max_bins)

    edge_cases = [
        (-1, None, None, "", None, None, 0),
        (-2, 999, "new", "", [np.nan, -np.inf], True, 0),
    ]
    schema = ", ".join(map(" ".join, rows.dtypes))
    input_df = rows.union(spark.createDataFrame(edge_cases, schema)).coalesce(1)
    direct_codes = dict(bins.coded(input_df, encoder).select("id", CODES).collect())
    vector_codes_df = bins.coded(encoder.encode(input_df), FEATURES)
    assert direct_codes == dict(vector_codes_df.select("id", CODES).collect())
    assert np.frombuffer(direct_codes[-2], bins.dtype).tolist() == [
        *(bins.sizes[:3] - 1),
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("name", "value", "message"),
    [
        ("kind", "concat('new', id)", "Unseen kind"),
        ("series", "array(1D)", "must hold 2 values"),
        ("series", "array(1D, NULL)", "may hold a null"),
        ("size", "double('nan')", "may be NaN"),
    ],
)
def test_binning_rejects_inputs_that_cannot_be_encoded(rows, name, value, message):
    encoder = Encoder.fit(rows, MODEL_SPEC.inputs, refuse_unseen=True)
    invalid_df = rows.drop(name).selectExpr("*", f"{value} AS {name}").coalesce(1)
    binned_df = Bins.fit(rows, encoder, N_ROWS, 16).coded(invalid_df, encoder)
    with pytest.raises(Exception, match=message):
        binned_df.collect()


def test_large_node_histograms_are_exact_with_bounded_memory():
    rng = np.random.default_rng(3)
    bins = Bins([1] * 12, [[0.5, 1.5, 2.5]] * 12)
    counts = [7, 150_000, 0, 49_993]
    codes = rng.integers(4, size=(200_000, 12), dtype="u1")
    order = rng.permutation(200_000)
    weights = rng.integers(1, 5, 200_000, dtype="u1")
    candidates = Candidates(bins, len(counts), 12, rng)
    tracemalloc.start()
    try:
        (actual,) = candidates.histograms(codes, order, counts, [weights])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = np.zeros((4, 12, 4))
    node_ids = np.repeat(np.arange(4), counts)
    np.add.at(
        expected, (node_ids[:, None], np.arange(12), codes[order]), weights[:, None]
    )
    assert np.array_equal(actual, expected.ravel())
    assert peak_bytes < 2 * codes.nbytes


@pytest.fixture
def fetches(rows, monkeypatch) -> list[int]:
    """Record the number of in-flight fetches each time a forest's nodes are collected."""
    original_collect = type(rows).collect
    in_flight = []
    in_flight_counts = []

    def spy_collect(df):
        if "nodes" in df.columns:
            in_flight.append(df)
            in_flight_counts.append(len(in_flight))
            time.sleep(1)
            in_flight.pop()
        return original_collect(df)

    monkeypatch.setattr(type(rows), "collect", spy_collect)
    return in_flight_counts


def test_concurrent_predictions_fetch_forests_serially(spark, rows, fetches):
    training_set = TrainingSet.prepare(rows, MODEL_SPEC)
    models = [training_set.fit(SETTINGS, seed) for seed in range(3)]
    run_in_parallel(spark, lambda forest: forest.predict(rows), models, len(models))
    assert fetches == [1, 1, 1]


def test_forest_is_fetched_once_across_prediction_batches(rows, fetches):
    forest = fit_forest(rows, MODEL_SPEC, SETTINGS)
    batches = [forest.predict(rows.where(f"id % 2 = {i}")).collect() for i in range(2)]
    assert sorted(batches[0] + batches[1]) == sorted(forest.predict(rows).collect())
    assert fetches == [1]


def test_only_bin_edges_are_collected_to_driver(rows, monkeypatch):
    vectors_df = Encoder.fit(rows, MODEL_SPEC.inputs).encode(rows)
    collected_row_counts = []

    def make_spy(action):
        def spy_action(df):
            collected_row_counts.append(len(result := action(df)))
            return result

        return spy_action

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(rows), name, make_spy(getattr(type(rows), name)))
    bins = Bins.fit(vectors_df, FEATURES, N_ROWS, 16)
    assert bins.sizes.tolist() == [16, 5, 7, 16, 2]
    assert collected_row_counts == [len(bins.widths)]


@pytest.mark.parametrize("n_values", [40, 256, 300])
def test_deep_tree_traversal_does_not_regroup_rows_at_every_level(
    n_values, monkeypatch
):
    rng = np.random.default_rng(4)
    bins = Bins([n_values - 1, 1], [None, [0.5, 1.5]])
    codes = rng.integers(bins.sizes, size=(3000, 2)).astype(bins.dtype)
    labels = codes[:, 0] ** 2.0 + codes[:, 1]
    examples = np.zeros(3000, int), codes, np.ones(3000), labels
    branch, _ = grow_branch(bins, n_values, examples, np.array([30]), rng)
    expected = branch.predict(bins, codes, np.arange(3000), [3000])

    tree = Tree(bins, [(LEAF, 0)], [[0]], [branch])
    calls = []
    flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np, "flatnonzero", lambda mask: calls.append(mask) or flatnonzero(mask)
    )
    assert np.array_equal(tree.values[tree.leaves(codes)], expected)
    assert len(calls) <= 6


@pytest.mark.parametrize("n_drawn", [2, 5])
def test_grow_to_depths_matches_growing_each_depth_separately(n_drawn):
    rng = np.random.default_rng(5)
    bins = Bins([1, 6, 1], [list(range(20)), None, [0.5, 1.5]])
    codes = rng.integers(bins.sizes, size=(3000, 3)).astype(bins.dtype)
    examples = rng.integers(3, size=3000), codes, np.ones(3000), rng.normal(size=3000)
    depth_limits = np.add.outer([3, 6, 40, 50], [0, -2, -1])
    results = grow_to_depths(
        bins, n_drawn, examples, depth_limits, np.random.default_rng(6)
    )
    for limit, (branch, gains) in zip(depth_limits, results, strict=True):
        expected_branch, expected_gains = grow_branch(
            bins, n_drawn, examples, limit, np.random.default_rng(6)
        )
        assert all(
            map(np.array_equal, [*branch, gains], [*expected_branch, expected_gains])
        )
