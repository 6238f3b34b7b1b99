"""Tests for forests trained and stored as a table, on synthetic data with a known signal."""

import numpy as np
import pytest

from grovecast.models import growing, stored_forest
from grovecast.models.bins import Bins
from grovecast.models.design import Design
from grovecast.models.forest import Forest, ForestSettings, TrainingSet, fit_forest
from grovecast.models.nodes import Candidates, grow_branch
from grovecast.storage import materialize

REGRESSION_SPEC = Design(("size", "kind", "series"), "amount")
CLASSIFICATION_SPEC = Design(("size", "kind", "series"), "is_large", classify=True)
SETTINGS = ForestSettings(num_trees=8, max_depth=9, max_bins=16)


@pytest.fixture(scope="module")
def rows(spark):
    def hash_mod_expr(salt: int, modulus: int) -> str:
        return f"pmod(xxhash64(id, {salt}), {modulus})"

    features_df = spark.range(25_000).selectExpr(
        "id",
        f"{hash_mod_expr(1, 40)} AS size",
        f"string({hash_mod_expr(2, 4)}) AS kind",
        f"array({hash_mod_expr(3, 99)} / 9, {hash_mod_expr(4, 99)} / 9) AS series",
    )
    amount_expr = (
        f"2 * size + 30 * int(kind = '1') + int(3 * series[0]) + {hash_mod_expr(5, 60)}"
    )
    return materialize(
        features_df.selectExpr(
            "*", f"{amount_expr} AS amount", "int(amount > 90) is_large"
        )
    )


@pytest.fixture(scope="module")
def unseen(rows):
    return rows.filter("id < 3000")


@pytest.fixture(scope="module")
def forest(rows):
    return fit_forest(rows.filter("id >= 3000"), REGRESSION_SPEC, SETTINGS)


@pytest.fixture(scope="module")
def scores(forest, unseen):
    return _scores(forest.predict(unseen))


def _scores(predictions_df) -> dict:
    return dict(predictions_df.select("id", "prediction").collect())


def _predict_with_reference_tree(features, weights, labels, depth):
    """Return predictions from a brute-force tree that tries every threshold of every feature."""

    def squared_error(mask):
        mean = np.average(labels[mask], weights=weights[mask])
        return weights[mask] @ (labels[mask] - mean) ** 2

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    split_masks = [
        feature <= threshold
        for feature in features.T
        for threshold in np.unique(feature)[:-1]
    ]
    if depth and split_masks:
        left_mask = min(
            split_masks, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = _predict_with_reference_tree(
                features[mask], weights[mask], labels[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("depth", [0, 1, 4, 30])
def test_grow_branch_selects_best_splits_up_to_max_depth(depth):
    rng = np.random.default_rng(1)
    bins = Bins([1, 3, 1], [[0.5, 1.5, 2.5, 3.5], None, [0.5, 1.5]])
    codes = rng.integers(bins.sizes, size=(300, 3)).astype(bins.dtype)
    weights = rng.integers(1, 4, 300).astype(float)
    labels = rng.normal(size=300)
    examples = np.zeros(300, int), codes, weights, weights * labels
    branch, _ = grow_branch(bins, 5, examples, np.array([depth]), rng)
    features = np.column_stack(
        [codes[:, 0], codes[:, [1]] == np.arange(3), codes[:, 2]]
    )
    expected = _predict_with_reference_tree(features, weights, labels, depth)
    assert branch.predict(bins, codes, np.arange(300), [300]) == pytest.approx(expected)


def test_grow_branch_builds_histograms_only_for_smaller_child(monkeypatch):
    row_counts = []
    original_histograms = Candidates.histograms

    def spy_histograms(self, codes, rows, *args):
        row_counts.append(len(rows))
        return original_histograms(self, codes, rows, *args)

    monkeypatch.setattr(Candidates, "histograms", spy_histograms)
    rng = np.random.default_rng(2)
    bins = Bins([39], [None])
    codes = rng.integers(40, size=(4000, 1)).astype(bins.dtype)
    weights = np.ones(4000)
    labels = codes[:, 0] ** 2.0 + rng.normal(size=4000)
    examples = np.zeros(4000, int), codes, weights, labels
    branch, _ = grow_branch(bins, 39, examples, np.array([12]), rng)
    assert sum(row_counts) < 2 * 4000
    expected = _predict_with_reference_tree(codes == np.arange(39), weights, labels, 12)
    assert branch.predict(bins, codes, np.arange(4000), [4000]) == pytest.approx(
        expected
    )


def test_trunk_splits_match_branch_splits(rows, unseen, monkeypatch):
    def grow_with_all_features(examples, num_trees, max_depth, _, seed):
        return growing.grow_forest(
            examples, num_trees, max_depth, sum(examples.bins.widths), seed
        )

    monkeypatch.setattr(stored_forest, "grow_forest", grow_with_all_features)
    training_set = TrainingSet.prepare(rows, REGRESSION_SPEC)
    settings = ForestSettings(2, 3, 16)
    reference_forest = training_set.fit(settings)
    monkeypatch.setattr(growing, "ROWS_PER_BRANCH", 1700)
    monkeypatch.setattr(growing, "BYTES_PER_SHUFFLE", 1)
    partitioned_forest = training_set.fit(settings)
    assert all(
        len(tree["trunk"]) > 7
        for tree in partitioned_forest.model.getOrDefault("outline")["trees"]
    )
    assert _scores(partitioned_forest.predict(unseen)) == _scores(
        reference_forest.predict(unseen)
    )
    assert partitioned_forest.importances() == pytest.approx(
        reference_forest.importances()
    )


def test_one_vs_rest_trunk_splits_do_not_recount_remaining_rows(
    spark, rows, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)

    class CountingCandidates(Candidates):
        def histograms(self, codes, rows, counts, stats):
            row_counter.add(len(rows))
            return super().histograms(codes, rows, counts, stats)

    shops_df = rows.selectExpr(
        "size", "series", "string(id % 100) AS shop", "id % 100 AS amount"
    )
    monkeypatch.setattr(growing, "Candidates", CountingCandidates)
    monkeypatch.setattr(growing, "ROWS_PER_BRANCH", 6000)
    fitted = fit_forest(
        shops_df, REGRESSION_SPEC.using(shops_df.columns[:3]), ForestSettings(1, 8, 16)
    )
    assert len(fitted.model.getOrDefault("outline")["trees"][0]["trunk"]) == 17
    assert 6000 < row_counter.value < shops_df.count()


def test_scores_are_independent_of_partitioning_and_task_size(
    rows, unseen, scores, monkeypatch
):
    refitted = fit_forest(
        rows.filter("id >= 3000").repartition(3, "size"), REGRESSION_SPEC, SETTINGS
    )
    monkeypatch.setattr(stored_forest, "BYTES_PER_GROUP", 12_000)
    monkeypatch.setattr(stored_forest, "VISITS_PER_TASK", 4000)
    monkeypatch.setattr(stored_forest, "ROWS_PER_BLOCK", 1000)
    assert _scores(refitted.predict(unseen)) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    ("label", "n_bytes"), [(1, 2), (-300, 3), (10**6, 5), (0.1, 9), (1e12, 9)]
)
def test_bagged_rows_use_compact_lossless_dtypes(spark, label, n_bytes):
    counts_df = spark.range(0, 200, 1, 1).selectExpr(
        f"unhex(hex(id)) AS {growing.CODES}", f"double({label}) AS label", "1L AS count"
    )
    examples = growing.BinnedExamples(Bins([199], [None]), counts_df)
    ((codes, weights, label_sums),) = examples.bagged(num_trees=4, seed=1).collect()
    assert codes.ravel().tolist() == list(range(200))
    assert weights.nbytes + label_sums.nbytes == 200 * 4 * n_bytes
    assert weights.mean() == pytest.approx(1, abs=0.15)
    assert np.array_equal(label_sums, weights.astype(float) * label)


def test_feature_subsets_share_bins_and_match_standalone_fits(rows, monkeypatch):
    extended_df = rows.selectExpr("*", "string(id % 300) AS shop", "'same' AS constant")
    design = REGRESSION_SPEC.using(["size", "constant", "shop", "series", "kind"])
    training_set = TrainingSet.prepare(extended_df, design)
    settings = ForestSettings(2, 5, 16)
    subsets = [
        training_set.using(features)
        for features in (["kind", "series"], design.inputs[:3])
    ]
    fit_calls, original_fit = [], Bins.fit
    monkeypatch.setattr(
        Bins, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    forests = [subset.fit(settings) for subset in subsets]
    assert len(fit_calls) == 1

    scoring_df = extended_df.filter("id < 500")
    training_args = (training_set.n_rows, training_set.rows)
    for fitted in forests:
        standalone_set = TrainingSet(
            fitted.design, fitted.encoder, fitted.label_range, *training_args
        )
        assert _scores(fitted.predict(scoring_df)) == _scores(
            standalone_set.fit(settings).predict(scoring_df)
        )
    constant_forest = training_set.using(["constant"]).fit(settings)
    assert len(set(_scores(constant_forest.predict(scoring_df)).values())) == 1


def test_predict_handles_unseen_duplicate_null_and_empty_input(spark, forest):
    schema = "id int, size int, kind string, series array<double>"
    edge_cases = [(1, 999, "new", [1.0, 2.0])] * 2 + [
        (2, None, "1", [1.0, 2.0]),
        (3, 1, "1", None),
    ]
    scoring_df = spark.createDataFrame(edge_cases, schema)
    actual = sorted(
        (row.id, row.prediction is None) for row in forest.predict(scoring_df).collect()
    )
    assert actual == [(1, False), (1, False), (2, True), (3, True)]
    assert forest.predict(scoring_df.limit(0)).isEmpty()


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_stored_forest_scores_without_shuffle(forest, unseen):
    assert "Exchange" not in _get_executed_plan(forest.predict(unseen))


def test_large_forest_scores_are_not_broadcast(forest, unseen, scores, monkeypatch):
    monkeypatch.setattr(stored_forest, "BYTES_PER_GROUP", 6000)
    predictions_df = forest.predict(unseen)
    assert "SortMergeJoin" in _get_executed_plan(
        predictions_df
    ) and "Broadcast" not in _get_executed_plan(predictions_df)
    assert _scores(predictions_df) == pytest.approx(scores, rel=1e-12)
    assert forest.predict(unseen.limit(0)).isEmpty()

    monkeypatch.setattr(stored_forest, "JOIN_ROWS_PER_TASK", 1)
    duplicated_rows = (
        forest.predict(unseen.union(unseen)).select("id", "prediction").collect()
    )
    assert len(duplicated_rows) == 2 * len(scores)
    assert all(
        score == pytest.approx(scores[key], rel=1e-12) for key, score in duplicated_rows
    )


def test_broadcast_and_shuffle_scoring_match_for_multi_branch_trees(
    rows, unseen, monkeypatch
):
    monkeypatch.setattr(growing, "ROWS_PER_BRANCH", 3000)
    monkeypatch.setattr(stored_forest, "BYTES_PER_GROUP", 6000)
    fitted = fit_forest(rows, REGRESSION_SPEC, ForestSettings(3, 9, 16))
    shuffled_df = fitted.predict(unseen)
    monkeypatch.setattr(stored_forest, "GROUPS_PER_BROADCAST", 100)
    broadcast_df = fitted.predict(unseen)
    assert "Join" in _get_executed_plan(
        shuffled_df
    ) and "Join" not in _get_executed_plan(broadcast_df)
    assert _scores(broadcast_df) == _scores(shuffled_df)


def test_stored_forest_save_and_load_preserves_predictions(
    spark, forest, unseen, scores, tmp_path
):
    forest.save(spark, f"{tmp_path}/model")
    loaded = Forest.load(spark, f"{tmp_path}/model")
    assert all(str(tmp_path) in path for path in loaded.model.branches.inputFiles())
    assert _scores(loaded.predict(unseen)) == scores


def test_streaming_predictions_match_batch(spark, forest, unseen, scores, tmp_path):
    unseen.write.parquet(f"{tmp_path}/in")
    predictions_df = forest.predict(
        spark.readStream.schema(unseen.schema).parquet(f"{tmp_path}/in")
    )
    writer = predictions_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert _scores(spark.read.parquet(f"{tmp_path}/out")) == scores
