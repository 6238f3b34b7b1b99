"""Tests for forest training, encoding, tuning and selection on synthetic data with a known signal."""

from dataclasses import replace
from pathlib import Path
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from grovecast.models import encoder
from grovecast.models.design import Design
from grovecast.models.forecast import tune_and_score
from grovecast.models.forest import Forest, ForestSettings, fit_forest
from grovecast.models.intervals import conformal_margin
from grovecast.operators.splitting import assign_fold, assign_role
from grovecast.sources.tables import create_small_dataframe
from grovecast.storage import materialize

SCHEMA = "id int, size int, noise int, kind string, amount int, is_large int"
REGRESSION_SPEC = Design(("size", "noise", "kind"), "amount")
CLASSIFICATION_SPEC = Design(("size", "noise", "kind"), "is_large", classify=True)
SMALL_FOREST_SETTINGS = ForestSettings(num_trees=11, max_depth=4, max_bins=8)


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = Random(4), []
    for row_id in range(900):
        size = rng.randrange(8)
        kind = rng.choice("aabbbc")
        amount = 10 * size + 30 * (kind == "a") + rng.randrange(5)
        records.append((row_id, size, rng.randrange(3), kind, amount, int(amount > 50)))
    df = create_small_dataframe(spark, records, SCHEMA)
    return materialize(
        df.withColumns({"fold": assign_fold("id"), "role": assign_role("id")})
    )


@pytest.fixture(
    scope="module",
    params=[REGRESSION_SPEC, CLASSIFICATION_SPEC],
    ids=["amount", "class"],
)
def forest(request, rows):
    return fit_forest(rows, request.param, SMALL_FOREST_SETTINGS)


def _scores(forest: Forest, rows) -> dict:
    return dict(forest.predict(rows).select("id", forest.design.score).collect())


def test_encoder_concatenates_features(spark):
    schema = "kind string, flag boolean, series array<double>, same string"
    training_rows = [(kind, True, [0.0, 0.0], "x") for kind in "cbba"]
    training_df = create_small_dataframe(spark, training_rows, schema)
    fitted = encoder.Encoder.fit(training_df, training_df.columns)
    assert fitted.widths == {"kind": 2, "flag": 1, "series": 2, "same": 0}

    scoring_df = create_small_dataframe(
        spark, [(kind, kind == "a", [7.0, 8.0], "y") for kind in "bacz"], schema
    )
    assert [
        row[0]
        for row in fitted.encode(scoring_df)
        .select(vector_to_array("features"))
        .collect()
    ] == [
        [1, 0, 0, 7, 8],
        [0, 1, 1, 7, 8],
        [0, 0, 0, 7, 8],
        [0, 0, 0, 7, 8],
    ]


def test_rejects_vocabulary_exceeding_max_categories(rows):
    with pytest.raises(ValueError, match="too many for one-hot"):
        fit_forest(
            rows, replace(REGRESSION_SPEC, max_categories=2), SMALL_FOREST_SETTINGS
        )


def test_rejects_unseen_categories_when_configured(rows):
    training_df = rows.filter("kind != 'c'")
    forest = fit_forest(
        training_df, replace(REGRESSION_SPEC, refuse_unseen=True), SMALL_FOREST_SETTINGS
    )
    assert len(_scores(forest, training_df)) == training_df.count()
    with pytest.raises(Exception, match="Unseen kind: c"):
        _scores(forest, rows)


def test_encoder_rejects_array_length_mismatch(spark):
    series_df = create_small_dataframe(
        spark, [([1.0, 2.0],), ([1.0],)], "series array<double>"
    )
    with pytest.raises(Exception, match="Every series must hold 2 values"):
        encoder.Encoder.fit(series_df, ["series"]).encode(series_df).collect()


def test_forest_learns_the_signal(forest, rows):
    assert forest.num_trees == SMALL_FOREST_SETTINGS.num_trees
    metric = forest.design.metric(forest.predict(rows))
    assert metric > 0.95 if forest.design.classify else metric < 12
    importances = forest.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["size"] > importances["kind"] > importances["noise"]


def test_prediction_is_the_mean_over_all_trees(forest, rows):
    vector = forest.encoder.encode(rows.filter("id = 5")).first().features
    tree_predictions = [
        (
            tree.predictProbability(vector)[1]
            if forest.design.classify
            else tree.predict(vector)
        )
        for tree in forest.model.trees
    ]
    assert _scores(forest, rows)[5] == pytest.approx(np.mean(tree_predictions))
    assert forest.model.getPredictionCol() == "prediction"


def test_prediction_is_null_only_for_missing_features(spark, forest):
    unseen_rows = [(1, 3, 0, "unseen"), (2, 99, 0, "a")]
    incomplete_rows = [(3, None, 0, "a"), (4, 3, 0, None), (5, 3, 0, "")]
    scoring_df = create_small_dataframe(
        spark, unseen_rows + incomplete_rows, "id int, size int, noise int, kind string"
    )
    scores = _scores(forest, scoring_df)
    assert [row_id for row_id, score in scores.items() if score is None] == [3, 4, 5]


def test_save_and_load_preserves_predictions(spark, forest, rows, tmp_path):
    forest.save(spark, f"{tmp_path}/model")
    loaded = Forest.load(spark, f"{tmp_path}/model")
    assert (loaded.design, loaded.encoder) == (forest.design, forest.encoder)
    assert _scores(loaded, rows) == _scores(forest, rows)
    with pytest.raises(FileExistsError):
        forest.save(spark, f"{tmp_path}/model")


def test_forest_is_independent_of_input_partitioning(forest, rows):
    refitted = fit_forest(
        rows.repartition(7, "noise", "id"), forest.design, SMALL_FOREST_SETTINGS
    )
    assert _scores(refitted, rows) == _scores(forest, rows)


@pytest.mark.parametrize(
    ("design", "condition", "score"),
    [
        (REGRESSION_SPEC, "false", None),
        (REGRESSION_SPEC, "amount = 42", 42),
        (REGRESSION_SPEC.using(["kind"]), "amount = 42 AND kind = 'a'", 42),
        (CLASSIFICATION_SPEC, "is_large = 0", 0),
        (CLASSIFICATION_SPEC, "is_large = 1", 1),
        (CLASSIFICATION_SPEC.using(["kind"]), "is_large = 1 AND kind = 'a'", 1),
    ],
)
def test_empty_or_constant_label_training_data(rows, design, condition, score):
    assert set(
        _scores(
            fit_forest(rows.filter(condition), design, SMALL_FOREST_SETTINGS), rows
        ).values()
    ) == {score}


@pytest.mark.parametrize("design", [REGRESSION_SPEC, CLASSIFICATION_SPEC])
def test_single_training_row(rows, design):
    single_row_df = rows.filter("id = 0")
    scores = _scores(fit_forest(single_row_df, design, SMALL_FOREST_SETTINGS), rows)
    assert set(scores.values()) == {single_row_df.first()[design.label]}


def test_predicts_rare_category_in_large_dataset(spark):
    imbalanced_df = spark.range(600_000).selectExpr(
        "id", "if(id < 50, 'rare', 'usual') AS kind", "if(id < 50, 100, 0) AS amount"
    )
    forest = fit_forest(
        imbalanced_df, Design(("kind",), "amount"), ForestSettings(30, 30, 32)
    )
    assert _scores(forest, imbalanced_df.filter("id IN (0, 50)")) == {0: 100, 50: 0}


def test_holdout_fraction_and_fold_count_are_configurable(rows):
    result = tune_and_score(
        rows,
        rows,
        "id",
        REGRESSION_SPEC,
        [SMALL_FOREST_SETTINGS],
        holdout_share=0.5,
        n_folds=2,
    )
    assert (
        len(result.trials[0].fold_metrics) == 2 and 400 < result.holdout.count() < 500
    )


@pytest.mark.parametrize(("n_rows", "margin"), [(8, None), (9, 0.9), (19, 1.8)])
def test_conformal_margin_is_an_exact_order_statistic(spark, n_rows, margin):
    holdout_df = spark.range(1, n_rows + 1).selectExpr(
        "10 + id AS amount", "10D AS prediction"
    )
    assert conformal_margin(holdout_df, "amount", 0.9) == margin


def _stub_with_fixed_metrics(
    auc_by_features: dict[str, float | None],
) -> SimpleNamespace:
    def compare(feature_sets):
        return [auc_by_features["".join(features)] for features in feature_sets]

    return SimpleNamespace(design=CLASSIFICATION_SPEC.using("abc"), compare=compare)
