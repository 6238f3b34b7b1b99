"""Tests for generic operators against brute-force references and on skewed data."""

from collections import Counter
from random import Random
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from grovecast.operators import (
    correlation,
    encoding,
    metrics,
    ordering,
    sequences,
    skew,
)
from grovecast.operators.reshape import union_datasets
from grovecast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, plan_of


def _largest_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _make_skewed_df(spark):
    key = F.when(F.col("id") % 4 == 0, F.col("id") % 400).otherwise(7)
    return spark.range(4000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    df = _make_skewed_df(spark).union(
        create_small_dataframe(spark, [(None,)] * 30, "key bigint")
    )
    lookup_df = create_small_dataframe(
        spark, [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, name string"
    )
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in plan_of(joined_df)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    df = _make_skewed_df(spark)
    lookup_df = spark.range(400).toDF("key").withColumn("one", F.lit(1))
    assert _largest_partition_fraction(df.join(lookup_df, "key")) > 0.75
    assert (
        _largest_partition_fraction(skew.lookup_join(df, lookup_df, ["key"], "inner"))
        < 0.3
    )


def test_lookup_broadcast_threshold_accounts_for_string_length(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    for length, strategy in [(10, "BroadcastHashJoin"), (2000, "SortMergeJoin")]:
        lookup_df = create_small_dataframe(
            spark, [(1, "x" * length)], "id bigint, name string"
        )
        assert strategy in plan_of(skew.lookup_join(spark.range(3), lookup_df, ["id"]))


def test_large_groups_are_never_routed_to_small_group_handler(spark, as_if_huge):
    def make_group_counter(route: str):
        return lambda df: df.groupBy("key", F.lit(route).alias("path")).count()

    counts_df = skew.apply_by_group_size(
        _make_skewed_df(spark),
        "key",
        small=make_group_counter("small"),
        large=make_group_counter("large"),
    )
    assert Counter((row.path, row["count"]) for row in counts_df.collect()) == {
        ("small", 10): 100,
        ("large", 3000): 1,
    }


def test_row_indexes_and_percentiles_are_correct_across_ranges(spark, as_if_huge):
    rng = Random(1)
    groups = {
        "big": [rng.randrange(300) for _ in range(1000)],
        "pair": [9, 4],
        "one": [5],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, "name string, value int")

    indexed_df = ordering.with_row_index(df, "position", ["name"], [F.desc("value")])
    expected = [
        (name, value, position)
        for name, values in groups.items()
        for position, value in enumerate(sorted(values, reverse=True))
    ]
    assert_same_rows(indexed_df.collect(), expected)
    percentiles_df = ordering.lower_percentiles(
        df, ["name"], "value", {"median": 50, "top": 100}
    )
    expected = [(name, len(v), median_low(v), max(v)) for name, v in groups.items()]
    assert_same_rows(percentiles_df.collect(), expected)


def test_balanced_ranges_split_hot_key(spark, as_if_huge):
    range_sizes_df = (
        ordering.assign_balanced_ranges(_make_skewed_df(spark), "key")
        .groupBy(ordering.RANGE_ID)
        .count()
    )
    assert max(size for _, size in range_sizes_df.collect()) < 1000


def test_weighted_auc_matches_pairwise_reference(spark, as_if_huge):
    rng = Random(2)
    rows = [
        (n % 2, rng.randrange(40) / 8 + n % 2, rng.randrange(1, 5)) for n in range(300)
    ]
    pairs = [(p[1] - n[1], p[2] * n[2]) for p in rows if p[0] for n in rows if not n[0]]
    expected = sum(w * (1 + np.sign(diff)) / 2 for diff, w in pairs) / sum(
        w for _, w in pairs
    )
    df = create_small_dataframe(
        spark, [*rows, (1, None, 9)], "label int, score double, weight int"
    )
    auc = metrics.roc_auc(df, "label", "score", weight=F.col("weight")).first().auc
    assert auc == pytest.approx(expected, abs=1e-12)


def test_metrics_match_hand_computed_values(spark):
    scores_df = create_small_dataframe(
        spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double"
    )
    assert metrics.roc_auc(scores_df, "label", "score").first() == (2, 2, 0.875)
    assert metrics.roc_auc(scores_df.filter("label = 1"), "label", "score").first() == (
        2,
        0,
        None,
    )
    assert metrics.roc_auc(scores_df.limit(0), "label", "score").first() == (0, 0, None)

    predictions_df = create_small_dataframe(
        spark, [(1, 1.0), (2, 2.0), (3, 6.0)], "label int, prediction double"
    )
    errors = predictions_df.agg(metrics.rmse("label"), metrics.mae("label")).first()
    assert errors == pytest.approx((3**0.5, 1.0))


def test_threshold_curve_is_exact_at_boundaries(spark):
    thresholds = [percent / 100 for percent in range(101)]
    just_below = [float(np.nextafter(value, 0)) for value in thresholds]
    rows = [(1, value) for value in thresholds] + [(0, value) for value in just_below]
    curve_df = metrics.threshold_curve(
        create_small_dataframe(spark, rows, "label int, p double"), "label", "p"
    )
    assert sorted(curve_df.collect()) == [
        (
            percent,
            101,
            101,
            *[
                sum(p >= percent / 100 for p in probs)
                for probs in (thresholds, just_below)
            ],
        )
        for percent in range(101)
    ]


def test_correlation_skips_incomplete_pairs_and_constants(spark):
    rows = [(1, 1.0, 0.1), (2, 2.0, 0.1), (3, 4.0, 0.1), (4, None, 0.1), (5, 7.0, 0.1)]
    features_df = create_small_dataframe(
        spark, rows, "key int, varied double, constant double"
    )
    labels_df = create_small_dataframe(
        spark, [(1, 1), (2, 3), (3, 4), (4, 9), (5, None)], "key int, label int"
    )
    correlation_df = correlation.label_correlation(
        features_df, labels_df, "key", ["varied", "constant"], "label"
    )
    assert_same_rows(
        correlation_df.collect(), [("varied", 5, 3, 13 / 14), ("constant", 5, 4, None)]
    )


def test_one_hot_drops_last_category_and_encodes_unseen_as_zeros(spark):
    training_df, scoring_df = (
        create_small_dataframe(spark, zip(names), "name string")
        for names in ("bbca", "abcz")
    )
    vectors = encoding.build_feature_vectors(scoring_df, training_df, ["name"])
    indices, _ = vectors.sparse()
    encoded_df = vectors.rows.select(
        "name", vectors.dense(), indices, vectors.has_unseen()
    )
    assert sorted(encoded_df.collect()) == [
        ("a", [0.0, 1.0], [1], False),
        ("b", [1.0, 0.0], [0], False),
        ("c", [0.0, 0.0], [], False),
        ("z", [0.0, 0.0], [], True),
    ]


def test_pack_readings_sorts_by_step_and_preserves_nulls(spark):
    readings = [(1, 7, 2, 1.0), (1, 9, 0, None), (1, 7, 1, 3.0)]
    df = create_small_dataframe(
        spark, readings, "sequence int, subject int, step int, level double"
    )
    assert sequences.pack_readings(df, ["level"]).collect() == [
        (1, 9, 0, 3, [0, 1, 2], [None, 3.0, 1.0])
    ]


def test_union_datasets_ignores_target_in_scoring_data(spark):
    df = create_small_dataframe(spark, [(1, 50)], "row_id int, congestion int")
    for scoring_df in (df, df.drop("congestion")):
        combined_df = union_datasets(df, scoring_df, "congestion")
        assert combined_df.collect() == [("train", 1, 50), ("score", 1, None)]
