"""Test that approximate reports stay within error bounds and data splits are reproducible."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from grovecast.operators import metrics, sketches, splitting
from grovecast.plans.inputs import reports as input_reports
from grovecast.plans.sales import reports as sales_reports
from grovecast.plans.sales import steps as sales_steps
from grovecast.plans.sensor import channels, recordings
from grovecast.plans.sensor import sql as sensor_sql
from grovecast.plans.traffic import reports as traffic_reports
from grovecast.plans.traffic import sql as traffic_sql
from grovecast.sources.schemas import CHANNELS
from grovecast.sources.tables import create_small_dataframe
from tests.support import run_sql, read_table_rows, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_near_quantile(estimate, values, probability: float, rank_error: float):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def _assert_fold_proportions(folds: list[int | None]):
    counts, n = Counter(folds), len(folds)
    for fold, prob in {None: 0.1, 0: 0.3, 1: 0.3, 2: 0.3}.items():
        assert abs(counts[fold] - n * prob) <= 2 + 5 * math.sqrt(n * prob * (1 - prob))


def test_distinct_estimates_are_exact_at_low_cardinality(spark, data_dir):
    rows = input_reports.distinct_estimates(spark, data_dir).collect()
    assert len(rows) == 12
    for table, column, *counts in rows:
        exact = run_sql(
            data_dir, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert [tuple(counts)] == exact


def test_high_cardinality_estimate_is_independent_of_duplicates_and_partitioning(spark):
    ids_df = spark.range(300_000)
    variants = [
        ids_df.coalesce(1),
        ids_df.union(ids_df.filter("id % 3 = 0")).repartition(5),
    ]
    (estimate,) = {
        sketches.distinct_estimates(df, ["id"]).first()[-1] for df in variants
    }
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_bin_edges(spark, data_dir):
    rows = sorted(channels.bin_edges(spark, data_dir).collect())
    for channel in CHANNELS:
        readings = run_sql(
            data_dir, f"SELECT {channel} FROM sensor_train WHERE isfinite({channel})"
        )
        values, edges = [value for (value,) in readings], [
            r for r in rows if r.channel == channel
        ]
        assert [row.edge_no for row in edges] == (list(range(1, 28)) if values else [])
        assert [row.edge for row in edges] == sorted(row.edge for row in edges)
        for row in edges:
            assert row.n_values == len(values)
            _assert_near_quantile(row.edge, values, row.edge_no / 28, 0.001)


def test_congestion_quantiles(spark, data_dir):
    sql = f"""
        WITH {traffic_sql.PREPARED}
        SELECT x, y, direction, list(congestion) FROM usable GROUP BY ALL
    """
    values_by_roadway = {row[:3]: row[3] for row in run_sql(data_dir, sql)}
    rows = traffic_reports.congestion_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.n_rows for row in rows} == {
        key: len(v) for key, v in values_by_roadway.items()
    }
    for row in rows:
        for estimate, probability in zip(row[4:], (0.1, 0.5, 0.9)):
            _assert_near_quantile(
                estimate, values_by_roadway[row[:3]], probability, 0.01
            )


def test_auc_estimate(spark, data_dir):
    estimates = sorted(channels.auc_estimate(spark, data_dir).collect())
    exact = sorted(run_sql(data_dir, sensor_sql.READING_AUC))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], abs=0.0015
    )


def test_auc_estimate_with_class_imbalance_outliers_and_ties(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(40_000) < 0.002).astype(int)
    scores_with_outliers = np.where(
        rng.random(40_000) < 0.01, 1e300, rng.normal(labels) * 1e-9
    )
    scores_with_ties = np.where(rng.random(40_000) < 0.6, 0.0, rng.normal(labels))
    rows = zip(
        labels.tolist(), scores_with_outliers.tolist(), scores_with_ties.tolist()
    )
    df = create_small_dataframe(
        spark, rows, "label int, spiked double, tied double"
    ).repartition(16)
    for row in metrics.binned_roc_auc(df, "label", ["spiked", "tied"]).collect():
        exact = metrics.roc_auc(df, "label", row.column_name).first().auc
        assert row.auc_estimate == pytest.approx(exact, abs=0.0015)


def test_split_is_proportional_across_id_ranges_and_depends_on_seed(spark):
    ids_df = spark.range(10**10, 10**10 + 20_000)
    rows = splitting.with_role_and_fold(ids_df, "id").collect()
    assert all((row.role == "holdout") == (row.fold is None) for row in rows)
    for start in range(0, len(rows), 2000):
        _assert_fold_proportions([row.fold for row in rows[start : start + 2000]])
    assert rows != splitting.with_role_and_fold(ids_df, "id", seed=1).collect()


def test_traffic_split_is_independent_of_row_order_and_file_layout(
    spark, medium_dir, tmp_path
):
    traffic_rows = read_table_rows(medium_dir, "traffic_train")
    split = sorted(traffic_reports.holdout_split(spark, medium_dir).collect())
    assert {row.row_id: row.n_rows for row in split} == Counter(
        row[0] for row in traffic_rows
    )
    _assert_fold_proportions([row.fold for row in split])
    reordered_dir = write_tables(tmp_path, {"traffic_train": traffic_rows[::-1]})
    assert (
        sorted(traffic_reports.holdout_split(spark, reordered_dir).collect()) == split
    )


def test_sales_split_assigns_duplicates_the_same_role(spark, medium_dir):
    roles = sales_steps.row_roles(spark, medium_dir).collect()
    assert len(roles) == len(read_table_rows(medium_dir, "retail_train"))
    assert len(set(roles)) == len(dict(roles))
    assert np.mean([row.role == "holdout" for row in roles]) == pytest.approx(
        0.1, abs=0.02
    )


def test_each_subject_is_assigned_to_a_single_split(spark, data_dir):
    rows = recordings.subject_split(spark, data_dir).collect()
    sequence_subjects = run_sql(
        data_dir, "SELECT sequence, min(subject) FROM sensor_train GROUP BY 1"
    )
    assert sorted(row[:2] for row in rows) == sorted(sequence_subjects)
    assignments = {row[1:] for row in rows}
    assert len(assignments) == len({row.subject for row in rows})
    _assert_fold_proportions([fold for *_, fold in assignments])


def test_fold_category_index(spark, data_dir):
    groups = defaultdict(list)
    validation_counts = Counter()
    for row in sales_reports.fold_category_index(spark, data_dir).collect():
        assert row.n_train + row.n_validation == row.n_rows
        groups[row.fold, row.column_name].append(row)
        validation_counts[row.column_name, row.value] += row.n_validation

    sales = read_table_rows(data_dir, "retail_train")
    pairs = [
        pair
        for row in sales
        for pair in (("store", row[3]), ("product", row[4]))
        if pair[1]
    ]
    assert validation_counts == Counter(pairs)
    assert sum(map(len, groups.values())) == 3 * len(validation_counts)
    for rows in groups.values():
        rows.sort(key=lambda row: (-row.n_train, row.value))
        assert [r.code for r in rows] == [
            n if r.n_train else None for n, r in enumerate(rows)
        ]
