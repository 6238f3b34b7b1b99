"""Tests that physical plans prune unused columns and avoid unnecessary shuffles."""

import re

import pytest

from grovecast.plans.sales import reports as sales_reports
from grovecast.plans.sensor import channels, recordings
from grovecast.plans.traffic import reports as traffic_reports
from grovecast.sources.tables import repartition_if_needed
from tests.support import plan_of, session_settings


@pytest.mark.parametrize(
    ("report", "columns_per_scan", "n_shuffles"),
    [
        (traffic_reports.time_features, [6, 5], 0),
        (traffic_reports.congestion_profile, [5], 1),
        (sales_reports.top_rows, [6], 0),
        (sales_reports.value_counts, [3], 1),
        (sales_reports.feature_vectors, [4, 4], 0),
        (recordings.packed_model_channels, [9], 1),
        (recordings.sequence_audit, [16], 1),
        (recordings.summaries, [14], 1),
        (channels.bin_edges, [13], 2),
        (channels.label_correlation, [14, 2], 3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_pruning_and_shuffle_count(
    spark, small_dir, report, columns_per_scan, n_shuffles
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(report(spark, small_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [schema.count(":") for schema in read_schemas] == columns_per_scan
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles


def test_store_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(store,O'Neil)" in plan_of(
        sales_reports.store_rows(spark, small_dir, "O'Neil")
    )


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_needed(df) is df
