"""Tests that labels are never broadcast, even from a small file, since they scale with the recordings."""

import pytest

from grovecast.plans.sensor import data
from tests.support import plan_of


def test_sequences_join_labels_without_broadcast(spark, awkward_dir):
    training_df = data.load_training_sequences(spark, awkward_dir)
    input_dfs = data.load_readings(spark, awkward_dir), data.labels(spark, awkward_dir)
    assessed_df = data.assessed_sequences(*input_dfs)
    for plan in map(plan_of, (training_df, assessed_df)):
        assert "Broadcast" not in plan and plan.count("Exchange ") == 2
    expected = (
        assessed_df.filter("status = 'ok'").select(*training_df.columns).collect()
    )
    assert expected and sorted(training_df.collect()) == sorted(expected)
