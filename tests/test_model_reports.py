"""Tests for reports that fit forests: metrics match the rows, and forests beat a mean baseline."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import VectorUDT
from grovecast.plans.sales import sql as sales_sql
from grovecast.plans.sensor import data as sensor_data
from grovecast.plans.sensor import recordings
from grovecast.plans.sensor import sql as sensor_sql
from grovecast.plans.traffic import sql as traffic_sql
from tests.support import run_sql


def _query_traffic(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, f"WITH {traffic_sql.PREPARED} {query}")


def _query_sales(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, f"WITH {sales_sql.PREPARED} {query}")


def _get_training_states(data_dir: str) -> dict[int, int]:
    vectors = run_sql(data_dir, sensor_sql.FEATURE_VECTORS)
    return {sequence: label for sequence, _, label in vectors if label is not None}


def _rmse(rows, label_col: str) -> float:
    return math.sqrt(np.mean([(row.prediction - row[label_col]) ** 2 for row in rows]))


def _auc(rows) -> float:
    score_diffs = [
        p.probability - n.probability
        for p in rows
        if p.state
        for n in rows
        if not n.state
    ]
    return (1 + np.mean(np.sign(score_diffs))) / 2


def test_converts_channels_to_ml_vectors(spark, awkward_dir):
    uploads_df = sensor_data.load_uploaded_sequences(spark, awkward_dir).filter(
        "is_complete"
    )
    vectors_df = recordings.to_channel_vectors(uploads_df)
    assert vectors_df.schema["features"].dataType == VectorUDT()
    assert [row.features.size for row in vectors_df.collect()] == [30] * 12
