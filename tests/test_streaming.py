"""Test that streaming results match batch results despite late data, restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from grovecast import storage
from grovecast.models.forest import ForestSettings, fit_forest
from grovecast.plans.traffic import data as traffic_data
from grovecast.plans.traffic import sql as traffic_sql
from grovecast.sources.schemas import TRAFFIC_TRAIN
from grovecast.sources.tables import create_small_dataframe, stream_table
from grovecast.storage import CheckpointStore
from grovecast.streaming import retraining, sales, sensor, sql, store, traffic
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_parquet_file,
    plan_of,
    run_sql,
    read_table_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=5, max_depth=5, max_bins=24)


def _crash_once(run_job, monkeypatch, *, after_commit: bool) -> None:
    """Run the job and simulate a crash just before or after its first write commits."""
    original_writing = CheckpointStore.writing

    @contextmanager
    def write_and_crash(checkpoint_store, name):
        with original_writing(checkpoint_store, name) as output_dir:
            yield output_dir
            if not after_commit:
                raise InterruptedError("staged crash")
        raise InterruptedError("staged crash")

    with monkeypatch.context() as patch:
        patch.setattr(CheckpointStore, "writing", write_and_crash)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            run_job()


@pytest.mark.parametrize(
    ("stream", "table", "expected"),
    [
        (traffic.streamed_features, "traffic_train", sql.TRAFFIC_FEATURES),
        (sales.streamed_monthly_totals, "retail_train", sql.MONTHLY_TOTALS),
        (sensor.streamed_packing, "sensor_score_lines", sql.PACKED_UPLOADS),
        (sensor.streamed_correlations, "sensor_train", sql.CORRELATIONS),
    ],
    ids=["features", "totals", "packing", "correlations"],
)
def test_handles_late_rows_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, stream, table, expected
):
    def run_job():
        return stream(spark, str(tmp_path), f"{tmp_path}/job")

    rows = awkward.TABLES[table]
    append_parquet_file(tmp_path, "sensor_labels", awkward.TABLES["sensor_labels"])
    append_parquet_file(tmp_path, table, rows[0::3])
    run_job()
    append_parquet_file(tmp_path, table, rows[1::3])
    _crash_once(run_job, monkeypatch, after_commit=False)
    _crash_once(run_job, monkeypatch, after_commit=True)
    append_parquet_file(tmp_path, table, rows[2::3])
    assert_matches_sql(run_job(), expected, awkward_dir)
    assert_matches_sql(run_job(), expected, awkward_dir)


def test_rows_with_unparseable_timestamps_are_quarantined_unchanged(
    spark, small_dir, tmp_path
):
    features_df = traffic.streamed_features(spark, small_dir, str(tmp_path))
    assert_matches_sql(features_df, sql.TRAFFIC_FEATURES, small_dir)
    invalid_rows_sql = f"""
        WITH {traffic_sql.PREPARED}
        SELECT row_id, time, x, y, direction, congestion FROM history WHERE observed_at IS NULL
    """
    quarantined_rows = (
        traffic.open_quarantine_table(spark, str(tmp_path)).read().collect()
    )
    assert_same_rows(quarantined_rows, run_sql(small_dir, invalid_rows_sql))


def test_stored_table_upserts_and_pushes_down_key_filters(spark, tmp_path):
    schema = "id bigint, name string"
    table = store.StoredTable(spark, str(tmp_path), schema, key=["id"])
    assert table.read().collect() == []
    table.write(
        create_small_dataframe(spark, [(1, "old"), (2, "old"), (9, "old")], schema), 9
    )
    table.write(create_small_dataframe(spark, [(2, "new")], schema), 10)
    table.write(create_small_dataframe(spark, [(2, "replayed")], schema), 10)

    assert dict(table.read().collect()) == {1: "old", 2: "new", 9: "old"}
    assert dict(table.read(before=10).collect())[2] == "old"
    pruned_df = table.read_around(spark.range(2, 5))
    assert pruned_df.collect() == [(2, "new")]
    assert "GreaterThanOrEqual(id,2)" in plan_of(pruned_df)


def test_late_row_lookup_prunes_partitions_without_relisting(
    spark, tmp_path, monkeypatch
):
    table = store.StoredTable(spark, str(tmp_path), "id bigint", range_width=10)
    monkeypatch.delattr(storage, "list_names")
    for batch_id in range(3):
        table.write(
            spark.range(30 * batch_id, 30 * batch_id + 30, numPartitions=1), batch_id
        )
    pruned_df = table.read_around(
        create_small_dataframe(spark, [(13,), (88,), (95,)], "id bigint")
    )
    scanned_partitions = {Path(file).parent.name for file in pruned_df.inputFiles()}
    assert scanned_partitions == {"key_range=1", "key_range=8"}
    assert {13, 88} <= {row.id for row in pruned_df.collect()}


@pytest.mark.parametrize("key", [(), ("id",)])
def test_compaction_preserves_rows(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 2)
    schema = "id bigint, written_by int"
    rows = [(batch_id % 3, batch_id) for batch_id in range(5)]
    table = store.StoredTable(spark, str(tmp_path), schema, key)
    for row in rows:
        table.write(create_small_dataframe(spark, [row], schema), row[1])

    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    for before in (3, 5):
        expected = dict(rows[:before]).items() if key else rows[:before]
        assert sorted(table.read(before).collect()) == sorted(expected)
    assert table.batch(1).collect() == [rows[1]]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    sale = (1, "2021-03-07", "Here", "Depot", "A", 5)
    append_parquet_file(tmp_path, "retail_train", [sale])
    sales.streamed_monthly_totals(spark, str(tmp_path), f"{tmp_path}/job")
    append_parquet_file(tmp_path, "retail_train", [sale])
    os.utime(tmp_path / "retail_train.parquet" / "part-001.parquet", (10**9, 10**9))
    totals_df = sales.streamed_monthly_totals(spark, str(tmp_path), f"{tmp_path}/job")
    assert totals_df.collect() == [(2021, 3, 2, 10)]


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    sale = (1, "2021-03-07", "Here", "Depot", "A", 5)
    job_dir = f"{tmp_path}/job"
    totals_table = sales.open_totals_table(spark, job_dir)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            sales.streamed_monthly_totals, spark, str(tmp_path), job_dir, "1 second"
        )
        try:
            for n_rows in (1, 2):
                append_parquet_file(tmp_path, "retail_train", [sale])
                deadline = time.monotonic() + 120
                while totals_table.read().filter(f"n_rows = {n_rows}").isEmpty():
                    assert time.monotonic() < deadline and not job.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_scoring_reuses_model_across_restarts(spark, awkward_dir, tmp_path):
    train_df = traffic_data.filter_trainable(traffic_data.history(spark, awkward_dir))
    forest = fit_forest(train_df, traffic_data.MODEL_SPEC, SMALL_FOREST_SETTINGS)
    fit_only_once = [forest].pop

    requests = awkward.TABLES["traffic_score"]
    for request_batch in (requests[::2], requests[1::2]):
        append_parquet_file(tmp_path, "traffic_score", request_batch)
        stream_df = stream_table(spark, str(tmp_path), "traffic_score")
        scores_df = traffic.score_requests(stream_df, fit_only_once, f"{tmp_path}/job")

    batch_df = forest.predict(
        traffic_data.with_features(traffic_data.requests(spark, awkward_dir))
    )
    assert sorted(scores_df.collect()) == sorted(
        batch_df.select("row_id", "prediction").collect()
    )


def test_challenger_is_promoted_only_when_rmse_improves(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_job(settings=SMALL_FOREST_SETTINGS):
        stream_df = stream_table(spark, str(tmp_path), "traffic_train")
        decisions_df = retraining.retrain(
            stream_df, f"{tmp_path}/job", settings=settings
        )
        return sorted(decisions_df.collect())

    labeled_rows = [
        row
        for row in read_table_rows(small_dir, "traffic_train")
        if row[-1] is not None
    ]
    assert retraining.model_in_use(spark, f"{tmp_path}/job") is None
    append_parquet_file(tmp_path, "traffic_train", labeled_rows[:300])
    run_job()
    # Simulate drift: a permanent increase in congestion that only a retrained model can capture.
    drifted_rows = [(*row[:-1], row[-1] + 100) for row in labeled_rows[300:]]
    append_parquet_file(tmp_path, "traffic_train", drifted_rows[:300])
    _crash_once(run_job, monkeypatch, after_commit=True)
    run_job()
    append_parquet_file(tmp_path, "traffic_train", drifted_rows[:300])
    run_job()
    # A forest with no splits predicts the global mean, so it underperforms the champion.
    champion = retraining.model_in_use(spark, f"{tmp_path}/job")
    latest_df = traffic_data.filter_trainable(
        create_small_dataframe(spark, drifted_rows[300:], TRAFFIC_TRAIN)
    )
    predicted_df = champion.predict(latest_df).selectExpr(
        *TRAFFIC_TRAIN.names[:-1], "int(prediction)"
    )
    append_parquet_file(tmp_path, "traffic_train", predicted_df.collect())
    initial, drifted, duplicate, underfit = run_job(
        ForestSettings(num_trees=1, max_depth=0, max_bins=2)
    )

    assert (initial.champion_rmse, initial.promoted, initial.model_in_use) == (
        None,
        True,
        0,
    )
    assert drifted.challenger_rmse < drifted.champion_rmse
    assert (drifted.promoted, drifted.model_in_use) == (True, 1)
    assert (duplicate.n_train, duplicate.promoted, duplicate.model_in_use) == (
        drifted.n_train,
        False,
        1,
    )
    assert underfit.challenger_rmse > underfit.champion_rmse
    assert (underfit.promoted, underfit.model_in_use) == (False, 1)
    usable_count_sql = (
        f"WITH {traffic_sql.PREPARED} SELECT count(DISTINCT row_id) FROM usable"
    )
    n_held_out = sum(
        decision.n_recent for decision in (initial, drifted, duplicate, underfit)
    )
    assert [(underfit.n_train + n_held_out,)] == run_sql(small_dir, usable_count_sql)
    assert retraining.model_in_use(spark, f"{tmp_path}/job").label_range[1] > 100
