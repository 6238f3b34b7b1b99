"""Tests for the cost of each micro-batch as stream history grows, using synthetic reports."""

from grovecast.models.forest import ForestSettings
from grovecast.sources.tables import stream_table
from grovecast.streaming.retraining import retrain
from grovecast.streaming.store import StoredTable
from tests.support import append_parquet_file, plan_of


def test_retraining_deduplicates_reports_without_broadcasting_history(
    spark, tmp_path, monkeypatch
):
    plans = []
    written_ids = []
    original_write = StoredTable.write

    def spy_write(table, df, batch_id):
        if "row_id" in df.columns:
            plans.append(plan_of(df))
            written_ids.append(sorted(row.row_id for row in df.collect()))
        original_write(table, df, batch_id)

    monkeypatch.setattr(StoredTable, "write", spy_write)
    for row_ids in ([1, 2, 2, 4], [2, 3, 5, 5]):
        reports = [
            (row_id, "2024-01-01 08:00:00", 0, 0, "NB", row_id) for row_id in row_ids
        ]
        append_parquet_file(tmp_path, "traffic_train", reports)
        stream_df = stream_table(spark, str(tmp_path), "traffic_train")
        retrain(stream_df, f"{tmp_path}/job", settings=ForestSettings(1, 1, 2))
    assert written_ids == [[1, 2, 4], [3, 5]]
    assert not any("Broadcast" in plan for plan in plans)
