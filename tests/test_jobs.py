"""End-to-end job tests, from input files written outside Spark to the exported output."""

import logging
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from grovecast import cli
from grovecast.models.forest import ForestSettings
from grovecast.operators.gate import RuleViolation
from grovecast.plans.inputs import sql as input_sql
from grovecast.plans.sales import jobs as sales_jobs
from grovecast.plans.sales import sql as sales_sql
from grovecast.plans.sensor import data as sensor_data
from grovecast.plans.sensor import jobs as sensor_jobs
from grovecast.plans.sensor import recordings
from grovecast.plans.sensor import sql as sensor_sql
from grovecast.plans.traffic import jobs as traffic_jobs
from grovecast.plans.traffic import reports as traffic_reports
from grovecast.plans.traffic import sql as traffic_sql
from grovecast.sources.schemas import TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_single_csv_file,
    run_sql,
    read_table_rows,
    write_csv_file,
)


def _write_csv_files(data_dir: str, output_dir: Path, *tables: str) -> list[str]:
    return [
        write_csv_file(
            output_dir / f"{table}.csv",
            TABLES[table].names,
            read_table_rows(data_dir, table),
        )
        for table in tables
    ]


def _write_job_inputs(job_name: str, data_dir: str, output_dir: Path) -> list[str]:
    if job_name != "sensor":
        prefix = "retail" if job_name == "sales" else job_name
        return _write_csv_files(
            data_dir, output_dir, f"{prefix}_train", f"{prefix}_score"
        )
    lines = [line for *_, line in read_table_rows(data_dir, "sensor_score_lines")]
    (output_dir / "upload.txt").write_text("\n".join(lines), encoding="utf-8")
    return [
        *_write_csv_files(data_dir, output_dir, "sensor_train", "sensor_labels"),
        f"{output_dir}/upload.txt",
    ]


def _read_exported_predictions(
    path: str, expected_header: list[str]
) -> dict[int, float | None]:
    header, *rows = read_single_csv_file(path)
    assert header == expected_header and len({key for key, _ in rows}) == len(rows)
    return {int(key): float(value) if value else None for key, value in rows}


def _assert_correlates_with_baseline(
    predictions: dict, baseline: list[tuple], min_correlation: float
):
    """Assert that exactly the valid rows have predictions and that these correlate with the baseline.

    The baseline has one (key, is_valid, historical mean or None) tuple per scoring row.
    """
    assert {key: p is not None for key, p in predictions.items()} == {
        r[0]: r[1] for r in baseline
    }
    pairs = [
        (predictions[key], mean)
        for key, is_valid, mean in baseline
        if is_valid and mean
    ]
    assert np.corrcoef(pairs, rowvar=False)[0, 1] > min_correlation


def test_traffic_forecast(spark, small_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, logger="grovecast")
    train_path, score_path = _write_csv_files(
        small_dir, tmp_path, "traffic_train", "traffic_score"
    )
    result = traffic_jobs.forecast(spark, train_path, score_path, f"{tmp_path}/out")

    rmse = result.forecast.holdout_metric
    assert re.fullmatch(rf"res-{rmse}-\d{{13}}", Path(result.export_path).name)
    baseline_sql = f"""
        WITH {traffic_sql.PREPARED}
        SELECT row_id, is_valid, (SELECT avg(congestion) FROM usable WHERE half_hour = p.half_hour)
        FROM prepared p WHERE dataset = 'score'
    """
    predictions = _read_exported_predictions(
        result.export_path, ["row_id", "congestion"]
    )
    _assert_correlates_with_baseline(predictions, run_sql(small_dir, baseline_sql), 0.6)

    summary_sql = (
        f"WITH {traffic_sql.PREPARED} SELECT count(*), stddev(congestion) FROM usable"
    )
    ((n_usable, stddev),) = run_sql(small_dir, summary_sql)
    n_rows = len(read_table_rows(small_dir, "traffic_train"))
    expected_counts = {
        "training": n_rows,
        "set_aside": n_rows - n_usable,
        "scoring": len(predictions),
    }
    assert result.row_counts == expected_counts
    assert rmse < 0.8 * stddev

    best_settings = min(
        result.forecast.trials, key=lambda trial: trial.mean_metric
    ).settings
    forest = result.forecast.forest
    assert len(result.forecast.trials) == 12
    assert forest.num_trees == best_settings.num_trees
    assert forest.model.getMaxDepth() == best_settings.max_depth
    assert (
        caplog.text.count("Holdout row") == 20
        and f"Holdout RMSE: {rmse}" in caplog.text
    )


def test_sales_forecast(spark, medium_dir, tmp_path):
    train_path, score_path = _write_csv_files(
        medium_dir, tmp_path, "retail_train", "retail_score"
    )
    result = sales_jobs.forecast(spark, train_path, score_path, f"{tmp_path}/out")

    rmse, (trial,) = result.forecast.holdout_metric, result.forecast.trials
    assert Path(result.export_path).name == f"res-{rmse}"
    baseline_sql = f"""
        WITH {sales_sql.PREPARED}
        SELECT row_id, is_valid,
               (SELECT avg(num_sold) FROM usable WHERE store = p.store AND product = p.product)
        FROM prepared p WHERE dataset = 'score'
    """
    predictions = _read_exported_predictions(result.export_path, ["row_id", "num_sold"])
    _assert_correlates_with_baseline(
        predictions, run_sql(medium_dir, baseline_sql), 0.65
    )
    ((stddev,),) = run_sql(medium_dir, "SELECT stddev(num_sold) FROM retail_train")
    assert (
        len(trial.fold_metrics) == 3 and max(rmse, *trial.fold_metrics) < 0.8 * stddev
    )


def test_sales_forecast_is_deterministic_and_does_not_overwrite_output(
    spark, awkward_dir, tmp_path
):
    train_path, score_path = _write_csv_files(
        awkward_dir, tmp_path, "retail_train", "retail_score"
    )
    grid = [ForestSettings(num_trees=2, max_depth=2, max_bins=8)]
    sales_jobs.forecast(spark, train_path, score_path, f"{tmp_path}/out", grid=grid)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS.*res-"):
        sales_jobs.forecast(spark, train_path, score_path, f"{tmp_path}/out", grid=grid)


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("traffic", traffic_jobs.forecast),
        ("sales", sales_jobs.forecast),
        ("sensor", sensor_jobs.classify),
    ],
)
def test_job_fails_on_each_enforced_rule_violation(
    spark, awkward_dir, tmp_path, name, job
):
    input_paths = _write_job_inputs(name, awkward_dir, tmp_path)
    violations_sql = (
        f"SELECT rule, first_failed FROM ({input_sql.STRICT_GATE}) WHERE job = '{name}'"
    )
    for rule, first_failed in run_sql(awkward_dir, violations_sql):
        # Text files have no line IDs, so the error identifies a malformed line by its content.
        error_pattern = rule if rule == "bad_line" else f"{rule}.* {first_failed}$"
        with pytest.raises(RuleViolation, match=error_pattern):
            job(spark, *input_paths, f"{tmp_path}/out", enforce=[rule])
    assert not list(tmp_path.glob("out/res-*"))


def test_sensor_text_is_parsed_once_despite_oversized_sequences(
    spark, awkward_dir, tmp_path, monkeypatch, as_if_huge
):
    input_paths = _write_job_inputs("sensor", awkward_dir, tmp_path)
    original_assess = sensor_data.assessed_sequences

    def truncate_inputs_and_assess(*args):
        for path in input_paths:
            Path(path).write_text("")
        return original_assess(*args)

    monkeypatch.setattr(sensor_data, "assessed_sequences", truncate_inputs_and_assess)
    grid = [ForestSettings(num_trees=9, max_depth=2, max_bins=8)]
    result = sensor_jobs.classify(
        spark, *input_paths, f"{tmp_path}/out", grid=grid, single_file=False
    )
    states = dict(
        spark.read.csv(
            result.export_path, "id int, state double", header=True
        ).collect()
    )
    assert states == {100: None, 101: 1.0, 102: 0.0, 103: None, 104: None, 105: None}


def test_sensor_classification(spark, medium_dir, tmp_path):
    input_paths = _write_job_inputs("sensor", medium_dir, tmp_path)
    result = sensor_jobs.classify(spark, *input_paths, f"{tmp_path}/out")
    assert result.forecast.holdout_metric > 0.7

    predictions = _read_exported_predictions(result.export_path, ["sequence", "state"])
    upload_vectors = dict(run_sql(medium_dir, sensor_sql.UPLOAD_VECTORS))
    assert set(predictions) == {
        row[0] for row in run_sql(medium_dir, sensor_sql.PARSED_READINGS)
    }
    assert {
        sequence for sequence, state in predictions.items() if state is not None
    } == set(upload_vectors)

    labeled_rows = [
        row
        for row in run_sql(medium_dir, sensor_sql.FEATURE_VECTORS)
        if row[2] is not None
    ]
    assert result.row_counts["training"] - result.row_counts["set_aside"] == len(
        labeled_rows
    )
    vectors = np.array([row[1] for row in labeled_rows])
    states = np.array([row[2] for row in labeled_rows])
    centroids = np.array([vectors[states == state].mean(axis=0) for state in (0, 1)])
    matches_nearest_centroid = [
        predictions[sequence]
        == np.linalg.norm((centroids - vector) / vectors.std(axis=0), axis=1).argmin()
        for sequence, vector in upload_vectors.items()
    ]
    assert np.mean(matches_nearest_centroid) >= 0.75


def test_sensor_channel_screening(spark, awkward_dir, tmp_path):
    readings_path, labels_path = _write_csv_files(
        awkward_dir, tmp_path, "sensor_train", "sensor_labels"
    )
    correlation_df = sensor_jobs.screen_channels(spark, readings_path, labels_path)
    assert_matches_sql(correlation_df, sensor_sql.LABEL_CORRELATION, awkward_dir)


def test_feature_vector_export_quarantines_incomplete_sequences(
    spark, awkward_dir, tmp_path
):
    recordings.feature_vectors(spark, awkward_dir, f"{tmp_path}/out")
    quarantined = spark.read.parquet(f"{tmp_path}/out/table=quarantine").collect()
    assert sorted(row.sequence for row in quarantined) == [
        3,
        4,
        5,
        8,
        9,
        10,
        11,
        12,
        15,
        16,
        17,
        19,
    ]


def test_monthly_report(spark, awkward_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, logger="grovecast")
    (sales_path,) = _write_csv_files(awkward_dir, tmp_path, "retail_train")
    report_df = sales_jobs.monthly_report(spark, sales_path, f"{tmp_path}/out")
    assert_matches_sql(report_df, sales_sql.MONTHS_IN_ORDER, awkward_dir)

    expected_rows = [
        ["" if v is None else str(v) for v in row[:3]]
        for row in sorted(report_df.collect())
    ]
    assert read_single_csv_file(tmp_path / "out") == [
        ["year", "month", "total_sold"],
        *expected_rows,
    ]
    n_rows = len(read_table_rows(awkward_dir, "retail_train"))
    assert f"Read {n_rows} rows with the columns row_id, date, country" in caplog.text
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sales_jobs.monthly_report(spark, sales_path, f"{tmp_path}/out")


def test_traffic_baseline_export(spark, awkward_dir, tmp_path):
    rows = traffic_reports.baseline_forecast(
        spark, awkward_dir, f"{tmp_path}/out"
    ).collect()
    assert _read_exported_predictions(
        f"{tmp_path}/out", ["row_id", "congestion"]
    ) == dict(row[:2] for row in rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        traffic_reports.baseline_forecast(spark, awkward_dir, f"{tmp_path}/out")


def test_cli_trains_then_scores_with_saved_model(spark, small_dir, tmp_path):
    train_path, score_path = _write_csv_files(
        small_dir, tmp_path, "retail_train", "retail_score"
    )
    cli.main(["sales", "train", train_path, f"{tmp_path}/model"])
    cli.main(["sales", "score", f"{tmp_path}/model", score_path, f"{tmp_path}/out"])
    predictions = _read_exported_predictions(f"{tmp_path}/out", ["row_id", "num_sold"])
    assert set(predictions) == {
        row[0] for row in read_table_rows(small_dir, "retail_score")
    }


def test_cli_passes_options_and_saves_reports(spark, small_dir, tmp_path):
    cli.main(
        ["sales", "top-rows", small_dir, "--n", "3", "--save-to", f"{tmp_path}/top"]
    )
    expected = run_sql(
        small_dir, f"SELECT * FROM ({sales_sql.TOP_ROWS}) WHERE place <= 3"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top").collect(), expected)
