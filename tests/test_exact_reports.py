"""Test each exact report against its reference SQL query in DuckDB."""

import pytest

from grovecast.plans.inputs import reports as input_reports
from grovecast.plans.inputs import sql as input_sql
from grovecast.plans.sales import reports as sales_reports
from grovecast.plans.sales import sql as sales_sql
from grovecast.plans.sales import steps as sales_steps
from grovecast.plans.sensor import channels, recordings, uploads
from grovecast.plans.sensor import sql as sensor_sql
from grovecast.plans.traffic import reports as traffic_reports
from grovecast.plans.traffic import sql as traffic_sql
from grovecast.plans.traffic import steps as traffic_steps
from tests.support import assert_matches_sql, plan_of, session_settings

_MODULES = {
    input_sql: [input_reports],
    traffic_sql: [traffic_reports, traffic_steps],
    sales_sql: [sales_reports, sales_steps],
    sensor_sql: [channels, recordings, uploads],
}

# A report's reference query is the uppercase constant of the same name in its package's sql module.
SQL_BY_REPORT = {
    getattr(module, name.lower()): statement
    for sql, modules in _MODULES.items()
    for module in modules
    for name, statement in vars(sql).items()
    if name.isupper() and isinstance(statement, str) and hasattr(module, name.lower())
}

REPORTS_WITH_LARGE_INPUT_PATH = [
    input_reports.category_index,
    traffic_reports.feature_vectors,
    traffic_reports.baseline_forecast,
    traffic_reports.congestion_quantiles,
    sales_reports.feature_vectors,
    channels.reading_auc,
    recordings.feature_vectors,
    recordings.labelled_readings,
    recordings.packed,
    recordings.packed_segments,
    recordings.sequence_audit,
    recordings.summaries,
]

REPORTS_SENSITIVE_TO_EMPTY_INPUT = [
    *REPORTS_WITH_LARGE_INPUT_PATH,
    input_reports.column_profile,
    input_reports.row_counts,
    input_reports.strict_gate,
    traffic_reports.feature_correlation,
    sales_reports.baseline_backtest,
    sales_reports.distinct_values,
    sales_reports.feature_subset_screen,
    sales_steps.exported_mean_forecast,
    sales_steps.model_inputs,
    channels.correlation_matrix,
    channels.label_correlation,
    channels.stats_by_state,
    recordings.subject_balance,
    uploads.channel_drift,
    uploads.field_types,
    uploads.ingested_readings,
]


def _name(report) -> str:
    return f"{report.__module__.split('.')[-2]}-{report.__name__}"


def test_every_sql_statement_maps_to_a_report():
    shared_fragments = {"PREPARED", "PARSED"}
    statements = [
        statement
        for sql in _MODULES
        for name, statement in vars(sql).items()
        if isinstance(statement, str)
        and name[0].isupper()
        and name not in shared_fragments
    ]
    assert sorted(statements) == sorted(SQL_BY_REPORT.values())


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=_name)
def test_report_matches_reference_sql(spark, request, report, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = report(spark, data_dir)
    assert_matches_sql(report_df, SQL_BY_REPORT[report], data_dir)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan_of(report_df)


@pytest.mark.parametrize("report", REPORTS_WITH_LARGE_INPUT_PATH, ids=_name)
def test_large_input_path_matches_reference_sql(spark, awkward_dir, as_if_huge, report):
    assert_matches_sql(report(spark, awkward_dir), SQL_BY_REPORT[report], awkward_dir)


@pytest.mark.parametrize("report", REPORTS_SENSITIVE_TO_EMPTY_INPUT, ids=_name)
def test_empty_tables(spark, empty_dir, report):
    assert_matches_sql(report(spark, empty_dir), SQL_BY_REPORT[report], empty_dir)


@pytest.mark.parametrize(
    "report",
    [traffic_reports.time_features, sales_reports.calendar_effects, uploads.file_audit],
    ids=_name,
)
def test_report_is_independent_of_ansi_mode_and_time_zone(spark, awkward_dir, report):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with session_settings(spark, settings):
        assert_matches_sql(
            report(spark, awkward_dir), SQL_BY_REPORT[report], awkward_dir
        )
