"""DuckDB reference queries for the exact input reports, over views named after the input tables."""

from grovecast.plans.inputs.reports import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from grovecast.plans.sales import sql as sales
from grovecast.plans.sensor import sql as sensor
from grovecast.plans.traffic import sql as traffic
from grovecast.sources.schemas import TABLES

ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
           count(DISTINCT {schema.names[0]}) AS n_keys,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in schema.names)})
               AS n_rows_with_null
    FROM {table}
    """ for table, schema in TABLES.items())

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count(raw) AS n_null,
           count(raw) - count(value) AS n_nonfinite, count(value) AS n_finite,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_samp(value) AS std_value
    FROM (SELECT {name}::DOUBLE AS raw, if(isfinite(raw), raw, NULL) AS value FROM {table})
    """ for table, names in NUMERIC_COLUMNS.items() for name in names)

CATEGORY_INDEX = " UNION ALL ".join(f"""
    SELECT *, nullif(code, n_slots) AS hot_slot
    FROM (
        SELECT '{name}' AS column_name, {name} AS value, count(*) AS n_rows,
               (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INT AS code,
               (count(*) OVER () - 1)::INT AS n_slots
        FROM {domain}_train WHERE {name} <> '' GROUP BY {name}
    )
    """ for domain, names in CATEGORY_COLUMNS.items() for name in names)

UNSEEN_CATEGORIES = " UNION ALL ".join(f"""
    SELECT '{domain}_score' AS table_name, '{name}' AS column_name, {name} AS value,
           count(*) AS n_rows, min(row_id) AS first_row_id
    FROM {domain}_score ANTI JOIN {domain}_train USING ({name})
    WHERE {name} <> '' GROUP BY {name}
    """ for domain, names in CATEGORY_COLUMNS.items() for name in names)


def _row_rule_queries(
    prepared_ctes: str, target: str, first: str, second: str
) -> dict[str, str]:
    unseen_predicate = " OR ".join(
        f"{name} NOT IN (SELECT {name} FROM usable)" for name in (first, second)
    )
    rules = {
        "invalid_train": f"NOT is_valid OR {target} IS NULL FROM history",
        "invalid_score": "NOT is_valid FROM prepared WHERE dataset = 'score'",
        "unseen_category": f"{unseen_predicate} FROM prepared WHERE dataset = 'score' AND is_valid",
    }
    return {
        name: f"WITH {prepared_ctes} SELECT row_id, {rule_sql}"
        for name, rule_sql in rules.items()
    }


def _sequence_rule_query(readings_table: str, valid_sequences_sql: str) -> str:
    return f"""
    WITH {sensor.PARSED}
    SELECT DISTINCT sequence, sequence NOT IN (SELECT sequence FROM {valid_sequences_sql}) FROM {readings_table}
    """


_RULE_QUERIES = {
    "traffic": _row_rule_queries(
        traffic.PREPARED, "congestion", "direction", "week_day"
    ),
    "sales": _row_rule_queries(sales.PREPARED, "num_sold", "store", "product"),
    "sensor": {
        "bad_line": f"""
            WITH {sensor.PARSED} SELECT line_id, status <> 'ok' FROM parsed WHERE status <> 'header'
        """,
        "unlabelled": _sequence_rule_query(
            "sensor_train", f"({sensor.LABEL_AUDIT}) WHERE status = 'ok'"
        ),
        "incomplete_train": _sequence_rule_query(
            "sensor_train", sensor.build_complete_sequences_query("sensor_train")
        ),
        "incomplete_score": _sequence_rule_query(
            "uploaded", sensor.build_complete_sequences_query("uploaded")
        ),
    },
}

_RULE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{job}' AS job, '{rule}' AS rule, count(*) AS n_checked,
           count(*) FILTER (failed) AS n_failed, min(id) FILTER (failed) AS first_failed
    FROM ({query}) AS checks(id, failed)
    """ for job, rules in _RULE_QUERIES.items() for rule, query in rules.items())

STRICT_GATE = f"SELECT *, max(n_failed) OVER (PARTITION BY job) = 0 AS may_run FROM ({_RULE_COUNTS})"
