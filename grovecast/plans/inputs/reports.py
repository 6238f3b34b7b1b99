"""Row counts, column profiles and category indexes for the input tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from grovecast.operators import encoding, gate, profiling, sketches
from grovecast.operators.reshape import union_with_tag
from grovecast.plans.sales import data as sales
from grovecast.plans.sensor import data as sensor
from grovecast.plans.traffic import data as traffic
from grovecast.sources.lines import drop_header_lines, parse_lines
from grovecast.sources.schemas import CHANNELS, SENSOR_READINGS, TABLES
from grovecast.sources.tables import read_table
from grovecast.storage import store

NUMERIC_COLUMNS = {
    "traffic_train": ("x", "y", "congestion"),
    "retail_train": ("num_sold",),
    "sensor_train": ("step", *CHANNELS),
}
KEY_AND_CATEGORY_COLUMNS = {
    "traffic_train": ("row_id", "time", "x", "y", "direction"),
    "retail_train": ("row_id", "date", *sales.NAMES),
    "sensor_train": ("sequence", "subject"),
}
CATEGORY_COLUMNS = {"traffic": ("direction",), "retail": sales.NAMES}


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile: Callable[[DataFrame, Sequence[str]], DataFrame],
    columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    profiles = {
        name: profile(read_table(spark, data_dir, name), columns[name])
        for name in columns
    }
    return union_with_tag("table_name", profiles)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct rows, distinct keys and rows containing nulls in each input table."""
    key_columns = {name: schema.names[:1] for name, schema in TABLES.items()}
    return _profile_tables(spark, data_dir, profiling.row_counts, key_columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics for each numeric feature and target."""
    return _profile_tables(spark, data_dir, profiling.numeric_profile, NUMERIC_COLUMNS)


def distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of key and categorical columns, for sizing encoders and packing."""
    return _profile_tables(
        spark, data_dir, sketches.distinct_estimates, KEY_AND_CATEGORY_COLUMNS
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category codes and one-hot indices for direction, country, store and product."""
    traffic_df, retail_df = (
        read_table(spark, data_dir, f"{domain}_train").select(*columns)
        for domain, columns in CATEGORY_COLUMNS.items()
    )
    combined = traffic_df.unionByName(retail_df, allowMissingColumns=True)
    return encoding.build_category_codes(combined, combined.columns)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values in the scoring tables that are absent from the training data."""
    unseen = {
        f"{domain}_score": encoding.find_unseen_values(
            read_table(spark, data_dir, f"{domain}_train"),
            read_table(spark, data_dir, f"{domain}_score"),
            columns,
            "row_id",
        )
        for domain, columns in CATEGORY_COLUMNS.items()
    }
    return union_with_tag("table_name", unseen)


def strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each job passes strict validation, and the first failure of each rule."""
    rules = {
        job: gate.build_row_rules(
            data.with_status(data.history(spark, data_dir)),
            data.with_status(data.requests(spark, data_dir), needs_target=False),
            "row_id",
            data.CATEGORIES,
        )
        for job, data in {"traffic": traffic, "sales": sales}.items()
    }
    lines = drop_header_lines(
        sensor.load_uploaded_lines(spark, data_dir), SENSOR_READINGS
    )
    parsed = store(parse_lines(lines, SENSOR_READINGS).drop("line"), "parsed-lines")
    readings = sensor.load_readings(spark, data_dir)
    labels = sensor.labels(spark, data_dir)
    rules["sensor"] = sensor.build_validation_rules(readings, labels, parsed, "line_id")
    return union_with_tag(
        "job", {job: gate.evaluate_rules(job_rules) for job, job_rules in rules.items()}
    )
