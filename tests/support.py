"""Shared test helpers."""

import csv
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from grovecast.sources.schemas import TABLES

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table as tuples."""
    records = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    return [tuple(record.values()) for record in records]


def write_csv_file(path: Path, header: Sequence[str], rows: Sequence[Sequence]) -> str:
    """Write a CSV file with Python's csv module to simulate a non-Spark producer."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_single_csv_file(directory: Path | str) -> list[list[str]]:
    """Read all rows, including the header, from a directory with exactly one CSV file."""
    (path,) = Path(directory).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLES[table_name].names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path | str, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each input table as two Parquet files. Omitted tables are written empty."""
    for table_name in TABLES:
        rows = tables.get(table_name, [])
        append_parquet_file(data_dir, table_name, rows[::2])
        append_parquet_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0.0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that rows match in any order, with a 1e-9 float tolerance and NaN equal to NaN."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query on the same tables."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [_to_spark_type(str(data_type).lower()) for data_type in relation.types]
        assert result.dtypes == list(zip(relation.columns, types)), (
            result.dtypes,
            relation.types,
        )
        assert_same_rows(result.collect(), relation.fetchall())


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as text."""
    return result._jdf.queryExecution().executedPlan().toString()
