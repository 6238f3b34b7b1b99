"""Read and write RFC 4180 CSV files with headers, preserving string values exactly."""

import time
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Status for rows that do not match the schema, and the name of the corrupt record column.
MALFORMED = "malformed"
MALFORMED_LINE = "malformed_line"

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NUMERIC_TYPES = (IntegerType(), LongType(), DoubleType())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    quoted_line_breaks: bool = True,
    crlf: bool = True,
    with_malformed: bool = False,
) -> DataFrame:
    """Read CSV files with a common header, skipping blank lines and repeated headers.

    With ``quoted_line_breaks=False``, each line is one row, so large files can be split across
    tasks. Results do not depend on file size. LF and CRLF line endings may be mixed. With
    ``crlf=False``, only LF ends a row, so a quoted last field can end in a carriage return.

    If ``schema`` is given, columns are matched by name, extra columns are ignored, and values that
    fail to cast become null. Otherwise, an extra pass infers each column's narrowest type among
    int, bigint, double and string. ``with_malformed`` adds a ``MALFORMED_LINE`` column containing
    the text of rows with a failed cast or the wrong field count, and null for all other rows.
    """
    raw_df = _read_as_strings(spark, path, quoted_line_breaks, crlf)
    header = raw_df.columns[:-1]
    schema = schema or _infer_schema(raw_df, header)
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"The header of {path} lacks the columns {missing}")

    columns = [
        _quoted_col(field.name).try_cast(field.dataType).alias(field.name)
        for field in schema
    ]
    if with_malformed:
        columns.append(_malformed_line(header, schema).alias(MALFORMED_LINE))
    return raw_df.select(*columns)


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _is_castable(name: str, data_type: DataType) -> Column:
    return (
        _quoted_col(name).isNull() | _quoted_col(name).try_cast(data_type).isNotNull()
    )


def _read_as_strings(
    spark: SparkSession, path: str, quoted_line_breaks: bool, crlf: bool
) -> DataFrame:
    """Read all fields as strings, appending a corrupt record column for field count mismatches."""
    # Set lineSep explicitly; otherwise the parser auto-detects a single line ending per file.
    multiline_options = (
        {"multiLine": True, "lineSep": "\n"} if quoted_line_breaks else {}
    )
    reader = spark.read.options(
        columnPruning=False, **_CSV_OPTIONS, **multiline_options
    )
    header = [name.removesuffix("\r") for name in reader.csv(path, header=True).columns]
    raw_schema = StructType(
        [StructField(name, StringType()) for name in [*header, MALFORMED_LINE]]
    )
    raw_df = reader.csv(
        path, raw_schema, header=False, columnNameOfCorruptRecord=MALFORMED_LINE
    )
    if not header:
        return raw_df
    if quoted_line_breaks and crlf:
        last_field = F.nullif(
            F.regexp_replace(_quoted_col(header[-1]), r"\r\z", ""), F.lit("")
        )
        raw_df = raw_df.withColumn(header[-1], last_field)

    fields = F.array(*map(_quoted_col, header))
    expected_header = F.lit(header)
    resembles_header = 2 * F.size(F.array_intersect(fields, expected_header)) > len(
        header
    )
    message = F.concat(
        F.lit("A header does not conform to the first: "), F.array_join(fields, ",")
    )
    is_data_row = (
        F.when(
            ~(F.array_contains(fields, header[0]) & resembles_header).eqNullSafe(True),
            True,
        )
        .when(fields == expected_header, False)
        .otherwise(F.raise_error(message))
    )
    return raw_df.filter(
        is_data_row & ~F.col(MALFORMED_LINE).rlike(r"\A\s*\z").eqNullSafe(True)
    )


def _infer_schema(raw_df: DataFrame, header: Sequence[str]) -> StructType:
    def infer_type_rank(name: str) -> Column:
        candidates = [
            F.when(_is_castable(name, dtype), rank)
            for rank, dtype in enumerate(_NUMERIC_TYPES)
        ]
        return F.when(
            _quoted_col(name).isNotNull(),
            F.coalesce(*candidates, F.lit(len(_NUMERIC_TYPES))),
        )

    type_ranks = raw_df.agg(
        F.array(*[F.max(infer_type_rank(name)) for name in header])
    ).first()[0]
    types = [
        dict(enumerate(_NUMERIC_TYPES)).get(rank, StringType()) for rank in type_ranks
    ]
    return StructType(list(map(StructField, header, types)))


def _malformed_line(header: Sequence[str], schema: StructType) -> Column:
    all_castable = reduce(
        and_, [_is_castable(field.name, field.dataType) for field in schema]
    )
    serialized_row = F.to_csv(F.struct(*map(_quoted_col, header)), _CSV_OPTIONS)
    return F.coalesce(
        F.btrim(MALFORMED_LINE, F.lit("\r\n")), F.when(~all_castable, serialized_row)
    )


def flag_malformed(df: DataFrame) -> DataFrame:
    """Set ``status`` to ``malformed`` where ``MALFORMED_LINE`` is not null."""
    status = F.when(F.col(MALFORMED_LINE).isNotNull(), MALFORMED).otherwise(
        F.col("status")
    )
    return df.withColumn("status", status)


def write_csv(
    df: DataFrame, path: str, *, single_file: bool = False, order_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as CSV to a new directory, failing if it already exists.

    With ``single_file``, upstream stages still run in parallel, and only the output columns are
    shuffled to the single write task.
    """
    if single_file:
        df = df.repartition(1)
        df = df.sortWithinPartitions(*order_by) if order_by else df
    elif order_by:
        df = df.orderBy(*order_by)
    df.write.options(header=True, **_CSV_OPTIONS).csv(path, mode="errorifexists")


def export_predictions(
    predictions: DataFrame,
    output_dir: str,
    metric: float | None,
    *,
    stamped: bool = True,
    single_file: bool = True,
) -> str:
    """Write predictions to ``res-<metric>``, suffixed with ``-<epoch millis>`` if ``stamped``.

    Including the metric in the name makes runs easy to compare. Returns the output path.
    """
    path = f"{output_dir}/res-{'NaN' if metric is None else metric}"
    if stamped:
        path += f"-{time.time_ns() // 1_000_000}"
    write_csv(predictions, path, single_file=single_file)
    return path
