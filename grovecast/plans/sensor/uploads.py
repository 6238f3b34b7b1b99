"""Reports on the raw text files of readings uploaded for classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.operators import profiling
from grovecast.plans.sensor import data, jobs
from grovecast.sources import lines
from grovecast.sources.quarantine import OK
from grovecast.sources.schemas import CHANNELS, SENSOR_READINGS
from grovecast.storage import make_scratch_path


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines, dropping headers at any position in the file."""
    return lines.drop_header_lines(
        data.load_uploaded_lines(spark, data_dir), SENSOR_READINGS
    )


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into typed readings without writing any output."""
    return data.parse_valid_readings(data.load_uploaded_lines(spark, data_dir))


def ingested_readings(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid lines as typed readings, quarantine malformed lines and return the readings.

    With ``strict``, a malformed line fails the job instead.
    """
    output_path = output_path or make_scratch_path(spark, "sensor-lines")
    return jobs.ingest_lines(
        data.load_uploaded_lines(spark, data_dir), output_path, strict=strict
    ).accepted


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines, headers and parse errors by type in each uploaded file."""
    status = F.col("status")
    error_statuses = (lines.SHORT, lines.BAD_KEY, lines.BAD_VALUE)
    return (
        lines.parse_lines(data.load_uploaded_lines(spark, data_dir), SENSOR_READINGS)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[
                F.count_if(status == name).alias(f"n_{name}")
                for name in (lines.HEADER, *error_statuses)
            ],
            F.count_if(status == OK).alias("n_good"),
            F.count_distinct(F.when(status == OK, F.col("sequence"))).alias(
                "n_sequences"
            ),
            F.min(F.when(status.isin(*error_statuses), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
        )
    )


def field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type from all its values, and count the values that force type widening."""
    return lines.infer_field_types(data_lines(spark, data_dir), len(SENSOR_READINGS))


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each channel's distribution drift between the training and uploaded readings."""
    training = data.load_readings(spark, data_dir)
    uploaded = parsed_readings(spark, data_dir)
    return profiling.measure_drift(training, uploaded, CHANNELS).withColumnRenamed(
        "column_name", "channel"
    )
