"""Sensor data loading, validation rules and state model configuration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.models.design import Design
from grovecast.models.forest import ForestSettings
from grovecast.operators import correlation
from grovecast.operators.gate import Rules, checked
from grovecast.operators.labels import join_by_key, validate_labels, get_valid_labels
from grovecast.operators.sequences import SEQUENCE, pack_fixed_width
from grovecast.sources.lines import parse_lines
from grovecast.sources.quarantine import OK
from grovecast.sources.schemas import CHANNELS, SENSOR_READINGS
from grovecast.sources.tables import read_table, repartition_if_needed
from grovecast.storage import store

# Number of steps in a complete sequence, and the default model's input channels.
N_STEPS = 30
MODEL_CHANNELS = (
    "sensor_02",
    "sensor_04",
    "sensor_07",
    "sensor_08",
    "sensor_10",
    "sensor_12",
)

MODEL_SPEC = Design(inputs=MODEL_CHANNELS, label="state", classify=True)
# Default random forest hyperparameters.
FOREST_SETTINGS = ForestSettings(num_trees=28, max_depth=28, max_bins=28)


def parse_valid_readings(lines: DataFrame) -> DataFrame:
    """Parse uploaded lines into typed readings, skipping headers and malformed lines."""
    parsed = parse_lines(lines, SENSOR_READINGS)
    return parsed.filter(F.col("status") == OK).select(*SENSOR_READINGS.names)


def get_consistent_states(labels: DataFrame) -> DataFrame:
    """Return the state of each sequence whose label rows agree on 0 or on 1."""
    return get_valid_labels(labels, SEQUENCE, "state")


def assessed_sequences(
    readings: DataFrame, labels: DataFrame, channels: Sequence[str] = MODEL_CHANNELS
) -> DataFrame:
    """Return every sequence with its subject, channel arrays, state and ``status``.

    The status is ``ok`` if the sequence is valid for training. Otherwise it is ``incomplete`` or a
    label error: ``unlabelled``, ``conflict`` or ``invalid``.
    """
    label_status = F.coalesce("status", F.lit("unlabelled"))
    status = F.when(F.col("is_complete"), label_status).otherwise("incomplete")
    sequences = pack_fixed_width(readings, channels, N_STEPS)
    joined = join_by_key(
        sequences, validate_labels(labels, SEQUENCE, "state"), SEQUENCE, "left"
    )
    return joined.select(
        SEQUENCE, "subject", *channels, "state", status.alias("status")
    )


def load_training_sequences(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = MODEL_CHANNELS
) -> DataFrame:
    """Return the complete training sequences that have a valid state label."""
    complete = pack_fixed_width(
        load_readings(spark, data_dir), channels, N_STEPS
    ).filter("is_complete")
    states = get_consistent_states(labels(spark, data_dir))
    return join_by_key(complete.drop("is_complete"), states, SEQUENCE)


def load_uploaded_sequences(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = MODEL_CHANNELS
) -> DataFrame:
    """Return the uploaded sequences, materializing the readings so lines are parsed only once."""
    parsed = store(
        parse_valid_readings(load_uploaded_lines(spark, data_dir)), "uploaded-readings"
    )
    return pack_fixed_width(parsed, channels, N_STEPS)


def build_validation_rules(
    readings: DataFrame,
    labels: DataFrame,
    parsed_lines: DataFrame,
    line_key: str,
    channels: Sequence[str] = MODEL_CHANNELS,
) -> Rules:
    """Build the strict-mode rules. ``parsed_lines`` must have a ``status`` and no header rows."""
    is_ok = F.col("status") == OK

    def check_labelled() -> DataFrame:
        sequences = readings.select(SEQUENCE).distinct()
        labelled = sequences.join(get_consistent_states(labels), SEQUENCE, "left")
        return checked(labelled, SEQUENCE, F.col("state").isNull())

    def check_complete(df: DataFrame) -> DataFrame:
        sequences = pack_fixed_width(
            df.select(*SENSOR_READINGS.names), channels, N_STEPS
        )
        return checked(sequences, SEQUENCE, ~F.col("is_complete").eqNullSafe(True))

    return {
        "bad_line": lambda: checked(parsed_lines, line_key, ~is_ok),
        "unlabelled": check_labelled,
        "incomplete_train": lambda: check_complete(readings),
        "incomplete_score": lambda: check_complete(parsed_lines.filter(is_ok)),
    }


def compute_channel_correlation(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Correlate each channel with the state, over readings joined to all their label rows."""
    correlations = correlation.label_correlation(
        readings, labels, SEQUENCE, CHANNELS, "state"
    )
    return correlations.withColumnRenamed("column_name", "channel")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training readings."""
    return read_table(spark, data_dir, "sensor_train")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw label rows for the training sequences."""
    return read_table(spark, data_dir, "sensor_labels")


def load_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded text lines containing the readings to classify."""
    return repartition_if_needed(read_table(spark, data_dir, "sensor_score_lines"))
