"""Streaming jobs for sensor readings and raw uploaded lines.

Late data can change a sequence at any time, and sequence length is unbounded. Readings are
therefore persisted in a table rather than in per-sequence streaming state, and each micro-batch
recomputes only the sequences that have new readings.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.models.forecast import format_submission
from grovecast.models.forest import Forest
from grovecast.operators import moments
from grovecast.operators.reshape import with_placeholder_rows
from grovecast.operators.sequences import (
    SEQUENCE,
    pack_fixed_width,
    has_every_step,
    pack_readings,
)
from grovecast.operators.skew import lookup_join
from grovecast.plans.sensor import data, models
from grovecast.sources.schemas import CHANNELS, SENSOR_READINGS
from grovecast.sources.tables import repartition_if_needed, stream_table
from grovecast.storage import materialize, make_scratch_path
from grovecast.streaming.runner import run
from grovecast.streaming.store import StoredTable, load_or_fit_forest, key_range_filter

SEQUENCES_PER_RANGE = 2**16


def open_packed_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Open the output table of ``maintain_packed``."""
    schema = (
        "sequence bigint, subject bigint, n_readings bigint, is_complete boolean, steps array<int>"
        + "".join(f", {name} array<double>" for name in CHANNELS)
    )
    return StoredTable(
        spark, f"{job_dir}/packed", schema, [SEQUENCE], SEQUENCES_PER_RANGE
    )


def open_states_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Open the output table of ``maintain_states``."""
    schema = "sequence bigint, n_readings bigint, state double"
    return StoredTable(
        spark, f"{job_dir}/states", schema, [SEQUENCE], SEQUENCES_PER_RANGE
    )


def open_correlations_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Open the output table of ``maintain_correlations``, including the underlying moments."""
    schema = f"channel string, r double, {moments.MOMENTS_SCHEMA}"
    return StoredTable(spark, f"{job_dir}/correlations", schema, key=["channel"])


def _open_readings_table(spark: SparkSession, job_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{job_dir}/readings", SENSOR_READINGS, (), SEQUENCES_PER_RANGE
    )


def _fetch_sequence_readings(df: DataFrame, readings: StoredTable) -> DataFrame:
    """Fetch all stored readings for the sequences in ``df``."""
    sequence_ids = df.select(SEQUENCE).distinct()
    return lookup_join(readings.read_around(df), sequence_ids, [SEQUENCE], "left_semi")


def _store_new_readings(
    readings: StoredTable, lines: DataFrame, batch_id: int
) -> DataFrame:
    """Parse and deduplicate a batch of lines, then store and return the new readings."""
    if not readings.has(batch_id):
        new_df = data.parse_valid_readings(repartition_if_needed(lines)).distinct()
        if batch_id > 0:
            new_df = materialize(new_df)
            new_df = new_df.join(
                _fetch_sequence_readings(new_df, readings), new_df.columns, "left_anti"
            )
        readings.write(new_df, batch_id)
    return readings.batch(batch_id)


def maintain_packed(
    lines: DataFrame, job_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert the packed row for each sequence changed by a micro-batch of lines."""
    readings = _open_readings_table(lines.sparkSession, job_dir)
    packed_table = open_packed_table(lines.sparkSession, job_dir)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _store_new_readings(readings, batch_df, batch_id)
        sequences = pack_readings(
            _fetch_sequence_readings(new_df, readings) if batch_id > 0 else new_df,
            CHANNELS,
        )
        is_complete = has_every_step(F.col("steps"), data.N_STEPS)
        packed_table.write(sequences.withColumn("is_complete", is_complete), batch_id)

    run(lines.writeStream.foreachBatch(upsert), job_dir, interval)
    return packed_table.read()


def maintain_states(
    lines: DataFrame,
    fit: Callable[[], Forest],
    job_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the predicted class of each sequence changed by a micro-batch, or null if incomplete.

    A late line that invalidates a complete sequence resets its prediction to null. Readings are
    reloaded only for sequences with exactly the expected count; the rest only need a running count.
    ``fit`` is called only on the first run; restarts load the saved forest.
    """
    spark = lines.sparkSession
    forest = load_or_fit_forest(spark, f"{job_dir}/model", fit)
    readings = _open_readings_table(spark, job_dir)
    states = open_states_table(spark, job_dir)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _store_new_readings(readings, batch_df, batch_id)
        counts = materialize(
            new_df.groupBy(SEQUENCE)
            .count()
            .join(states.read_around(new_df, before=batch_id), SEQUENCE, "left")
            .select(
                SEQUENCE,
                (F.col("count") + F.zeroifnull("n_readings")).alias("n_readings"),
            )
        )
        candidates = _fetch_sequence_readings(
            counts.filter(F.col("n_readings") == data.N_STEPS), readings
        )
        scored_df = forest.predict(
            pack_fixed_width(candidates, forest.design.inputs, data.N_STEPS)
        )
        predictions = format_submission(scored_df, SEQUENCE, "state")
        states.write(counts.join(predictions, SEQUENCE, "left"), batch_id)

    run(lines.writeStream.foreachBatch(upsert), job_dir, interval)
    return states.read()


def maintain_correlations(
    readings: DataFrame, labels: DataFrame, job_dir: str, interval: str | None = None
) -> DataFrame:
    """Update each channel's correlation with the ``state`` label by merging per-batch moments."""
    table = open_correlations_table(readings.sparkSession, job_dir)

    def update_correlations(batch_df: DataFrame, batch_id: int) -> None:
        labels_in_range = labels.filter(key_range_filter(batch_df, SEQUENCE))
        batch_moments = moments.joined_moments(
            batch_df, labels_in_range, SEQUENCE, CHANNELS, "state"
        )
        partials = with_placeholder_rows(
            batch_moments.withColumnRenamed("column_name", "channel"), channel=CHANNELS
        )
        partials = partials.unionByName(
            table.batch(batch_id - 1), allowMissingColumns=True
        )
        table.write(
            moments.merge_moments(partials, ["channel"]).withColumn(
                "r", moments.pearson()
            ),
            batch_id,
        )

    run(readings.writeStream.foreachBatch(update_correlations), job_dir, interval)
    return table.read().select("channel", F.col("n").alias("n_pairs"), "r")


def streamed_packing(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Build packed sequences from lines that may be interleaved, late or split across files."""
    lines = stream_table(spark, data_dir, "sensor_score_lines")
    return maintain_packed(
        lines, job_dir or make_scratch_path(spark, "sensor-packing"), interval
    )


def streamed_states(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify each sequence once it is complete, updating the result when late lines arrive."""
    return maintain_states(
        stream_table(spark, data_dir, "sensor_score_lines"),
        lambda: models.fit_on_recordings(spark, data_dir),
        job_dir or make_scratch_path(spark, "sensor-states"),
        interval,
    )


def streamed_correlations(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update channel-label correlations as sensor files arrive, without rereading old files."""
    return maintain_correlations(
        stream_table(spark, data_dir, "sensor_train"),
        data.labels(spark, data_dir),
        job_dir or make_scratch_path(spark, "sensor-correlations"),
        interval,
    )
