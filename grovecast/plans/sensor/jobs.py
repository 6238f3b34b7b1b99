"""End-to-end sensor jobs that read CSV and text files and write the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grovecast.models.forecast import JobResult, tune_and_score
from grovecast.models.forest import ForestSettings
from grovecast.models.parallel import PARALLELISM
from grovecast.operators.gate import enforce_rules
from grovecast.operators.sequences import SEQUENCE, pack_fixed_width
from grovecast.operators.splitting import DEFAULT_SEED, HOLDOUT_SHARE, N_FOLDS
from grovecast.plans.sensor import data
from grovecast.sources.csv_files import (
    MALFORMED_LINE,
    export_predictions,
    flag_malformed,
    read_csv,
)
from grovecast.sources.lines import (
    drop_header_lines,
    fail_on_bad_lines,
    parse_lines,
    read_lines,
)
from grovecast.sources.quarantine import OK, Ingested, write_with_quarantine
from grovecast.sources.schemas import SENSOR_LABELS, SENSOR_READINGS
from grovecast.storage import make_unique_path

log = logging.getLogger(__name__)


def ingest_lines(
    lines: DataFrame, output_path: str, *, strict: bool = False
) -> Ingested:
    """Write valid lines as typed readings and quarantine malformed lines unchanged.

    Headers are dropped. With ``strict``, a malformed line fails the job instead.
    """
    parsed = parse_lines(drop_header_lines(lines, SENSOR_READINGS), SENSOR_READINGS)
    if strict:
        parsed = fail_on_bad_lines(parsed)
    id_columns = [name for name in lines.columns if name not in ("file_name", "line")]
    return write_with_quarantine(
        parsed, output_path, [*id_columns, *SENSOR_READINGS.names], lines.columns
    )


def ingest(
    spark: SparkSession, text_path: str, output_path: str, *, strict: bool = False
) -> Ingested:
    """Load sensor text files into a typed table and quarantine lines that fail to parse."""
    return ingest_lines(read_lines(spark, text_path), output_path, strict=strict)


def _ingest_csv(
    spark: SparkSession, path: str, schema: StructType, output_path: str
) -> DataFrame:
    """Parse numeric CSV files once into a table and quarantine malformed lines."""
    df = read_csv(spark, path, schema, quoted_line_breaks=False, with_malformed=True)
    flagged = flag_malformed(df.withColumn("status", F.lit(OK)))
    return write_with_quarantine(
        flagged, output_path, schema.names, [MALFORMED_LINE]
    ).accepted


def screen_channels(
    spark: SparkSession, readings_path: str, labels_path: str
) -> DataFrame:
    """Correlate each channel in the CSV files with the state to guide feature selection."""
    return data.compute_channel_correlation(
        read_csv(spark, readings_path, SENSOR_READINGS, quoted_line_breaks=False),
        read_csv(spark, labels_path, SENSOR_LABELS, quoted_line_breaks=False),
    )


def classify(
    spark: SparkSession,
    readings_path: str,
    labels_path: str,
    score_path: str,
    output_dir: str,
    *,
    channels: Sequence[str] = data.MODEL_CHANNELS,
    grid: Sequence[ForestSettings] = (data.FOREST_SETTINGS,),
    holdout_share: float = HOLDOUT_SHARE,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLELISM,
    enforce: Sequence[str] = (),
    single_file: bool = True,
    line_end: str | None = None,
) -> JobResult:
    """Cross-validate and evaluate a random forest on CSV files, then classify uploaded text files.

    Writes ``sequence`` and ``state`` (null for incomplete sequences) to
    ``<output_dir>/res-<auc>-<epoch millis>``. Each input is parsed once into a new sibling
    ``inputs-*`` directory, along with its quarantined rows. ``enforce`` lists the validation rules
    that fail the job before training: ``bad_line``, ``unlabelled``, ``incomplete_train``,
    ``incomplete_score``.
    """
    inputs_path = make_unique_path(output_dir, "inputs")
    readings = _ingest_csv(
        spark, readings_path, SENSOR_READINGS, f"{inputs_path}/readings"
    )
    labels = _ingest_csv(spark, labels_path, SENSOR_LABELS, f"{inputs_path}/labels")
    lines = ingest_lines(
        read_lines(spark, score_path, line_end), f"{inputs_path}/lines"
    )
    all_lines = lines.accepted.withColumn("status", F.lit(OK)).unionByName(
        lines.quarantined, allowMissingColumns=True
    )
    enforce_rules(
        data.build_validation_rules(readings, labels, all_lines, "line", channels),
        enforce,
    )

    training = write_with_quarantine(
        data.assessed_sequences(readings, labels, channels),
        f"{inputs_path}/sequences",
        [SEQUENCE, *channels, "state"],
        [SEQUENCE, "subject"],
    )
    result = tune_and_score(
        training.accepted,
        pack_fixed_width(lines.accepted, channels, data.N_STEPS),
        SEQUENCE,
        data.MODEL_SPEC.using(channels),
        grid,
        holdout_share=holdout_share,
        n_folds=n_folds,
        seed=seed,
        parallelism=parallelism,
    )

    row_counts = {**training.counts("training"), "scoring": result.predictions.count()}
    log.info("Sequences: %s", row_counts)
    log.info("Holdout AUC: %s", result.holdout_metric)

    export_path = export_predictions(
        result.predictions, output_dir, result.holdout_metric, single_file=single_file
    )
    return JobResult(result, row_counts, export_path, inputs_path)
