"""End-to-end traffic jobs that read CSV files and write the results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grovecast.models.forecast import JobResult, tune_and_score
from grovecast.models.forest import ForestSettings
from grovecast.models.parallel import PARALLELISM
from grovecast.operators.gate import enforce_rules, build_row_rules
from grovecast.operators.splitting import DEFAULT_SEED, HOLDOUT_SHARE, N_FOLDS
from grovecast.operators.temporal import with_time_features
from grovecast.plans.traffic import data
from grovecast.sources import schemas
from grovecast.sources.csv_files import (
    MALFORMED_LINE,
    export_predictions,
    flag_malformed,
    read_csv,
)
from grovecast.sources.quarantine import OK, Ingested, write_with_quarantine
from grovecast.storage import make_unique_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def _read(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool
) -> DataFrame:
    df = read_csv(
        spark, path, schema, quoted_line_breaks=line_breaks, with_malformed=True
    )
    return flag_malformed(
        data.with_status(df, needs_target="congestion" in schema.names)
    )


def ingest(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    *,
    quoted_line_breaks: bool = True,
) -> Ingested:
    """Load traffic CSV files into a typed table and quarantine rows that are invalid for training.

    A quarantined row keeps its original ``time`` string and has the status ``bad_time``,
    ``missing_feature`` or ``missing_target``. A ``malformed`` row also keeps its raw line.
    """
    df = _read(spark, csv_path, schemas.TRAFFIC_TRAIN, quoted_line_breaks)
    typed_columns = ["row_id", "observed_at", *data.ROADWAY_KEYS, "congestion"]
    return write_with_quarantine(
        df, output_path, typed_columns, [*typed_columns, "time", MALFORMED_LINE]
    )


def forecast(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    output_dir: str,
    *,
    grid: Sequence[ForestSettings] = data.PARAM_GRID,
    holdout_share: float = HOLDOUT_SHARE,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLELISM,
    enforce: Sequence[str] = (),
    journal_path: str | None = None,
    quoted_line_breaks: bool = True,
    single_file: bool = True,
) -> JobResult:
    """Tune and evaluate a random forest on the training CSV, then predict on the scoring CSV.

    Writes ``row_id`` and ``congestion`` to ``<output_dir>/res-<rmse>-<epoch millis>``. The typed
    training rows and the quarantined rows go to a new sibling ``inputs-*`` directory. ``enforce``
    lists the validation rules that fail the job before training: ``invalid_train``,
    ``invalid_score``, ``unseen_category``.
    """
    inputs_path = make_unique_path(output_dir, "inputs")
    ingest_result = ingest(
        spark, train_path, inputs_path, quoted_line_breaks=quoted_line_breaks
    )
    training = with_time_features(
        ingest_result.all_rows(), "observed_at", "observed_at"
    )
    scoring = _read(spark, score_path, schemas.TRAFFIC_SCORE, quoted_line_breaks)
    enforce_rules(
        build_row_rules(training, scoring, "row_id", data.CATEGORIES), enforce
    )
    result = tune_and_score(
        training.filter(training.status == OK),
        scoring,
        "row_id",
        data.MODEL_SPEC,
        grid,
        holdout_share=holdout_share,
        n_folds=n_folds,
        seed=seed,
        journal_path=journal_path,
        parallelism=parallelism,
    )

    row_counts = {
        **ingest_result.counts("training"),
        "scoring": result.predictions.count(),
    }
    log.info("Rows: %s", row_counts)
    for row in result.holdout.take(PREVIEW_ROWS):
        log.info("Holdout row %s: congestion %s, predicted %s", *row)
    log.info("Holdout RMSE: %s", result.holdout_metric)

    export_path = export_predictions(
        result.predictions, output_dir, result.holdout_metric, single_file=single_file
    )
    return JobResult(result, row_counts, export_path, inputs_path)
