"""End-to-end sales jobs that read CSV files and persist their results."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grovecast.models.forecast import JobResult, format_submission, tune_and_score
from grovecast.models.forest import Forest, ForestSettings, fit_forest
from grovecast.models.parallel import PARALLELISM
from grovecast.operators.gate import enforce_rules, build_row_rules
from grovecast.operators.splitting import DEFAULT_SEED, HOLDOUT_SHARE, N_FOLDS
from grovecast.operators.temporal import with_calendar_features
from grovecast.plans.sales import data
from grovecast.sources import schemas
from grovecast.sources.csv_files import (
    MALFORMED_LINE,
    export_predictions,
    flag_malformed,
    read_csv,
    write_csv,
)
from grovecast.sources.quarantine import OK, Ingested, write_with_quarantine
from grovecast.storage import materialize, make_unique_path

log = logging.getLogger(__name__)


def _read(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool
) -> DataFrame:
    df = read_csv(
        spark, path, schema, quoted_line_breaks=line_breaks, with_malformed=True
    )
    return flag_malformed(data.with_status(df, needs_target="num_sold" in schema.names))


def ingest(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    *,
    quoted_line_breaks: bool = True,
) -> Ingested:
    """Load sales CSV files into a typed table, and quarantine rows that are invalid for training.

    Quarantined rows keep their original ``date`` string and have the status ``bad_date``,
    ``missing_feature`` or ``missing_target``. Rows with the status ``malformed`` also keep the raw
    line. A missing country or a negative ``num_sold`` is allowed.
    """
    sales = _read(spark, csv_path, schemas.RETAIL_TRAIN, quoted_line_breaks)
    typed_columns = ["row_id", "sold_on", *data.NAMES, "num_sold"]
    return write_with_quarantine(
        sales, output_path, typed_columns, [*typed_columns, "date", MALFORMED_LINE]
    )


def with_line_numbers(monthly_totals: DataFrame) -> DataFrame:
    """Add a 1-based chronological ``line_no``. One row per month keeps the global window small."""
    return monthly_totals.withColumn(
        "line_no", F.row_number().over(Window.orderBy("year", "month"))
    )


def monthly_report(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    *,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Write total units sold per month as a single sorted CSV file in a new directory."""
    sales = read_csv(
        spark, csv_path, schemas.RETAIL_TRAIN, quoted_line_breaks=quoted_line_breaks
    )
    daily_totals = materialize(data.aggregate_by_date_string(sales))
    n_rows = daily_totals.agg(F.sum("n_rows")).first()[0] or 0
    log.info("Read %d rows with the columns %s", n_rows, ", ".join(sales.columns))

    monthly_totals = data.aggregate_by_month(daily_totals)
    write_csv(monthly_totals, output_path, single_file=True, order_by=["year", "month"])
    return with_line_numbers(monthly_totals)


def forecast(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    output_dir: str,
    *,
    grid: Sequence[ForestSettings] = (data.FOREST_SETTINGS,),
    holdout_share: float = HOLDOUT_SHARE,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
    parallelism: int = PARALLELISM,
    enforce: Sequence[str] = (),
    quoted_line_breaks: bool = True,
    single_file: bool = True,
) -> JobResult:
    """Cross-validate and evaluate a random forest on one sales CSV input, then score another.

    Writes ``row_id`` and ``num_sold`` to ``<output_dir>/res-<rmse>``, and fails if that exists. The
    typed training rows and quarantined rows go to a new sibling ``inputs-*`` directory. ``enforce``
    lists the validation rules that abort the job before training if violated: ``invalid_train``,
    ``invalid_score``, ``unseen_category``.
    """
    inputs_path = make_unique_path(output_dir, "inputs")
    ingest_result = ingest(
        spark, train_path, inputs_path, quoted_line_breaks=quoted_line_breaks
    )
    sales = with_calendar_features(ingest_result.all_rows(), "sold_on", "sold_on")
    score_df = _read(spark, score_path, schemas.RETAIL_SCORE, quoted_line_breaks)
    enforce_rules(build_row_rules(sales, score_df, "row_id", data.CATEGORIES), enforce)
    result = tune_and_score(
        sales.filter(sales.status == OK),
        score_df,
        "row_id",
        data.MODEL_SPEC,
        grid,
        holdout_share=holdout_share,
        n_folds=n_folds,
        seed=seed,
        parallelism=parallelism,
    )

    row_counts = {
        **ingest_result.counts("training"),
        "scoring": result.predictions.count(),
    }
    log.info("Rows: %s", row_counts)
    log.info("Holdout RMSE: %s", result.holdout_metric)

    export_path = export_predictions(
        result.predictions,
        output_dir,
        result.holdout_metric,
        stamped=False,
        single_file=single_file,
    )
    return JobResult(result, row_counts, export_path, inputs_path)


def fit_and_save(sales: DataFrame, model_path: str) -> Forest:
    """Fit the forest on all trainable rows; save it with its category codes and feature order."""
    forest = fit_forest(
        data.MODEL_SPEC.examples(data.filter_trainable(sales)),
        data.MODEL_SPEC,
        data.FOREST_SETTINGS,
    )
    forest.save(sales.sparkSession, model_path)
    return forest


def score_with_saved_model(
    score_df: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score raw rows with a saved model, and write ``row_id`` and ``num_sold`` as CSV files."""
    forest = Forest.load(score_df.sparkSession, model_path)
    scored = forest.predict(data.with_features(score_df))
    predictions = materialize(format_submission(scored, "row_id", "num_sold"))
    write_csv(predictions, output_path)
    return predictions


def train(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    *,
    quoted_line_breaks: bool = True,
) -> None:
    """Train the sales model on CSV files and save it to a new directory."""
    sales = _read(spark, train_path, schemas.RETAIL_TRAIN, quoted_line_breaks)
    fit_and_save(sales.filter(sales.status == OK), model_path)


def score(
    spark: SparkSession,
    model_path: str,
    score_path: str,
    output_path: str,
    *,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Score CSV files with a saved sales model, without retraining."""
    score_df = _read(spark, score_path, schemas.RETAIL_SCORE, quoted_line_breaks)
    return score_with_saved_model(score_df, model_path, output_path)
