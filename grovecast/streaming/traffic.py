"""Streaming jobs for traffic reports and scoring requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.models.forecast import format_submission
from grovecast.models.forest import Forest
from grovecast.plans.traffic import data, models
from grovecast.sources.schemas import TRAFFIC_TRAIN
from grovecast.sources.tables import stream_table
from grovecast.storage import make_scratch_path
from grovecast.streaming.runner import run
from grovecast.streaming.store import StoredTable, load_or_fit_forest

# IDs increase with arrival time, so a batch touches the latest ID ranges plus one per late report.
REPORTS_PER_RANGE = 2**22

_FEATURES_SCHEMA = (
    "row_id bigint, observed_at timestamp_ntz, x int, y int, direction string, congestion int, "
    "week_day string, half_hour double"
)


def open_feature_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Open the feature table written by ``maintain_features``."""
    return StoredTable(
        spark, f"{job_dir}/features", _FEATURES_SCHEMA, range_width=REPORTS_PER_RANGE
    )


def open_quarantine_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Open the table of raw rows quarantined by ``maintain_features``."""
    return StoredTable(spark, f"{job_dir}/quarantine", TRAFFIC_TRAIN)


def deduplicate_reports(
    batch_df: DataFrame, stored: StoredTable, batch_id: int
) -> DataFrame:
    """Return the distinct reports in a batch that no earlier batch has stored.

    A single late report loads an entire range of stored IDs. These are so small on disk that,
    without the merge join hint, Spark would broadcast millions of them.
    """
    existing_ids = (
        stored.read_around(batch_df, before=batch_id).select("row_id").hint("merge")
    )
    return batch_df.distinct().join(existing_ids, "row_id", "left_anti")


def maintain_features(
    reports: DataFrame, job_dir: str, interval: str | None = None
) -> DataFrame:
    """Store deduplicated reports with their features and quarantine rows with invalid timestamps.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated against the stored table.
    Streaming state would have to hold every ID ever seen.
    """
    features = open_feature_table(reports.sparkSession, job_dir)
    quarantine = open_quarantine_table(reports.sparkSession, job_dir)
    has_valid_timestamp = F.col("observed_at").isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.write(
            data.with_features(batch_df).filter(~has_valid_timestamp), batch_id
        )
        new_reports = deduplicate_reports(batch_df, features, batch_id)
        features.write(
            data.with_features(new_reports).filter(has_valid_timestamp), batch_id
        )

    run(reports.writeStream.foreachBatch(write_batch), job_dir, interval)
    return features.read()


def score_requests(
    requests: DataFrame,
    fit_model: Callable[[], Forest],
    job_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append a prediction for each streamed request to ``<job_dir>/predictions``.

    ``fit_model`` is called only on the first run; a restart loads the saved forest.
    """
    spark = requests.sparkSession
    path = f"{job_dir}/predictions"
    forest = load_or_fit_forest(spark, f"{job_dir}/model", fit_model)
    scored = forest.predict(data.with_features(requests))
    predictions = format_submission(scored, "row_id", "congestion")
    run(
        predictions.writeStream.format("parquet").option("path", path),
        job_dir,
        interval,
    )
    return spark.read.schema(predictions.schema).parquet(path)


def streamed_features(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the traffic feature table as report files arrive."""
    reports = stream_table(spark, data_dir, "traffic_train")
    return maintain_features(
        reports, job_dir or make_scratch_path(spark, "traffic-features"), interval
    )


def streamed_scores(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score traffic request files as they arrive, using one forest fitted on historical data."""
    return score_requests(
        stream_table(spark, data_dir, "traffic_score"),
        lambda: models.fit_on_history(spark, data_dir),
        job_dir or make_scratch_path(spark, "traffic-scores"),
        interval,
    )
