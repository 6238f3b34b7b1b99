"""Streaming champion/challenger retraining of the congestion forest."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grovecast.models.forest import Forest, ForestSettings, fit_forest
from grovecast.operators.splitting import split_train_holdout, assign_role
from grovecast.plans.traffic import data
from grovecast.sources.tables import create_small_dataframe, stream_table
from grovecast.storage import make_unique_path, make_scratch_path
from grovecast.streaming.runner import run
from grovecast.streaming.store import StoredTable
from grovecast.streaming.traffic import REPORTS_PER_RANGE, deduplicate_reports

_EXAMPLES_SCHEMA = (
    "row_id bigint, role string, x int, y int, half_hour double, direction string, "
    "week_day string, congestion int"
)
_DECISIONS_SCHEMA = (
    "batch_id bigint, n_train bigint, n_recent bigint, champion_rmse double, "
    "challenger_rmse double, promoted boolean, model_in_use bigint, model_folder string"
)


def _open_decisions_table(spark: SparkSession, job_dir: str) -> StoredTable:
    return StoredTable(spark, f"{job_dir}/decisions", _DECISIONS_SCHEMA)


def _get_latest_promotion(decisions: DataFrame) -> Row | None:
    return decisions.filter("promoted").orderBy(F.desc("batch_id")).first()


def model_in_use(spark: SparkSession, job_dir: str) -> Forest | None:
    """Load the most recently promoted forest, or return None if there is none yet."""
    promotion = _get_latest_promotion(_open_decisions_table(spark, job_dir).read())
    return (
        Forest.load(spark, f"{job_dir}/{promotion.model_folder}") if promotion else None
    )


def retrain(
    reports: DataFrame,
    job_dir: str,
    interval: str | None = None,
    settings: ForestSettings = data.FOREST_SETTINGS,
) -> DataFrame:
    """Retrain on each micro-batch of labelled reports and return one promotion decision per batch.

    A fixed 10% of reports is held out. The challenger is trained on all other reports received so
    far, after deduplication. Both models are evaluated on the latest batch's holdout, which neither
    has seen, and the challenger replaces the champion only if its error is lower. ``model_in_use``
    is the ID of the batch that produced the active model. Committing the decision switches models
    atomically, so a crash cannot leave a partial promotion.
    """
    spark = reports.sparkSession
    model_spec = data.MODEL_SPEC
    examples = StoredTable(
        spark, f"{job_dir}/examples", _EXAMPLES_SCHEMA, range_width=REPORTS_PER_RANGE
    )
    decisions = _open_decisions_table(spark, job_dir)

    def retrain_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if decisions.has(batch_id):
            return
        new_reports = data.filter_trainable(
            deduplicate_reports(batch_df, examples, batch_id)
        )
        examples.write(new_reports.withColumn("role", assign_role("row_id")), batch_id)
        train_df, _ = split_train_holdout(examples.read(before=batch_id + 1))
        _, holdout_df = split_train_holdout(examples.batch(batch_id))

        active_model_ref = (None, None)
        champion_rmse = None
        if promotion := _get_latest_promotion(decisions.read(before=batch_id)):
            active_model_ref = (promotion.batch_id, promotion.model_folder)
            champion = Forest.load(spark, f"{job_dir}/{promotion.model_folder}")
            champion_rmse = model_spec.metric(champion.predict(holdout_df))
        challenger = fit_forest(train_df, model_spec, settings)
        challenger_rmse = model_spec.metric(challenger.predict(holdout_df))

        has_lower_loss = model_spec.loss(challenger_rmse) < model_spec.loss(
            champion_rmse
        )
        promoted = has_lower_loss if promotion else challenger.num_trees > 0
        if promoted:
            active_model_ref = (
                batch_id,
                make_unique_path("models", f"batch-{batch_id}"),
            )
            challenger.save(spark, f"{job_dir}/{active_model_ref[1]}")
        counts = train_df.count(), holdout_df.count()
        decision = (
            batch_id,
            *counts,
            champion_rmse,
            challenger_rmse,
            promoted,
            *active_model_ref,
        )
        decisions.write(
            create_small_dataframe(spark, [decision], _DECISIONS_SCHEMA), batch_id
        )

    run(reports.writeStream.foreachBatch(retrain_on_batch), job_dir, interval)
    return decisions.read().drop("model_folder")


def streamed_retraining(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Retrain the congestion forest as labelled report files arrive, keeping the better model."""
    reports = stream_table(spark, data_dir, "traffic_train")
    return retrain(
        reports, job_dir or make_scratch_path(spark, "traffic-retraining"), interval
    )
