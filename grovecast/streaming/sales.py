"""Streaming jobs for sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.plans.sales import data
from grovecast.sources.tables import stream_table
from grovecast.storage import make_scratch_path
from grovecast.streaming.runner import run
from grovecast.streaming.store import StoredTable


def open_totals_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Open the output table of ``maintain_monthly_totals``."""
    schema = "year int, month int, n_rows bigint, total_sold bigint"
    return StoredTable(spark, f"{job_dir}/totals", schema, key=["year", "month"])


def maintain_monthly_totals(
    sales: DataFrame, job_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert the monthly totals changed by each micro-batch.

    The state is one row per month, so no watermark is needed and late reports are always counted.
    """
    totals = open_totals_table(sales.sparkSession, job_dir)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if totals.has(batch_id):
            # A replayed batch must still be computed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            totals.write(batch_df, batch_id)

    monthly_totals = (
        data.filter_valid_dates(sales)
        .groupBy("year", "month")
        .agg(F.count("*").alias("n_rows"), F.sum("num_sold").alias("total_sold"))
    )
    run(
        monthly_totals.writeStream.outputMode("update").foreachBatch(upsert),
        job_dir,
        interval,
    )
    return totals.read()


def streamed_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update monthly units sold, including past months, as report files arrive."""
    sales = stream_table(spark, data_dir, "retail_train")
    return maintain_monthly_totals(
        sales, job_dir or make_scratch_path(spark, "sales-totals"), interval
    )
