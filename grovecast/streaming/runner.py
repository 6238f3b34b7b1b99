"""Start a streaming query and wait for it to terminate."""

from pyspark.sql.streaming import DataStreamWriter


def run(writer: DataStreamWriter, job_dir: str, interval: str | None) -> None:
    """Process all available input and stop, or trigger every ``interval`` (e.g. ``1 minute``)."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
