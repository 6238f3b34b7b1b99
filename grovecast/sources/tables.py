"""Input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grovecast.sources.schemas import TABLES

BYTES_PER_MICRO_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    return (
        spark.readStream.schema(TABLES[table_name]).option(
            "maxBytesPerTrigger", BYTES_PER_MICRO_BATCH
        )
        # By default, Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        # A plain path must be a directory; a glob also matches a single file.
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions.

    Use before expensive per-row work. Inputs with more partitions are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as per-model metrics, via Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
