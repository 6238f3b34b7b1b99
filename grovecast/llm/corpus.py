"""Shared helpers for reading documents, building row keys, and filtering or replicating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.operators.skew import lookup_join
from grovecast.storage import store, total_bytes

ROW_KEY = "identity"
# ASCII whitespace that separates words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_SMALL_FILE_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet``, which may be a file or a directory.

    A single small file is repartitioned across all cores so that it is not processed by one task.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    if total_bytes(spark, path) <= _SMALL_FILE_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def build_row_key(*extra_cols: str) -> Column:
    """Build a row key from the document id and a hash of the text and any ``extra_cols``.

    Unlike the id alone, this works as a join key when ids are null or shared by different texts.
    It sorts by id, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("content"),
    ).alias(ROW_KEY)


def replicate_rows(
    docs: DataFrame, key: Column, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Replicate each document the number of times given by ``decisions``, preserving all columns.

    ``decisions`` has one row per row of ``docs``, matched on ``key``. ``copies`` is an aggregate
    expression giving the output row count per key. Unique rows that are kept exactly once are
    left out of the lookup table.
    """
    n_rows = F.col("n_rows")
    counts = decisions.groupBy(ROW_KEY).agg(
        F.count("*").alias("n_rows"), copies.alias("copies")
    )
    changes = store(
        counts.filter((n_rows != 1) | (F.col("copies") != 1)), "changed-rows"
    )
    rows = lookup_join(docs.select(F.struct("*").alias("row"), key), changes, [ROW_KEY])
    if not changes.filter(n_rows > 1).isEmpty():
        deduplicated = rows.filter(n_rows > 1).dropDuplicates([ROW_KEY])
        rows = rows.filter(n_rows.isNull() | (n_rows == 1)).unionByName(deduplicated)
    repeat_array = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    return rows.select("row", F.explode(repeat_array)).select("row.*")


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by row key."""
    return replicate_rows(
        docs, build_row_key(), decisions, F.max(F.col("kept").cast("int"))
    )
