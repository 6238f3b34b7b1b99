"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from grovecast.llm.corpus import read_documents
from grovecast.llm.exact_dedup import drop_exact_duplicates
from grovecast.llm.mixing import mix_sources
from grovecast.llm.near_dedup import drop_near_duplicates
from grovecast.llm.packing import pack_documents
from grovecast.llm.quality_classifier import drop_low_quality
from grovecast.storage import get_configured_root, store

ARROW_BATCH_BYTES = 7 * 2**20


def _configure_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and default to a temporary checkpoint directory in local mode.

    On a cluster, a shared directory must be configured explicitly.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local" and not get_configured_root(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``docs``."""
    _configure_session(spark)
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    _configure_session(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster."""
    _configure_session(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row keeps its id and appears up to three times."""
    _configure_session(spark)
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids; ``copy`` distinguishes repeats."""
    _configure_session(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet.

    An empty table, or one of which nothing is kept, gives no pieces.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
